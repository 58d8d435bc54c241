"""Approximate nearest neighbours by cosine similarity, within a guaranteed tolerance.

To avoid an all-pairs comparison, vectors are partitioned with a two-level cell index, and large
cells are split into blocks. Each vector is first compared with its own block. Those matches are
final if nothing could beat them by more than the tolerance. Otherwise the search probes every cell
whose boundary is close enough for it to contain such a match. A task holds at most one block of
candidates and one block of queries at a time.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.cells import CellIndex
from tallyhouse.sources.scratch import materialize

# Limits the broadcast centroids to 16 MB, regardless of the number of vectors.
_MAX_CENTROID_VALUES = 2_000_000

_MATCHES_SCHEMA = "neighbour array<string>, similarity array<double>"


def nearest_neighbours(
    vectors_df: DataFrame, k: int, tolerance: float, block_rows: int = 2_048
) -> DataFrame:
    """Return ``k`` rows per ``id``, each with a ``neighbour`` and its exact cosine ``similarity``.

    ``vectors_df`` must have a unique string ``id`` and a non-zero ``vector``. No similarity
    returned is more than ``tolerance`` below the id's true ``k``-th best; tolerance 0 is exact.
    """
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    unit_vector = F.transform("vector", lambda x: x / F.col("length"))
    normalised_df = materialize(
        vectors_df.withColumn("length", norm).select("id", unit_vector.alias("vector")),
        "vectors",
    )
    cell_index = _build_cell_index(normalised_df, block_rows)

    @F.pandas_udf("int")
    def assign_cell(batch: pd.Series) -> pd.Series:
        return pd.Series(cell_index.home(np.stack(batch)))

    indexed_df = materialize(
        normalised_df.withColumn("cell", assign_cell("vector")), "cells"
    )
    first_pass_df = materialize(
        _assign_block(indexed_df, _block_counts(indexed_df, block_rows), "block")
        .groupBy("cell", "block")
        .applyInPandas(
            lambda block: _search_within_block(block, cell_index, k, tolerance),
            f"id string, vector array<double>, visits array<int>, {_MATCHES_SCHEMA}",
        ),
        "first-pass",
    )
    resolved_df = _pairs(first_pass_df.where(F.size("visits") == 0))
    queries_df = first_pass_df.select("id", "vector", F.explode("visits").alias("cell"))
    return resolved_df.unionByName(_search_cells(queries_df, indexed_df, k, block_rows))


def _build_cell_index(normalised_df: DataFrame, block_rows: int) -> CellIndex:
    """Build an index from centroids sampled by hash, so that dense areas get more cells."""
    row_count, dim = normalised_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    num_cells = min(
        math.ceil(4 * row_count / block_rows),
        max(_MAX_CENTROID_VALUES // (dim or 1), 1),
    )
    # Pre-filter so that each task does not return a full ``num_cells`` rows of its own.
    sample_df = normalised_df.where(
        F.pmod(F.xxhash64("id"), max(row_count, 1)) < 2 * num_cells + 100
    )
    centroid_rows = sample_df.orderBy(F.xxhash64("id")).take(num_cells)
    return CellIndex.around(np.array([row.vector for row in centroid_rows] or [[1.0]]))


def _block_counts(df: DataFrame, block_rows: int) -> DataFrame:
    """Return the number of blocks per cell. Safe to broadcast: at most one row per centroid."""
    return F.broadcast(
        df.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    )


def _assign_block(
    df: DataFrame, block_counts_df: DataFrame, block_col: str
) -> DataFrame:
    block_id = F.pmod(F.hash("id"), F.col("blocks"))
    return (
        df.join(block_counts_df, "cell").withColumn(block_col, block_id).drop("blocks")
    )


def _replicate_across_blocks(
    df: DataFrame, block_counts_df: DataFrame, block_col: str
) -> DataFrame:
    block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        df.join(block_counts_df, "cell").withColumn(block_col, block_ids).drop("blocks")
    )


def _pairs(matches_df: DataFrame) -> DataFrame:
    return matches_df.select("id", F.inline(F.arrays_zip("neighbour", "similarity")))


def _search_cells(
    queries_df: DataFrame, indexed_df: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Return each query's top ``k`` matches across all the cells it probes."""
    # Keeping ``k + 1`` duplicates of a vector is enough to fill any top k, excluding self-matches.
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    candidates_df = indexed_df.withColumn("copy_no", duplicate_rank).where(
        F.col("copy_no") <= k + 1
    )

    query_counts_df = _block_counts(queries_df, block_rows)
    candidate_counts_df = _block_counts(candidates_df, block_rows)
    cogroup_keys = ["cell", "team", "block"]
    query_blocks_df = _replicate_across_blocks(
        _assign_block(queries_df, query_counts_df, "team"), candidate_counts_df, "block"
    )
    candidate_blocks_df = _replicate_across_blocks(
        _assign_block(candidates_df, candidate_counts_df, "block"),
        query_counts_df,
        "team",
    )
    matches_df = (
        query_blocks_df.groupBy(cogroup_keys)
        .cogroup(candidate_blocks_df.groupBy(cogroup_keys))
        .applyInPandas(
            lambda queries, candidates: _top_k_matches(queries, candidates, k),
            f"id string, {_MATCHES_SCHEMA}",
        )
    )
    rank_window = Window.partitionBy("id").orderBy(F.desc("similarity"), "neighbour")
    ranked_df = _pairs(matches_df).withColumn("place", F.row_number().over(rank_window))
    return ranked_df.where(F.col("place") <= k).drop("place")


def _top_k_matches(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Return each query's ``k`` most similar candidates, excluding self-matches."""
    if queries.empty or candidates.empty:
        return pd.DataFrame()
    candidate_ids = pd.Index(candidates["id"])
    scores = np.minimum(
        np.stack(queries["vector"]) @ np.stack(candidates["vector"]).T, 1.0
    )
    self_indices = candidate_ids.get_indexer(queries["id"])
    scores[self_indices >= 0, self_indices[self_indices >= 0]] = -np.inf

    effective_k = min(k, len(candidate_ids))
    top_indices = np.argpartition(scores, -effective_k, axis=1)[:, -effective_k:]
    match_indices = [
        indices[indices != self_index]
        for indices, self_index in zip(top_indices, self_indices, strict=True)
    ]
    return pd.DataFrame(
        {
            "id": queries["id"],
            "neighbour": [candidate_ids.values[indices] for indices in match_indices],
            "similarity": [
                row[indices] for row, indices in zip(scores, match_indices, strict=True)
            ],
        }
    )


def _search_within_block(
    block: pd.DataFrame, cell_index: CellIndex, k: int, tolerance: float
) -> pd.DataFrame:
    """Find each vector's top ``k`` matches in its own block and the cells it must still probe."""
    matches = _top_k_matches(block, block, k)
    kth_scores = np.array(
        [min(scores) if len(scores) == k else -1 for scores in matches["similarity"]]
    )
    probe_cells = cell_index.to_visit(np.stack(block["vector"]), kth_scores + tolerance)
    return matches.assign(vector=block["vector"], visits=probe_cells)
