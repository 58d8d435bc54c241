"""An exact Jaccard similarity self-join on word shingles, using a token-group matrix.

1. Deduplicate identical shingle sets and sort them by MinHash so that similar sets are adjacent.
   Split consecutive sets into groups of bounded size.
2. Store each group's token union. The matrix maps each sufficiently rare token to the groups that
   contain it; self-joining it generates candidate group pairs.
3. For each candidate pair, use every member of one group as a query. Its overlap with the other
   group's union is an upper bound on its similarity, and only queries that pass this filter are
   compared with that group's members.

Text is split into words on ASCII whitespace, and A to Z are lowercased. A text shorter than the
shingle size produces a single shingle of all its words. Shingles are compared by 57-bit hashes.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.batches import to_numpy_views, group_batches_by_key
from tallyhouse.llm.shingles import BLOCK_BYTES, shingle_sets
from tallyhouse.llm.token_groups import (
    TokenGroup,
    batch_members,
    label_connected_components,
    get_prefix_tokens,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_aggregate
from tallyhouse.session import session_defaults
from tallyhouse.sources.scratch import materialize, scratch_scope

_INT64_LIST = pa.list_(pa.int64())
_ENTRY_FIELDS = ("family", "token", "size", "reach")
# A family is a connected component within one group, identified by its minimum document id.
_GROUP_SCHEMA = pa.schema(
    {
        "ids": _INT64_LIST,
        "sizes": _INT64_LIST,
        "union": _INT64_LIST,
        "bits": pa.binary(),
        "families": _INT64_LIST,
        **dict.fromkeys(_ENTRY_FIELDS, _INT64_LIST),
    }
)
_OUTPUT_BYTES = 8 << 20
# Every step is materialized, so its shuffle files can be cleaned up.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class SimilarityRule:
    """Match documents whose ``words``-word shingle sets reach ``percent``% Jaccard similarity.

    ``group_size`` and ``block_bytes`` limit per-task memory use and do not affect the results.
    """

    words: int = 5
    percent: int = 80
    group_size: int = 256
    block_bytes: int = BLOCK_BYTES


@dataclass(frozen=True)
class _SimilarityIndex:
    """Index tables with one row per document (``sets``), group (``groups``) or entry (``matrix``)."""

    sets: DataFrame
    groups: DataFrame
    matrix: DataFrame


def cluster_near_duplicates(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, its cluster's minimum id.

    The first pass compares groups with one pivot per token, which connects even the largest cluster
    of near-duplicates in linear time. The second compares all candidate group pairs that are still
    disconnected, so no edge that would merge two clusters is missed.

    Null texts and texts without words have no shingles or edges. The same applies to rows with a
    null id, whose cluster is null. Long texts are not truncated. Duplicate rows are deduplicated;
    an id with several texts gets one row per text, all in the same cluster. Other columns are
    ignored, and empty input returns no rows.
    """
    with scratch_scope() as persist_result, _build_index(documents, rule) as index:
        find_edges = partial(_find_spanning_edges, index.groups, rule.percent)
        pivot_components = connected_components(
            find_edges(_find_pivot_pairs(index.matrix))
        )
        remaining_pairs = _find_group_pairs(
            _with_root(index.matrix, pivot_components, "family")
        )
        remaining_edges = find_edges(remaining_pairs)
        family_edges = index.groups.select(F.inline(F.arrays_zip("ids", "families")))
        duplicate_edges = _map_exact_duplicates(index.sets).select(
            "doc_id", "representative"
        )
        components = connected_components(
            pivot_components.union(remaining_edges)
            .union(family_edges)
            .union(duplicate_edges)
        )
        clusters = _with_root(index.sets, components, "doc_id").selectExpr(
            "doc_id", "size AS n_shingles", "root AS component_id"
        )
        return persist_result(clusters, "duplicate-classes")


def similar_pairs(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return matching pairs as ``doc_id``, a greater ``other_id`` and their ``jaccard`` similarity.

    Documents with identical shingle sets are represented by their minimum id. The representative is
    paired with each of its duplicates, and only representatives are paired across different sets.
    The number of pairs is quadratic in cluster size, so prefer ``cluster_near_duplicates`` on raw
    corpora. Edge cases are handled as in that function.
    """
    with scratch_scope() as persist_result, _build_index(documents, rule) as index:
        cross_pairs = _find_group_pairs(index.matrix.withColumn("root", F.col("group")))
        self_pairs = index.groups.where("size(ids) > 1").selectExpr(
            "group", "group AS target"
        )
        edges = _with_members(index.groups, cross_pairs.union(self_pairs)).mapInArrow(
            partial(_iter_edges, rule.percent),
            "one bigint, other bigint, jaccard double",
        )
        duplicate_edges = _map_exact_duplicates(index.sets).select(
            "doc_id", "representative", F.lit(1.0)
        )
        pair_keys = F.least("one", "other").alias("doc_id"), F.greatest(
            "one", "other"
        ).alias("other_id")
        pairs = edges.union(duplicate_edges).where("one != other").groupBy(*pair_keys)
        return persist_result(
            pairs.agg(F.max("jaccard").alias("jaccard")), "similar-pairs"
        )


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep one full row for each cluster's minimum ``doc_id``, plus all rows with a null id."""
    clusters = cluster_near_duplicates(documents, rule)
    representative_ids = clusters.where("doc_id = component_id").select(
        F.col("doc_id").alias("key")
    )
    keyed_rows = documents.select(
        F.col("doc_id").alias("key"), F.struct("*").alias("row")
    )
    row_number = F.expr(
        "row_number() OVER (PARTITION BY key ORDER BY row.text NULLS LAST)"
    )
    deduplicated = (
        keyed_rows.join(representative_ids, "key", "left_semi")
        .withColumn("place", row_number)
        .where("place = 1")
    )
    return deduplicated.select("row.*").union(documents.where(F.isnull("doc_id")))


@contextmanager
def _build_index(
    documents: DataFrame, rule: SimilarityRule
) -> Iterator[_SimilarityIndex]:
    with session_defaults(documents.sparkSession, _SHUFFLE_CLEANUP_CONF):
        sets = shingle_sets(documents, rule.words, rule.percent, rule.block_bytes)
        sets = materialize(sets, "shingle-sets")
        distinct_sets = (
            sets.where("digest IS NOT NULL")
            .groupBy("digest", "signature", "size", "tokens")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        # Sort sets with few unique tokens first, so a cluster's outliers fall into few groups.
        sort_keys = ["signature", "own_share", "digest"]
        groups = (
            distinct_sets.withColumn("own_share", 1 - F.size("tokens") / F.col("size"))
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(partial(_build_groups, rule), from_arrow_schema(_GROUP_SCHEMA))
            .withColumn("group", F.xxhash64("ids", "sizes", "union"))
        )
        groups = materialize(groups, "token-groups")
        yield _SimilarityIndex(
            sets, groups, materialize(_build_token_matrix(groups), "token-matrix")
        )


def _build_groups(
    rule: SimilarityRule, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for signature_batches in group_batches_by_key(batches, "signature"):
        for members in batch_members(_iter_members(signature_batches), rule.group_size):
            rows.append(_build_group_row(*zip(*members, strict=True), rule.percent))
            buffered_bytes += sum(
                memoryview(value).nbytes for value in rows[-1].values()
            )
            if buffered_bytes > _OUTPUT_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _GROUP_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _GROUP_SCHEMA)


def _iter_members(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, np.ndarray]]:
    for batch in batches:
        ids = batch["doc_id"].to_pylist()
        sizes = batch["size"].to_pylist()
        yield from zip(ids, sizes, to_numpy_views(batch["tokens"]), strict=True)


def _build_group_row(ids: tuple, sizes: tuple, token_sets: tuple, percent: int) -> dict:
    """Build a group row with its matrix entries: min size and max reach per family and token."""
    group = TokenGroup.of_sets(ids, sizes, token_sets)
    src, dst, _ = group.links(group, percent)
    nodes, node_indices = np.unique(group.ids, return_inverse=True)
    families = nodes[
        label_connected_components(len(nodes), node_indices[src], node_indices[dst])[
            node_indices
        ]
    ]

    prefixes = [
        get_prefix_tokens(size, tokens, percent)
        for size, tokens in zip(sizes, token_sets, strict=True)
    ]
    tokens, reaches = map(np.concatenate, zip(*prefixes, strict=True))
    member_indices = np.repeat(
        np.arange(len(ids)), [len(reach) for _, reach in prefixes]
    )
    order = np.lexsort([tokens, families[member_indices]])
    tokens, reaches, member_indices = (
        tokens[order],
        reaches[order],
        member_indices[order],
    )
    family_ids = families[member_indices]
    offsets = np.flatnonzero(
        np.r_[True, (tokens[1:] != tokens[:-1]) | (family_ids[1:] != family_ids[:-1])]
    )
    return {
        "ids": group.ids,
        "sizes": group.sizes,
        "union": group.union,
        "bits": group.bits.tobytes(),
        "families": families,
        "family": family_ids[offsets],
        "token": tokens[offsets],
        "size": np.minimum.reduceat(group.sizes[member_indices], offsets),
        "reach": np.maximum.reduceat(reaches, offsets),
    }


def _build_token_matrix(groups: DataFrame) -> DataFrame:
    """Return entries that could match another group's, each with its token's ``pivot`` group.

    The pivot is the most representative group: the one with the highest reach-to-size ratio.
    """
    entries = groups.select("group", F.inline(F.arrays_zip(*_ENTRY_FIELDS)))
    token_stats = entries.groupBy("token").agg(
        F.max_by("group", F.col("reach") / F.col("size")).alias("pivot"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        (F.min("group") != F.max("group")).alias("is_shared"),
    )
    return (
        join_aggregate(entries, token_stats.where("is_shared"), "token")
        .where("size <= most_reach AND reach >= least_size")
        .select("token", "group", "family", "size", "reach", "pivot")
    )


def _find_pivot_pairs(matrix: DataFrame) -> DataFrame:
    return (
        matrix.where("group != pivot").selectExpr("group", "pivot AS target").distinct()
    )


def _find_group_pairs(matrix: DataFrame) -> DataFrame:
    """Return the pairs of groups that have matching entries with different ``root`` values.

    Every such pair has an entry outside its token's most frequent root. Only those entries are used
    on the left side of the join, so a large, already connected cluster is never joined to itself.
    """
    root_counts = matrix.groupBy("token", "root").count()
    most_frequent_root = F.max_by("root", F.struct("count", "root"))
    dominant_roots = root_counts.groupBy("token").agg(most_frequent_root.alias("most"))
    minority_entries = join_aggregate(matrix, dominant_roots, "token").where(
        "root != most"
    )
    join_condition = F.expr(
        "a.token = b.token AND a.root != b.root AND a.group != b.group"
        " AND a.size <= b.reach AND b.size <= a.reach"
    )
    return (
        minority_entries.hint("rebalance")
        .alias("a")
        .join(matrix.alias("b"), join_condition)
        .selectExpr(
            "least(a.group, b.group) AS group", "greatest(a.group, b.group) AS target"
        )
        .distinct()
    )


def _map_exact_duplicates(sets: DataFrame) -> DataFrame:
    """Map each document with a non-null digest to the minimum id with the same shingle set."""
    doc_digests = sets.where("digest IS NOT NULL").select("digest", "doc_id")
    representatives = doc_digests.groupBy("digest").agg(
        F.min("doc_id").alias("representative")
    )
    return join_aggregate(doc_digests, representatives, "digest")


def _with_root(df: DataFrame, components: DataFrame, node_col: str) -> DataFrame:
    joined = df.join(components, F.col(node_col) == F.col("node"), "left")
    return joined.withColumn("root", F.coalesce("root", node_col)).drop("node")


def _with_members(groups: DataFrame, pairs: DataFrame) -> DataFrame:
    def build_columns(join_key: str, alias: str) -> list[Column]:
        return [
            F.col("group").alias(join_key),
            F.struct("ids", "sizes", "union", "bits").alias(alias),
        ]

    with_targets = pairs.join(
        groups.select(build_columns("target", "targets")), "target"
    )
    return with_targets.join(groups.select(build_columns("group", "queries")), "group")


def _find_spanning_edges(
    groups: DataFrame, percent: int, pairs: DataFrame
) -> DataFrame:
    """Return family-level edges that preserve the connectivity of matches between paired groups."""
    by_family = groups.withColumn("ids", F.col("families"))
    find_edges = partial(_iter_spanning_edges, percent)
    return _with_members(by_family, pairs).mapInArrow(
        find_edges, "one bigint, other bigint"
    )


def _deserialize_groups(column: pa.StructArray) -> Iterator[TokenGroup]:
    field_arrays = (
        to_numpy_views(column.field(name)) for name in ("ids", "sizes", "union")
    )
    for ids, sizes, union, bits in zip(
        *field_arrays, column.field("bits"), strict=True
    ):
        bit_matrix = np.frombuffer(bits.as_buffer(), np.uint8).reshape(len(ids), -1)
        yield TokenGroup(ids, sizes, union, bit_matrix)


def _iter_edges(
    percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group_iters = _deserialize_groups(batch["queries"]), _deserialize_groups(
            batch["targets"]
        )
        for queries, targets in zip(*group_iters, strict=True):
            query_indices, target_indices, overlaps = queries.links(targets, percent)
            if len(query_indices):
                union_sizes = (
                    queries.sizes[query_indices]
                    + targets.sizes[target_indices]
                    - overlaps
                )
                endpoints = {
                    "one": queries.ids[query_indices],
                    "other": targets.ids[target_indices],
                }
                yield pa.record_batch({**endpoints, "jaccard": overlaps / union_sizes})


def _iter_spanning_edges(
    percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for edges in _iter_edges(percent, batches):
        nodes, endpoints = np.unique(
            [edges["one"].to_numpy(), edges["other"].to_numpy()], False, True
        )
        roots = nodes[label_connected_components(len(nodes), *endpoints.reshape(2, -1))]
        yield pa.record_batch({"one": nodes, "other": roots})
