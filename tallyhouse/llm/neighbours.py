"""Approximate nearest neighbour search by inner product, using shifted Hilbert curves.

Each curve orders the vectors by the Hilbert key of its own random projection and shift (Liao, Lopez
and Leutenegger, 2001). That ordering is range-partitioned and split into equal-sized cells. A query
is scored against the cells in a window around its position on every curve, and the top matches from
each window are merged and reranked. Consecutive cells are grouped into a slab for the shuffle, so a
query is replicated once per slab that its window overlaps rather than once per cell.

The required window size depends on the data, so it is tuned: exact neighbours are computed by brute
force for a sample of the queries, and the windows are widened until they reach the target recall.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    iter_key_slices,
    flatten_list_array,
    group_batches_by_key,
)
from tallyhouse.llm.hilbert import compute_hilbert_keys
from tallyhouse.operators.ordering import nulls_last, with_row_number
from tallyhouse.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

_AXES, _BITS = 15, 4
# The grid spans this many standard deviations on either side of each projection's mean.
_EXTENT = 3.0
_PRODUCTS_PER_BATCH = 2 << 20
_MATCH_SCHEMA = "probe bigint, vec_id bigint, score double"
_RESULT_SCHEMA = (
    "query_id bigint, rank int, vec_id bigint, score double, "
    "sampled_recall double, scanned_share double"
)


@dataclass(frozen=True)
class CurveSettings:
    """Settings for an index of ``curves`` Hilbert curves, fitted on at most ``fit_rows`` vectors.

    The search uses the narrowest windows that reach ``recall`` on ``tuning_queries`` queries.
    ``slab_bytes`` limits the vectors a task holds in memory, with a minimum of one cell, and does
    not affect the result.
    """

    curves: int = 8
    recall: float = 0.96
    fit_rows: int = 4096
    tuning_queries: int = 256
    seed: int = 0
    slab_bytes: int = 32 << 20


@dataclass(frozen=True)
class _CurveProjections:
    """Projections for all curves, stacked by column and scaled so the grid is the unit cube."""

    longest: float
    projection: np.ndarray
    origin: np.ndarray

    def keys(self, vectors: np.ndarray, is_probe: np.ndarray) -> np.ndarray:
        coords = (
            _project_to_unit_sphere(vectors, is_probe, self.longest) @ self.projection
            - self.origin
        )
        quantized = np.clip(coords * 2**_BITS, 0, 2**_BITS - 1).astype(np.int64)
        return compute_hilbert_keys(quantized.reshape(-1, _AXES), _BITS).reshape(
            len(vectors), -1
        )


def find_nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    settings: CurveSettings = CurveSettings(),
) -> DataFrame:
    """Find the approximate top ``k`` other rows by inner product for each ``is_query`` row.

    ``vectors`` has ``vec_id`` and ``embedding``. The result has ``query_id``, a 1-based ``rank``,
    ``vec_id`` and the exact ``score`` in double precision; ties go to the smaller id. It also has
    ``sampled_recall``, measured on the tuning queries, and ``scanned_share``, the fraction of rows
    scanned.

    Rows with a null id are dropped, as are vectors that are null, zero, or contain a null or
    non-finite component. Shorter vectors are zero-padded, and duplicate ids keep their maximum
    vector. Other columns are ignored. The result is empty if there are no queries or candidates.
    """
    with scratch_scope() as persist_result:
        valid = materialize(_prepare_vectors(vectors, is_query), "vectors")
        queries = valid.filter("is_query")
        entries = materialize(_build_index_entries(valid, queries, k), "entries")
        points = entries.filter("NOT is_probe")
        probes = entries.filter("is_probe")
        count, width, max_norm = entries.agg(
            F.count("*"), F.max("width"), F.max("norm")
        ).first()
        if probes.isEmpty():
            return vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA)

        curves = _fit_curves(
            _sample_entries(points, settings.fit_rows), width, max_norm, settings
        )
        # This cell size balances the number of cells visited against unnecessary row scans.
        cell_size = max(min(4 * math.isqrt(count), 4096), 4 * k)
        assignments = materialize(
            _assign_cells(entries, curves, width, count, cell_size), "places"
        )
        sample = _sample_entries(probes, settings.tuning_queries)
        radius, recall = _tune_radius(
            points, assignments, sample, width, k, settings.recall
        )
        last_cell = (count - 1) // cell_size
        scanned = settings.curves * min(2 * radius + 1, last_cell + 1) / (last_cell + 1)
        log.info("windows of %d cells give a recall of %.3f", 2 * radius + 1, recall)

        slab_cells = max(
            min(2 * radius + 1, settings.slab_bytes // (8 * width * cell_size)), 1
        )
        matches = (
            _assign_slabs(
                entries.join(assignments, ["is_probe", "id"]),
                radius,
                last_cell,
                slab_cells,
            )
            .repartition("slab")
            .sortWithinPartitions("slab", "is_probe", "cell")
            .mapInArrow(partial(_search_slabs, width, radius, k + 1), _MATCH_SCHEMA)
        )
        query_to_probe = queries.select("digest", F.col("id").alias("query_id")).join(
            probes.select("digest", F.col("id").alias("probe")), "digest"
        )
        query_matches = (
            _best(matches, "probe", k + 1)
            .distinct()
            .hint("rebalance")
            .join(query_to_probe, "probe")
        )
        ranked = _best(query_matches.filter("vec_id != query_id"), "query_id", k)
        metrics = F.lit(recall).alias("sampled_recall"), F.lit(scanned).alias(
            "scanned_share"
        )
        return persist_result(
            ranked.select("query_id", "rank", "vec_id", "score", *metrics), "neighbours"
        )


def _prepare_vectors(vectors: DataFrame, is_query: Column) -> DataFrame:
    selected = vectors.select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.col("embedding").alias("vector"),
        is_query.alias("is_query"),
    )
    components = F.col("vector").cast("array<double>")
    valid = selected.filter(
        F.isnotnull("id")
        & F.forall(components, lambda value: F.abs(value) < math.inf)
        & F.exists(components, lambda value: value != 0)
    )
    deduped = valid.groupBy("id").agg(
        *(F.max(name).alias(name) for name in ("vector", "is_query"))
    )
    return deduped.withColumns(
        {
            "width": F.size("vector"),
            "norm": F.aggregate(components, F.lit(0.0), F.hypot),
            "digest": F.struct(
                F.xxhash64("vector").alias("high"), F.hash("vector").alias("low")
            ),
        }
    )


def _build_index_entries(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Build the index entries: candidates as points, and one probe per distinct query vector.

    Identical vectors have the same curve position. Ties go to the smaller id, so only their
    ``k + 1`` smallest ids can appear in any result and the rest are dropped.
    """

    def keep_smallest_ids(df: DataFrame, limit: int, is_probe: bool) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy("digest").orderBy("id"))
        limited = df.withColumn("place", row_number).filter(F.col("place") <= limit)
        return limited.drop("place", "is_query").withColumn("is_probe", F.lit(is_probe))

    return keep_smallest_ids(vectors, k + 1, False).union(
        keep_smallest_ids(queries, 1, True)
    )


def _sample_entries(entries: DataFrame, size: int) -> pa.Table:
    return (
        entries.orderBy(F.xxhash64("id"), "id")
        .limit(size)
        .select("id", "vector")
        .toArrow()
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    values, offsets = flatten_list_array(vectors)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix


def _project_to_unit_sphere(
    vectors: np.ndarray, is_probe: np.ndarray, max_norm: float
) -> np.ndarray:
    """Map to unit vectors with one extra dimension, so the nearest has the largest inner product.

    See Neyshabur and Srebro, "On Symmetric and Asymmetric LSHs for Inner Product Search" (2015).
    """
    scaled = (
        vectors
        / np.where(is_probe, np.hypot.reduce(vectors, axis=1), max_norm)[:, None]
    )
    extra_component = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
    return np.column_stack([scaled, extra_component])


def _fit_curves(
    sample: pa.Table, width: int, max_norm: float, settings: CurveSettings
) -> _CurveProjections:
    rng = np.random.default_rng(settings.seed)
    rotations = (
        rng.normal(size=(max(width + 1, _AXES), _AXES)) for _ in range(settings.curves)
    )
    directions = np.hstack(
        [np.linalg.qr(rotation).Q[: width + 1] for rotation in rotations]
    )
    points = _project_to_unit_sphere(
        _to_matrix(sample["vector"], width), np.zeros(len(sample), bool), max_norm
    )
    std = np.maximum((points @ directions).std(axis=0), 1e-9)
    projection = directions / (2 * _EXTENT * std)
    shifts = rng.uniform(-0.5, 0.5, len(std)) / (2 * _EXTENT)
    return _CurveProjections(
        max_norm, projection, points.mean(axis=0) @ projection - 0.5 + shifts
    )


def _assign_cells(
    entries: DataFrame,
    curves: _CurveProjections,
    width: int,
    count: int,
    cell_size: int,
) -> DataFrame:
    """Assign each entry its ``cells``, one per curve. Only ids and keys are sorted, not vectors."""

    def compute_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
            for curve, keys in enumerate(
                curves.keys(_to_matrix(batch["vector"], width), is_probe).T
            ):
                key_columns = {"curve": np.full(len(keys), curve), "key": keys}
                yield pa.record_batch(
                    {**key_columns, "id": batch["id"], "is_probe": is_probe}
                )

    keys = entries.select("id", "is_probe", "vector").mapInArrow(
        compute_keys, "curve bigint, key bigint, id bigint, is_probe boolean"
    )
    ordered = with_row_number(keys, nulls_last(*keys.columns), "position")
    cell = F.expr(f"(position - 1 - curve * {count}) DIV {cell_size} AS cell")
    cells = F.sort_array(F.collect_list(F.struct("curve", cell)))["cell"]
    return ordered.groupBy("is_probe", "id").agg(cells.alias("cells"))


def _tune_radius(
    points: DataFrame,
    assignments: DataFrame,
    sample: pa.Table,
    width: int,
    k: int,
    recall: float,
) -> tuple[int, float]:
    """Return the radius in cells needed for ``recall`` on the sample, and the recall achieved."""

    def search_brute_force(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = _to_matrix(batch["vector"], width)
            yield from _top_k_by_inner_product(
                sample, batch["id"].to_numpy(), candidates, k + 1
            )

    def select_cells(is_probe: bool, key: str) -> DataFrame:
        filtered = assignments.filter(F.col("is_probe") == is_probe)
        return filtered.select(
            F.col("id").alias(key), F.col("cells").alias(f"{key}_cells")
        )

    exact_matches = points.select("id", "vector").mapInArrow(
        search_brute_force, _MATCH_SCHEMA
    )
    # Small enough to broadcast: at most k rows per sampled probe.
    ground_truth = F.broadcast(
        _best(exact_matches.filter("vec_id != probe"), "probe", k)
    )
    with_cells = F.broadcast(
        ground_truth.join(select_cells(True, "probe"), "probe")
    ).join(select_cells(False, "vec_id"), "vec_id")
    distance = F.array_min(
        F.zip_with("probe_cells", "vec_id_cells", lambda a, b: F.abs(a - b))
    )
    distances = np.array(
        [row[0] for row in with_cells.select(distance).collect()] or [0]
    )
    radius = max(int(np.quantile(distances, recall, method="higher")), 1)
    return radius, float((distances <= radius).mean())


def _assign_slabs(
    entries: DataFrame, radius: int, last_cell: int, slab_cells: int
) -> DataFrame:
    """Assign each point to one slab per curve, and each probe to all slabs its windows overlap."""
    radius_expr = f"int(is_probe) * {radius}"
    first_slab = F.expr(f"greatest(cell - {radius_expr}, 0) DIV {slab_cells}")
    last_slab = F.expr(f"least(cell + {radius_expr}, {last_cell}) DIV {slab_cells}")
    slab_expr = f"curve * {last_cell // slab_cells + 1}L + visited AS slab"
    return (
        entries.select(
            "is_probe", "id", "vector", F.posexplode("cells").alias("curve", "cell")
        )
        .withColumn("visited", F.explode(F.sequence(first_slab, last_slab)))
        .selectExpr(slab_expr, "is_probe", "cell", "id", "vector")
    )


def _search_slabs(
    width: int, radius: int, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer each slab's points, which sort first, and score its probes within their windows."""
    for slab in group_batches_by_key(batches, "slab"):
        buffered = []
        for batch in slab:
            if len(points := batch.filter(pc.invert(batch["is_probe"]))):
                buffered.append(points)
            if buffered and len(probes := batch.filter(batch["is_probe"])):
                yield from _search_windows(
                    probes, pa.Table.from_batches(buffered), width, radius, k
                )


def _search_windows(
    probes: pa.RecordBatch, points: pa.Table, width: int, radius: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each probe's top ``k`` points within ``radius`` cells. Inputs are sorted by cell."""
    ids = points["id"].to_numpy()
    cells = points["cell"].to_numpy()
    candidates = _to_matrix(points["vector"], width)
    centres = probes["cell"].to_numpy()
    for rows in iter_key_slices(centres):
        centre = centres[rows.start]
        window = slice(*np.searchsorted(cells, [centre - radius, centre + radius + 1]))
        yield from _top_k_by_inner_product(
            probes[rows], ids[window], candidates[window], k
        )


def _top_k_by_inner_product(
    probes: pa.Table | pa.RecordBatch, ids: np.ndarray, candidates: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each probe's top ``k`` matches among the rows of ``candidates``, identified by ``ids``.

    Matrix multiplication produces a shortlist. Its rounding error depends on row position, so the
    shortlist is rescored in a fixed summation order to give a pair the same score in every cell.
    """
    if not len(ids):
        return
    width = candidates.shape[1]
    batch_size = max(_PRODUCTS_PER_BATCH // len(ids), 1)
    error_bound = 4 * width * np.finfo(float).eps * np.abs(candidates).max(axis=0)
    for start in range(0, len(probes), batch_size):
        batch = probes.slice(start, batch_size)
        queries = _to_matrix(batch["vector"], width)
        products = queries @ candidates.T
        kth = max(len(ids) - k, 0)
        threshold = (
            np.partition(products, kth, axis=1)[:, kth] - np.abs(queries) @ error_bound
        )
        rows, columns = np.nonzero(products >= threshold[:, None])

        scores = np.zeros(len(rows))
        for left, right in zip(queries.T, candidates.T, strict=True):
            scores += left[rows] * right[columns]
        order = np.lexsort([ids[columns], -scores, rows])
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        pairs = {
            "probe": batch["id"].to_numpy()[rows[top_k]],
            "vec_id": ids[columns[top_k]],
        }
        yield pa.record_batch({**pairs, "score": scores[top_k]})


def _best(matches: DataFrame, key: str, k: int) -> DataFrame:
    """Rank and keep the top ``k`` per ``key``. Spark limits each partition before the shuffle."""
    rank = F.dense_rank().over(
        Window.partitionBy(key).orderBy(F.desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).filter(F.col("rank") <= k)
