"""Tests that compare the skew-safe operators with simple reference implementations."""

from pathlib import Path
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_aggregate
from tallyhouse.operators.least_squares import fit_least_squares
from tallyhouse.operators.lookback import find_hot_keys, apply_lookback_window
from tallyhouse.operators.neighbours import nearest_neighbours
from tallyhouse.operators.ordering import nulls_last, with_row_number
from tallyhouse.operators.ranking import rank_descending
from tallyhouse.session import session_defaults
from tallyhouse.sources.tables import create_local_df
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return skewed data: one third exact duplicates, one third null keys, one third mixed keys."""
    rng = Random(0)
    rows = [("hot", 500)] * 1_000
    rows += [(None, rng.choice([None, rng.randrange(1_000)])) for _ in range(1_000)]
    rows += [
        (rng.choice(["hot", f"k{n % 50}"]), rng.randrange(1_000)) for n in range(1_000)
    ]
    rng.shuffle(rows)
    return create_local_df(spark, rows, "key string, value bigint").repartition(16)


@pytest.mark.usefixtures("tiny_groups")
@pytest.mark.parametrize("lookback", [1, 7])
def test_lookback_with_hot_keys_matches_native_window(skewed, lookback):
    def add_window_columns(df, window):
        rolling_sum = F.sum("value").over(window.rowsBetween(-lookback, 0))
        return df.withColumns(
            {"oldest": F.lag("value", lookback).over(window), "sum": rolling_sum}
        )

    assert set(find_hot_keys(skewed, "key")) == {"hot", None}
    actual_df = apply_lookback_window(
        skewed, "key", nulls_last("value"), lookback, add_window_columns
    )

    expected_df = add_window_columns(
        skewed, Window.partitionBy("key").orderBy(*nulls_last("value"))
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


@pytest.mark.usefixtures("tiny_groups")
def test_lookback_splits_hot_keys_even_with_exact_duplicates(skewed):
    def add_partition_size(df, window):
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumn("size", F.count("*").over(unbounded_window))

    sizes_df = apply_lookback_window(
        skewed, "key", nulls_last("value"), 7, add_partition_size
    )

    assert sizes_df.agg(F.max("size")).first()[0] <= 80


def test_with_row_number_writes_sorted_evenly_sized_files(skewed, tmp_path):
    output_dir = tmp_path / "ordered"

    numbered_df = with_row_number(
        skewed, nulls_last("key", "value"), "position", str(output_dir)
    )

    expected = collect_sorted_rows(skewed)
    assert collect_sorted_rows(numbered_df) == [
        (n, *row) for n, row in enumerate(expected, start=1)
    ]
    parts = [
        pq.read_table(path).to_pylist()
        for path in sorted(Path(output_dir).glob("*.parquet"))
    ]
    assert [tuple(row.values()) for part in parts for row in part] == expected
    assert max(map(len, parts)) < len(expected) / 4


@pytest.mark.parametrize("within", [[], ["side"]])
def test_rank_descending_matches_native_rank(skewed, within):
    # Consecutive integers this large are indistinguishable when cast to double.
    df = skewed.withColumns({"side": F.isnull("key"), "huge": F.col("value") + 2**62})
    rank_columns = {"rank_value": "value", "rank_huge": "huge"}

    expected_ranks = {
        rank_col: F.rank().over(
            Window.partitionBy(*within).orderBy(F.desc_nulls_first(value_col))
        )
        for rank_col, value_col in rank_columns.items()
    }
    assert collect_sorted_rows(
        rank_descending(df, rank_columns, within)
    ) == collect_sorted_rows(df.withColumns(expected_ranks))


def test_join_aggregate_uses_skew_join_for_hot_key(spark):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_defaults(spark, skew_join_conf):
        joined_df = join_aggregate(df, df.groupBy("key").count(), "key")
        assert len(joined_df.collect()) == 60_000

    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("seed", range(3))
def test_connected_components_match_union_find(spark, seed):
    rng = Random(seed)
    path = rng.sample(range(1_000, 1_100), 100)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(230)]
    edges += [
        *zip(path, path[1:], strict=False),
        *((5_000, n) for n in range(2_000, 2_200)),
    ] * 2
    parents = {}

    def find_root(node):
        return find_root(parents[node]) if node in parents else node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        if min_root != max_root:
            parents[max_root] = min_root

    components_df = connected_components(create_local_df(spark, edges, "a int, b int"))

    assert collect_sorted_rows(components_df, "node", "root") == sorted(
        (node, find_root(node)) for node in parents
    )


@pytest.mark.parametrize("tolerance", [0.0, 0.01])
def test_nearest_neighbours_match_brute_force_within_tolerance(spark, tolerance):
    matrix = np.random.default_rng(0).gamma(0.5, size=(900, 8))
    matrix[:300] = matrix[0]
    vectors_df = create_local_df(
        spark,
        ((str(n), row) for n, row in enumerate(matrix)),
        "id string, vector array<double>",
    )

    neighbours = nearest_neighbours(vectors_df, 5, tolerance, block_rows=64).collect()

    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))
    fifth_best = np.sort(similarities, axis=1)[:, -5]
    assert len(neighbours) == len({row[:2] for row in neighbours}) == 5 * len(matrix)
    for query_id, neighbour_id, similarity in neighbours:
        assert similarity == pytest.approx(
            similarities[int(query_id), int(neighbour_id)]
        )
        assert similarity >= fifth_best[int(query_id)] - tolerance - 1e-9


@pytest.mark.parametrize("total", [1, 3])
def test_nearest_neighbours_include_all_pairs_with_fewer_than_k_vectors(spark, total):
    rows = ((str(n), row) for n, row in enumerate(np.eye(total)))
    vectors_df = create_local_df(spark, rows, "id string, vector array<double>")
    assert nearest_neighbours(vectors_df, 5, 0.01, block_rows=2).count() == total * (
        total - 1
    )


def test_least_squares_matches_numpy_and_returns_none_when_rank_deficient(spark):
    matrix = np.random.default_rng(0).normal(size=(200, 3)) * [1, 1e4, 1] + [1e6, 0, 0]
    df = create_local_df(spark, matrix, "a double, b double, y double").selectExpr(
        "*", "3 * a - b AS mixed", "0.1D AS constant"
    )

    fit = fit_least_squares(df, "y", ["a", "b"])

    centred = matrix - matrix.mean(axis=0)
    slopes = np.linalg.lstsq(centred[:, :2], centred[:, 2])[0]
    assert list(fit.coefficients.values()) == pytest.approx(slopes)
    assert fit.intercept == pytest.approx(
        np.mean(matrix[:, 2] - matrix[:, :2] @ slopes)
    )
    assert fit_least_squares(df, "y", ["a", "b", "mixed"]) is None
    assert fit_least_squares(df, "y", ["a", "constant"]) is None
    assert fit_least_squares(df.limit(2), "y", ["a", "b"]) is None
