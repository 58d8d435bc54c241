import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.hilbert import compute_hilbert_keys
from tallyhouse.llm.neighbours import CurveSettings, find_nearest_neighbours
from tallyhouse.sources.tables import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_rows


def make_vectors_df(spark, rows):
    return create_local_df(spark, rows, "vec_id bigint, embedding array<float>")


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))

    keys = compute_hilbert_keys(cells, bits)

    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("shape", ["clustered", "uneven lengths"])
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(1)
    if shape == "clustered":
        embeddings = np.tile(rng.normal(size=(501, 16)), (30, 1))
        embeddings += rng.normal(0, 0.1, embeddings.shape)
        embeddings /= np.linalg.norm(embeddings, axis=1, keepdims=True)
    else:
        embeddings = rng.normal(size=(4_000, 16)) * rng.lognormal(0, 0.5, (4_000, 1))
    embeddings = embeddings.astype(np.float32).astype(float)
    vectors_df = make_vectors_df(spark, enumerate(embeddings.tolist()))
    settings = CurveSettings(tuning_queries=64)

    neighbours_df = find_nearest_neighbours(
        vectors_df, F.col("vec_id") % 20 == 0, 10, settings
    )

    top_k = np.array(collect_sorted_rows(neighbours_df)).reshape(-1, 10, 6)
    query_ids = top_k[:, 0, 0].astype(int)
    neighbour_ids = top_k[:, :, 2].astype(int)
    dot_products = embeddings[query_ids] @ embeddings.T
    dot_products[np.arange(len(query_ids)), query_ids] = -np.inf
    scores = np.take_along_axis(dot_products, neighbour_ids, axis=1)
    assert query_ids.tolist() == list(range(0, len(embeddings), 20))
    assert (
        np.allclose(top_k[:, :, 3], scores, rtol=1e-12) and (np.diff(scores) < 0).all()
    )
    assert (scores >= np.partition(dot_products, -10)[:, [-10]]).mean() >= 0.9
    assert shape != "clustered" or top_k[0, 0, 5] < 1


def test_results_are_independent_of_slab_size(spark):
    embeddings = np.random.default_rng(2).normal(size=(3_000, 24))
    vectors_df = make_vectors_df(spark, enumerate(embeddings.tolist()))
    is_query = F.col("vec_id") % 10 == 0

    default_slab_df = find_nearest_neighbours(vectors_df, is_query, 5)
    small_slab_df = find_nearest_neighbours(
        vectors_df, is_query, 5, CurveSettings(slab_bytes=1)
    )

    assert collect_sorted_rows(default_slab_df) == collect_sorted_rows(small_slab_df)
    assert default_slab_df.count() == 300 * 5


def test_handles_edge_case_vectors_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [(vec_id, [1.0, 0.0]) for vec_id in range(300)] + list(
        enumerate(invalid_vectors, start=400)
    )
    rows += [(500, [2.0]), (500, [2.0]), (501, [-1.0, 3.0]), (None, [9.0, 9.0])]
    vectors_df = with_conflicting_columns(
        make_vectors_df(spark, rows), "id vector rank score query_id"
    )

    neighbours_df = find_nearest_neighbours(
        vectors_df, F.expr("vec_id = 0 OR vec_id >= 299"), 2
    )

    assert collect_sorted_rows(
        neighbours_df, "query_id", "rank", "vec_id", "score"
    ) == [
        (0, 1, 500, 2),
        (0, 2, 1, 1),
        (299, 1, 500, 2),
        (299, 2, 0, 1),
        (500, 1, 0, 2),
        (500, 2, 1, 2),
        (501, 1, 0, -1),
        (501, 2, 1, -1),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert find_nearest_neighbours(
        make_vectors_df(spark, rows), F.lit(True), 3
    ).isEmpty()
