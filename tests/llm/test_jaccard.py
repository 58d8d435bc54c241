import random
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm.jaccard import (
    SimilarityRule,
    drop_near_duplicates,
    cluster_near_duplicates,
    similar_pairs,
)
from tallyhouse.llm.token_groups import TokenGroup, batch_members
from tests.llm.support import make_documents_df, with_conflicting_columns, words
from tests.support import assert_same_rows, collect_sorted_rows

SMALL_BLOCK_OPTIONS = {"group_size": 3, "block_bytes": 30_000}


def shingles(text: str | None, n: int) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - n + 1, bool(tokens)))
    return {tuple(tokens[start : start + n]) for start in starts}


def brute_force_similar_pairs(
    shingle_sets: list[set], threshold_pct: int
) -> list[tuple[int, int, float]]:
    return [
        (left_id, right_id, len(a & b) / len(a | b))
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if not a.isdisjoint(b) and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Generate clusters of incrementally edited texts so many pairs fall near the similarity threshold."""
    rng = random.Random(1)
    passage, word_lists = words(rng, 60), []
    for num_variants in (80, 30, 30, 10, 10, 5, 5, 2, 2):
        cluster = [words(rng, rng.randint(20, 150)) + passage * (num_variants == 10)]
        for _ in range(num_variants):
            variant = list(rng.choice(cluster))
            start = rng.randrange(len(variant))
            variant[start : start + rng.randint(0, 12)] = words(rng, rng.randint(0, 12))
            cluster.append(variant)
        word_lists += cluster
    word_lists += [passage + words(rng, suffix_length) for suffix_length in range(25)]
    unique_words = [f"w{i}" for i in range(14)]
    word_lists += [
        unique_words,
        unique_words[:12],
        unique_words[3:],
        *[word_lists[3]] * 20,
    ]
    texts = [
        *map(" ".join, word_lists),
        None,
        "",
        " \n",
        "",
        "a B",
        "A\tb",
        "É",
        "é",
        "a b",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "rule",
    [SimilarityRule(**SMALL_BLOCK_OPTIONS), SimilarityRule(words=3, percent=85)],
    ids=["split", "whole"],
)
def test_clusters_match_brute_force_connected_components(spark, texts, rule):
    shingle_sets = [shingles(text, rule.words) for text in texts]
    cluster_ids = list(range(len(texts)))
    for left_id, right_id, _ in brute_force_similar_pairs(shingle_sets, rule.percent):
        root_id, merged_id = sorted([cluster_ids[left_id], cluster_ids[right_id]])
        cluster_ids = [
            root_id if cluster_id == merged_id else cluster_id
            for cluster_id in cluster_ids
        ]

    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts)), rule
    )

    assert collect_sorted_rows(clusters_df) == list(
        zip(range(len(texts)), map(len, shingle_sets), cluster_ids, strict=True)
    )


def test_finds_all_similar_pairs_between_distinct_shingle_sets(spark, texts):
    shingle_sets = [shingles(text, 5) for text in texts]
    expected = [
        (i, j, jaccard)
        for i, j, jaccard in brute_force_similar_pairs(shingle_sets, 80)
        if shingle_sets.index(shingle_sets[i]) == i
        and shingle_sets.index(shingle_sets[j]) in (i, j)
    ]

    pairs_df = similar_pairs(
        make_documents_df(spark, enumerate(texts)),
        SimilarityRule(**SMALL_BLOCK_OPTIONS),
    )

    assert_same_rows(pairs_df, expected)


def test_group_union_covering_query_does_not_imply_match():
    query = TokenGroup.of_sets([1], [10], [np.arange(10)])
    disjoint_halves = TokenGroup.of_sets(
        [2, 3], [5, 5], [np.arange(5), np.arange(5, 10)]
    )
    near_threshold = TokenGroup.of_sets([4, 5], [8, 9], [np.arange(8), np.arange(8)])

    assert not len(query.links(disjoint_halves, 80)[0])
    assert [array.tolist() for array in query.links(near_threshold, 80)] == [
        [0],
        [0],
        [8],
    ]


def test_large_sets_produce_smaller_batches():
    members = [
        (i, size, np.arange(size)) for i, size in enumerate([5, 5, 5, 5, 900, 5])
    ]

    assert list(
        map(len, batch_members(iter(members), max_members=3, max_bits=100))
    ) == [3, 1, 1, 1]


def test_deduplication_keeps_one_row_per_cluster_for_edge_case_documents(spark):
    long_text = " ".join(words(random.Random(2), 200_000))
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} more"),
        (5, "x"),
        (5, "x"),
    ]
    rows += [(6, "X"), (7, "y"), (8, "z"), (8, "y"), (9, "z"), (None, "x")]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows), "key row place size root component_id"
    )

    deduplicated_df = drop_near_duplicates(documents_df)

    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "row") == [
        (doc_id, "extra") for doc_id in (1, 2, 3, 5, 7, None)
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).isEmpty()
