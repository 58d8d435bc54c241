import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.alignment import GAP, MATCH, MISMATCH, align
from tallyhouse.llm.decontamination import (
    MatchRule,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import make_documents_df, with_conflicting_columns, words
from tests.support import collect_sorted_rows

SEQUENCES = st.lists(st.integers(0, 3), max_size=25)


def reference_alignment_score(item: list[int], passage: list[int]) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for row, item_token in enumerate(item):
        for column, passage_token in enumerate(passage):
            diagonal_score = scores[row, column] + (
                MATCH if item_token == passage_token else MISMATCH
            )
            gap_score = max(scores[row, column + 1], scores[row + 1, column]) + GAP
            scores[row + 1, column + 1] = max(0, diagonal_score, gap_score)
    return scores.max()


def make_documents_from_words(spark, word_lists, id_col="doc_id"):
    return make_documents_df(spark, enumerate(map(" ".join, word_lists)), id_col)


@given(SEQUENCES, SEQUENCES)
@settings(deadline=None)
def test_alignment_matches_full_matrix_smith_waterman(item, passage):
    score, start, end = align(np.array(item), np.array(passage)) or (0, 0, 0)

    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_detects_exact_and_edited_copies_without_false_positives(spark):
    rng = random.Random(1)
    item = [f"q{i}" for i in range(40)]
    passages = [
        item,
        [f"{word.upper()}," for word in item],
        ["other" if pos % 4 == 3 else word for pos, word in enumerate(item)],
        item[:10] + ["new"] * 5 + item[10:20] + item[23:],
        item[20:33],
        item[20:27],
        item[::-1],
        [],
    ]
    documents_df = make_documents_from_words(
        spark, (words(rng, 500) + passage + words(rng, 9) for passage in passages)
    )

    matches_df = find_contamination(
        documents_df,
        make_documents_from_words(spark, [item, words(rng, 20)], "item_id"),
    )

    assert collect_sorted_rows(matches_df) == [
        (0, 0, 80, 1.0, 500, 540),
        (1, 0, 80, 1.0, 500, 540),
        (2, 0, 51, 51 / 80, 500, 539),
        (3, 0, 66, 66 / 80, 500, 542),
        (4, 0, 26, 26 / 80, 500, 513),
    ]


def test_matches_common_phrase_by_score_and_detects_frequently_copied_item(spark):
    rng = random.Random(2)
    phrase = words(rng, 14)
    question = words(rng, 30)
    frequent_item = words(rng, 20)
    texts = [phrase + words(rng, 30) for _ in range(60)] + [
        phrase + question,
        *[frequent_item] * 90,
    ]
    texts += [phrase[:12] + ["other"] * 30 for _ in range(60)]
    benchmark_df = make_documents_from_words(
        spark, [phrase + question, frequent_item], "item_id"
    )

    matches_df = find_contamination(
        make_documents_from_words(spark, texts), benchmark_df
    )

    assert collect_sorted_rows(matches_df, "doc_id", "item_id") == [
        (n, int(n > 60)) for n in range(151)
    ]


def test_contamination_across_unrelated_documents_matches_all_pairs_alignment(spark):
    # The benchmark items and their corrupted copies are synthetic.
    rng = random.Random(5)
    items = [
        [f"{c}{n}" for n in range(size)]
        for c, size in zip("qrs", (25, 60, 30), strict=True)
    ]
    edited_copy = [
        "other" if pos % 5 == 4 else word for pos, word in enumerate(items[0])
    ]
    single_seed_copy = [
        "other" if pos and pos % 3 == 0 else w for pos, w in enumerate(items[2])
    ]
    copies = [edited_copy, items[1][20:33], single_seed_copy, items[1][40:52]]
    texts = [
        words(rng, 30) + copy + words(rng, 30) for copy in copies for _ in range(21)
    ]
    repost = words(rng, 200) + texts[21]
    texts += [repost, repost, ["new"] * 7 + repost]

    matches_df = find_contamination(
        make_documents_from_words(spark, texts),
        make_documents_from_words(spark, items, "item_id"),
    )

    expected = [
        (doc_id, item_id, *alignment)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (
            alignment := align(
                np.array(item), np.array(text), MatchRule().least_score(len(item))
            )
        )
    ]
    assert len(expected) == 66
    assert collect_sorted_rows(matches_df.drop("similarity")) == expected


def test_detects_frequently_copied_excerpts_and_edited_items(spark):
    rng = random.Random(4)
    quoted_item, reworded_item = (
        [f"{prefix}{i}" for i in range(60)] for prefix in "qr"
    )
    edited_copy = [
        "other" if pos % 5 == 4 else word for pos, word in enumerate(reworded_item)
    ]
    reposts = [words(rng, 30) + edited_copy + words(rng, 30) for _ in range(100)]
    before, after = words(rng, 50), words(rng, 50)
    quotes = [
        before + quoted_item[20:35] + after[:n] + ["new"] + after[n + 1 :]
        for n in range(50)
    ] * 2
    benchmark_df = make_documents_from_words(
        spark, [reworded_item, quoted_item], "item_id"
    )

    matches_df = find_contamination(
        make_documents_from_words(spark, reposts + quotes), benchmark_df
    )

    assert collect_sorted_rows(matches_df, "doc_id", "item_id") == [
        (n, n // 100) for n in range(200)
    ]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = "which of these four made up answers is the right one"
    long_text = " ".join(words(random.Random(3), 200_000))
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} {item}"),
        (5, item),
        (5, item),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, (None, item)]), "item_id score gram"
    )
    items = [
        (1, item),
        (1, item),
        (2, None),
        (3, ""),
        (4, "ba"),
        (None, long_text[:99]),
    ]
    benchmark_df = with_conflicting_columns(
        make_documents_df(spark, items, "item_id"), "doc_id"
    )

    clean_df = drop_contaminated(documents_df, benchmark_df)

    assert clean_df.columns == documents_df.columns
    assert collect_sorted_rows(clean_df, "doc_id") == [(1,), (2,), (3,), (None,)]
    assert find_contamination(documents_df, benchmark_df.limit(0)).isEmpty()
    assert find_contamination(documents_df.limit(0), benchmark_df).isEmpty()
