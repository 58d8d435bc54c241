"""Tests for toxicity scoring. All toxic words are synthetic."""

import random

import pytest

from tallyhouse.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.support import (
    make_documents_df,
    make_labels_df,
    random_text,
    random_sentence,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows


def labelled_texts(seed: int, count: int) -> list[tuple[str, str | None]]:
    """Generate ``(text, toxic_sentence)`` pairs, where the sentence is None for clean texts."""
    rng, texts = random.Random(seed), []
    for index in range(count):
        sentences = [random_sentence(rng) for _ in range(rng.randint(1, 12))]
        toxic_sentence = None
        if index % 5 == 0:
            toxic_word = rng.choice(["zwxork", f"vrzx{words(rng, 1)[0]}"])
            toxic_sentence = f"{' '.join(words(rng, 4))} {toxic_word.upper()}, {random_sentence(rng)}"
            sentences.insert(rng.randint(0, len(sentences)), toxic_sentence)
        texts.append((" ".join(sentences), toxic_sentence))
    return texts


@pytest.fixture(scope="module")
def model(spark):
    texts = labelled_texts(seed=1, count=300)
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(texts)]
    labels = [
        (doc_id, int(bool(toxic_sentence)))
        for doc_id, (_, toxic_sentence) in enumerate(texts)
    ]
    # Training must be robust to one highly toxic document mislabelled as clean.
    rows += [rows[0], (None, "no id"), (300, None), (301, "zwxork " * 500)]
    labels += [(0, 0), (1, None), (None, 1), (300, 1), (301, 0)]
    return fit_toxicity_model(
        with_conflicting_columns(make_documents_df(spark, rows), "label"),
        make_labels_df(spark, labels),
    )


def test_model_trained_on_document_labels_locates_toxic_sentences_in_unseen_texts(
    spark, model
):
    texts = labelled_texts(seed=2, count=200)
    documents_df = make_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(texts)]
    )

    for row in score_toxicity(documents_df, model).collect():
        toxic_sentence = texts[row.doc_id][1]
        assert (row.score >= 0.5) == bool(toxic_sentence)
        flagged_sentences = [row.text[span.start : span.end] for span in row.offending]
        assert flagged_sentences == [toxic_sentence] * bool(toxic_sentence)


def test_sentence_scores_combine_by_noisy_or(spark):
    model = ToxicityModel({"meh$": 29.0}, bias=-30.0)
    sentence_score = 0.2689414

    row = score_toxicity(
        make_documents_df(spark, [(1, "Meh. Fine\nmeh! Meh")]), model
    ).first()

    assert row.score == pytest.approx(1 - (1 - sentence_score) ** 3)
    assert [span.score for span in row.offending] == pytest.approx([sentence_score] * 3)


def test_scoring_and_filtering_handle_edge_cases(spark, model):
    long_text = random_text(random.Random(3), 30_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} zwxork"),
        *[(None, "zwxork")] * 2,
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows), "score offending"
    )

    scored_df = score_toxicity(documents_df, model).selectExpr(
        "doc_id", "round(score, 1)"
    )

    assert collect_sorted_rows(scored_df) == [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 1),
        (None, 1),
        (None, 1),
    ]
    clean_df = drop_toxic(documents_df, model, 0.5)
    assert collect_sorted_rows(clean_df, "doc_id", "score") == [
        (doc_id, "extra") for doc_id in (1, 2, 3)
    ]
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)], [(1, 1), (2, 0)]])
def test_insufficient_labels_produce_empty_model(spark, labels):
    documents_df = make_documents_df(spark, [(1, "same words"), (2, "Same words!")])

    model = fit_toxicity_model(documents_df, make_labels_df(spark, labels))

    assert model.weights == {}
    assert drop_toxic(documents_df, model, 0.5).count() == 2


def test_detects_rare_toxic_word_seen_only_with_common_one_in_training(spark):
    rng = random.Random(4)
    suffixes = ["So zwxork. Such a vrzx."] * 12 + ["So zwxork. Such a one."] * 18
    suffixes += ["So there. Such a one."] * 170
    rows = [
        (doc_id, f"{random_text(rng, 5)} {suffix}")
        for doc_id, suffix in enumerate(suffixes)
    ]
    labels = [(doc_id, int("zwxork" in text)) for doc_id, text in rows]
    model = fit_toxicity_model(
        make_documents_df(spark, rows), make_labels_df(spark, labels)
    )

    row = score_toxicity(
        make_documents_df(spark, [(1, "So there. Such a vrzx.")]), model
    ).first()

    assert [row.text[span.start : span.end] for span in row.offending] == [
        "Such a vrzx."
    ]
