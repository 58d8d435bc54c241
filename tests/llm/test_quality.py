"""Tests for quality scoring. Low-quality samples are deliberately corrupted synthetic text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.quality import (
    FourierFeatures,
    drop_low_quality,
    fit_quality_model,
    fit_isotonic_knots,
    score_quality,
)
from tallyhouse.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.support import (
    make_documents_df,
    make_labels_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " ~@ "),
    lambda text: " ".join(text.split()[:3] * 20),
)


def labelled_texts(seed: int, count: int) -> tuple[list[str], list[int]]:
    rng = random.Random(seed)
    labels = [int(i % 4 > 0) for i in range(count)]
    texts = [random_text(rng, rng.randint(1, 40)) for _ in labels]
    samples = zip(texts, labels, strict=True)
    return [
        text if is_clean else rng.choice(CORRUPTIONS)(text)
        for text, is_clean in samples
    ], labels


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = labelled_texts(seed=1, count=300)
    documents_df = make_documents_df(
        spark, [*enumerate([*texts, None, " "]), (None, "no id")]
    )
    labels_df = make_labels_df(
        spark, [*enumerate([*labels, 1, 1]), (1, 0), (2, None), (None, 1)]
    )
    return fit_quality_model(
        with_conflicting_columns(documents_df.repartition(3), "label statistics"),
        labels_df,
    )


def test_computes_statistics_for_short_and_blank_text():
    stats, blank_stats = text_statistics(pa.array(["Go go go\n42 #.", " "]))

    stats_by_name = dict(zip(STATISTICS, stats, strict=True))
    assert np.exp(stats[:3]) == pytest.approx([6, 2, 3.5])
    assert {name: round(stats_by_name[name] ** 2, 6) for name in STATISTICS[3:]} == {
        "capitals": 0.1,
        "digits": 0.2,
        "symbols": 0.1,
        "letterless_words": 0.4,
        "short_words": 1,
        "sentence_ends": 0.2,
        "doubled_words": 0.2,
        "repeated_words": 0.2,
        "repeated_trigrams": 0,
    }
    assert not blank_stats.any()


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 4))
    features = FourierFeatures(
        np.zeros(4), np.ones(4), rng.normal(0, 1 / 2, (4, 8_000))
    )(points)

    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.04
    )


def test_isotonic_calibration_pools_adjacent_violators_by_weight():
    scores, fitted = fit_isotonic_knots(
        [(0.0, 0.0, 1), (0.2, 1.0, 1), (0.4, 0.0, 3), (0.9, 1.0, 2)]
    )

    assert (scores.tolist(), fitted.tolist()) == (
        [0, 0.2, 0.4, 0.9],
        [0, 0.25, 0.25, 1],
    )


def test_distributed_fit_solves_normal_equations_for_full_dataset(model):
    texts, labels = labelled_texts(seed=1, count=300)
    features = model.features(text_statistics(pa.array(texts)))

    residuals = np.array(labels) - model.prior - features @ model.weights

    assert features.T @ residuals == pytest.approx(0.1 * model.weights, abs=1e-8)


def test_classifies_held_out_texts(spark, model):
    texts, labels = labelled_texts(seed=2, count=300)

    scored_df = score_quality(make_documents_df(spark, enumerate(texts)), model)

    scores = np.array(
        [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]
    )
    assert 0 <= scores.min() and scores.max() <= 1
    assert ((scores >= 0.3) == labels).mean() >= 0.99


def test_handles_edge_case_documents(spark, model):
    rng = random.Random(3)
    rows = [
        (1, None),
        (2, " \n"),
        (3, random_text(rng, 30_000)),
        *[(None, random_text(rng, 9))] * 2,
    ]
    documents_df = with_conflicting_columns(make_documents_df(spark, rows), "score")

    assert collect_sorted_rows(score_quality(documents_df, model), "doc_id", "score")[
        :2
    ] == [(1, 0), (2, 0)]
    filtered_df = drop_low_quality(documents_df, model, 0.3)
    assert collect_sorted_rows(filtered_df, "doc_id", "score") == [
        (3, "extra"),
        (None, "extra"),
        (None, "extra"),
    ]
    assert score_quality(make_documents_df(spark, []), model).isEmpty()


def test_model_fit_without_labels_accepts_all_non_blank_texts(spark):
    model = fit_quality_model(make_documents_df(spark, []), make_labels_df(spark, []))

    scored_df = score_quality(make_documents_df(spark, [(1, "$$ $$"), (2, "")]), model)

    assert collect_sorted_rows(scored_df, "doc_id", "score") == [(1, 1), (2, 0)]
