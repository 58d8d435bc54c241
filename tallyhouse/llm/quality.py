"""A quality classifier: kernel ridge regression on text statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so the normal
equations have a fixed size and can be aggregated per partition. All labelled rows are used.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import to_list_array, flatten_list_array, iter_text_chunks
from tallyhouse.llm.corpus import binarize_labels
from tallyhouse.llm.text_statistics import STATISTICS, text_statistics
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.sources.scratch import materialize, scratch_scope

# Floor the standard deviation so that a near-constant statistic cannot dominate the distance.
_MIN_SPREAD = 0.1
_MAX_DEVIATIONS = 4.0
_CALIBRATION_BINS = 1000


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to vectors whose inner products approximate a Gaussian kernel."""

    centre: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = (statistics - self.centre) / self.spread
        angles = np.clip(z_scores, -_MAX_DEVIATIONS, _MAX_DEVIATIONS) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(
            self.frequencies.shape[1]
        )


@dataclass(frozen=True)
class QualityModel:
    """The ridge score is ``prior + features @ weights``; ``knots`` map it to a probability."""

    features: FourierFeatures
    weights: np.ndarray
    prior: float
    knots: tuple[np.ndarray, np.ndarray]


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    n_features: int = 512,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on document ``text``, joined to each ``label`` on ``doc_id``.

    ``bandwidth`` is the kernel width in standard deviations of the statistics. Calibration uses
    leave-one-out scores, so it reflects out-of-sample performance without needing a separate
    holdout set.

    Rows with a null id, a null label or no words are dropped. Duplicate documents each count, with
    label 1 if any of their labels is 1. If there are no labels, every text with words scores 1.
    """
    statistics_udf = F.arrow_udf(_compute_batch_statistics, "array<double>")
    with scratch_scope():
        binary_labels = broadcast_if_small(
            materialize(binarize_labels(labels), "labels")
        )
        labelled = documents.select("doc_id", "text").join(binary_labels, "doc_id")
        examples = labelled.filter(F.col("text").rlike(r"\S")).select(
            statistics_udf("text").alias("statistics"), F.col("label").cast("double")
        )
        examples = materialize(examples, "statistics")

        columns = [F.col("statistics")[i] for i in range(len(STATISTICS))]
        prior, means, stddevs = examples.agg(
            F.coalesce(F.avg("label"), F.lit(1.0)),
            F.array(*(F.coalesce(F.avg(column), F.lit(0.0)) for column in columns)),
            F.array(
                *(
                    F.greatest(F.stddev_pop(column), F.lit(_MIN_SPREAD))
                    for column in columns
                )
            ),
        ).first()
        shape = (len(STATISTICS), n_features // 2)
        frequencies = np.random.default_rng(seed).normal(0, 1 / bandwidth, shape)
        feature_map = FourierFeatures(np.array(means), np.array(stddevs), frequencies)

        normal_equations = _build_normal_equations(examples, feature_map, prior)
        # Avoid LU decomposition: it can deadlock OpenBLAS after a fork, and PySpark has forked.
        eigenvalues, eigenvectors = np.linalg.eigh(normal_equations[:, :-1])
        gram_inverse = eigenvectors / (eigenvalues + ridge) @ eigenvectors.T
        weights = gram_inverse @ normal_equations[:, -1]
        bins = _bin_leave_one_out_scores(
            examples, feature_map, prior, weights, gram_inverse
        )
    return QualityModel(
        feature_map, weights, prior, fit_isotonic_knots(bins or [(prior, prior, 1)])
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column: the calibrated probability that ``text`` has label 1.

    Null or blank texts score 0, and long texts are not truncated. All rows, including duplicates,
    and other columns are preserved; an existing ``score`` is overwritten. Empty input is allowed.
    """
    return documents.withColumn("score", _build_score_column(model))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Filter ``documents`` to rows that score at least ``threshold``, keeping all columns."""
    return documents.filter(_build_score_column(model) >= threshold)


def fit_isotonic_knots(
    bins: Sequence[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression to ``(score, mean label, row count)`` bins sorted by score.

    Uses the pool adjacent violators algorithm. Returns the scores and their fitted values.
    """
    pools: list[tuple[float, int, int]] = []
    for _, mean, n_rows in bins:
        n_bins = 1
        while pools and pools[-1][0] >= mean:
            prev_mean, prev_n_rows, prev_n_bins = pools.pop()
            mean = (mean * n_rows + prev_mean * prev_n_rows) / (n_rows + prev_n_rows)
            n_rows = n_rows + prev_n_rows
            n_bins = n_bins + prev_n_bins
        pools.append((mean, n_rows, n_bins))
    means, _, n_bins = zip(*pools, strict=True)
    return np.array([score for score, _, _ in bins]), np.repeat(means, n_bins)


def _build_score_column(model: QualityModel) -> Column:
    @F.arrow_udf("double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for statistics in map(text_statistics, iter_text_chunks(batches)):
            ridge_scores = model.prior + model.features(statistics) @ model.weights
            yield pa.array(
                np.interp(ridge_scores, *model.knots) * statistics.any(axis=1)
            )

    return score_batches(F.col("text").cast("string"))


def _compute_batch_statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for statistics in map(text_statistics, iter_text_chunks(batches)):
        yield to_list_array(
            statistics.ravel(), np.arange(len(statistics) + 1) * len(STATISTICS)
        )


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return flatten_list_array(statistics)[0].reshape(-1, len(STATISTICS))


def _build_normal_equations(
    examples: DataFrame, feature_map: FourierFeatures, prior: float
) -> np.ndarray:
    """Return ``Z'Z`` augmented with ``Z'(label - prior)``, summed per partition, then by cell."""
    n_features = 2 * feature_map.frequencies.shape[1]

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_features, n_features + 1))
        for batch in batches:
            features = feature_map(_to_matrix(batch["statistics"]))
            total += features.T @ np.column_stack(
                [features, batch["label"].to_numpy() - prior]
            )
        yield pa.record_batch({"cell": np.arange(total.size), "part": total.ravel()})

    partial_sums = examples.mapInArrow(sum_partition, "cell bigint, part double")
    cell_totals = (
        partial_sums.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    )
    flat_matrix = np.zeros(n_features * (n_features + 1))
    flat_matrix[cell_totals["cell"].to_numpy()] = cell_totals["total"].to_numpy()
    return flat_matrix.reshape(n_features, n_features + 1)


def _bin_leave_one_out_scores(
    examples: DataFrame,
    feature_map: FourierFeatures,
    prior: float,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> list[tuple[float, float, int]]:
    """Bin the leave-one-out scores into sorted ``(mean score, mean label, row count)`` tuples."""

    @F.arrow_udf("double")
    def score_leave_one_out(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        features = feature_map(_to_matrix(statistics))
        leverage = np.einsum("ij,ij->i", features @ gram_inverse, features)
        correction = leverage * (labels.to_numpy() - prior)
        return pa.array(
            np.clip(prior + (features @ weights - correction) / (1 - leverage), 0, 1)
        )

    scored = examples.select(
        score_leave_one_out("statistics", "label").alias("score"), "label"
    )
    binned = scored.groupBy(F.floor(F.col("score") * _CALIBRATION_BINS))
    bins = binned.agg(F.avg("score"), F.avg("label"), F.count("*")).collect()
    return sorted(row[1:] for row in bins)
