"""Ordinary least squares in one pass, for callers that must know whether the fit is unique."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative variation below this is rounding error: the features are constant or collinear.
_EPSILON = 1e-12


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model: intercept, per-feature coefficients and training example count."""

    intercept: float
    coefficients: dict[str, float]
    examples: int


def fit_least_squares(
    df: DataFrame, target: str, features: Sequence[str]
) -> LinearFit | None:
    """Regress ``target`` on the non-null ``features``, or return None if the fit is not unique.

    Spark aggregates the rows to means and covariances, and the resulting system is solved on the
    driver. MLlib would instead fall back to an iterative solver and return one of many solutions.
    """
    cols = [*features, target]
    index_pairs = list(combinations_with_replacement(range(len(cols)), 2))
    row_count, means, covariances = df.agg(
        F.count("*"),
        F.array(*map(F.avg, cols)),
        F.array(*(F.covar_pop(cols[i], cols[j]) for i, j in index_pairs)),
    ).first()
    if row_count <= len(features):
        return None

    cov_matrix = np.empty((len(cols), len(cols)))
    for (i, j), covariance in zip(index_pairs, covariances, strict=True):
        cov_matrix[i, j] = cov_matrix[j, i] = covariance
    stddevs = np.sqrt(np.diag(cov_matrix)[:-1])
    if (stddevs <= _EPSILON * np.abs(means[:-1])).any():
        return None
    correlations = cov_matrix[:-1, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlations).min() < _EPSILON:
        return None

    slopes = np.linalg.solve(correlations, cov_matrix[:-1, -1] / stddevs) / stddevs
    intercept = float(means[-1] - slopes @ means[:-1])
    return LinearFit(
        intercept, dict(zip(features, slopes.tolist(), strict=True)), row_count
    )
