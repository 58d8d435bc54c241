"""Vectorized Arrow UDFs that map each time series array to an array of the same length."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

_INT64_MAX = np.iinfo(np.int64).max


def _get_offsets(series: pa.Array) -> np.ndarray:
    """Return the start offset of each series in the flattened batch, plus the final end offset."""
    offsets = series.offsets.to_numpy()
    return offsets - offsets[0]


def _to_list_array(offsets: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _find_lookback_distances(
    values: np.ndarray, thresholds: np.ndarray, max_steps: np.ndarray
) -> np.ndarray:
    """Return the distance back to the nearest value <= each threshold, or 0 beyond ``max_steps``.

    The search is vectorized over a sparse table of range minima. Each point skips successively
    smaller blocks whose minimum exceeds its threshold, taking O(log n) iterations, where n is the
    length of the longest series.
    """
    sparse_table = [values]
    while 2 ** len(sparse_table) <= max_steps.max(initial=0):
        half_width = 2 ** (len(sparse_table) - 1)
        next_level = sparse_table[-1].copy()
        np.minimum(
            next_level[half_width:],
            sparse_table[-1][:-half_width],
            out=next_level[half_width:],
        )
        sparse_table.append(next_level)

    indices = np.arange(len(values))
    steps = np.ones(len(values), dtype=np.int64)
    for level in reversed(range(len(sparse_table))):
        steps += (
            sparse_table[level][np.maximum(indices - steps, 0)] > thresholds
        ) * 2**level
    return np.where(steps <= max_steps, steps, 0).astype(np.int32)


@F.arrow_udf(ArrayType(IntegerType()))
def steps_since_half(series: pa.Array) -> pa.Array:
    """For each count, return the steps since the series was at most half of it, or null if never."""
    offsets = _get_offsets(series)
    values = series.flatten().to_numpy()
    max_steps = np.arange(len(values)) - np.repeat(offsets[:-1], np.diff(offsets))
    steps = _find_lookback_distances(values, values // 2, max_steps)
    return _to_list_array(offsets, pa.array(steps, mask=steps == 0))


@F.arrow_udf(ArrayType(IntegerType()))
def steps_until_reached(series: pa.Array) -> pa.Array:
    """For each count, return the steps to the next greater or equal value, or null if none.

    Null counts never match and produce a null result.
    """
    offsets = _get_offsets(series)
    counts = series.flatten()
    max_steps = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(counts)) - 1
    # Reverse the series and invert the value ordering to reuse the lookback search.
    inverted = ~counts.fill_null(~_INT64_MAX).to_numpy()[::-1]
    steps = _find_lookback_distances(inverted, inverted, max_steps[::-1])[::-1]
    is_null = counts.is_null().to_numpy(zero_copy_only=False)
    return _to_list_array(offsets, pa.array(steps, mask=(steps == 0) | is_null))


@F.arrow_udf(ArrayType(DoubleType()))
def smooth_exponentially(series: pa.Array, weight: pa.Array) -> pa.Array:
    """Compute an exponential moving average with constant alpha ``weight``, carried over nulls."""
    offsets = _get_offsets(series)
    values = pd.Series(series.flatten().to_numpy(zero_copy_only=False), dtype="float64")
    series_ids = np.repeat(np.arange(len(series)), np.diff(offsets))
    ewm = values.groupby(series_ids).ewm(
        alpha=weight[0].as_py(), adjust=False, ignore_na=True
    )
    return _to_list_array(offsets, pa.array(ewm.mean().to_numpy(), from_pandas=True))


def _fit_isotonic(counts: list[int]) -> np.ndarray:
    """Fit an isotonic regression by pooling adjacent violators (PAVA), comparing means exactly."""
    totals, sizes = [], []
    for count in counts:
        total, size = count, 1
        while totals and totals[-1] * size > total * sizes[-1]:
            total, size = total + totals.pop(), size + sizes.pop()
        totals.append(total)
        sizes.append(size)
    return np.repeat(
        [total / size for total, size in zip(totals, sizes, strict=True)], sizes
    )


@F.arrow_udf(ArrayType(DoubleType()))
def closest_rising(series: pa.Array) -> pa.Array:
    """Return the non-decreasing least-squares fit (isotonic regression) of each series."""
    offsets = _get_offsets(series)
    counts = series.flatten().to_numpy()
    series_ids = np.repeat(np.arange(len(series)), np.diff(offsets))
    is_decrease = (counts[1:] < counts[:-1]) & (series_ids[1:] == series_ids[:-1])
    fitted = counts.astype(np.float64)
    for series_id in np.unique(series_ids[1:][is_decrease]):
        span = slice(offsets[series_id], offsets[series_id + 1])
        fitted[span] = _fit_isotonic(counts[span].tolist())
    return _to_list_array(offsets, pa.array(fitted))
