"""Conversions between one row per data point and one row per time series.

Recurrences and searches along a series cannot be expressed as window frames. They run on arrays
instead, with thousands of series per Arrow batch. The input must have at most one row per key and
date, so that array length is bounded by the number of calendar days.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collect_series(
    df: DataFrame, key_col: str, date_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Collect ``date_col`` and each of ``value_cols`` into date-ordered arrays, one row per key."""
    points = F.sort_array(F.collect_list(F.struct(date_col, *value_cols)))
    grouped = df.groupBy(key_col).agg(points.alias("_points"))
    return grouped.selectExpr(
        key_col, *(f"_points.{name} AS {name}" for name in (date_col, *value_cols))
    )


def explode_series(series: DataFrame, *key_cols: str) -> DataFrame:
    """Explode to one row per data point. All non-key columns must be arrays of equal length."""
    array_cols = [name for name in series.columns if name not in key_cols]
    return series.select(*key_cols, F.inline(F.arrays_zip(*array_cols)))
