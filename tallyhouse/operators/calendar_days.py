"""Operators for tables that have already been aggregated to one row per day.

The size of such a table depends on the date range rather than the input volume, so this is the
only place where an unpartitioned window is appropriate.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def day_window(date_col: str) -> WindowSpec:
    """Return an unpartitioned window ordered by ``date_col``, for tables with one row per day."""
    return Window.orderBy(date_col)


def fill_missing_dates(daily_df: DataFrame, date_col: str) -> DataFrame:
    """Add a row of nulls for every date missing between the first and last ``date_col`` values."""
    span_end = F.coalesce(
        F.date_sub(F.lead(date_col).over(day_window(date_col)), 1), F.col(date_col)
    )
    exploded_df = daily_df.withColumn(
        "_days", F.sequence(date_col, span_end)
    ).withColumn("_day", F.explode("_days"))
    is_observed = F.col("_day") == F.col(date_col)
    value_cols = [
        F.when(is_observed, F.col(name)).alias(name)
        for name in daily_df.columns
        if name != date_col
    ]
    return exploded_df.select(F.col("_day").alias(date_col), *value_cols)
