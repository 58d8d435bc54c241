"""Snapshots: the history deduplicated to one row per country and day.

Snapshots are the input to the analyses. Duplicates are aggregated map-side before any shuffle.
Each country then has at most one row per day, so a window partitioned by country is safe no matter
how many raw rows the country has.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import whole
from tallyhouse.operators.windows import changes
from tallyhouse.schema import COUNTS, RATES
from tallyhouse.sources.tables import read_history

SNAPSHOT_KEY = ("country_id", "snapshot_date")


def select_keyed_rows(
    history_df: DataFrame, measures: Sequence[str] = COUNTS + RATES
) -> DataFrame:
    """Select keys and ``measures`` from rows with non-null keys, with counts as whole numbers."""
    return history_df.filter(
        "country IS NOT NULL AND snapshot_date IS NOT NULL"
    ).select(
        F.col("country").alias("country_id"),
        "snapshot_date",
        *(whole(name).alias(name) if name in COUNTS else name for name in measures),
    )


def deduplicate_by_max(df: DataFrame) -> DataFrame:
    """Return one row per country and day with the maximum non-null value of every other column."""
    measures = [name for name in df.columns if name not in SNAPSHOT_KEY]
    return df.groupBy(*SNAPSHOT_KEY).agg(
        *(F.expr(f"max({name}) AS {name}") for name in measures)
    )


def merge_snapshots(history_df: DataFrame) -> DataFrame:
    """Deduplicate raw history into snapshots. Unused columns are pruned from the scan."""
    return deduplicate_by_max(select_keyed_rows(history_df))


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history under ``data_dir`` and deduplicate it into snapshots."""
    return merge_snapshots(read_history(spark, data_dir))


def get_latest_snapshots(df: DataFrame, *measures: str) -> DataFrame:
    """Return each country's latest snapshot directly from keyed rows in a single aggregation."""
    return df.groupBy("country_id").agg(
        F.max("snapshot_date").alias("snapshot_date"),
        *(
            F.max(F.struct("snapshot_date", name))[name].alias(name)
            for name in measures
        ),
    )


def get_latest_date(snapshots_df: DataFrame) -> date | None:
    """Return the latest snapshot date, or None if there are no snapshots."""
    return snapshots_df.agg(F.max("snapshot_date")).first()[0]


def country_window() -> WindowSpec:
    """Return a window partitioned by country and ordered by snapshot date."""
    return Window.partitionBy("country_id").orderBy("snapshot_date")


def country_range_window() -> WindowSpec:
    """Return a per-country window for ``rangeBetween`` frames measured in calendar days."""
    return Window.partitionBy("country_id").orderBy(F.unix_date("snapshot_date"))


def lag_by_days(col_name: str, days: int) -> Column:
    """Return the country's value exactly ``days`` earlier, or null if that day has no snapshot."""
    return F.max(col_name).over(country_range_window().rangeBetween(-days, -days))


def with_count_deltas(snapshots_df: DataFrame, *count_cols: str) -> DataFrame:
    """Add ``new_<count>``: the delta from the country's previous snapshot, even across gaps."""
    return snapshots_df.withColumns(changes(count_cols, country_window()))
