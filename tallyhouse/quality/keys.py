"""Diagnostics that trace failed key checks back to the raw history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import normal_name
from tallyhouse.operators.joins import join_aggregate
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.quality.checks import null_rows
from tallyhouse.schema import MEASURES, RAW_COLUMNS
from tallyhouse.sources.scratch import materialize


def find_null_key_rows(history: DataFrame) -> DataFrame:
    """Return each row once per null key column, with that column's name in ``failed_column``."""
    null_date_rows, null_country_rows = (
        null_rows(history, key).select(F.lit(key).alias("failed_column"), *RAW_COLUMNS)
        for key in ("snapshot_date", "country")
    )
    return null_date_rows.unionByName(null_country_rows)


def find_duplicate_keys(history: DataFrame) -> DataFrame:
    """Return duplicate (date, country) keys. ``versions`` is 1 if the rows are exact duplicates."""
    return (
        history.groupBy("snapshot_date", "country", F.struct(*MEASURES))
        .count()
        .groupBy("snapshot_date", "country")
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("versions"))
        .filter("row_count > 1")
    )


def find_duplicate_latest_countries(history: DataFrame) -> DataFrame:
    """Return countries that would be duplicated in the latest mart, with that date's row count.

    As in the mart, a country with any null-date row has no latest date.
    """
    daily_counts = history.groupBy(
        F.col("country").alias("country_id"), "snapshot_date"
    ).agg(F.count("*").alias("row_count"))
    latest = latest_per_key(
        daily_counts, ["country_id"], [F.isnull("snapshot_date"), "snapshot_date"]
    )
    return latest.dropna().filter("row_count > 1")


def country_date_ranges(history: DataFrame) -> DataFrame:
    """Return ``row_count``, ``first_date`` and ``last_date`` for each non-null country."""
    return (
        history.filter("country IS NOT NULL")
        .groupBy("country")
        .agg(
            F.count("*").alias("row_count"),
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
        )
    )


def find_watchlist_mismatches(history: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return countries found only in the history (``unlisted``) or watchlist (``never_stored``)."""
    joined = country_date_ranges(history).join(
        watchlist.withColumn("listed", F.lit(True)), "country", "full"
    )
    problem = F.when(F.isnull("listed"), "unlisted").when(
        F.isnull("row_count"), "never_stored"
    )
    return (
        joined.select(
            "country", problem.alias("problem"), "row_count", "first_date", "last_date"
        )
        .filter("problem IS NOT NULL")
        .fillna(0, "row_count")
    )


def find_name_variants(history: DataFrame) -> DataFrame:
    """Return country names that differ only in case, whitespace or Unicode form.

    Each is paired with its preferred spelling: the one with the most rows, or the first in sort
    order on a tie.
    """
    name_counts = country_date_ranges(history).select(
        "country", normal_name(F.col("country")).alias("normal_name"), "row_count"
    )
    spellings = materialize(name_counts, "spellings")
    most_frequent = F.min(
        F.struct((-F.col("row_count")).alias("fewer_rows"), "country")
    )
    preferred_names = (
        spellings.groupBy("normal_name")
        .agg(
            most_frequent["country"].alias("preferred_country"),
            F.count("*").alias("spellings"),
        )
        .filter("spellings > 1")
    )
    variants = join_aggregate(spellings, preferred_names, "normal_name")
    return variants.select(*spellings.columns, "preferred_country")
