"""Snapshot coverage by country and date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.snapshots import country_window
from tallyhouse.operators.calendar_days import day_window, fill_missing_dates
from tallyhouse.operators.windows import cumulative_window


def snapshot_gaps(snapshots: DataFrame) -> DataFrame:
    """Return the missing date ranges between each country's consecutive snapshots.

    ``days_others_reported`` distinguishes a country-specific outage from dates with no data at all.
    """
    snapshot_date = F.col("snapshot_date")
    previous_date = F.col("previous_date")
    observed_dates = (
        snapshots.select(snapshot_date)
        .distinct()
        .withColumn("ordinal", F.row_number().over(day_window("snapshot_date")))
    )
    # Safe to broadcast: there is only one row per date.
    lagged = snapshots.join(F.broadcast(observed_dates), "snapshot_date").withColumns(
        {
            "previous_date": F.lag(snapshot_date).over(country_window()),
            "days_others_reported": F.col("ordinal")
            - F.lag("ordinal").over(country_window())
            - 1,
        }
    )
    return lagged.filter(F.datediff(snapshot_date, previous_date) > 1).select(
        "country_id",
        F.date_add(previous_date, 1).alias("first_missing"),
        F.date_sub(snapshot_date, 1).alias("last_missing"),
        (F.datediff(snapshot_date, previous_date) - 1).alias("missing_days"),
        "days_others_reported",
    )


def daily_coverage(snapshots: DataFrame) -> DataFrame:
    """Count reporting and missing countries, and first and last reports, per calendar date.

    Missing countries are never enumerated. Their number is derived from a running count of the
    series that have started and not yet ended.
    """
    flagged = snapshots.withColumns(
        {
            "is_first": F.lag("snapshot_date").over(country_window()).isNull(),
            "is_last": F.lead("snapshot_date").over(country_window()).isNull(),
        }
    )
    daily = flagged.groupBy(F.col("snapshot_date").alias("calendar_date")).agg(
        F.count("*").alias("reporting"),
        F.count_if("is_first").alias("first_reports"),
        F.count_if("is_last").alias("last_reports"),
    )
    started = F.col("first_reports")
    ended = F.col("last_reports")
    expected = (
        F.sum(started - ended).over(cumulative_window(day_window("calendar_date")))
        + ended
    )
    calendar = fill_missing_dates(daily, "calendar_date").fillna(0)
    return calendar.select(
        "calendar_date",
        "reporting",
        (expected - F.col("reporting")).alias("missing"),
        started,
        ended,
    )
