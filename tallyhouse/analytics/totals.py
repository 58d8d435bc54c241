"""Cross-country totals that account for which countries reported each day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import safe_ratio
from tallyhouse.models.marts import pooled_ratios
from tallyhouse.models.snapshots import country_window
from tallyhouse.operators.calendar_days import day_window, fill_missing_dates
from tallyhouse.operators.windows import preceding_window, cumulative_window

TOTAL_METRICS = ("cases", "deaths", "tests")


def compute_daily_totals(snapshots: DataFrame) -> DataFrame:
    """Compute the number of reporting countries, metric totals and pooled ratios for each day."""
    totals = snapshots.groupBy("snapshot_date").agg(
        F.count("*").alias("countries_reporting"),
        *(F.sum(metric).alias(f"total_{metric}") for metric in TOTAL_METRICS),
    )
    return totals.withColumns(pooled_ratios())


def compute_continent_totals(snapshots: DataFrame, continents: DataFrame) -> DataFrame:
    """Compute daily totals and the pooled case fatality rate by continent.

    Countries with no continent are grouped under null.
    """
    return (
        snapshots.join(continents, "country_id", "left")
        .groupBy("snapshot_date", "continent")
        .agg(
            F.count("*").alias("countries_reporting"),
            F.sum("cases").alias("total_cases"),
            F.sum("deaths").alias("total_deaths"),
        )
        .withColumn("case_fatality_rate", safe_ratio("total_deaths", "total_cases"))
    )


def carried_forward_totals(snapshots: DataFrame) -> DataFrame:
    """Sum each country's latest non-null counts as of every calendar day, with no staleness limit.

    Instead of forward-filling each series, compute each snapshot's delta from the country's last
    non-null value and take a cumulative sum of the daily deltas.
    """

    def compute_delta(metric: str) -> Column:
        last_value = F.last(metric, ignorenulls=True).over(
            preceding_window(country_window())
        )
        return F.col(metric) - F.coalesce(last_value, F.lit(0))

    deltas = snapshots.select(
        F.col("snapshot_date").alias("calendar_date"),
        F.lag("snapshot_date").over(country_window()).isNull().alias("is_first"),
        *(compute_delta(metric).alias(f"step_{metric}") for metric in TOTAL_METRICS),
    )
    daily = deltas.groupBy("calendar_date").agg(
        F.count("*").alias("reporting"),
        F.count_if("is_first").alias("joined"),
        *(F.sum(f"step_{metric}").alias(metric) for metric in TOTAL_METRICS),
    )
    running_window = cumulative_window(day_window("calendar_date"))
    countries_known = F.sum("joined").over(running_window)
    return fill_missing_dates(daily, "calendar_date").select(
        "calendar_date",
        countries_known.alias("countries_known"),
        (countries_known - F.coalesce("reporting", F.lit(0))).alias(
            "countries_carried"
        ),
        *(
            F.sum(metric).over(running_window).alias(f"total_{metric}")
            for metric in TOTAL_METRICS
        ),
    )


def decompose_daily_change(snapshots: DataFrame) -> DataFrame:
    """Split the daily change in total cases across continuing, entering and departing countries."""
    with_cases = snapshots.filter("cases IS NOT NULL")
    date_window = day_window("snapshot_date")
    date_pairs = (
        with_cases.select("snapshot_date")
        .distinct()
        .withColumn("previous_date", F.lag("snapshot_date").over(date_window))
    )
    with_previous = with_cases.withColumns(
        {
            "last_seen": F.lag("snapshot_date").over(country_window()),
            "last_cases": F.lag("cases").over(country_window()),
        }
    )

    def sum_continuing(col_name: str) -> Column:
        reported_both_days = F.col("last_seen") == F.col("previous_date")
        return F.sum(F.when(reported_both_days, F.col(col_name)).otherwise(0))

    # Safe to broadcast because the lookup has only one row per day.
    daily = (
        with_previous.join(F.broadcast(date_pairs), "snapshot_date")
        .groupBy("snapshot_date", "previous_date")
        .agg(
            F.sum("cases").alias("total_cases"),
            sum_continuing("cases").alias("continuing_now"),
            sum_continuing("last_cases").alias("continuing_then"),
        )
        .withColumn("previous_total", F.lag("total_cases").over(date_window))
    )
    return daily.filter("previous_date IS NOT NULL").selectExpr(
        "snapshot_date",
        "previous_date",
        "total_cases",
        "previous_total",
        "continuing_now - continuing_then AS continuing_change",
        "total_cases - continuing_now AS entered_cases",
        "previous_total - continuing_then AS departed_cases",
    )
