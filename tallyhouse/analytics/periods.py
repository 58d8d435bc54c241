"""Aggregations by calendar period. Each delta is assigned to the period of its snapshot date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import iso_weekday, iso_year, month_label, week_start
from tallyhouse.functions.numbers import safe_ratio
from tallyhouse.models.snapshots import country_window, with_count_deltas

_SUM_METRICS = ("cases", "deaths", "tests")


def _sum_change_columns() -> list[Column]:
    return [F.sum(f"new_{metric}").alias(f"new_{metric}") for metric in _SUM_METRICS]


def summarize_by_month(snapshots: DataFrame) -> DataFrame:
    """Compute monthly closing totals, deltas, peak active cases and test positivity by country."""
    return (
        with_count_deltas(snapshots, *_SUM_METRICS)
        .groupBy("country_id", F.trunc("snapshot_date", "month").alias("year_month"))
        .agg(
            F.count("*").alias("snapshots"),
            F.max_by("cases", "snapshot_date").alias("closing_cases"),
            F.max_by("deaths", "snapshot_date").alias("closing_deaths"),
            *_sum_change_columns(),
            F.max("active").alias("peak_active"),
        )
        .withColumn("year_month", month_label("year_month"))
        .withColumn("test_positivity_rate", safe_ratio("new_cases", "new_tests"))
    )


def compute_weekly_growth(snapshots: DataFrame) -> DataFrame:
    """Compute weekly new cases and week-over-week growth for each country."""
    weekly = (
        with_count_deltas(snapshots, "cases")
        .groupBy("country_id", week_start("snapshot_date").alias("week_start"))
        .agg(F.sum("new_cases").alias("new_cases"))
    )
    previous_week_window = (
        Window.partitionBy("country_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    with_previous_week = weekly.select(
        "country_id",
        "week_start",
        iso_year("week_start").alias("iso_year"),
        F.weekofyear("week_start").alias("iso_week"),
        "new_cases",
        F.max("new_cases").over(previous_week_window).alias("previous_new_cases"),
    )
    previous = F.col("previous_new_cases")
    growth = F.when(previous > 0, safe_ratio(F.col("new_cases") - previous, previous))
    return with_previous_week.withColumn("growth", growth)


def summarize_by_weekday(snapshots: DataFrame) -> DataFrame:
    """Aggregate new cases and count zero-change snapshots by country and weekday."""
    return (
        with_count_deltas(snapshots, "cases")
        .filter("new_cases IS NOT NULL")
        .groupBy("country_id", iso_weekday("snapshot_date").alias("day_of_week"))
        .agg(
            F.count("*").alias("changes"),
            F.count_if(F.col("new_cases") == 0).alias("zero_changes"),
            F.sum("new_cases").alias("new_cases"),
        )
        .withColumn("mean_new_cases", safe_ratio("new_cases", "changes", places=2))
    )


def build_calendar_rollup(snapshots: DataFrame) -> DataFrame:
    """Roll up snapshot counts, distinct countries and deltas by day, month, year and overall.

    Counting each country only at its first snapshot in a period makes distinct counts additive,
    so the rollup runs on one row per day instead of four copies of every snapshot.
    """
    day = F.col("snapshot_date")
    previous_day = F.lag(day).over(country_window())

    def is_first_in_period(unit: str) -> Column:
        return ~F.trunc(day, unit).eqNullSafe(F.trunc("previous_day", unit))

    daily = (
        with_count_deltas(snapshots, *_SUM_METRICS)
        .withColumn("previous_day", previous_day)
        .groupBy(day)
        .agg(
            F.count("*").alias("snapshots"),
            F.count_if(is_first_in_period("month")).alias("new_to_month"),
            F.count_if(is_first_in_period("year")).alias("new_to_year"),
            F.count_if(F.isnull("previous_day")).alias("new_to_all"),
            *_sum_change_columns(),
        )
    )
    grains = [
        F.struct(
            F.lit(grain).alias("grain"),
            label.alias("period"),
            F.col(count_col).alias("countries"),
        )
        for grain, label, count_col in (
            ("day", day.cast("string"), "snapshots"),
            ("month", month_label(day), "new_to_month"),
            ("year", F.date_format(day, "yyyy"), "new_to_year"),
            ("all", F.lit("all"), "new_to_all"),
        )
    ]
    return (
        daily.select("*", F.inline(F.array(grains)))
        .groupBy("grain", "period")
        .agg(
            F.sum("snapshots").alias("snapshots"),
            F.sum("countries").alias("countries"),
            *_sum_change_columns(),
        )
    )
