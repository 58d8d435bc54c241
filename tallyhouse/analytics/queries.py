"""Named analytics queries that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import (
    leaders,
    periods,
    renames,
    sketches,
    timelines,
    totals,
    trends,
)
from tallyhouse.functions.numbers import cast_decimals_for_report
from tallyhouse.models.snapshots import select_keyed_rows, read_snapshots
from tallyhouse.sources.scratch import create_scratch_dir
from tallyhouse.sources.tables import read_history, read_responses
from tallyhouse.sources.warehouse import Warehouse


def population_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's population history with validity date ranges (SCD Type 2)."""
    return timelines.population_versions(read_snapshots(spark, data_dir))


def change_only_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each country's consecutive snapshots with identical counts into one row."""
    return timelines.collapse_unchanged_snapshots(read_snapshots(spark, data_dir))


def filled_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily case series per country, with gaps forward-filled and interpolated."""
    return cast_decimals_for_report(
        timelines.fill_missing_cases(read_snapshots(spark, data_dir))
    )


def monotone_case_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth out downward revisions in each country's cases using isotonic regression."""
    return timelines.repaired_cases(read_snapshots(spark, data_dir))


def trend_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each country's trend in new cases as of its latest snapshot."""
    return cast_decimals_for_report(
        trends.trend_direction(read_snapshots(spark, data_dir))
    )


def fourteen_day_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new cases per 100,000 people over 14 calendar days."""
    return cast_decimals_for_report(
        trends.incidence(read_snapshots(spark, data_dir), days=14)
    )


def case_doubling_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the case doubling time in days for each snapshot."""
    return trends.compute_doubling_time(read_snapshots(spark, data_dir))


def smoothed_case_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each country's new cases."""
    return trends.smooth_new_cases(read_snapshots(spark, data_dir))


def outbreak_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods of sustained high incidence in each country."""
    return trends.outbreak_waves(read_snapshots(spark, data_dir))


def monthly_country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly closing totals, deltas, peak active cases and test positivity by country."""
    return cast_decimals_for_report(
        periods.summarize_by_month(read_snapshots(spark, data_dir))
    )


def weekly_country_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new cases and week-over-week growth by country and ISO week."""
    return cast_decimals_for_report(
        periods.compute_weekly_growth(read_snapshots(spark, data_dir))
    )


def weekday_reporting_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each country's case updates by day of week."""
    return cast_decimals_for_report(
        periods.summarize_by_weekday(read_snapshots(spark, data_dir))
    )


def calendar_rollup_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up deltas and reporting countries by day, month and year, with a grand total."""
    return periods.build_calendar_rollup(read_snapshots(spark, data_dir))


def carried_forward_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily global totals, forward-filling countries that skip a day or stop reporting."""
    return totals.carried_forward_totals(read_snapshots(spark, data_dir))


def total_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the daily change in total cases across continuing, entering and departing countries."""
    return totals.decompose_daily_change(read_snapshots(spark, data_dir))


def daily_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's daily rank by cases and its change in rank."""
    return leaders.compute_rank_changes(read_snapshots(spark, data_dir))


def daily_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 countries by new cases for each day."""
    return cast_decimals_for_report(
        leaders.get_top_countries(read_snapshots(spark, data_dir), places=10)
    )


def renamed_series_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map all names the source has used for a country to a single series ID."""
    return renames.assign_series_ids(select_keyed_rows(read_history(spark, data_dir)))


def approx_countries_reporting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct countries by day, month and overall from persisted daily sketches."""
    daily_sketches = sketches.daily_country_sketches(read_history(spark, data_dir))
    warehouse = Warehouse(spark, create_scratch_dir(spark, "sketches"))
    return sketches.countries_reporting(
        warehouse.publish_table("daily_country_sketches", daily_sketches)
    )


def approx_mortality_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of deaths per million across countries."""
    return sketches.estimate_mortality_quantiles(read_snapshots(spark, data_dir))


def approx_heavy_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter countries, including all above 2% of history rows and none below 1%."""
    return sketches.find_heavy_hitter_countries(
        read_history(spark, data_dir), min_share=0.015
    )
