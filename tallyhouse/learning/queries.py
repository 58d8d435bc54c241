"""Statistical and machine learning models, exposed as queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.learning import (
    change_points,
    day_index,
    fits,
    forecast,
    peers,
    recoveries,
    updates,
)
from tallyhouse.models.snapshots import select_keyed_rows, read_snapshots
from tallyhouse.sources.scratch import create_scratch_dir
from tallyhouse.sources.tables import read_history
from tallyhouse.sources.warehouse import Warehouse


def _model_path(spark: SparkSession) -> str:
    return f"{create_scratch_dir(spark, 'learning')}/model"


def monthly_growth_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the exponential growth rate of active cases per country and month."""
    return fits.fit_monthly_growth(read_snapshots(spark, data_dir))


def case_death_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag in days between cases and deaths for each country."""
    return fits.case_death_lag(read_snapshots(spark, data_dir))


def deaths_from_cases_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress weekly deaths on cases from the same week and the previous three."""
    return fits.regress_deaths_on_cases(read_snapshots(spark, data_dir))


def like_for_like_day_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily index of new cases, adjusted for the size of the reporting countries."""
    return day_index.fit_like_for_like_index(read_snapshots(spark, data_dir))


def similar_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's five nearest neighbours by weekly case curve."""
    return peers.find_similar_countries(read_snapshots(spark, data_dir))


def country_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group countries into five clusters by their latest case, death and testing rates."""
    warehouse = Warehouse(spark, create_scratch_dir(spark, "learning"))
    return peers.cluster_countries(
        select_keyed_rows(read_history(spark, data_dir)), warehouse
    )


def next_week_case_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the one-week-ahead case forecast against the latest week's actuals."""
    return forecast.backtest_latest_week(
        read_snapshots(spark, data_dir), _model_path(spark)
    )


def source_update_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a case count update per country and day of the latest week."""
    return updates.score_latest_days(
        read_snapshots(spark, data_dir), _model_path(spark)
    )


def unreported_recoveries_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate recovered and active cases for countries that never report them."""
    return recoveries.estimate_recoveries(
        read_snapshots(spark, data_dir), _model_path(spark)
    )


def trend_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each country's history into segments of stable growth rate and reporting frequency."""
    return change_points.trend_segments(read_snapshots(spark, data_dir))
