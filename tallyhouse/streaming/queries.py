"""Queries that replay an input table through a streaming job and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.numbers import cast_decimals_for_report
from tallyhouse.sources.scratch import create_scratch_dir
from tallyhouse.sources.tables import (
    read_history,
    read_loads,
    read_responses,
    read_table,
)
from tallyhouse.streaming.loads import DayReplacement, LandingFileIngest
from tallyhouse.streaming.replay import replay_lines, replay_table
from tallyhouse.streaming.responses import FetchHealth, PayloadIngest
from tallyhouse.streaming.snapshots import CountryLatest, CountryTrend, DailyTotals


def _create_job_root(spark: SparkSession) -> str:
    return create_scratch_dir(spark, "stream")


def _replay_history(
    job: CountryLatest | CountryTrend | DailyTotals, data_dir: str
) -> DataFrame:
    history_df = read_history(job.spark, data_dir).select(
        "snapshot_date", "country", *job.FIGURES
    )
    return cast_decimals_for_report(replay_table(job, history_df))


def stream_payload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream API responses and return the latest valid one per date and requested country."""
    job = PayloadIngest(spark, _create_job_root(spark))
    return cast_decimals_for_report(replay_table(job, read_responses(spark, data_dir)))


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream API responses and return error and timeout rates over sliding windows."""
    responses_df = read_table(spark, data_dir, "api_responses").drop("body")
    return cast_decimals_for_report(
        replay_table(FetchHealth(spark, _create_job_root(spark)), responses_df)
    )


def stream_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landing files as they arrive and return each file's load status."""
    lines_df = read_table(spark, data_dir, "landing_lines")
    return replay_lines(LandingFileIngest(spark, _create_job_root(spark)), lines_df)


def stream_day_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream reloaded rows out of order and return the resulting history."""
    runs_df, load_rows_df = read_loads(spark, data_dir)
    return cast_decimals_for_report(
        replay_table(
            DayReplacement(spark, _create_job_root(spark), runs_df), load_rows_df
        )
    )


def stream_country_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream snapshots and return each country's latest totals and case fatality rate."""
    return _replay_history(CountryLatest(spark, _create_job_root(spark)), data_dir)


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream snapshots and return daily global totals."""
    return _replay_history(DailyTotals(spark, _create_job_root(spark)), data_dir)


def stream_country_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream snapshots and return deltas and moving averages, corrected for late data."""
    return _replay_history(CountryTrend(spark, _create_job_root(spark)), data_dir)
