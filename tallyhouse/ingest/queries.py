"""Ingestion reports, exposed as queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.numbers import cast_decimals_for_report
from tallyhouse.ingest import backfill, loads
from tallyhouse.sources.scratch import create_scratch_dir
from tallyhouse.sources.tables import (
    read_history,
    read_loads,
    read_responses,
    read_table,
)
from tallyhouse.sources.warehouse import Warehouse


def _quarantine(table_name: str, df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    return Warehouse(spark, create_scratch_dir(spark, "quarantine")).publish_table(
        table_name, df
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each load's status and the row count for its date before and after the load."""
    return loads.audit_loads(
        read_history(spark, data_dir), *read_loads(spark, data_dir)
    )


def reload_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the pending loads would add, remove or change in the history."""
    return loads.diff_pending_loads(
        read_history(spark, data_dir), *read_loads(spark, data_dir)
    )


def day_total_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revisions to each day's total cases across successive loads."""
    return loads.compute_daily_total_versions(
        read_history(spark, data_dir), *read_loads(spark, data_dir)
    )
