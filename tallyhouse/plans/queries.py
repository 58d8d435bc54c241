"""Jobs exposed as queries. Each reads an input directory and uses its own temporary deployment."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.numbers import cast_decimals_for_report
from tallyhouse.plans import incremental, upkeep
from tallyhouse.plans.site import Deployment
from tallyhouse.quality.keys import country_date_ranges
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.day_table import collect_distinct_dates
from tallyhouse.sources.scratch import create_scratch_dir
from tallyhouse.sources.tables import (
    read_history,
    read_loads,
    read_responses,
    read_table,
)


def _deployment_with_history(spark: SparkSession, data_dir: str) -> Deployment:
    deployment = Deployment.temporary(spark)
    deployment.history.replace_days(read_history(spark, data_dir))
    return deployment


def incremental_fact_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the history, merge the pending loads and return the result."""
    deployment = Deployment.temporary(spark)
    incremental.build_counter_fact(deployment, read_history(spark, data_dir))
    incremental.merge_loads_into_fact(deployment, *read_loads(spark, data_dir))
    return incremental.counter_fact(deployment).read()


def country_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country dimension, upsert the pending loads and report each row's merge action."""
    warehouse = Deployment.temporary(spark).warehouse
    countries = incremental.keyed_country_dimension(read_history(spark, data_dir))
    warehouse.publish_table("country_dimension", countries)
    return incremental.merge_loads_into_countries(
        warehouse, *read_loads(spark, data_dir)
    )


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the history without exact duplicates and report the remaining conflicts per date."""
    return upkeep.compact(
        Deployment.temporary(spark).warehouse, read_history(spark, data_dir)
    )


def dev_history_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy a deterministic 10% sample of countries to a new history table and summarize it."""
    deployment = Deployment.temporary(spark)
    deployment.history.replace_days(
        upkeep.sample_countries(read_history(spark, data_dir))
    )
    return country_date_ranges(deployment.history.read())


def ordered_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history sorted by date and country, and return it with row numbers."""
    path = f"{create_scratch_dir(spark, 'export')}/history"
    return cast_decimals_for_report(
        upkeep.export_sorted_history(read_history(spark, data_dir), path)
    )
