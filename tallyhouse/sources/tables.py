"""Readers that load the Parquet input tables with their declared schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.schema import INPUT_TABLES
from tallyhouse.sources import files

_ROW_GROUP_BYTES = 128 * 1024 * 1024


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read the input table ``name`` from the file or directory ``<data_dir>/<name>.parquet``.

    Set ``spread`` before expensive per-row work such as parsing. A table with too few row groups
    to use every core is then repartitioned across all cores; a large table is not shuffled.
    """
    path = f"{data_dir}/{name}.parquet"
    schema = INPUT_TABLES[name]
    df = spark.read.schema(schema).parquet(path).select(schema.names)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        spread
        and len(df.inputFiles()) < parallelism
        and files.size_in_bytes(spark, path) < parallelism * _ROW_GROUP_BYTES
    ):
        return df.repartition(parallelism)
    return df


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw snapshot history from ``data_dir``."""
    return read_table(spark, data_dir, "raw_snapshots")


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded API responses from ``data_dir``, repartitioning for parsing if needed."""
    return read_table(spark, data_dir, "api_responses", spread=True)


def read_loads(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the pending load runs and their rows from ``data_dir``."""
    return read_table(spark, data_dir, "load_runs"), read_table(
        spark, data_dir, "load_rows"
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python tasks to evaluate."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame, e.g. to derive a transformation's output schema."""
    return create_local_df(spark, [], schema)
