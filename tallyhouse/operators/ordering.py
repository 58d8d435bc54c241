"""Global sorting and row numbering without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import create_scratch_dir
from tallyhouse.sources.tables import create_local_df

# Spark pads part numbers to five digits; beyond that, file names no longer sort in partition order.
_MAX_FILES = 100_000


def nulls_last(*col_names: str) -> list[Column]:
    """Return ascending sort expressions for the given columns, with nulls last."""
    return [F.asc_nulls_last(name) for name in col_names]


def write_sorted(df: DataFrame, order_by: Sequence[Column], path: str) -> None:
    """Write ``df`` as Parquet files that are sorted by ``order_by`` when read in file name order.

    The input partition ID breaks ties, so a long run of equal rows is split across several
    files. Unlike a random salt, it is deterministic when a task is retried.
    """
    num_partitions = min(shuffle_partitions(df.sparkSession), _MAX_FILES)
    (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(num_partitions, *order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
        .write.option("maxRecordsPerFile", 0)
        .parquet(path)
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str, path: str | None = None
) -> DataFrame:
    """Prepend ``output_col``, a 1-based global row number ordered by ``order_by``.

    The sorted rows are written to ``path``, or to a scratch directory by default. Each row number
    is the row's position in its file plus the row counts of all preceding files.
    """
    spark = df.sparkSession
    path = path or f"{create_scratch_dir(spark, 'ordered')}/rows"
    write_sorted(df, order_by, path)
    sorted_df = spark.read.schema(df.schema).parquet(path)
    indexed_df = sorted_df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _index"
    )

    rows_per_file = dict(sorted(indexed_df.groupBy("_file").count().collect()))
    file_offsets = zip(
        rows_per_file, accumulate(rows_per_file.values(), initial=1), strict=False
    )
    # Safe to broadcast: one row per file, so at most _MAX_FILES rows.
    offsets_df = F.broadcast(
        create_local_df(spark, file_offsets, "_file string, _start bigint")
    )
    row_number = F.col("_start") + F.col("_index")
    return indexed_df.join(offsets_df, "_file").select(
        row_number.alias(output_col), *df.columns
    )
