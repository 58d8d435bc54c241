"""Assign rows to contiguous shards of roughly equal size using a distributed prefix sum.

Rows are range-partitioned by sort key. Partition totals give each partition's base offset, and a
running sum within the partition gives each row's offset. Only DataFrame functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import nulls_last, write_sorted
from tallyhouse.sources.scratch import create_scratch_dir


def assign_shards(
    df: DataFrame, n_shards: int, size: Column, order: Sequence[str]
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (position in the shard), and a global ``byte_offset``.

    Rows are sorted by the ``order`` columns and split into ``n_shards`` equal byte ranges. Each row
    goes to the shard containing its midpoint, so no shard misses its target size by more than the
    largest row. Duplicate texts get no special handling; sort by a digest to make them adjacent.

    Nulls sort last, and a null or negative ``size`` counts as 0. Ties and duplicate rows get
    consecutive slots. Few rows or a very large row can leave shards empty, and empty input gives
    empty output. Input columns are preserved unless an output column has the same name.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = df.sparkSession
    sized_df = df.select(
        F.struct("*").alias("row"),
        F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
    )
    path = f"{create_scratch_dir(spark, 'shard-order')}/rows"
    write_sorted(sized_df, nulls_last(*(f"row.`{name}`" for name in order)), path)
    sorted_df = spark.read.schema(sized_df.schema).parquet(path)
    indexed_df = sorted_df.selectExpr(
        "*", "_metadata.file_name AS part", "_metadata.row_index AS index"
    )

    window = (
        Window.partitionBy("part")
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.col("bytes_before") + F.sum("size").over(window) - F.col("size")
    shard_expr = f"(2 * CAST(offset AS decimal(20)) + size) * {n_shards} DIV (2 * greatest(total, 1))"
    # Safe to broadcast: one row per sorted file, and write_sorted caps the file count.
    sharded_df = (
        indexed_df.join(F.broadcast(_compute_partition_offsets(indexed_df)), "part")
        .withColumns(
            {"offset": offset, "position": F.col("rows_before") + F.col("index")}
        )
        .withColumn(
            "shard", F.least(F.expr(shard_expr), F.lit(n_shards - 1)).cast("int")
        )
    )
    # Safe to broadcast: one row per shard.
    shard_starts = F.broadcast(
        sharded_df.groupBy("shard").agg(F.min("position").alias("first"))
    )
    output_row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("position") - F.col("first"))
        .withField("byte_offset", F.col("offset"))
    )
    return (
        sharded_df.join(shard_starts, "shard")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def _compute_partition_offsets(indexed_df: DataFrame) -> DataFrame:
    """Return each partition's byte and row offsets, plus the ``total`` bytes of all partitions."""
    totals = indexed_df.groupBy("part").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows")
    )
    running_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return totals.select(
        "part",
        (F.sum("bytes").over(running_window) - F.col("bytes")).alias("bytes_before"),
        (F.sum("rows").over(running_window) - F.col("rows")).alias("rows_before"),
        F.sum("bytes").over(full_window).alias("total"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new ``shard=<n>`` directory per shard; its files, read by name, are in slot order.

    A large shard is written by several tasks.
    """
    (
        sharded_df.repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )
