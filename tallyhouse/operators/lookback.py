"""Window functions with a bounded lookback, for partitions too large for a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import with_row_number
from tallyhouse.operators.packing import shuffle_with_packing
from tallyhouse.session import min_hot_key_rows, shuffle_partitions

# Using many small blocks lets hash partitioning spread them evenly across tasks.
_MIN_BLOCKS_PER_KEY = 16
# Enough to estimate a key's row count to about 10%. A bad estimate only affects performance.
_SAMPLED_ROWS_PER_KEY = 100


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the ``key`` values estimated by sampling to exceed one task's share of the rows.

    There are therefore always fewer hot keys than shuffle partitions.
    """
    spark = df.sparkSession
    fraction = min(_SAMPLED_ROWS_PER_KEY / min_hot_key_rows(spark), 1.0)
    key_counts_df = df.select(key).sample(fraction, seed=0).groupBy(key).count()
    rows_per_partition = key_counts_df.agg(
        F.sum("count") / shuffle_partitions(spark)
    ).scalar()
    threshold = F.greatest(
        rows_per_partition, F.lit(fraction * min_hot_key_rows(spark))
    )
    return [
        row[key] for row in key_counts_df.filter(F.col("count") > threshold).collect()
    ]


def apply_lookback_window(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column],
    lookback: int,
    compute: Callable[[DataFrame, WindowSpec], DataFrame],
    packed: Sequence[str] = (),
    *,
    bounded: bool = False,
) -> DataFrame:
    """Apply ``compute(df, window)`` per ``key``, sorted by ``order_by``, with skew handling.

    ``compute`` adds columns that depend on the current row and at most ``lookback`` preceding
    rows. Non-skewed keys use a regular window. Rows for hot keys are numbered and split into blocks
    that overlap by ``lookback`` rows, which gives the same result.

    ``packed`` lists integer or decimal columns to pack for the regular window's shuffle. Set
    ``bounded`` to skip the hot key scan when rows per key are limited, e.g. to one per day.
    """

    def apply_regular_window(subset_df: DataFrame) -> DataFrame:
        if packed:
            subset_df = shuffle_with_packing(
                subset_df, packed, lambda packed_df: packed_df.repartition(key)
            )
        return compute(subset_df, Window.partitionBy(key).orderBy(*order_by))

    hot_keys = [] if bounded else find_hot_keys(df, key)
    if not hot_keys:
        return apply_regular_window(df)

    in_hot_keys = F.col(key).isin([value for value in hot_keys if value is not None])
    is_hot = (
        in_hot_keys | F.isnull(key)
        if None in hot_keys
        else in_hot_keys & F.isnotnull(key)
    )
    return apply_regular_window(df.filter(~is_hot)).unionByName(
        apply_blocked_window(df.filter(is_hot), key, order_by, lookback, compute)
    )


def apply_blocked_window(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column],
    lookback: int,
    compute: Callable[[DataFrame, WindowSpec], DataFrame],
) -> DataFrame:
    """Process hot keys in overlapping blocks for ``apply_lookback_window``. Reads ``df`` twice."""
    block_rows = max(
        min_hot_key_rows(df.sparkSession) // _MIN_BLOCKS_PER_KEY, lookback, 1
    )
    primary_block = F.expr(f"_position DIV {block_rows}")
    last_overlap_block = F.expr(f"(_position + {lookback}) DIV {block_rows}")

    numbered_df = with_row_number(df, [F.col(key), *order_by], "_position")
    blocks_df = numbered_df.withColumn(
        "_block", F.explode(F.sequence(primary_block, last_overlap_block))
    )
    # Use a fixed partition count: duplicate rows compress so well that AQE would
    # underestimate the size of their blocks and coalesce them again.
    blocks_df = blocks_df.repartition(shuffle_partitions(df.sparkSession), "_block")
    result_df = compute(
        blocks_df, Window.partitionBy(key, "_block").orderBy("_position")
    )
    return result_df.filter(F.col("_block") == primary_block).drop(
        "_position", "_block"
    )
