"""Join helpers that handle skewed keys or avoid shuffling the large side."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A row with a few numeric columns takes about 50 bytes when broadcast.
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(narrow_df: DataFrame) -> DataFrame:
    """Count a table with a few numeric columns and add a broadcast hint if it is small enough.

    A larger table is returned without the hint, so joining it shuffles both sides.
    """
    return (
        F.broadcast(narrow_df) if narrow_df.count() <= MAX_BROADCAST_ROWS else narrow_df
    )


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate grouped by the join key, preserving skew join optimisation.

    Spark would reuse the aggregate's partitioning for the join, but adaptive query execution (AQE)
    splits skewed partitions only when both sides come directly from a shuffle. Rebalancing the
    aggregate, which is the smaller side, forces that shuffle.
    """
    return df.join(agg_df.hint("rebalance"), on, how)
