"""Deduplication to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row that sorts last by ``order_by`` for each key, with nulls sorting first.

    The remaining columns break ties in schema order, so the result is deterministic. This uses an
    aggregate rather than a window so that each task reduces its rows for a hot key to a single row
    before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    candidate = F.struct(
        F.struct(*order_by).alias("rank"), F.struct(*value_cols).alias("row")
    )
    latest_df = df.groupBy(*keys).agg(F.max(candidate).alias("_best"))
    return latest_df.select(*keys, "_best.row.*").select(df.columns)
