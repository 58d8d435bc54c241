"""Exact ranking that scales to groups of any size.

A plain ``rank()`` sorts each group in a single task. This module splits the values into range
buckets at their quantiles, ranks each bucket independently, and adds the row count of the higher
buckets as an offset. The quantiles are approximate, but they affect only partition balance, never
the result.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.literals import array_literal
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import materialize

_SAMPLED_ROWS_PER_BUCKET = 50


def rank_descending(
    df: DataFrame, rank_columns: Mapping[str, str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a bigint rank column for each ``{rank name: numeric column}`` in ``rank_columns``.

    Values are ranked in descending order, nulls first. Ties share a rank and leave a gap. Ranking
    is partitioned by the ``within`` columns, which must be non-null. ``df`` is scanned several
    times, so materialize it first if it is expensive to compute.
    """
    boundaries = _quantiles(df, list(rank_columns.values()))
    # All rows in an odd-numbered bucket are tied, so they can be salted across tasks.
    salt = F.expr("if(_band % 2 = 1, spark_partition_id(), 0)")

    ranked = df
    add_offset = _compute_bucket_offsets(df, boundaries, within)
    for rank_col, value_col in rank_columns.items():
        bucket_window = Window.partitionBy(*within, "_band", "_salt").orderBy(
            F.desc(value_col)
        )
        bucketed = _with_range_bucket(
            ranked, value_col, boundaries[value_col]
        ).withColumn("_salt", salt)
        local_ranks = add_offset(
            bucketed.withColumn(rank_col, F.rank().over(bucket_window)), value_col
        )
        ranked = local_ranks.select(
            *ranked.columns, (F.col("_ahead") + F.col(rank_col)).alias(rank_col)
        )
    return ranked


def _quantiles(df: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    """Estimate each column's distinct boundaries from a bounded sample, for one bucket per task."""
    num_buckets = max(shuffle_partitions(df.sparkSession), 2)
    fractions = array_literal(
        (bucket / num_buckets for bucket in range(1, num_buckets)), "double"
    )
    sample = df.sample(
        min(_SAMPLED_ROWS_PER_BUCKET * num_buckets / max(df.count(), 1), 1.0), seed=0
    )
    quantiles = sample.agg(
        *(F.percentile_approx(name, fractions, 10 * num_buckets) for name in columns)
    ).first()
    return {
        name: sorted(set(values or ()))
        for name, values in zip(columns, quantiles, strict=True)
    }


def _with_range_bucket(df: DataFrame, column: str, boundaries: Sequence) -> DataFrame:
    """Add ``_band``, a range bucket ID that increases with the value of ``column``.

    The ID is even for values between boundaries, and odd for boundary values and nulls. A value
    frequent enough to cause skew is itself a quantile, so it gets its own odd-numbered bucket.
    """
    value_type = df.schema[column].dataType.simpleString()
    df = df.withColumns(
        {"_cuts": array_literal(boundaries, value_type), "_below": F.lit(0)}
    )
    # Binary search for the number of boundaries below the value, unrolled for Spark codegen.
    for stride in (2**bit for bit in reversed(range(len(boundaries).bit_length()))):
        step = f"if(get(_cuts, _below + {stride - 1}) < `{column}`, {stride}, 0)"
        df = df.withColumn("_below", F.expr(f"_below + {step}"))
    on_boundary = f"int(get(_cuts, _below) <=> `{column}`)"
    bucket = F.expr(
        f"if(`{column}` IS NULL, {2 * len(boundaries) + 1}, 2 * _below + {on_boundary})"
    )
    return df.withColumn("_band", bucket).drop("_cuts", "_below")


def _compute_bucket_offsets(
    df: DataFrame, boundaries: Mapping[str, list], within: Sequence[str]
) -> Callable[[DataFrame, str], DataFrame]:
    """Compute the bucket offsets for all columns in a single pass.

    Returns a function that takes a DataFrame and the column it is bucketed by, and adds
    ``_ahead``: the number of rows in higher buckets of the same group.
    """
    bucket_cols = {
        value_col: f"_band_{index}" for index, value_col in enumerate(boundaries)
    }
    for value_col, bucket_col in bucket_cols.items():
        df = _with_range_bucket(df, value_col, boundaries[value_col]).withColumnRenamed(
            "_band", bucket_col
        )
    buckets = df.unpivot(list(within), list(bucket_cols.values()), "_of", "_band")
    sizes = buckets.groupBy(buckets.columns).count()

    if within:
        descending_window = Window.partitionBy(*within, "_of").orderBy(F.desc("_band"))
        offset = F.sum("count").over(descending_window) - F.col("count")
        # Materialize so that Spark knows the size and can avoid reshuffling the input in the join.
        offsets = materialize(
            sizes.select(*buckets.columns, offset.alias("_ahead")), "band-offsets"
        )
        return lambda bucketed, value_col: bucketed.join(
            offsets.filter(F.col("_of") == bucket_cols[value_col]), [*within, "_band"]
        )

    # Safe to collect: each column has at most two buckets per shuffle partition.
    counts = {
        (bucket_col, bucket): count for bucket_col, bucket, count in sizes.collect()
    }

    def add_offset(bucketed: DataFrame, value_col: str) -> DataFrame:
        bucket_ids = range(2 * len(boundaries[value_col]) + 2)
        bucket_sizes = [
            counts.get((bucket_cols[value_col], bucket), 0) for bucket in bucket_ids
        ]
        total = sum(bucket_sizes)
        offset_array = array_literal(
            (total - cumulative for cumulative in accumulate(bucket_sizes)), "bigint"
        )
        return bucketed.withColumn("_ahead", offset_array[F.col("_band")])

    return add_offset
