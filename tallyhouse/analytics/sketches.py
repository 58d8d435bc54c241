"""Approximate aggregations that use bounded-size sketches to avoid expensive shuffles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_label

# 2^14 registers take about 16 kB and give a standard error under 1%.
_HLL_LOG_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# A frequent-items sketch of this size has a count error below 0.1% of the total row count.
_MAX_TRACKED_NAMES = 4_096
_MERGE_GROUPS = 1_000

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_country_sketches(history: DataFrame) -> DataFrame:
    """Compute each day's row count and a mergeable HyperLogLog ``sketch`` of its countries."""
    # Hash the names first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("country"), _HLL_LOG_REGISTERS)
    return (
        history.filter("snapshot_date IS NOT NULL AND country IS NOT NULL")
        .groupBy("snapshot_date")
        .agg(F.count("*").alias("row_count"), sketch.alias("sketch"))
    )


def countries_reporting(sketches: DataFrame) -> DataFrame:
    """Estimate distinct countries by day, month and overall by merging the daily sketches."""
    periods = F.create_map(
        *(F.lit("day"), F.col("snapshot_date").cast("string")),
        *(F.lit("month"), month_label("snapshot_date")),
        *(F.lit("all"), F.lit("all")),
    )
    return (
        sketches.select(
            F.explode(periods).alias("grain", "period"), "row_count", "sketch"
        )
        .groupBy("grain", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                "countries_estimate"
            ),
        )
    )


def estimate_mortality_quantiles(snapshots: DataFrame) -> DataFrame:
    """Estimate daily quantiles of deaths per million across countries, ignoring missing values."""
    rates = snapshots.select(
        "snapshot_date", F.col("deaths_per_one_million").cast("double").alias("rate")
    ).dropna()
    estimates = F.percentile_approx(
        "rate", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return rates.groupBy("snapshot_date").agg(
        F.count("*").alias("countries"),
        *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def find_heavy_hitter_countries(
    history: DataFrame, min_share: float = 0.015
) -> DataFrame:
    """Estimate in one pass which countries have at least ``min_share`` of non-null country rows."""
    top_k = min(int(1 / min_share) + 1, _MAX_TRACKED_NAMES)
    # Use two-stage aggregation so no single task receives the sketches from every other task.
    partial_sketches = (
        history.filter("country IS NOT NULL")
        .select(
            "country", (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(country, {_MAX_TRACKED_NAMES})").alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
    )
    combine_sql = f"approx_top_k_combine(sketch, {_MAX_TRACKED_NAMES})"
    # Group by a constant because Spark cannot combine sketches in a task with no input.
    summary = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_estimate({combine_sql}, {top_k})").alias("frequent"),
        F.sum("rows").alias("total_rows"),
    )
    return summary.select(
        F.inline("frequent").alias("country", "rows_estimate"), "total_rows"
    ).filter(F.col("rows_estimate") >= min_share * F.col("total_rows"))
