"""Per-country case growth and trend metrics."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import to_decimal_count, safe_ratio
from tallyhouse.functions.series import smooth_exponentially, steps_since_half
from tallyhouse.models.marts import TREND_SNAPSHOTS
from tallyhouse.models.snapshots import (
    SNAPSHOT_KEY,
    country_window,
    country_range_window,
    with_count_deltas,
)
from tallyhouse.operators.series import collect_series, explode_series
from tallyhouse.operators.windows import cumulative_window


def trend_direction(snapshots: DataFrame) -> DataFrame:
    """Compare mean new cases in each country's latest seven snapshots with the previous seven."""
    recency_window = Window.partitionBy("country_id").orderBy(F.desc("snapshot_date"))
    # Limit each series first so Spark can drop older rows before the shuffle.
    recent_snapshots = (
        snapshots.withColumn("age", F.row_number().over(recency_window))
        .filter(F.col("age") <= 2 * TREND_SNAPSHOTS + 1)
        .withColumn("new_cases", F.col("cases") - F.lead("cases").over(recency_window))
    )

    def average_new_cases(periods_ago: int) -> Column:
        start_row = periods_ago * TREND_SNAPSHOTS + 1
        in_period = F.col("age").between(start_row, start_row + TREND_SNAPSHOTS - 1)
        delta = F.when(in_period, F.col("new_cases"))
        return safe_ratio(F.sum(delta), F.count(delta), places=2)

    averages = recent_snapshots.groupBy("country_id").agg(
        F.max("snapshot_date").alias("snapshot_date"),
        average_new_cases(0).alias("recent_avg"),
        average_new_cases(1).alias("earlier_avg"),
    )
    recent_avg = F.col("recent_avg")
    earlier_avg = F.col("earlier_avg")
    direction = (
        F.when(recent_avg > earlier_avg, "rising")
        .when(recent_avg < earlier_avg, "falling")
        .when(recent_avg == earlier_avg, "flat")
        .otherwise("unknown")
    )
    return averages.withColumn("direction", direction)


def incidence(snapshots: DataFrame, days: int = 14) -> DataFrame:
    """Compute new cases per 100,000 people since the latest count at least ``days`` days prior."""
    baseline_window = country_range_window().rangeBetween(
        Window.unboundedPreceding, -days
    )
    deltas = snapshots.filter("cases IS NOT NULL").withColumns(
        {
            "base_date": F.last("snapshot_date").over(baseline_window),
            "cases_gained": F.col("cases") - F.last("cases").over(baseline_window),
        }
    )
    per_100k = F.round(safe_ratio("cases_gained", "population", places=7) * 100_000, 2)
    return deltas.select(
        *SNAPSHOT_KEY, "base_date", "cases_gained", per_100k.alias("incidence")
    )


def compute_doubling_time(snapshots: DataFrame) -> DataFrame:
    """Compute the days since the latest earlier snapshot with at most half as many cases.

    Only snapshots with a positive case count are considered.
    """
    series = collect_series(snapshots.filter("cases > 0"), *SNAPSHOT_KEY, ["cases"])
    half_dates = F.transform(
        "steps", lambda offset, index: F.get("snapshot_date", index - offset)
    )
    with_half_dates = (
        series.withColumn("steps", steps_since_half("cases"))
        .withColumn("half_date", half_dates)
        .drop("steps")
    )
    return explode_series(with_half_dates, "country_id").withColumn(
        "doubling_days", F.datediff("snapshot_date", "half_date")
    )


def smooth_new_cases(snapshots: DataFrame, alpha: float = 0.25) -> DataFrame:
    """Exponentially smooth each country's new cases, weighting the latest value by ``alpha``."""
    series = collect_series(
        with_count_deltas(snapshots, "cases"), *SNAPSHOT_KEY, ["new_cases"]
    )
    smoothed = series.withColumn(
        "smoothed", smooth_exponentially("new_cases", F.lit(alpha))
    )
    return explode_series(smoothed, "country_id")


def outbreak_waves(
    snapshots: DataFrame, people_per_case: int = 10_000, min_snapshots: int = 7
) -> DataFrame:
    """Detect outbreak waves and return the date range, size and peak date of each.

    A wave is at least ``min_snapshots`` consecutive snapshots in which the moving average is at
    least one new case per ``people_per_case`` people.
    """
    rolling_window = country_window().rowsBetween(
        1 - TREND_SNAPSHOTS, Window.currentRow
    )
    # Scale by the LCM of all possible divisors so the averages are integers and compare exactly.
    scale = math.lcm(*range(1, TREND_SNAPSHOTS + 1))
    multiplier = F.try_divide(
        F.lit(scale), F.count("new_cases").over(rolling_window)
    ).cast("int")
    moving_averages = with_count_deltas(snapshots, "cases").withColumn(
        "level", to_decimal_count(F.sum("new_cases").over(rolling_window)) * multiplier
    )
    is_high = (F.col("population") > 0) & (
        F.col("level") * people_per_case >= to_decimal_count("population") * scale
    )
    wave_id = F.count_if(~is_high.eqNullSafe(True)).over(
        cumulative_window(country_window())
    )
    peak = F.min(F.struct((-F.col("level")).alias("depth"), "snapshot_date"))
    return (
        moving_averages.withColumn("wave", wave_id)
        .filter(is_high)
        .groupBy("country_id", "wave")
        .agg(
            F.min("snapshot_date").alias("start_date"),
            F.max("snapshot_date").alias("end_date"),
            F.count("*").alias("snapshots"),
            F.sum("new_cases").alias("new_cases"),
            peak["snapshot_date"].alias("peak_date"),
        )
        .filter(F.col("snapshots") >= min_snapshots)
        .drop("wave")
    )
