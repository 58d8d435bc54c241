"""Change point detection for each country's growth rate and reporting frequency.

Within a segment, daily new cases follow a log-linear trend and each snapshot has a constant
probability of being an update. Binary segmentation keeps splitting while a split improves the
likelihood of that model by more than a penalty.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tallyhouse.models.snapshots import SNAPSHOT_KEY, country_window, with_count_deltas
from tallyhouse.operators.series import collect_series, explode_series
from tallyhouse.operators.windows import preceding_window, cumulative_window

# Two full weeks, so that weekly seasonality is not mistaken for a change point.
MIN_SEGMENT = 14
# A split must reduce the deviance by more than this factor times log(series length).
_PENALTY = 5.0
_MIN_NOISE = 0.1


def trend_segments(snapshots: DataFrame) -> DataFrame:
    """Segment all of each country's snapshots with non-null cases, returning one row per segment.

    ``change`` is the reason the segment began: ``start``, ``growth`` or ``rhythm`` (reporting
    frequency). ``daily_growth`` is the exponential growth rate of new cases, and ``update_share``
    is the fraction of snapshots whose counts changed.
    """
    snapshot_date = F.col("snapshot_date")
    is_updated = F.coalesce(
        F.expr("new_cases != 0 OR new_tests != 0"), F.col("new_cases") != 0
    )
    # The first update after a reporting gap includes the cases for the entire gap.
    update_date = F.when(F.coalesce("moved", F.lit(True)), snapshot_date)
    last_update_date = F.max(update_date).over(preceding_window(country_window()))
    daily_rate = (F.col("new_cases") + 0.5) / F.datediff(
        snapshot_date, last_update_date
    )
    observations = (
        with_count_deltas(snapshots.where("cases IS NOT NULL"), "cases", "tests")
        .withColumn("moved", is_updated)
        .select(
            *SNAPSHOT_KEY,
            "new_cases",
            F.unix_date(snapshot_date).alias("day_no"),
            F.when(F.col("moved") & (F.col("new_cases") >= 0), F.ln(daily_rate)).alias(
                "log_rate"
            ),
            F.col("moved").cast("double"),
        )
    )
    series = collect_series(
        observations, *SNAPSHOT_KEY, ["new_cases", "day_no", "log_rate", "moved"]
    )
    labelled_series = series.withColumn(
        "change", _mark_change_points("day_no", "log_rate", "moved")
    )
    segment_no = F.count("change").over(cumulative_window(country_window())).cast("int")
    return (
        explode_series(labelled_series, "country_id")
        .withColumn("segment_no", segment_no)
        .groupBy("country_id", "segment_no")
        .agg(
            F.max("change").alias("change"),
            F.min(snapshot_date).alias("start_date"),
            F.max(snapshot_date).alias("end_date"),
            F.count("*").alias("snapshots"),
            F.sum("new_cases").alias("new_cases"),
            F.round(F.regr_slope("log_rate", "day_no"), 6).alias("daily_growth"),
            F.round(F.avg("moved"), 4).alias("update_share"),
        )
    )


@F.pandas_udf(ArrayType(StringType()))
def _mark_change_points(
    days: pd.Series, log_rates: pd.Series, moves: pd.Series
) -> pd.Series:
    """Label the first point of each segment with its change type, leaving other points null."""
    return pd.Series(map(_segment_series, days, log_rates, moves))


def _segment_series(
    days: np.ndarray, log_rates: np.ndarray, moves: np.ndarray
) -> list[str | None]:
    labels = ["start"] + [None] * (len(days) - 1)
    prefix_sums = _compute_prefix_sums(days, log_rates, moves)
    penalty = _PENALTY * np.log(len(days))
    pending_segments = [(0, len(days))]
    while pending_segments:
        start, stop = pending_segments.pop()
        splits = np.arange(start + MIN_SEGMENT, stop - MIN_SEGMENT + 1)
        if not len(splits):
            continue
        start_sums = prefix_sums[:, [start]]
        split_sums = prefix_sums[:, splits]
        stop_sums = prefix_sums[:, [stop]]
        gains = (
            _compute_deviances(stop_sums - start_sums)
            - _compute_deviances(split_sums - start_sums)
            - _compute_deviances(stop_sums - split_sums)
        )
        best_idx = gains.sum(axis=0).argmax()
        if gains[:, best_idx].sum() > penalty:
            labels[splits[best_idx]] = ("growth", "rhythm")[gains[:, best_idx].argmax()]
            pending_segments += [(start, splits[best_idx]), (splits[best_idx], stop)]
    return labels


def _compute_prefix_sums(
    days: np.ndarray, log_rates: np.ndarray, moves: np.ndarray
) -> np.ndarray:
    """Compute prefix sums that let ``_compute_deviances`` score any segment in constant time."""
    is_observed = ~np.isnan(log_rates)
    rates = log_rates[is_observed]
    if len(rates) >= 3:
        # Estimate noise from first differences and clip isolated spikes caused by backlogs.
        rolling_median = np.median(
            [np.r_[rates[1], rates[:-1]], rates, np.r_[rates[1:], rates[-2]]], axis=0
        )
        noise = max(np.abs(np.diff(rates)).mean() * np.sqrt(np.pi) / 2, _MIN_NOISE)
        rates = (
            np.clip(rates, rolling_median - 2 * noise, rolling_median + 2 * noise)
            / noise
        )
    x = (days - days[0]) * is_observed.astype(float)
    y = np.zeros(len(days))
    y[is_observed] = rates
    terms = np.array([is_observed, x, y, x * x, x * y, y * y, moves == 1, moves == 0])
    return np.hstack([np.zeros((len(terms), 1)), terms.cumsum(axis=1)])


def _compute_deviances(segment_sums: np.ndarray) -> np.ndarray:
    """Compute each segment's deviance under the linear growth and Bernoulli update models."""
    count, x, y, xx, xy, yy, num_updated, num_unchanged = segment_sums
    count = np.maximum(count, 1)
    explained_ss = (xy - x * y / count) ** 2 / np.maximum(xx - x * x / count, 0.5)
    outcome_counts = np.array([num_updated, num_unchanged])
    probabilities = np.maximum(outcome_counts, 1) / np.maximum(
        num_updated + num_unchanged, 1
    )
    return np.array(
        [
            yy - y * y / count - explained_ss,
            -2 * (outcome_counts * np.log(probabilities)).sum(axis=0),
        ]
    )
