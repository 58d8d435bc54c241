"""Anomaly detection for cumulative counters: downward revisions, stale values and spikes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.series import steps_until_reached
from tallyhouse.models.snapshots import country_window, with_count_deltas
from tallyhouse.operators.series import collect_series
from tallyhouse.operators.windows import cumulative_window
from tallyhouse.schema import COUNTERS


def downward_revisions(snapshots: DataFrame) -> DataFrame:
    """Return each counter decrease, with the first date it regained its previous value, if any.

    Only series that contain a decrease are searched.
    """
    counters = collect_series(
        snapshots, "country_id", "snapshot_date", COUNTERS
    ).unpivot(["country_id", "snapshot_date"], list(COUNTERS), "counter", "counts")
    dates = F.col("snapshot_date")
    counts = F.col("counts")
    prev_index = F.col("before")
    indices_before_decrease = F.array_compact(
        F.transform(counts, lambda count, i: F.when(F.get(counts, i + 1) < count, i))
    )
    decreases = (
        counters.withColumn("places", indices_before_decrease)
        .filter(F.size("places") > 0)
        .withColumn("steps", steps_until_reached(counts))
        .withColumn("before", F.explode("places"))
    )
    return decreases.select(
        "country_id",
        dates[prev_index + 1].alias("snapshot_date"),
        "counter",
        dates[prev_index].alias("previous_date"),
        counts[prev_index].alias("previous_value"),
        counts[prev_index + 1].alias("revised_value"),
        dates[prev_index + F.col("steps")[prev_index]].alias("regained_date"),
    )


def compute_staleness(snapshots: DataFrame) -> DataFrame:
    """Compute each country's days since its last report and run lengths of unchanged cases."""
    snapshot_date = F.col("snapshot_date")
    row_number = F.col("place")
    numbered = with_count_deltas(snapshots, "cases").withColumn(
        "place", F.row_number().over(country_window())
    )
    # The first snapshot of a series has a null delta, so it always starts a new run.
    run_start = F.max(F.when(~F.col("new_cases").eqNullSafe(0), row_number)).over(
        cumulative_window(country_window())
    )
    latest_date = snapshots.agg(F.max(snapshot_date)).scalar()
    return (
        numbered.withColumn("flat_run", row_number - run_start)
        .groupBy("country_id")
        .agg(
            F.max(snapshot_date).alias("last_snapshot_date"),
            F.datediff(latest_date, F.max(snapshot_date)).alias("days_silent"),
            F.max(F.when(F.col("new_cases") != 0, snapshot_date)).alias(
                "last_change_date"
            ),
            F.max("flat_run").alias("longest_flat_run"),
            F.max_by("flat_run", snapshot_date).alias("current_flat_run"),
        )
    )


def detect_reporting_spikes(
    snapshots: DataFrame, lookback: int = 14, min_increases: int = 5, factor: int = 5
) -> DataFrame:
    """Return snapshots whose new cases exceed ``factor`` times the country's ``usual_change``.

    ``usual_change`` is the median positive delta over the previous ``lookback`` snapshots.
    Snapshots with fewer than ``min_increases`` positive deltas in that window are skipped.
    """
    increase = F.when(F.col("new_cases") > 0, F.col("new_cases"))
    prior_increases = F.collect_list(increase).over(
        country_window().rowsBetween(-lookback, -1)
    )
    median = F.expr(
        "(double(get(increases, (size(increases) - 1) DIV 2))"
        " + get(increases, size(increases) DIV 2)) / 2"
    )
    return (
        with_count_deltas(snapshots, "cases")
        .withColumn("increases", F.sort_array(prior_increases))
        .filter(F.size("increases") >= min_increases)
        .select(
            "country_id", "snapshot_date", "new_cases", median.alias("usual_change")
        )
        .filter(F.col("new_cases") > factor * F.col("usual_change"))
    )
