"""Daily country rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import safe_ratio
from tallyhouse.models.snapshots import country_window, with_count_deltas
from tallyhouse.operators.ranking import rank_descending
from tallyhouse.sources.scratch import materialize


def compute_rank_changes(snapshots: DataFrame) -> DataFrame:
    """Rank countries by cases each day and compute the rank gain since their previous snapshot."""
    cases = materialize(
        snapshots.select("snapshot_date", "country_id", "cases"), "daily-cases"
    )
    return (
        rank_descending(cases, {"rank_cases": "cases"}, within=["snapshot_date"])
        .withColumn("previous_rank", F.lag("rank_cases").over(country_window()))
        .withColumn("places_gained", F.col("previous_rank") - F.col("rank_cases"))
    )


def get_top_countries(snapshots: DataFrame, places: int = 10) -> DataFrame:
    """Return each day's top countries by new cases, with their share of that day's increases.

    Spark applies the top-N limit within each task before the shuffle, so no task sorts a full day.
    """
    increases = with_count_deltas(snapshots, "cases").filter("new_cases > 0")
    rank_window = Window.partitionBy("snapshot_date").orderBy(
        F.desc("new_cases"), "country_id"
    )
    top_countries = increases.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= places)
    totals = increases.groupBy("snapshot_date").agg(
        F.sum("new_cases").alias("day_total")
    )
    return top_countries.join(totals, "snapshot_date").select(
        "snapshot_date",
        "place",
        "country_id",
        "new_cases",
        safe_ratio("new_cases", "day_total").alias("share"),
    )
