"""Entity resolution for renamed countries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_aggregate
from tallyhouse.sources.scratch import materialize


def assign_series_ids(df: DataFrame) -> DataFrame:
    """Assign each country the ``series_id`` and ``series_size`` of its rename chain.

    A country is treated as a rename of another if it starts the day after the other ends, with the
    same positive population. The series ID is the earliest member's ID, with ties broken by lowest
    ID. ``df`` can contain snapshots or the keyed rows that snapshots are merged from.
    """
    day = F.col("snapshot_date")
    population = F.col("population")
    date_ranges = df.groupBy("country_id").agg(
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
        F.max(F.struct(-F.unix_date(day), population))["population"].alias(
            "first_population"
        ),
        F.max(F.struct(day, population))["population"].alias("last_population"),
    )
    countries = materialize(
        date_ranges.withColumn("node", F.struct("first_date", "country_id")), "extents"
    )
    members = countries.join(
        connected_components(_build_rename_edges(countries)), "node", "left"
    ).select(
        "country_id",
        "first_date",
        "last_date",
        F.coalesce("root.country_id", "country_id").alias("series_id"),
    )
    series_sizes = members.groupBy("series_id").agg(F.count("*").alias("series_size"))
    return join_aggregate(members, series_sizes, "series_id").select(
        *members.columns, "series_size"
    )


def _build_rename_edges(countries: DataFrame) -> DataFrame:
    """Build edges between ending and starting countries that share a (day, population) join key.

    Each country is linked to the minimum ending node for its key. This keeps the edge count linear
    in the number of ends and starts, whereas linking every pair would yield a Cartesian product.
    """
    end_events = countries.selectExpr(
        "date_add(last_date, 1) AS day",
        "last_population AS population",
        "node",
        "true AS ends",
    )
    start_events = countries.selectExpr(
        "first_date", "first_population", "node", "false"
    )
    events = end_events.union(start_events).filter("population > 0")
    matched_keys = (
        events.groupBy("day", "population")
        .agg(
            F.min("node").alias("anchor"),
            (F.min("ends") != F.max("ends")).alias("has_both"),
        )
        .filter("has_both")
    )
    return join_aggregate(events, matched_keys, ["day", "population"]).select(
        "node", "anchor"
    )
