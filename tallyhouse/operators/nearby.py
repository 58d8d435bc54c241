"""Lookup of each country's next or previous snapshots in a date-partitioned table.

For most countries these are in the adjacent partitions. The scan widens only while some country
is unresolved, and a country's stored first and last dates show when it has no more snapshots.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from tallyhouse.schema import struct_of
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import create_local_df

SEARCH_KEY = ["country_id", "edge", "forward"]

_SEARCH_GROWTH_FACTOR = 8
_DATE_BOUNDS_SCHEMA = struct_of(
    country_id=StringType(), first_day=DateType(), last_day=DateType()
)


@dataclass(frozen=True)
class CountryDateBounds:
    """Inclusive lower and upper bounds on each country's snapshot dates."""

    spark: SparkSession
    path: str

    @property
    def table(self) -> KeyedTable:
        """The table of ``first_day`` and ``last_day``, keyed by ``country_id``."""
        return KeyedTable(self.spark, self.path, ["country_id"], _DATE_BOUNDS_SCHEMA)

    def include(self, snapshots_df: DataFrame) -> None:
        """Extend the stored date bounds to cover ``snapshots_df``. The upsert is idempotent."""
        bound_exprs = F.min("first_day").alias("first_day"), F.max("last_day").alias(
            "last_day"
        )
        snapshot_date = F.col("snapshot_date")
        dates_df = snapshots_df.withColumns(
            {"first_day": snapshot_date, "last_day": snapshot_date}
        )
        self.table.upsert(
            dates_df.groupBy("country_id").agg(*bound_exprs), merge=bound_exprs
        )


def find_adjacent_snapshots(
    date_ranges_df: DataFrame,
    count: int,
    date_bounds: CountryDateBounds,
    partition_dates: Sequence[date],
    read_partitions: Callable[[Collection[date]], DataFrame],
) -> DataFrame:
    """Return at least the ``count`` nearest snapshots on each side of each range, where available.

    Each range has a ``country_id``, a ``start`` and an ``end``. ``read_partitions`` returns the
    rows for a subset of ``partition_dates``, which must be sorted. Each result row includes the
    range boundary it lies beyond as ``edge``, with ``forward`` true if that is the range's end.
    """
    directions_sql = "stack(2, start, false, first_day, end, true, last_day) AS (edge, forward, bound)"
    pending_df = (
        date_ranges_df.join(date_bounds.table.read(), "country_id")
        .selectExpr("country_id", directions_sql, f"{count}L AS missing")
        .filter("if(forward, bound > edge, bound < edge)")
    )
    result_df = read_partitions([]).selectExpr(
        "*", "date(NULL) AS edge", "boolean(NULL) AS forward"
    )
    scan_slice = slice(0, count)
    while True:
        pending_df = materialize(pending_df, "open-searches")
        # Safe to collect: there are at most two edges per day.
        edges = pending_df.select("edge", "forward").distinct().collect()
        dates_by_edge = {
            edge: dates
            for edge in edges
            if (dates := _days_beyond_edge(partition_dates, *edge)[scan_slice])
        }
        if not dates_by_edge:
            return result_df
        scan_ranges_df = create_local_df(
            date_bounds.spark,
            ((*edge, min(dates), max(dates)) for edge, dates in dates_by_edge.items()),
            "edge date, forward boolean, low date, high date",
        )
        searches_df = pending_df.join(F.broadcast(scan_ranges_df), ["edge", "forward"])
        matches_df = read_partitions(set().union(*dates_by_edge.values())).join(
            searches_df, "country_id"
        )
        matches_df = matches_df.filter("snapshot_date BETWEEN low AND high").select(
            result_df.columns
        )
        matches_df = materialize(matches_df, "nearby")
        result_df = result_df.union(matches_df)

        match_counts_df = matches_df.groupBy(SEARCH_KEY).agg(
            F.size(F.collect_set("snapshot_date")).alias("seen")
        )
        pending_df = (
            searches_df.join(match_counts_df, SEARCH_KEY, "left")
            .withColumn("missing", F.col("missing") - F.zeroifnull("seen"))
            .filter("missing > 0 AND if(forward, bound > high, bound < low)")
            .select(pending_df.columns)
        )
        scan_slice = slice(scan_slice.stop, scan_slice.stop * _SEARCH_GROWTH_FACTOR)


def _days_beyond_edge(
    dates: Sequence[date], edge: date, forward: bool
) -> Sequence[date]:
    """Return the dates after ``edge`` if ``forward``, otherwise before it, nearest first."""
    return (
        dates[bisect_right(dates, edge) :]
        if forward
        else dates[: bisect_left(dates, edge)][::-1]
    )
