"""Streaming jobs that process raw snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics.totals import TOTAL_METRICS, compute_daily_totals
from tallyhouse.functions.dates import is_in_dates
from tallyhouse.functions.numbers import safe_ratio
from tallyhouse.models.marts import TREND_SNAPSHOTS
from tallyhouse.models.snapshots import (
    SNAPSHOT_KEY,
    country_window,
    select_keyed_rows,
    deduplicate_by_max,
    get_latest_snapshots,
    with_count_deltas,
)
from tallyhouse.operators.nearby import CountryDateBounds, find_adjacent_snapshots
from tallyhouse.operators.windows import with_moving_averages
from tallyhouse.schema import RAW_SNAPSHOTS
from tallyhouse.sources import files
from tallyhouse.sources.day_table import DatePartitionedTable, collect_distinct_dates
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import create_empty_df
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.sinks import BatchLog


class CountryLatest(StreamJob):
    """Maintains the latest totals and case fatality rate, with one state row per country."""

    FIGURES = ("population", "cases", "deaths", "tests")

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = self.prepare(create_empty_df(spark, RAW_SNAPSHOTS)).schema
        self.latest = KeyedTable(
            spark, f"{root}/live_countries", ["country_id"], schema
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        latest_df = get_latest_snapshots(
            select_keyed_rows(stream_df, self.FIGURES), *self.FIGURES
        )
        return latest_df.withColumn("case_fatality_rate", safe_ratio("deaths", "cases"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.latest.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.latest.read()


class DailyTotals(StreamJob):
    """Maintains daily totals, deduplicating snapshots so each country counts once per date.

    This requires retaining every country's metrics for every date indefinitely. They are kept in a
    log rather than the state store, and only the dates affected by a batch are reaggregated.
    """

    FIGURES = TOTAL_METRICS

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        empty_df = self.prepare(create_empty_df(spark, RAW_SNAPSHOTS))
        self.figures = BatchLog(spark, f"{root}/figures", empty_df.schema)
        self.totals = KeyedTable(
            spark,
            f"{root}/live_totals",
            ["snapshot_date"],
            compute_daily_totals(empty_df).schema,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return select_keyed_rows(stream_df, self.FIGURES)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_dates = collect_distinct_dates(
            self.figures.append(deduplicate_by_max(batch_df), batch_id)
        )
        self.totals.upsert(
            compute_daily_totals(deduplicate_by_max(self.figures.read(affected_dates)))
        )

    def result(self) -> DataFrame:
        return self.totals.read()


def _with_trend(snapshots_df: DataFrame) -> DataFrame:
    deltas_df = with_count_deltas(snapshots_df, "cases", "deaths")
    average_columns = {"new_cases_7d_avg": "new_cases"}
    return with_moving_averages(
        deltas_df, average_columns, country_window(), TREND_SNAPSHOTS
    )


def _affected_rows(snapshots_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Compute the trend for ``snapshots_df`` and return the rows that depend on ``incoming_df``."""
    flagged_df = snapshots_df.withColumn("is_new", F.lit(False)).unionByName(
        incoming_df.withColumn("is_new", F.lit(True))
    )
    is_affected = F.max("is_new").over(
        country_window().rowsBetween(-TREND_SNAPSHOTS, 0)
    )
    trend_df = _with_trend(deduplicate_by_max(flagged_df)).withColumn(
        "is_affected", is_affected
    )
    return trend_df.filter("is_affected").drop("is_new", "is_affected")


class CountryTrend(StreamJob):
    """Maintains deltas and moving averages, correcting subsequent rows when data arrives late.

    A snapshot affects its own row and the country's next seven. Only those rows are recomputed,
    using nearby date partitions of the full snapshot log, and upserted.
    """

    FIGURES = ("cases", "deaths")

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        empty_df = self.prepare(create_empty_df(spark, RAW_SNAPSHOTS))
        self.figures = BatchLog(spark, f"{root}/figures", empty_df.schema)
        self.trend = DatePartitionedTable(
            spark, f"{root}/trend", _with_trend(empty_df).schema
        )
        self.extents = CountryDateBounds(spark, f"{root}/extents")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return select_keyed_rows(stream_df, self.FIGURES).select(
            "snapshot_date", "country_id", *self.FIGURES
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = self.figures.append(deduplicate_by_max(batch_df), batch_id)
        if not (dates := collect_distinct_dates(incoming_df)):
            return
        self.extents.include(incoming_df)
        updates_df = materialize(
            _affected_rows(self._around(incoming_df, dates), incoming_df),
            "trend-upserts",
        )

        batch_marker_path = f"{self.root}/last_batch_begun"
        if files.read_marker(self.spark, batch_marker_path) != str(batch_id):
            files.write_text(self.spark, batch_marker_path, str(batch_id))
            self.trend.upsert(updates_df, SNAPSHOT_KEY)
        else:
            # The previous attempt may have failed while replacing a partition's files, so rebuild
            # the partitions it wrote to for all countries.
            dates = collect_distinct_dates(updates_df)
            trend_df = _with_trend(
                deduplicate_by_max(self._around(self.figures.read(dates), dates))
            )
            self.trend.replace_days(
                trend_df.filter(is_in_dates("snapshot_date", dates))
            )

    def result(self) -> DataFrame:
        return self.trend.read()

    def _around(self, df: DataFrame, dates: list[date]) -> DataFrame:
        """Read logged snapshots in and adjacent to the ``dates`` range for countries in ``df``."""
        logged_dates = list(map(date.fromisoformat, self.figures.values()))
        countries_df = df.select("country_id").distinct()
        date_ranges_df = countries_df.withColumns(
            {"start": F.lit(dates[0]), "end": F.lit(dates[-1])}
        )
        read_partitions = self.figures.read
        in_range_df = read_partitions(
            [day for day in logged_dates if dates[0] <= day <= dates[-1]]
        )
        adjacent_df = find_adjacent_snapshots(
            date_ranges_df, TREND_SNAPSHOTS, self.extents, logged_dates, read_partitions
        )
        return adjacent_df.select(in_range_df.columns).unionByName(
            in_range_df.join(countries_df, "country_id", "left_semi")
        )
