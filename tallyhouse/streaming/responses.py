"""Streaming jobs that process API responses."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import safe_ratio
from tallyhouse.ingest.payloads import faulty_responses, inspect_responses
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.schema import API_RESPONSES, MEASURES, RESPONSE_KEY
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.day_table import DatePartitionedTable, collect_distinct_dates
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.tables import create_empty_df
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.sinks import BatchLog

_WINDOW_DURATION = timedelta(minutes=10)
_SLIDE_DURATION = timedelta(minutes=5)


def _get_latest_valid_responses(parsed_df: DataFrame) -> DataFrame:
    key_columns = ["snapshot_date", "requested_country"]
    valid_df = parsed_df.filter("fault IS NULL").select(
        *key_columns, "attempt", "country", *MEASURES
    )
    return latest_per_key(valid_df, key_columns, ["attempt"])


class PayloadIngest(StreamJob):
    """Keeps the latest valid attempt per date and requested country, and quarantines invalid ones.

    Each response is parsed once and appended to a log. The date partitions affected by a batch are
    then rebuilt from that log, which deduplicates responses across batches.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        empty_df = self.prepare(create_empty_df(spark, API_RESPONSES))
        self.decoded = BatchLog(spark, f"{root}/decoded", empty_df.schema)
        self.answers = DatePartitionedTable(
            spark, f"{root}/answers", _get_latest_valid_responses(empty_df).schema
        )
        self.quarantine = DatePartitionedTable(
            spark, f"{root}/quarantine", faulty_responses(empty_df).schema
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        invalid_body = F.when(F.isnotnull("fault"), F.col("body"))
        return inspect_responses(stream_df).withColumn("body", invalid_body)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_dates = collect_distinct_dates(self.decoded.append(batch_df, batch_id))
        affected_df = self.decoded.read(affected_dates)
        run_in_parallel(
            self.spark,
            lambda: self.answers.replace_days(_get_latest_valid_responses(affected_df)),
            lambda: self.quarantine.replace_days(faulty_responses(affected_df)),
        )

    def result(self) -> DataFrame:
        return self.answers.read()


def _fetch_date(offset: timedelta = timedelta()) -> Column:
    """Return the UTC date of ``fetched_at`` plus ``offset``, regardless of session time zone."""
    epoch_seconds = F.unix_seconds("fetched_at") + offset.total_seconds()
    return F.date_from_unix_date(F.floor(epoch_seconds / 86_400).cast("int")).alias(
        "fetch_date"
    )


def _with_sliding_windows(outcomes_df: DataFrame) -> DataFrame:
    window = F.window(
        "fetched_at",
        f"{_WINDOW_DURATION.seconds} seconds",
        f"{_SLIDE_DURATION.seconds} seconds",
    )
    return outcomes_df.withColumn("window_start", window["start"])


def _aggregate_health_metrics(windowed_df: DataFrame) -> DataFrame:
    counts_df = windowed_df.groupBy("window_start").agg(
        F.count("*").alias("responses"),
        F.count_if(F.col("http_status") >= 400).alias("http_errors"),
        F.count_if(F.isnull("http_status")).alias("timeouts"),
    )
    failures = F.col("http_errors") + F.col("timeouts")
    return counts_df.withColumn("failure_rate", safe_ratio(failures, "responses"))


class FetchHealth(StreamJob):
    """Tracks API error and timeout rates over ten-minute windows that slide every five minutes.

    Duplicates can arrive arbitrarily late, so no watermark could safely expire deduplication state.
    Fetch outcomes are logged instead, and the windows a batch affects are recomputed from the log.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        empty_df = self.prepare(create_empty_df(spark, API_RESPONSES))
        self.outcomes = BatchLog(
            spark, f"{root}/outcomes", empty_df.schema, "fetch_date"
        )
        schema = _aggregate_health_metrics(_with_sliding_windows(empty_df)).schema
        self.windows = KeyedTable(
            spark, f"{root}/fetch_health", ["window_start"], schema
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            *RESPONSE_KEY, "fetched_at", "http_status", _fetch_date()
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = self.outcomes.append(batch_df, batch_id)
        boundary_dates = F.explode(
            F.array(_fetch_date(-_WINDOW_DURATION), _fetch_date(_WINDOW_DURATION))
        ).alias("day")
        dates = collect_distinct_dates(incoming_df.select(boundary_dates), "day")
        windowed_df = _with_sliding_windows(self.outcomes.read(dates).distinct())
        affected_windows_df = (
            _with_sliding_windows(incoming_df).select("window_start").distinct()
        )
        self.windows.upsert(
            _aggregate_health_metrics(windowed_df).join(
                affected_windows_df, "window_start", "left_semi"
            )
        )

    def result(self) -> DataFrame:
        return self.windows.read()
