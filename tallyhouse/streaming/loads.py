"""Streaming jobs that ingest landing files and reloaded rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import is_in_dates
from tallyhouse.ingest.lines import inspect_files, judge_files
from tallyhouse.ingest.loads import get_latest_accepted_loads, count_load_rows
from tallyhouse.schema import LOAD_ROWS, RAW_SNAPSHOTS
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.day_table import DatePartitionedTable, collect_distinct_dates
from tallyhouse.sources.tables import create_empty_df
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.sinks import BatchLog

_FILE_KEY = ["file_id", "landing_date"]


class LandingFileIngest(StreamJob):
    """Loads each landing file exactly once, or rejects the whole file if any line is invalid.

    Consumes the stream from ``landing.read_lines``. Files must be fully written before being moved
    into the input directory, and all parts of a multipart file must be moved at once. A file
    outside a valid date directory is rejected and quarantined like any other invalid file.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)

        def create_log(name: str, columns_ddl: str) -> BatchLog:
            schema = StructType.fromDDL(
                f"file_id bigint, landing_date date, {columns_ddl}"
            )
            return BatchLog(spark, f"{root}/{name}", schema, "landing_date")

        self.rows = create_log("rows", RAW_SNAPSHOTS.toDDL())
        self.quarantine = create_log(
            "quarantine",
            "path string, line_no bigint, fault string, field_no int, line_text string",
        )
        self.ledger = create_log(
            "ledger", "data_lines bigint, invalid_lines bigint, status string"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = inspect_files(batch_df)
        file_status_df = self.ledger.append(judge_files(lines_df, _FILE_KEY), batch_id)

        def filter_lines_by_status(status: str) -> DataFrame:
            file_key = F.struct(*_FILE_KEY)
            matching_files_df = file_status_df.filter(F.col("status") == status).select(
                file_key.alias("file")
            )
            return lines_df.filter("line_no > 1").join(
                matching_files_df, file_key == F.col("file"), "left_semi"
            )

        run_in_parallel(
            self.spark,
            lambda: self.rows.write(filter_lines_by_status("loaded"), batch_id),
            lambda: self.quarantine.write(filter_lines_by_status("rejected"), batch_id),
        )
        daily_counts_df = (
            file_status_df.filter("status = 'loaded'")
            .groupBy("landing_date")
            .sum("data_lines")
        )
        accepted_by_date = dict(daily_counts_df.collect())
        actual_count = self.rows.read(accepted_by_date, batch_id).count()
        expected_count = sum(accepted_by_date.values())
        if actual_count != expected_count:
            raise RuntimeError(
                f"batch {batch_id} stored {actual_count} of {expected_count} accepted lines"
            )

    def result(self) -> DataFrame:
        """Return each file's load status and its actual row count in the target table."""
        row_counts_df = (
            self.rows.read().groupBy(_FILE_KEY).agg(F.count("*").alias("rows_loaded"))
        )
        return (
            self.ledger.read()
            .join(row_counts_df, _FILE_KEY, "left")
            .fillna(0, "rows_loaded")
        )


class DayReplacement(StreamJob):
    """Overwrites each history partition with its latest accepted load as rows arrive.

    An unexpected row can invalidate a load at any time and restore the previous one, so all rows
    are retained in a log. Loads are validated from aggregated counts to avoid rescanning the rows.
    """

    def __init__(self, spark: SparkSession, root: str, runs_df: DataFrame) -> None:
        super().__init__(spark, root)
        self.runs = runs_df
        self.received = BatchLog(spark, f"{root}/received", LOAD_ROWS, "load_id")
        self.tallies = BatchLog(
            spark,
            f"{root}/tallies",
            count_load_rows(create_empty_df(spark, LOAD_ROWS)).schema,
            "load_id",
        )
        self.history = DatePartitionedTable(spark, f"{root}/history", LOAD_ROWS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_counts_df = self.tallies.append(
            count_load_rows(self.received.append(batch_df, batch_id)), batch_id
        )
        affected_dates = collect_distinct_dates(
            self.runs.join(batch_counts_df, "load_id", "left_semi"), "load_date"
        )
        candidate_runs_df = self.runs.filter(is_in_dates("load_date", affected_dates))
        # Each load has its own partition directory, so there are few enough IDs to collect.
        load_counts_df = self.tallies.read(
            [load.load_id for load in candidate_runs_df.collect()]
        )
        latest_loads = get_latest_accepted_loads(
            candidate_runs_df, load_counts_df
        ).collect()

        self.history.replace_days(
            self.received.read([load.load_id for load in latest_loads])
        )
        for day in set(affected_dates) - {load.load_date for load in latest_loads}:
            self.history.empty_day(day)

    def result(self) -> DataFrame:
        return self.history.read()
