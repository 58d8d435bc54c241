"""Replay a stored table through a streaming job, for backfills or deployment testing.

The rows are split into a few batches, which are moved into the job's input directory one at a
time. The job processes the available data and stops, so it resumes from its checkpoint for each
batch, just as a scheduled run would.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources import files, landing
from tallyhouse.sources.day_table import collect_distinct_dates
from tallyhouse.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3


def replay_table(
    job: StreamJob,
    df: DataFrame,
    num_batches: int = DEFAULT_NUM_BATCHES,
    late_fraction: float = 0.1,
) -> DataFrame:
    """Stream ``df`` through a new ``job`` as Parquet files and return its result.

    Rows arrive in ``snapshot_date`` order, except for a ``late_fraction`` of them that may be
    delayed to any later batch.
    """
    dates = collect_distinct_dates(df)
    dates_per_batch = max(math.ceil(len(dates) / num_batches), 1)
    on_time_batch = F.lit(0)
    for start_date in dates[dates_per_batch::dates_per_batch]:
        on_time_batch += (F.col("snapshot_date") >= start_date).cast("int")
    is_late = F.pmod(F.hash(*df.columns), 1_000) < 1_000 * late_fraction
    late_batch = F.when(is_late, _assign_batch(df.columns, num_batches))
    batched_df = df.withColumn(
        "delivery", F.greatest(F.lit(0), on_time_batch, late_batch)
    )
    batched_df.write.partitionBy("delivery").parquet(_pending_dir(job))
    reader = job.spark.readStream.schema(df.schema).option(
        "recursiveFileLookup", "true"
    )
    return _run_batches(job, reader.parquet(_input_dir(job)))


def replay_lines(
    job: StreamJob, lines_df: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Stream recorded landing lines through a new ``job`` as whole files."""
    batched_df = lines_df.withColumn(
        "delivery", _assign_batch(["file_id"], num_batches)
    )
    landing.write_lines(batched_df, _pending_dir(job), under=["delivery"])
    return _run_batches(job, landing.read_lines(job.spark.readStream, _input_dir(job)))


def _assign_batch(columns: list[str], num_batches: int) -> Column:
    return F.pmod(F.xxhash64(*columns), num_batches)


def _pending_dir(job: StreamJob) -> str:
    return f"{job.root}/waiting"


def _input_dir(job: StreamJob) -> str:
    path = f"{job.root}/inbox"
    files.make_directory(job.spark, path)
    return path


def _run_batches(job: StreamJob, stream_df: DataFrame) -> DataFrame:
    for name in files.list_directory(job.spark, _pending_dir(job)):
        if name.startswith("delivery="):
            files.move(
                job.spark, f"{_pending_dir(job)}/{name}", f"{_input_dir(job)}/{name}"
            )
            job.catch_up(stream_df)
    return job.result()
