"""Test crash recovery and late-arriving data in the streaming jobs."""

from datetime import datetime, time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.schema import API_RESPONSES, RAW_SNAPSHOTS
from tallyhouse.session import KEY_BUCKETS, STATE_PARTITIONS, session_defaults
from tallyhouse.sources.tables import read_table
from tallyhouse.statements import statement
from tallyhouse.streaming.loads import DayReplacement
from tallyhouse.streaming.responses import FetchHealth, PayloadIngest
from tallyhouse.streaming.sinks import BatchLog
from tallyhouse.streaming.snapshots import CountryLatest, CountryTrend, DailyTotals
from tests.odd_tables import DAYS, body, make_load_run, make_response
from tests.support import (
    assert_matches_sql,
    list_data_files,
    day,
    make_history_df,
    make_input_df,
    recording_reads,
    rewritten_days,
    collect_sorted_rows,
    list_scratch_entries,
    make_snapshot,
)


def crash_after_second_batch(job, monkeypatch) -> list[int]:
    """Patch the job to fail once between writing and committing its second batch, then restart."""
    applied_batch_ids = []
    original_apply = job.apply
    original_catch_up = job.catch_up

    def apply_and_crash(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        applied_batch_ids.append(batch_id)
        if applied_batch_ids == [0, 1]:
            raise OSError("made-up crash")

    def catch_up_and_restart(stream_df):
        try:
            original_catch_up(stream_df)
        except StreamingQueryException:
            original_catch_up(stream_df)

    monkeypatch.setattr(job, "apply", apply_and_crash)
    monkeypatch.setattr(job, "catch_up", catch_up_and_restart)
    return applied_batch_ids


def test_deduplicates_responses_across_batches(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    responses = [
        make_response("A", 0, 1, body("A")),
        make_response("A", 0, 2, None, None),
    ]
    ingest_job = PayloadIngest(spark, str(tmp_path / "ingest"))
    health_job = FetchHealth(spark, str(tmp_path / "health"))

    for _ in range(2):
        make_input_df(spark, "api_responses", responses).write.mode("append").parquet(
            str(input_dir)
        )
        for job in (ingest_job, health_job):
            job.catch_up(spark.readStream.schema(API_RESPONSES).parquet(str(input_dir)))

    assert collect_sorted_rows(ingest_job.result(), "attempt") == [(1,)]
    assert collect_sorted_rows(ingest_job.quarantine.read(), "attempt") == [(2,)]
    assert (
        collect_sorted_rows(health_job.result(), "responses", "failure_rate")
        == [(1, 0)] * 2 + [(1, 1)] * 2
    )


def test_trend_matches_sql_and_rewrites_one_partition_for_in_order_data(
    spark, odd_dir, tmp_path
):
    job = CountryTrend(spark, str(tmp_path))
    df = job.prepare(read_table(spark, odd_dir, "raw_snapshots"))
    latest_date = day(DAYS - 1)
    job.apply(df.filter(df.snapshot_date < latest_date), 0)
    files_before = list_data_files(job.trend.path)

    job.apply(df.filter(df.snapshot_date == latest_date), 1)

    assert rewritten_days(files_before, job.trend.path) == {latest_date}
    assert_matches_sql(job.result(), statement("stream_country_trend"), odd_dir)


def test_late_row_with_mismatched_date_rolls_back_to_previous_load(spark, tmp_path):
    runs_df = make_input_df(
        spark, "load_runs", [make_load_run(1, 0, hour=1), make_load_run(2, 0, hour=2)]
    )
    job = DayReplacement(spark, str(tmp_path), runs_df)
    # Each tuple is (load ID, day offset of the new row, expected load IDs in the history afterwards).
    arrivals = [(2, 0, [2]), (1, 0, [2]), (1, 0, [2]), (2, None, [1, 1]), (1, 5, [])]

    for batch_id, (load_id, day_offset, expected) in enumerate(arrivals):
        row = make_snapshot(day_offset, "A", load_id=load_id)
        job.apply(make_input_df(spark, "load_rows", [row]), batch_id)
        assert [row.load_id for row in job.result().collect()] == expected


def test_batch_replay_restores_partition_lost_during_overwrite(spark, tmp_path):
    job = CountryTrend(spark, str(tmp_path))
    initial_df = make_history_df(
        spark, *(make_snapshot(n, name, cases=n) for n in (0, 2) for name in "AB")
    )
    late_df = job.prepare(make_history_df(spark, make_snapshot(1, "A", cases=5)))
    job.apply(job.prepare(initial_df), 0)
    job.apply(late_df, 1)
    for path in Path(job.trend.path, f"snapshot_date={day(2)}").iterdir():
        path.unlink()

    job.apply(late_df, 1)

    assert collect_sorted_rows(job.trend.read([day(2)]), "country_id", "new_cases") == [
        ("A", -3),
        ("B", 2),
    ]


@pytest.mark.parametrize(
    ("job_type", "log", "needed"),
    [
        (PayloadIngest, "decoded", [day(20)]),
        (FetchHealth, "outcomes", [day(20)]),
        (DailyTotals, "figures", [day(20)]),
        (CountryTrend, "figures", [day(day_offset) for day_offset in range(13, 21)]),
        (DayReplacement, "received", [20]),
    ],
)
def test_incremental_batch_reads_only_required_partitions(
    spark, tmp_path, job_type, log, needed
):
    runs_df = make_input_df(
        spark, "load_runs", [make_load_run(n, n, hour=1) for n in range(21)]
    )
    job = job_type(spark, str(tmp_path), *[runs_df] * (job_type is DayReplacement))

    def make_batch(day_offsets, countries):
        keys = [
            (day_offset, country) for day_offset in day_offsets for country in countries
        ]
        if job_type in (PayloadIngest, FetchHealth):
            overrides = {
                n: {"fetched_at": datetime.combine(day(n), time(12))}
                for n in day_offsets
            }
            responses = (
                make_response(country, n, 1, body(country)) | overrides[n]
                for n, country in keys
            )
            return job.prepare(make_input_df(spark, "api_responses", responses))
        rows = (make_snapshot(n, country, cases=n, load_id=n) for n, country in keys)
        return job.prepare(make_input_df(spark, "load_rows", rows))

    job.apply(make_batch(range(20), ["Regular"]), 0)
    with recording_reads(BatchLog) as partitions_read:
        job.apply(make_batch([20], ["Regular", "Newcomer"]), 1)

    assert len(getattr(job, log).values()) == 21
    assert partitions_read == set(map(str, needed))


def test_state_partitions_match_config_and_single_key_upsert_rewrites_one_bucket(
    spark, tmp_path
):
    input_dir = str(tmp_path / "inbox")
    job = CountryLatest(spark, str(tmp_path / "job"))
    scratch_before = list_scratch_entries(spark)

    def ingest_rows(*rows):
        make_history_df(spark, *rows).write.mode("append").parquet(input_dir)
        with session_defaults(spark, {STATE_PARTITIONS: "3", KEY_BUCKETS: "5"}):
            job.catch_up(spark.readStream.schema(RAW_SNAPSHOTS).parquet(input_dir))
        return list_data_files(job.latest.path)

    files_before = ingest_rows(
        *(make_snapshot(0, f"Country {n}", cases=1) for n in range(50))
    )
    for n in (1, 2, 3):
        files_after = ingest_rows(make_snapshot(n, "Country 0", cases=n))
        assert len(files_after - files_before) == 1 and len(files_after) == 5 + 1
        files_before = files_after

    assert collect_sorted_rows(job.result(), "cases") == [(1,)] * 49 + [(3,)]
    assert len(list(Path(job.root, "checkpoint/state/0").glob("[0-9]*"))) == 3
    assert list_scratch_entries(spark) == scratch_before
