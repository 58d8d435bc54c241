"""Test table and scratch storage, including injected write failures."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyhouse.session import run_in_parallel
from tallyhouse.sources import files
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.scratch import (
    CHECKPOINT_DIR,
    materialize,
    materialized,
    create_scratch_dir,
    scratch_scope,
)
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    list_data_files,
    day,
    make_history_df,
    rewritten_days,
    collect_sorted_rows,
    list_scratch_entries,
    make_snapshot,
)


def inject_failure(df, country):
    return df.filter(
        F.assert_true(F.col("country") != country, "made-up fault").isNull()
    )


def test_replace_days_overwrites_only_matching_partitions(spark, site):
    assert site.history.read().count() == 0
    site.history.replace_days(
        make_history_df(spark, *(make_snapshot(n, "Old") for n in (0, 0, 1, None)))
    )
    files_before = list_data_files(site.history.path)

    for _ in range(2):
        site.history.replace_days(make_history_df(spark, make_snapshot(0, "New")))

    stored_rows = collect_sorted_rows(site.history.read(), "snapshot_date", "country")
    assert stored_rows == [(day(0), "New"), (day(1), "Old"), (None, "Old")]
    assert rewritten_days(files_before, site.history.path) == {day(0)}


def test_failed_write_preserves_existing_partitions(spark, site):
    site.history.replace_days(
        make_history_df(spark, make_snapshot(0, "Old"), make_snapshot(1, "Old"))
    )
    batch_df = make_history_df(spark, make_snapshot(0, "New"), make_snapshot(1, "Bad"))

    with pytest.raises(Exception, match="made-up fault"):
        site.history.replace_days(inject_failure(materialize(batch_df, "batch"), "Bad"))

    assert collect_sorted_rows(site.history.read(), "country") == [("Old",), ("Old",)]


def test_truncated_partition_can_be_reloaded(spark, site):
    site.history.replace_days(
        make_history_df(spark, make_snapshot(0, "A"), make_snapshot(1, "B"))
    )

    site.history.empty_day(day(0))
    assert collect_sorted_rows(site.history.read(), "country") == [("B",)]

    site.history.replace_days(make_history_df(spark, make_snapshot(0, "C")))
    assert collect_sorted_rows(site.history.read([day(0)]), "country") == [("C",)]


def test_readers_see_previous_version_until_publish_completes(spark, site):
    warehouse = site.warehouse
    df = materialize(
        make_history_df(spark, make_snapshot(0, "A"), make_snapshot(0, "B")), "rows"
    )
    first_version_df = warehouse.publish_table("names", df.filter("country = 'A'"))

    with pytest.raises(Exception, match="made-up fault"):
        warehouse.publish_table("names", inject_failure(df, "B"))
    assert warehouse.table("names").count() == spark.table("names").count() == 1

    warehouse.publish_table("names", df)
    assert warehouse.table("names").count() == spark.table("names").count() == 2
    assert first_version_df.count() == 1


def test_new_session_resolves_published_tables_by_name(spark, site):
    site.warehouse.publish_table(
        "by_day", make_history_df(spark, make_snapshot(0, "A")), "snapshot_date"
    )
    site.warehouse.publish_table("nothing", make_history_df(spark), "snapshot_date")
    other_warehouse = Warehouse(spark.newSession(), site.warehouse.root)

    other_warehouse.attach()

    union_df = other_warehouse.spark.sql("FROM by_day UNION ALL FROM nothing")
    assert collect_sorted_rows(union_df, "snapshot_date", "country") == [(day(0), "A")]
    with pytest.raises(LookupError):
        other_warehouse.table("never_built")


def test_scratch_dir_is_under_session_checkpoint_dir(spark):
    scratch_dir = create_scratch_dir(spark, "probe")
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir.startswith(checkpoint_dir)


def test_create_scratch_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=context), "probe")


def test_materialized_deletes_files_on_context_exit(spark):
    with materialized(spark.range(3), "probe") as df:
        assert df.count() == 3
        path = Path(df.inputFiles()[0].removeprefix("file://"))
        assert path.exists()
    assert not path.exists()


def test_scratch_scope_cleans_up_thread_output_and_retains_result(spark):
    entries_before = list_scratch_entries(spark)

    with scratch_scope() as retain:
        (intermediate_df,) = run_in_parallel(
            spark, lambda: materialize(spark.range(3), "step")
        )
        result_df = retain(intermediate_df, "result")

    (remaining_entry,) = list_scratch_entries(spark) - entries_before
    assert "result" in remaining_entry and result_df.count() == 3


def test_interrupted_upsert_commit_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    def make_batch(cases):
        return make_history_df(spark, make_snapshot(0, "A", cases=cases))

    def write_truncated(spark, path, text, write_text=files.write_text):
        write_text(spark, path, text[:4])

    table = KeyedTable(spark, str(tmp_path), ["country"], make_batch(0).schema)
    table.upsert(make_batch(1))
    with monkeypatch.context() as patch:
        patch.setattr(files, "write_text", write_truncated)
        table.upsert(make_batch(2))

    assert collect_sorted_rows(table.read(), "cases") == [(1,)]
    table.upsert(make_batch(3))
    assert collect_sorted_rows(table.read(), "cases") == [(3,)]
