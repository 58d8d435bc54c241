"""Tests that warehouse rebuilds reduce shuffle and storage size without changing any values."""

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.models.marts import global_daily_kpis
from tallyhouse.models.staging import stage_snapshots
from tallyhouse.models.star import build_daily_fact
from tallyhouse.operators.packing import shuffle_with_packing
from tallyhouse.session import session_defaults, session_setting
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import create_local_df
from tests.support import (
    day,
    make_history_df,
    get_physical_plan,
    collect_sorted_rows,
    make_snapshot,
)


def shuffled_columns(df) -> list[set[str]]:
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df, "formatted")
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_packed_numbers_round_trip_exactly(spark, ansi):
    max_decimal = "9" * 28 + "." + "9" * 10
    amounts = [
        "0",
        "1e-10",
        "-1e-8",
        "100",
        "100.05",
        "-0.5",
        max_decimal,
        f"-{max_decimal}",
    ]
    counts = [0, 10, -1, 2**63 - 1, -(2**63), None, 1_000, 7]
    rows = [(n, counts[n], Decimal(amounts[n]), Decimal(n * 100)) for n in range(8)]
    rows.append((8, None, None, None))
    schema = "id int, count bigint, amount decimal(38,10), whole decimal(20,0)"
    df = materialize(create_local_df(spark, rows, schema), "numbers")

    with session_setting(spark, "spark.sql.ansi.enabled", ansi):
        shuffled_df = shuffle_with_packing(
            df, df.columns[1:], lambda packed_df: packed_df.repartition("id")
        )
        assert shuffled_df.dtypes == df.dtypes
        assert sorted(shuffled_df.collect()) == rows


def test_daily_fact_shuffles_only_keys_and_packed_column(spark):
    history_df = materialize(
        make_history_df(spark, make_snapshot(0, "A"), make_snapshot(1, "A")), "history"
    )
    fact_df = build_daily_fact(stage_snapshots(history_df))
    assert shuffled_columns(fact_df) == [{"date_id", "country_id", "_packed"}]


def test_packing_does_not_mask_count_overflow(spark):
    history_df = materialize(
        make_history_df(spark, make_snapshot(0, "A", cases=10**20)), "history"
    )
    with pytest.raises(Exception, match="cases is malformed or does not fit"):
        build_daily_fact(stage_snapshots(history_df)).collect()


def test_daily_totals_from_stored_fact_do_not_shuffle_per_country_sums(spark):
    keys = [(0, "A"), (0, "A"), (0, None), (1, "A"), (1, "B"), (None, "B"), (2, None)]
    history_df = make_history_df(
        spark, *(make_snapshot(*key, cases=n) for n, key in enumerate(keys))
    )
    fact_df = materialize(build_daily_fact(stage_snapshots(history_df)), "fact")

    totals_df = global_daily_kpis(fact_df, stored=True)
    single_pass_df = global_daily_kpis(fact_df)

    country_shuffles = [
        columns for columns in shuffled_columns(totals_df) if "country_id" in columns
    ]
    assert country_shuffles == [{"date_id", "country_id"}]
    assert totals_df.dtypes == single_pass_df.dtypes
    assert collect_sorted_rows(totals_df, *totals_df.columns) == collect_sorted_rows(
        single_pass_df, *totals_df.columns
    )


def test_prepartitioned_data_is_written_without_repartitioning(spark, site):
    history_df = make_history_df(spark, make_snapshot(0, "A"), make_snapshot(0, "B"))
    partitioned_df = history_df.repartitionByRange(2, "snapshot_date", "country")

    site.history.replace_days(partitioned_df, arranged=True)

    stored_df = site.history.read()
    assert collect_sorted_rows(stored_df, "snapshot_date", "country") == [
        (day(0), "A"),
        (day(0), "B"),
    ]
    assert stored_df.select(F.input_file_name()).distinct().count() == 2


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, site):
    def write_and_get_codecs() -> set[str]:
        site.history.replace_days(make_history_df(spark, make_snapshot(0, "A")))
        published_df = site.warehouse.publish_table("copy", site.history.read())
        return {
            path.split(".")[-2]
            for path in published_df.union(site.history.read()).inputFiles()
        }

    assert write_and_get_codecs() == {"zstd"}
    with session_defaults(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        assert write_and_get_codecs() == {"snappy"}
