"""Test the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.catalog import discover_queries
from tallyhouse.models.marts import get_latest_fact_rows
from tallyhouse.session import session_defaults
from tallyhouse.sources.scratch import materialize
from tests.support import day, make_history_df, get_physical_plan, make_snapshot

QUERIES = discover_queries()


def columns_read(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)", plan)))
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("monthly_country_summary", 2),
        ("weekly_country_growth", 2),
        ("outbreak_waves", 2),
        ("case_doubling_time", 2),
        ("case_death_lag", 2),
    ],
)
def test_query_uses_single_scan_and_no_extra_shuffles(spark, odd_dir, name, shuffles):
    plan = get_physical_plan(QUERIES[name](spark, odd_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)


def test_query_prunes_columns_and_partially_aggregates_before_shuffle(spark, odd_dir):
    plan = get_physical_plan(QUERIES["weekly_country_growth"](spark, odd_dir))

    assert columns_read(plan) == {"snapshot_date", "country", "cases"}
    assert "IsNotNull(country)" in plan
    assert "partial_max(cases" in plan.rpartition("Exchange")[2]


def test_daily_top_countries_uses_partial_window_group_limit(spark, odd_dir):
    plan = get_physical_plan(QUERIES["daily_top_countries"](spark, odd_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_reading_by_date_prunes_partitions(spark, site):
    site.history.replace_days(
        make_history_df(spark, make_snapshot(0, "A"), make_snapshot(1, "A"))
    )
    (input_file,) = site.history.read([day(0), day(5)]).inputFiles()
    assert f"snapshot_date={day(0)}" in input_file


def test_latest_row_join_shuffles_one_fact_row_per_country(spark):
    days_df = spark.range(5_000).selectExpr("id DIV 100 AS day", "id % 100 AS country")
    fact_df = days_df.filter("day <= country OR country >= 10").selectExpr(
        "date_from_unix_date(int(day)) AS date_id", "string(country) AS country_id"
    )
    countries_df = fact_df.groupBy("country_id").agg(
        F.max("date_id").alias("last_snapshot_date")
    )

    with session_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        latest_df = get_latest_fact_rows(
            fact_df, materialize(countries_df, "countries")
        )
        assert len(latest_df.collect()) == 100

    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([^)]+)",
        get_physical_plan(latest_df, "formatted"),
    )
    assert shuffle_row_counts == ["100", "100"]
