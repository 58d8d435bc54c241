"""Tests for job guarantees: idempotency, failure handling and preserving unaffected data."""

import pytest
from tallyhouse.plans import incremental, upkeep
from tallyhouse.plans.site import Deployment
from tallyhouse.sources.day_table import DatePartitionedTable
from tallyhouse.sources.tables import read_history
from tallyhouse.statements import statement
from tests.odd_tables import body, make_load_run, make_response
from tests.support import (
    list_data_files,
    day,
    make_history_df,
    make_input_df,
    recording_reads,
    rewritten_days,
    collect_sorted_rows,
    make_snapshot,
)


@pytest.fixture
def watchlist(spark):
    return make_input_df(spark, "watchlist", [{"country": "A"}, {"country": "B"}])


def answers(day_offset, cases, attempt=1):
    """Build a valid synthetic API response for every country on the watchlist."""
    return [
        make_response(country, day_offset, attempt, body(country, cases=cases))
        for country in "AB"
    ]


def test_merge_rewrites_only_reloaded_and_next_snapshot_partitions(spark, site):
    days = {"Daily": range(8), "Removed": [0, 2, 6, 7]}
    existing_rows = [
        make_snapshot(n, country, cases=10 * n)
        for country in days
        for n in days[country]
    ]
    incremental.build_counter_fact(site, make_history_df(spark, *existing_rows))
    fact_table = incremental.counter_fact(site)
    files_before = list_data_files(fact_table.path)
    load_runs_df = make_input_df(spark, "load_runs", [make_load_run(1, 2, hour=1)])
    load_rows_df = make_input_df(
        spark, "load_rows", [make_snapshot(2, "Daily", cases=25, load_id=1)]
    )

    incremental.merge_loads_into_fact(site, load_runs_df, load_rows_df)

    assert rewritten_days(files_before, fact_table.path) == {day(2), day(3), day(6)}
    assert collect_sorted_rows(
        fact_table.read([day(2), day(3), day(6)]), "date_id", "country_id", "new_cases"
    ) == [
        (day(2), "Daily", 15),
        (day(3), "Daily", 5),
        (day(6), "Daily", 10),
        (day(6), "Removed", 60),
    ]


def test_compaction_writes_one_file_per_day_and_is_idempotent(spark, site, odd_dir):
    first_report = upkeep.compact(
        site.warehouse, read_history(spark, odd_dir)
    ).collect()
    compacted_df = site.warehouse.table("compacted_history")

    second_report_df = upkeep.compact(site.warehouse, compacted_df)

    assert len(compacted_df.inputFiles()) == len(first_report)
    assert set(collect_sorted_rows(second_report_df)) == {
        (day, rows_after, rows_after, remaining)
        for day, _, rows_after, remaining in first_report
    }


def test_sampling_keeps_all_rows_per_country_and_is_stable_as_history_grows(spark):
    def count_sampled_rows(num_countries):
        rows = (
            make_snapshot(n, f"Country {c}")
            for c in range(num_countries)
            for n in (0, 0, None)
        )
        sample_df = upkeep.sample_countries(
            make_history_df(spark, *rows, make_snapshot(0, None))
        )
        return dict(sample_df.groupBy("country").count().collect())

    small_counts = count_sampled_rows(400)
    large_counts = count_sampled_rows(2_500)

    assert abs(len(large_counts) - 250) <= 1 + 1.2 * 50
    assert set(large_counts.values()) == {3}
    assert set(small_counts) == {
        country for country in large_counts if int(country.split()[1]) < 400
    }


@pytest.mark.parametrize(
    ("days", "reach"),
    [
        (
            {
                "Daily": range(40),
                "Begins": range(20, 40),
                "Stops": range(21),
                "Gone": [0],
            },
            1,
        ),
        ({"Daily": range(40), "Short gap": [17, 20, 24]}, 8),
        ({"Daily": range(40), "Long gap": [0, 20, 39]}, 20),
    ],
)
def test_merge_prunes_partitions_outside_neighbouring_snapshot_window(
    spark, site, days, reach
):
    def make_history_rows(reloaded_cases):
        keys = ((country, n) for country in days for n in days[country])
        return [
            make_snapshot(n, country, cases=reloaded_cases if n == 20 else n)
            for country, n in keys
        ]

    incremental.build_counter_fact(site, make_history_df(spark, *make_history_rows(20)))
    rebuilt_deployment = Deployment(spark, f"{site.root}-rebuilt")
    incremental.build_counter_fact(
        rebuilt_deployment, make_history_df(spark, *make_history_rows(99))
    )
    load_rows = [
        row | {"load_id": 1}
        for row in make_history_rows(99)
        if row["snapshot_date"] == day(20)
    ]
    load_runs_df = make_input_df(spark, "load_runs", [make_load_run(1, 20, hour=1)])

    with recording_reads(DatePartitionedTable) as partitions_read:
        incremental.merge_loads_into_fact(
            site, load_runs_df, make_input_df(spark, "load_rows", load_rows)
        )

    assert partitions_read == {str(day(n)) for n in range(40) if abs(n - 20) <= reach}
    merged_df, expected_df = (
        incremental.counter_fact(deployment).read()
        for deployment in (site, rebuilt_deployment)
    )
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(expected_df)
