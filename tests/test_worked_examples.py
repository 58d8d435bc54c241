"""Test analyses and reports on synthetic tables against hand-calculated results."""

import pytest

from tallyhouse.catalog import discover_queries
from tests.odd_tables import (
    body,
    make_csv_line,
    make_landing_file,
    make_load_run,
    make_response,
)
from tests.support import assert_same_rows, day, make_snapshot, write_tables

QUERIES = discover_queries()

# Cases by day offset. A is revised downwards, B skips a day and stops reporting, C starts late.
CASES = {"A": {0: 10, 1: 30, 2: 25, 4: 60}, "B": {0: 20, 2: 40}, "C": {2: 25, 4: 26}}
EXPECTED = {
    "total_change_bridge": [
        (day(1), day(0), 30, 30, 20, 0, 20),
        (day(2), day(1), 90, 30, -5, 65, 0),
        (day(4), day(2), 86, 90, 36, 0, 40),
    ],
    "carried_forward_totals": [
        (day(0), 2, 0, 30, None, None),
        (day(1), 2, 1, 50, None, None),
        (day(2), 3, 0, 90, None, None),
        (day(3), 3, 3, 90, None, None),
        (day(4), 3, 1, 126, None, None),
    ],
    "case_doubling_time": [
        ("A", day(0), 10, None, None),
        ("A", day(1), 30, day(0), 1),
        ("A", day(2), 25, day(0), 2),
        ("A", day(4), 60, day(2), 2),
        ("B", day(0), 20, None, None),
        ("B", day(2), 40, day(0), 2),
        ("C", day(2), 25, None, None),
        ("C", day(4), 26, None, None),
    ],
    "daily_rank_movement": [
        (day(0), "A", 10, 2, None, None),
        (day(0), "B", 20, 1, None, None),
        (day(1), "A", 30, 1, 2, 1),
        (day(2), "A", 25, 2, 1, -1),
        (day(2), "B", 40, 1, 1, 0),
        (day(2), "C", 25, 2, None, None),
        (day(4), "A", 60, 1, 2, 1),
        (day(4), "C", 26, 2, 2, 0),
    ],
    "weekly_country_growth": [
        ("A", day(-5), 2024, 52, 20, None, None),
        ("A", day(2), 2025, 1, 30, 20, 0.5),
        ("B", day(-5), 2024, 52, None, None, None),
        ("B", day(2), 2025, 1, 20, None, None),
        ("C", day(2), 2025, 1, 1, None, None),
    ],
    "filled_daily_series": [
        *((name, day(n), True, c, c) for name in CASES for n, c in CASES[name].items()),
        ("A", day(3), False, 25, 42.5),
        ("B", day(1), False, 20, 30),
        ("C", day(3), False, 25, 25.5),
    ],
    "snapshot_gaps": [
        ("A", day(3), day(3), 1, 0),
        ("B", day(1), day(1), 1, 1),
        ("C", day(3), day(3), 1, 0),
    ],
    "downward_revisions": [("A", day(2), "cases", day(1), 30, 25, day(4))],
}


@pytest.fixture(scope="module")
def three_countries(tmp_path_factory) -> str:
    rows = [
        make_snapshot(n, name, cases=cases)
        for name in CASES
        for n, cases in CASES[name].items()
    ]
    return write_tables(tmp_path_factory.mktemp("three"), raw_snapshots=rows)


@pytest.fixture(scope="module")
def one_outbreak(tmp_path_factory) -> str:
    """Write 20 days with 70 new cases on day 3, 7 on day 5 and a population change on day 19."""
    rows = [
        make_snapshot(
            n,
            "A",
            cases=70 * (n >= 3) + 7 * (n >= 5),
            population=100_000 * (1 + (n == 19)),
        )
        for n in range(20)
    ]
    return write_tables(tmp_path_factory.mktemp("outbreak"), raw_snapshots=rows)


@pytest.fixture(scope="module")
def extracts(tmp_path_factory) -> str:
    """Write extracts where day 1 succeeds on the second attempt and day 2 never succeeds.

    Requests for "Old" return the country name "New".
    """
    return write_tables(
        tmp_path_factory.mktemp("extracts"),
        raw_snapshots=[make_snapshot(0, "A")],
        watchlist=[{"country": "A"}, {"country": "Old"}],
        api_responses=[
            *(
                make_response("Old", *day_attempt, body("New"))
                for day_attempt in [(1, 1), (1, 2), (1, 2), (2, 1)]
            ),
            make_response("A", 1, 1, None, None),
            make_response("A", 1, 2, body("A")),
            make_response("A", 2, 1, body("A", without="tests")),
        ],
        landing_lines=make_landing_file(1, 3, make_csv_line(make_snapshot(3, "A"))),
        load_runs=[make_load_run(1, 1, hour=1)],
        load_rows=[make_snapshot(1, name, load_id=1) for name in "ABC"],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_results_for_three_countries(spark, three_countries, name):
    assert_same_rows(QUERIES[name](spark, three_countries), EXPECTED[name])


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("outbreak_waves", [("A", day(3), day(9), 7, 77, day(3))]),
        ("trend_direction", [("A", day(19), 0, 0, "flat")]),
        (
            "population_versions",
            [
                ("A", 1, 100_000, day(0), day(19), False),
                ("A", 2, 200_000, day(19), None, True),
            ],
        ),
        (
            "fourteen_day_incidence",
            [("A", day(n), None, None, None) for n in range(14)]
            + [
                ("A", day(n + 14), day(n), new_cases, new_cases)
                for n, new_cases in enumerate([77, 77, 77, 7, 7, 0])
            ],
        ),
    ],
)
def test_query_results_for_single_outbreak(spark, one_outbreak, name, expected):
    assert_same_rows(QUERIES[name](spark, one_outbreak), expected)
