"""Small input tables with many edge cases and data quality issues.

All names and values are synthetic, and the malformed JSON and CSV are intentional.
"""

import csv
import io
import json
from datetime import UTC, datetime, time, timedelta
from random import Random

from tallyhouse.schema import MEASURE_FIELDS, MEASURES, RAW_COLUMNS
from tests.support import day, make_snapshot

DAYS = 50
HOT_COUNTRY = "Velmora"
EDGE_CASE_NAMES = [
    "",
    "Côte Brune",
    "Côte Brune",
    " côte  brune ",
    'Tarn, "Free" State',
    "Outer\\Isles",
    "霧嶼",
    "～ Wide",
    "😀 Astral",
    "null",
]

_BAD_BODIES = [
    None,
    "",
    "<html>502</html>",
    "[{}]",
    '{"country": "cut',
    '{"message": "gone"}',
]
_BAD_FIELDS = ["zz", "12 400", "1,5", "1e40", " "]


def body(country: str | None, *, without: str = "", **overrides: object) -> str:
    """Build a JSON response body. Each measure is 1 unless overridden by its JSON field name."""
    payload = {
        "country": country,
        **dict.fromkeys(MEASURE_FIELDS.values(), 1),
        **overrides,
    }
    return json.dumps(
        {name: value for name, value in payload.items() if name != without}
    )


def make_response(
    country: str,
    day_offset: int,
    attempt: int,
    response_body: str | None,
    status: int | None = 200,
):
    """Build a recorded API response for ``country`` on the given day."""
    midnight = datetime.combine(day(day_offset), time(), UTC)
    return {
        "requested_country": country,
        "snapshot_date": day(day_offset),
        "attempt": attempt,
        "fetched_at": midnight
        + timedelta(hours=23, minutes=25 * attempt + len(country)),
        "http_status": status,
        "body": response_body,
    }


def make_csv_line(row: dict, quoting: int = csv.QUOTE_MINIMAL) -> str:
    """Serialize a raw row as a CSV line for a landing file."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
        map(row.get, RAW_COLUMNS)
    )
    return buffer.getvalue()


def make_landing_file(file_id: int, day_offset: int, *lines: str) -> list[dict]:
    """Build the ``landing_lines`` rows for one file on the given day, prepending a header."""
    return [
        {
            "file_id": file_id,
            "landing_date": day(day_offset),
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate(["any,header", *lines], start=1)
    ]


def make_load_run(load_id: int, day_offset: int, hour: int) -> dict:
    """Build the ``load_runs`` row for a load that overwrites the given day."""
    loaded_at = datetime(2025, 6, 1, hour, tzinfo=UTC)
    return {"load_id": load_id, "load_date": day(day_offset), "loaded_at": loaded_at}


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    history = _generate_history(rng)
    watchlist = [name for name in EDGE_CASE_NAMES if name] + [
        HOT_COUNTRY,
        "Never Stored",
    ]
    return {
        "raw_snapshots": history,
        "watchlist": [{"country": name} for name in watchlist],
        "api_responses": _generate_responses(rng, watchlist),
        "landing_lines": _generate_landing_lines(rng, history),
        **_generate_loads(rng, history),
    }


def _generate_series(
    rng: Random, country: str | None, days: range, population: int
) -> list[dict]:
    rows = []
    cases = rng.choice([0, 3, 800])
    deaths = 0
    tests = 0
    for day_offset in days:
        if day_offset in (9, 10) or (
            days.start < day_offset < days.stop - 1 and rng.random() < 0.08
        ):
            continue
        if rng.random() < 0.75:
            cases += rng.choice([1, 2, 5, 9, 14, 22, 30, 400, -12, -cases // 2])
            deaths += rng.choice([0, 0, 1, 2, 3, -1])
            tests += rng.choice([0, 150, 3_000_000_000])
        recovered = cases // 2
        row = dict.fromkeys(MEASURES, 0) | {
            "cases": cases + rng.choice([0] * 8 + [0.5, -0.5]),
            "deaths": deaths,
            "recovered": recovered,
            "active": cases - deaths - recovered,
            "tests": tests,
            "cases_per_one_million": cases * 10**6 // population
            + rng.choice([0, 0, 1, 2]),
            "deaths_per_one_million": round(deaths * 10**6 / population, 2),
            "tests_per_one_million": tests // population,
        }
        non_null_measures = {
            name: value for name, value in row.items() if rng.random() > 0.04
        }
        noisy_population = rng.choice([population] * 12 + [population + 1, 0, None])
        is_boundary_day = day_offset in (days.start, days.stop - 1)
        rows.append(make_snapshot(day_offset, country, **non_null_measures))
        rows[-1]["population"] = population if is_boundary_day else noisy_population
    return rows


def _generate_history(rng: Random) -> list[dict]:
    rows = []
    for country in [*EDGE_CASE_NAMES, None, None]:
        days = range(rng.choice([0, 0, 4]), rng.choice([DAYS, DAYS, 41]))
        rows += _generate_series(
            rng, country, days, rng.choice([8_000, 125_000, 1_000_000])
        )
    # Add a rename chain with merges and splits: some date ranges are shared by two names.
    for index, start in enumerate([*range(11, 47, 3), 20, 23]):
        rows += _generate_series(
            rng, f"Link {index * 7 % 15}", range(start, start + 3), 4_321
        )
    for _ in range(4):
        rows += _generate_series(rng, HOT_COUNTRY, range(DAYS), 5_000_000)
    rows += [rows[-1]] * 120 + rng.sample(rows, 30)
    rows += [
        make_snapshot(None, EDGE_CASE_NAMES[4], cases=7),
        make_snapshot(None, None),
        make_snapshot(30, "One Day"),
    ]
    rng.shuffle(rows)
    return rows


def _generate_responses(rng: Random, watchlist: list[str]) -> list[dict]:
    def make_valid_response(country: str, day_offset: int, attempt: int) -> dict:
        response_body = body(
            "Renamed" if country == "Never Stored" else country,
            cases=day_offset * 10 + rng.choice([0, 0.5, attempt]),
            deaths=rng.choice([None, 3, " 4 ", "5e0"]),
            tests=rng.choice([0, 4e9]),
            continent=rng.choice(["North", "South", "Île", None, 7]),
            notes=rng.choice([{"cases": "n/a"}, [1], True, "two\nlines"]),
        )
        return make_response(country, day_offset, attempt, response_body)

    def make_invalid_response(country: str, day_offset: int, attempt: int) -> dict:
        response_body, status = rng.choice(
            [(rng.choice(_BAD_BODIES), 200), (None, None), (body(country), 503)]
            + [
                (body(country, without="tests", Tests=1), 200),
                (body(7, active=[1]), 200),
            ]
            + [(body(country, cases=rng.choice(_BAD_FIELDS)), 200)]
        )
        return make_response(country, day_offset, attempt, response_body, status)

    rows = []
    scenarios = [
        "pass",
        "cut pass",
        "pass pass",
        "fail fail",
        "pass fail",
        "fail cut pass",
    ]
    for day_offset, outcomes in enumerate(scenarios, start=DAYS - 4):
        for attempt, outcome in enumerate(outcomes.split(), start=1):
            for index, country in enumerate(
                watchlist[:4] if outcome == "cut" else watchlist
            ):
                response_factory = (
                    make_invalid_response
                    if outcome == "fail" and index % 3
                    else make_valid_response
                )
                rows.append(response_factory(country, day_offset, attempt))
            rows.append(
                rng.choice([make_valid_response, make_invalid_response])(
                    "Unlisted", day_offset, attempt
                )
            )
    return rows + rng.sample(rows, 25)


def _generate_landing_lines(rng: Random, history: list[dict]) -> list[dict]:
    def sample_lines(day_offset: int, count: int, **overrides: str) -> list[str]:
        return [
            make_csv_line(
                row | {"snapshot_date": day(day_offset)} | overrides,
                rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            )
            for row in rng.sample(history, count)
        ]

    malformed_lines = [
        "",
        f"{day(4)},Short,1",
        sample_lines(4, 1)[0] + ",1",
        f'{day(4)},"Open' + "," * 15,
    ]
    bad_date_lines = [
        sample_lines(5, 1, snapshot_date=text)[0]
        for text in ("", "2025-02-30", str(day(6)))
    ]
    bad_number_lines = [
        sample_lines(6, 1, tests=text, population="x")[0] for text in _BAD_FIELDS
    ]
    file_contents = [
        (2, sample_lines(2, 200)),
        (2, []),
        (3, []),
        (4, sample_lines(4, 3) + malformed_lines),
        (5, sample_lines(5, 4)),
        (5, bad_date_lines),
        (6, bad_number_lines),
        (7, [*sample_lines(7, 2), ""]),
        (DAYS + 5, sample_lines(DAYS + 5, 6, cases=" 1.5e2 ")),
    ]
    return [
        row
        for file_id, (day_offset, lines) in enumerate(file_contents, start=10**10)
        for row in make_landing_file(file_id, day_offset, *lines)
    ]


def _generate_loads(rng: Random, history: list[dict]) -> dict[str, list[dict]]:
    # Each tuple is (day offset, hour, row count for that day, day offsets of wrong-day rows).
    loads = [
        (0, 5, 6, []),
        (9, 1, 12, []),
        (20, 3, 4, []),
        (20, 2, 30, []),
        (21, 4, 9, []),
        (21, 4, 5, []),
        (30, 1, 8, []),
        (30, 2, 8, [31]),
        (31, 1, 5, [None]),
        (35, 1, 0, []),
        (DAYS - 1, 7, 10, []),
        (DAYS + 2, 6, 15, []),
    ]
    runs = []
    rows = [{"load_id": 999, **make_snapshot(40, "Unknown Load", cases=1)}]
    for load_id, (day_offset, hour, row_count, wrong_days) in enumerate(loads, start=1):
        runs.append(make_load_run(load_id, day_offset, hour))
        load_rows = [
            row | {"snapshot_date": day(day_offset)}
            for row in rng.sample(history, row_count)
        ]
        load_rows += [make_snapshot(wrong_day, "Stray") for wrong_day in wrong_days]
        rows += [{"load_id": load_id, **row} for row in load_rows]
    # One load leaves its day with only a null country, and the other introduces a new country.
    for load_id, day_offset, country in ((50, 44, None), (51, 45, "Newcomer")):
        runs.append(make_load_run(load_id, day_offset, 9))
        rows.append({"load_id": load_id, **make_snapshot(day_offset, country, cases=5)})
    return {"load_runs": runs, "load_rows": rows}
