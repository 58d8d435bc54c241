from tallyhouse.quality import measures
from tests.support import day, make_history_df, collect_sorted_rows, make_snapshot


def test_profile_counts_overflows_after_rounding(spark):
    boundary_values = [
        "9223372036854775807.4",
        "9223372036854775807.5",
        "-9223372036854775808.5",
    ]
    history_df = make_history_df(
        spark,
        *(
            make_snapshot(0, "A", cases=value, cases_per_one_million=value)
            for value in boundary_values
        ),
        *(
            make_snapshot(0, "A", one_case_per_people=value)
            for value in ("2147483647.5", "-2147483648.4")
        ),
    )

    overflow_df = measures.profile_measures(history_df).filter("overflow_count > 0")

    assert collect_sorted_rows(
        overflow_df, "measure_name", "overflow_count", "fraction_count"
    ) == [
        ("cases", 2, 3),
        ("one_case_per_people", 1, 2),
    ]


def test_rules_use_full_decimal_precision_and_handle_large_values(spark):
    def make_measures(cases, active, rate, population):
        return {
            "cases": cases,
            "deaths": 0.1,
            "recovered": 0.2,
            "active": active,
            "cases_per_one_million": rate,
            "population": population,
        }

    history_df = make_history_df(
        spark,
        make_snapshot(0, "On the limit", **make_measures(121, 120.7, 13.1, 10**7)),
        make_snapshot(
            1,
            "Just beyond",
            **make_measures(1, "0.7000000001", "1001.0000000001", 1_000),
        ),
        make_snapshot(2, "Huge", **make_measures(10**27, 1, 10**27, 10**27)),
    )

    report_df = measures.rule_report(history_df).filter(
        "rule_name IN ('active_balance', 'cases_rate')"
    )

    assert [row[2:] for row in collect_sorted_rows(report_df)] == [(1, 0)] * 2 + [
        (1, 1)
    ] * 4
