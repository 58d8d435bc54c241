"""Test sketches against exact results, with enough synthetic countries to force approximation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.analytics import sketches
from tests.support import day, make_history_df, collect_sorted_rows, make_snapshot

ROWS = 300_000


@pytest.fixture
def history(spark):
    """Build six days of history spanning two months.

    Three countries account for 33%, 2% and 0.9% of the rows; the rest are rare.
    """
    country = F.expr(
        "CASE WHEN id % 1000 < 330 THEN 'Hot' WHEN id % 1000 < 350 THEN ''"
        " WHEN id % 1000 < 359 THEN 'Warm' ELSE concat('霧', id % 70001) END"
    )
    return spark.range(ROWS).select(
        F.date_add(F.lit(day(0)), (F.col("id") / 50_000).cast("int")).alias(
            "snapshot_date"
        ),
        country.alias("country"),
        F.greatest(F.hash("id"), F.lit(0)).alias("deaths_per_one_million"),
    )


def test_merged_sketches_estimate_distinct_countries_within_tolerance(history):
    pdf = history.toPandas().astype(str)

    estimates = sketches.countries_reporting(
        sketches.daily_country_sketches(history)
    ).collect()

    assert len(estimates) == 6 + 2 + 1
    for grain, period, row_count, estimate in estimates:
        period_pdf = (
            pdf if grain == "all" else pdf[pdf.snapshot_date.str.startswith(period)]
        )
        assert row_count == len(period_pdf)
        assert estimate == pytest.approx(period_pdf.country.nunique(), rel=0.05)


def test_country_count_includes_empty_string_and_excludes_null(spark):
    history_df = make_history_df(
        spark, make_snapshot(0, ""), make_snapshot(0, None), make_snapshot(None, "A")
    )
    estimates_df = sketches.countries_reporting(
        sketches.daily_country_sketches(history_df)
    )
    assert (
        collect_sorted_rows(estimates_df, "row_count", "countries_estimate")
        == [(1, 1)] * 3
    )


def test_daily_quantiles_are_observed_values_within_rank_tolerance(history):
    pdf = history.toPandas()

    for (
        snapshot_date,
        country_count,
        *estimates,
    ) in sketches.estimate_mortality_quantiles(history).collect():
        rates = pdf[
            pdf.snapshot_date == snapshot_date
        ].deaths_per_one_million.to_numpy()
        assert country_count == len(rates)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in rates
            assert (
                np.mean(rates < estimate) - 0.01
                <= quantile
                <= np.mean(rates <= estimate) + 0.01
            )


def test_heavy_hitters_include_two_percent_and_exclude_below_one_percent(history):
    assert collect_sorted_rows(sketches.find_heavy_hitter_countries(history)) == [
        ("", pytest.approx(0.02 * ROWS, abs=0.002 * ROWS), ROWS),
        ("Hot", pytest.approx(0.33 * ROWS, abs=0.002 * ROWS), ROWS),
    ]
