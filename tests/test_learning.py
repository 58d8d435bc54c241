"""Test fits against brute-force references and trained models against held-out data."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.analytics.timelines import repaired_cases
from tallyhouse.learning import (
    change_points,
    forecast,
    peers,
    queries,
    recoveries,
    updates,
)
from tallyhouse.models.snapshots import merge_snapshots, get_latest_date, read_snapshots
from tallyhouse.schema import RATES
from tallyhouse.sources.scratch import materialize
from tallyhouse.statements import statement
from tests.support import (
    day,
    make_history_df,
    collect_sorted_rows,
    run_sql,
    make_snapshot,
)


@pytest.fixture(scope="module")
def snapshots(spark, data_root):
    return materialize(read_snapshots(spark, f"{data_root}/sf0.1"), "snapshots")


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_dir, data_root):
    return odd_dir if request.param == "odd" else f"{data_root}/sf0.01"


def by_day(data_dir: str, measure: str) -> pd.DataFrame:
    """Query a measure in DuckDB and pivot to a row per calendar day and a column per country."""
    sql = f"SELECT snapshot_date, country_id, {measure}::DOUBLE FROM ({statement('snapshot_changes')})"
    pivoted = pd.DataFrame(run_sql(sql, data_dir)[1]).pivot(
        index=0, columns=1, values=2
    )
    return pivoted.set_axis(pd.to_datetime(pivoted.index)).asfreq("D")


def perturb_cases_from(snapshots, start_date):
    """Add deterministic noise to the case counts on or after ``start_date``."""
    noise = F.when(
        F.col("snapshot_date") >= start_date, F.pmod(F.hash("cases"), 99)
    ).otherwise(0)
    return snapshots.withColumn("cases", F.col("cases") + noise)


def test_day_index_matches_dense_matrix_iteration(spark, data_dir):
    new_cases = by_day(data_dir, "new_cases")
    new_cases = new_cases[new_cases >= 0].dropna(how="all")
    is_observed = new_cases.notna().astype(float)
    day_factors = pd.Series(1.0, new_cases.index)
    for _ in range(20):
        country_factors = (new_cases.sum() / (day_factors @ is_observed)).fillna(0)
        day_factors = (new_cases.sum(axis=1) / (is_observed @ country_factors)).fillna(
            0
        )

    dates, *actual = zip(
        *collect_sorted_rows(queries.like_for_like_day_index(spark, data_dir)),
        strict=True,
    )

    assert list(dates) == list(new_cases.index.date)
    expected = [is_observed.sum(axis=1), new_cases.sum(axis=1), day_factors]
    np.testing.assert_allclose(actual, expected, rtol=1e-10)


def test_deaths_regression_matches_numpy(spark, data_dir):
    cases, deaths, population = (
        by_day(data_dir, name).asfreq("W-SUN")
        for name in ("cases", "deaths", "population")
    )
    deltas = [
        deaths.diff(),
        *(cases[cases > 0].diff().shift(week) for week in range(4)),
    ]
    matrix = np.column_stack(
        [(delta * 1e6 / population[population > 0]).values.ravel() for delta in deltas]
    )
    matrix = matrix[~np.isnan(matrix).any(axis=1)]
    expected = np.linalg.lstsq(
        np.c_[matrix[:, 1:], np.ones(len(matrix))], matrix[:, 0]
    )[0]

    terms = collect_sorted_rows(queries.deaths_from_cases_regression(spark, data_dir))

    names = [f"cases_week_{week}" for week in range(4)] + ["intercept"]
    assert [(term, num_samples) for term, _, num_samples in terms] == [
        (n, len(matrix)) for n in names
    ]
    assert [coefficient for _, coefficient, _ in terms] == pytest.approx(expected)


def test_similar_countries_match_brute_force_within_tolerance(spark, data_dir):
    weekly_cases = by_day(data_dir, "new_cases").clip(lower=0).resample("W-SUN").sum()
    unit_vectors = (weekly_cases / np.linalg.norm(weekly_cases, axis=0)).dropna(axis=1)
    similarities = unit_vectors.T @ unit_vectors

    pairs = queries.similar_countries(spark, data_dir).collect()

    assert sorted(row.country_id for row in pairs) == sorted(
        [*unit_vectors.columns] * 5
    )
    for country, neighbour, similarity in pairs:
        candidate_scores = similarities[country].drop(country)
        assert similarity == pytest.approx(candidate_scores[neighbour])
        assert similarity >= candidate_scores.nlargest(5).min() - 0.01


def test_downward_revision_is_averaged_with_previous_value(spark):
    counts = [10, 14, None, 12, 20]
    history_df = make_history_df(
        spark, *(make_snapshot(n, "A", cases=c) for n, c in enumerate(counts))
    )

    repaired = collect_sorted_rows(repaired_cases(merge_snapshots(history_df)))

    assert [row[2:] for row in repaired] == [(10, 10), (14, 13), (12, 13), (20, 20)]


def test_clusters_outperform_quintiles_and_are_independent_of_partitioning(
    snapshots, site
):
    clusters_df = peers.cluster_countries(snapshots, site.warehouse)

    clusters_pdf = clusters_df.toPandas().sort_values(
        ["log_cases", "country_id"], ignore_index=True
    )
    features = clusters_pdf[["log_cases", "log_deaths", "log_tests"]]

    def compute_inertia(labels):
        return (
            (features - features.groupby(labels).transform("mean")) ** 2
        ).values.sum()

    assert compute_inertia(clusters_pdf.cluster_id) < compute_inertia(
        clusters_pdf.index * 5 // len(clusters_pdf)
    )
    centroids = features.groupby(clusters_pdf.cluster_id).mean().values
    nearest = np.linalg.norm(features.values[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert np.mean(nearest == clusters_pdf.cluster_id) > 0.95
    assert site.warehouse.table("cluster_centres").count() == len(centroids) == 5
    reclustered_df = peers.cluster_countries(snapshots.repartition(3), site.warehouse)
    assert collect_sorted_rows(reclustered_df) == collect_sorted_rows(clusters_df)


def test_one_cluster_per_distinct_profile_when_fewer_profiles_than_clusters(
    spark, site
):
    rates = {"A": 0, "B": 0, "C": 50, "Negative": -1, "Unknown": None}
    rows = (
        make_snapshot(0, name, **dict.fromkeys(RATES, rate))
        for name, rate in rates.items()
    )

    clusters_df = peers.cluster_countries(
        merge_snapshots(make_history_df(spark, *rows)), site.warehouse
    )

    assert collect_sorted_rows(clusters_df, "country_id", "cluster_id") == [
        ("A", 0),
        ("B", 0),
        ("C", 1),
    ]


def test_forecast_outperforms_naive_baseline_without_data_leakage(snapshots, tmp_path):
    origin = get_latest_date(snapshots) - forecast.WEEK

    backtest_df = forecast.backtest_latest_week(snapshots, str(tmp_path / "model"))
    perturbed_df = forecast.forecast_week(
        perturb_cases_from(snapshots, origin + timedelta(days=1)),
        origin,
        str(tmp_path / "blind"),
    )

    log_cases = np.log1p(backtest_df.toPandas().set_index("country_id").sort_index())
    errors = log_cases.sub(log_cases.actual_cases, axis=0).abs().mean()
    assert errors.predicted_cases < 0.95 * errors.last_week_cases
    perturbed_predictions = [
        predicted for _, _, predicted in collect_sorted_rows(perturbed_df)
    ]
    np.testing.assert_allclose(
        np.log1p(perturbed_predictions), log_cases.predicted_cases, equal_nan=False
    )


def test_update_classifier_is_accurate_without_data_leakage(snapshots, tmp_path):
    scored_df = updates.score_latest_days(snapshots, str(tmp_path / "model"))
    perturbed_df = updates.score_latest_days(
        perturb_cases_from(snapshots, get_latest_date(snapshots)),
        str(tmp_path / "blind"),
    )

    labels, probabilities = np.array(
        [row[2:] for row in collect_sorted_rows(scored_df)]
    ).T
    assert np.mean((probabilities - labels) ** 2) < 0.3 * labels.var()
    np.testing.assert_allclose(
        [row[3] for row in collect_sorted_rows(perturbed_df)], probabilities, atol=1e-6
    )


def test_held_out_recovery_estimates_are_accurate_with_calibrated_margin(
    snapshots, tmp_path
):
    is_training = F.pmod(F.hash("country_id"), 4) > 0
    masked_df = snapshots.withColumn(
        "recovered", F.when(is_training, F.col("recovered"))
    )

    estimates_df = recoveries.estimate_recoveries(masked_df, str(tmp_path / "model"))

    labels_df = snapshots.where("recovered > 0").select(
        "country_id", "snapshot_date", "recovered"
    )
    pdf = estimates_df.join(labels_df, ["country_id", "snapshot_date"]).toPandas()
    errors = (pdf.estimated_recovered - pdf.recovered).abs()
    rates = pdf.recovered / pdf.cases
    assert (errors / pdf.cases).median() < 0.5 * (rates - rates.median()).abs().median()
    assert 0.85 < np.mean(errors <= pdf.margin) < 0.95
    assert pdf[["estimated_recovered", "estimated_active"]].values.min() >= 0


@pytest.mark.parametrize(
    "query",
    [
        queries.country_profile_clusters,
        queries.next_week_case_forecast,
        queries.source_update_classifier,
    ],
)
def test_predictions_are_finite_and_non_negative_on_edge_cases(spark, odd_dir, query):
    predictions = query(spark, odd_dir).toPandas().iloc[:, -1]
    assert (
        len(predictions) and np.isfinite(predictions).all() and predictions.min() >= 0
    )


def test_detects_injected_change_points_without_false_positives(spark):
    rng = np.random.default_rng(0)
    days = np.arange(120)
    steady = rng.poisson(200 * np.exp(0.01 * days + rng.normal(0, 0.2, 120))).cumsum()
    peaked = rng.poisson(2_000 * np.exp(-0.05 * abs(days - 50))).cumsum()
    case_series = {
        "Steady": steady,
        "Backlog": steady + 20_000 * (days >= 60),
        "Weekly": steady[days // 7 * 7],
        "Peaked": peaked,
        "Goes Weekly": steady[np.where(days < 70, days, days // 7 * 7)],
        "One Day": steady[:1],
    }
    rows = (
        make_snapshot(n, name, cases=c)
        for name in case_series
        for n, c in enumerate(case_series[name])
    )

    segments_df = change_points.trend_segments(
        merge_snapshots(make_history_df(spark, *rows))
    )

    changes = collect_sorted_rows(
        segments_df.where("segment_no > 1"), "country_id", "change", "start_date"
    )
    assert [row[:2] for row in changes] == [
        ("Goes Weekly", "rhythm"),
        ("Peaked", "growth"),
    ]
    assert (
        abs((changes[0][2] - day(70)).days) <= 3
        and abs((changes[1][2] - day(50)).days) <= 3
    )
    slopes = collect_sorted_rows(
        segments_df.where("country_id = 'Peaked'"), "daily_growth"
    )
    assert [slope for (slope,) in slopes] == pytest.approx([-0.05, 0.05], abs=0.005)


def test_segments_cover_each_non_null_snapshot_exactly_once(spark, data_dir):
    segments_pdf = (
        queries.trend_change_points(spark, data_dir)
        .toPandas()
        .sort_values("segment_no")
    )

    non_null_counts = by_day(data_dir, "cases").count()
    per_country = segments_pdf.groupby("country_id")
    assert (
        per_country.snapshots.sum().to_dict()
        == non_null_counts[non_null_counts > 0].to_dict()
    )
    subsequent_pdf = segments_pdf.assign(
        previous_end=per_country.end_date.shift()
    ).query("segment_no > 1")
    assert (subsequent_pdf.start_date > subsequent_pdf.previous_end).all()
