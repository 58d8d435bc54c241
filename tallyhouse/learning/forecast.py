"""Forecast next week's new cases with a week-on-week growth model pooled across countries."""

from datetime import date, timedelta
from itertools import pairwise

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import today
from tallyhouse.functions.numbers import clamp
from tallyhouse.learning.training import train, vectorize_features
from tallyhouse.models.snapshots import SNAPSHOT_KEY, lag_by_days, get_latest_date
from tallyhouse.sources.scratch import materialize

WEEK = timedelta(days=7)

# Log growth beyond this limit mostly reflects backlogs and revisions. Clamping these outliers keeps
# the least-squares fit near the median, which minimizes absolute error.
_MAX_ABS_GROWTH = 1.0


def _weekly_cases(weeks_ago: int) -> Column:
    """Return new cases for the week that ended ``weeks_ago`` weeks earlier, floored at zero."""
    delta = lag_by_days("cases", 7 * weeks_ago) - lag_by_days(
        "cases", 7 * (weeks_ago + 1)
    )
    return F.when(delta < 0, 0).otherwise(delta)


def _clamp_growth(growth: Column) -> Column:
    return clamp(growth, -_MAX_ABS_GROWTH, _MAX_ABS_GROWTH)


def forecast_week(
    snapshots: DataFrame, cutoff_date: date, model_path: str
) -> DataFrame:
    """Forecast ``predicted_cases`` for the week after ``cutoff_date``, using no later data.

    Every country with non-null ``last_week_cases`` gets a forecast. The model is trained on all
    earlier weeks and saved to ``model_path``, which must not already exist.
    """
    snapshot_date = F.col("snapshot_date")
    weekly_snapshots = snapshots.filter(
        (snapshot_date <= cutoff_date)
        & (F.weekday(snapshot_date) == cutoff_date.weekday())
    )

    # New cases for next week, last week and the three weeks before that.
    weekly_deltas = F.array(*(_weekly_cases(weeks_ago) for weeks_ago in range(-1, 4)))
    log_cases = [F.log1p(F.col("gains")[index]) for index in range(5)]
    next_growth, *lagged_growth = (
        newer - older for newer, older in pairwise(log_cases)
    )
    last_week_cases = F.col("gains")[1]
    # A country with no new cases nearly always stays at zero. Its features are all zero and the
    # model has no intercept, so its forecast is zero.
    features = [
        F.coalesce(F.when(last_week_cases > 0, feature), F.lit(0.0))
        for feature in (
            F.lit(1.0),
            log_cases[1],
            lagged_growth[0],
            *map(_clamp_growth, lagged_growth),
        )
    ]
    examples = materialize(
        weekly_snapshots.withColumn("gains", weekly_deltas)
        .filter(last_week_cases.isNotNull())
        .select(
            *SNAPSHOT_KEY,
            last_week_cases.alias("last_week_cases"),
            F.array(features).alias("features"),
            _clamp_growth(next_growth).alias("label"),
        ),
        "weeks",
    )
    estimator = LinearRegression(fitIntercept=False, regParam=1e-3, solver="normal")
    training_examples = examples.filter("label IS NOT NULL")
    model = train(estimator, training_examples, len(features), [-0.1, 0.1], model_path)

    predicted_cases = F.expm1(F.log1p("last_week_cases") + F.col("prediction"))
    return model.transform(
        vectorize_features(examples.filter(snapshot_date == cutoff_date))
    ).select(
        "country_id",
        "last_week_cases",
        F.greatest(predicted_cases, F.lit(0.0)).alias("predicted_cases"),
    )


def backtest_latest_week(snapshots: DataFrame, model_path: str) -> DataFrame:
    """Forecast the latest week from earlier data and join ``actual_cases`` for comparison."""
    latest_date = get_latest_date(snapshots) or today()
    actuals = (
        snapshots.filter(F.col("snapshot_date").isin(latest_date - WEEK, latest_date))
        .select(*SNAPSHOT_KEY, _weekly_cases(0).alias("actual_cases"))
        .filter(F.col("snapshot_date") == latest_date)
    )
    return (
        forecast_week(snapshots, latest_date - WEEK, model_path)
        .join(actuals, "country_id", "left")
        .select("country_id", "last_week_cases", "actual_cases", "predicted_cases")
    )
