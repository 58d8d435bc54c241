"""Predict daily case count updates to distinguish expected reporting gaps from stale sources."""

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.dates import today
from tallyhouse.learning.training import train, vectorize_features
from tallyhouse.models.snapshots import (
    SNAPSHOT_KEY,
    country_window,
    lag_by_days,
    get_latest_date,
)
from tallyhouse.sources.scratch import materialize

# Pseudocount added to each outcome to keep log odds finite if a country always or never updates.
_SMOOTHING = 0.1


def _update_log_odds(window: WindowSpec, num_rows: int) -> Column:
    """Return the smoothed log odds of an update over the preceding ``num_rows`` rows."""
    lookback_window = window.rowsBetween(-num_rows, -1)
    num_updated, num_unchanged = (
        F.count_if(outcome).over(lookback_window) + _SMOOTHING
        for outcome in (F.col("updated"), ~F.col("updated"))
    )
    return F.ln(num_updated / num_unchanged)


def score_latest_days(
    snapshots: DataFrame, model_path: str, days: int = 7
) -> DataFrame:
    """Return the update ``probability`` and actual outcome for each of the last ``days`` days.

    A single logistic regression is trained on earlier dates across all countries and saved to
    ``model_path``, which must not already exist. Its features measure how often the country updated
    on the same weekday, in the last week and in the last four weeks. To avoid data leakage, they
    use only dates before the row's own.
    """
    scoring_start_date = (get_latest_date(snapshots) or today()) - timedelta(
        days=days - 1
    )
    weekday_window = Window.partitionBy("country_id", F.weekday("snapshot_date"))
    features = [
        _update_log_odds(weekday_window.orderBy("snapshot_date"), 6),
        _update_log_odds(country_window(), 7),
        _update_log_odds(country_window(), 28),
    ]
    outcomes = snapshots.select(
        *SNAPSHOT_KEY, (F.col("cases") != lag_by_days("cases", 1)).alias("updated")
    )
    examples = materialize(
        outcomes.dropna().withColumn("features", F.array(features)), "habits"
    )

    in_scoring_period = F.col("snapshot_date") >= scoring_start_date
    training_examples = examples.filter(~in_scoring_period).withColumn(
        "label", F.col("updated").cast("double")
    )
    estimator = LogisticRegression(regParam=1e-4, tol=1e-4)
    model = train(estimator, training_examples, len(features), [0.0, 1.0], model_path)
    return model.transform(
        vectorize_features(examples.filter(in_scoring_period))
    ).select(
        *SNAPSHOT_KEY, "updated", vector_to_array("probability")[1].alias("probability")
    )
