"""Estimate recovered and active cases for countries that never report them.

Active cases are mostly recent, and a few of them are critical. The share of survivors who are still
active cases is therefore modelled as a linear function of the shares of cases from the last one to
four weeks and the share that is critical. The model is trained on countries that report recoveries.
It uses robust regression because some countries leave many of their cases unresolved.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import clamp
from tallyhouse.learning.training import train, vectorize_features
from tallyhouse.models.snapshots import SNAPSHOT_KEY, country_range_window
from tallyhouse.sources.scratch import materialize

_LOOKBACK_DAYS = (7, 14, 21, 28)
# Hold out one in N reporting countries from training to measure prediction error.
_HOLDOUT_MODULUS = 5
# One share per lookback window, the critical share, and a missing-history indicator.
_NUM_FEATURES = len(_LOOKBACK_DAYS) + 2


def _trailing_window(days: int) -> WindowSpec:
    return country_range_window().rangeBetween(-days, Window.currentRow)


def _recent_case_share(days: int) -> Column:
    """Return the share of cases added in the last ``days``, extrapolated if history is shorter."""
    observed_days = F.datediff(
        "snapshot_date", F.first("snapshot_date").over(_trailing_window(days))
    )
    new_case_share = 1 - F.first("cases").over(_trailing_window(days)) / F.col("cases")
    return F.try_divide(new_case_share * days, observed_days)


def _build_examples(snapshots: DataFrame) -> DataFrame:
    """Build ``features`` for each snapshot with cases, and a ``label`` if it reports recoveries."""
    share_exprs = {f"share_{days}": _recent_case_share(days) for days in _LOOKBACK_DAYS}
    # Use a 7-day rolling average because critical case counts are so small.
    critical_per_100 = (
        100 * F.avg("critical").over(_trailing_window(6)) / F.col("cases")
    )
    max_recovered = F.max("recovered").over(Window.partitionBy("country_id"))
    raw_features = (
        snapshots.withColumn("most_recovered", max_recovered)
        .filter("cases > 0")
        .withColumns({**share_exprs, "critical_per_100": critical_per_100})
    )
    # Impute a null share from the next wider window. The last feature flags when all are null.
    share_cols, zero = list(share_exprs), F.lit(0.0)
    features = F.array(
        *(F.coalesce(*share_cols[index:], zero) for index in range(len(share_cols))),
        F.coalesce("critical_per_100", zero),
        F.isnull(share_cols[-1]).cast("double"),
    )
    survivors = F.greatest(F.col("cases") - F.coalesce("deaths", F.lit(0)), F.lit(0))
    return raw_features.select(
        *SNAPSHOT_KEY,
        "cases",
        "deaths",
        "most_recovered",
        survivors.alias("survivors"),
        F.transform(features, lambda feature: clamp(feature, 0.0, 1.0)).alias(
            "features"
        ),
        clamp(1 - F.try_divide("recovered", survivors), 0.0, 1.0).alias("label"),
    )


def estimate_recoveries(snapshots: DataFrame, model_path: str) -> DataFrame:
    """Estimate recovered and active cases for countries that never report recoveries.

    Returns one row per snapshot with cases. ``estimated_recovered`` and ``estimated_active`` sum to
    the non-fatal cases. ``margin`` is the 90th percentile absolute error on holdout countries,
    scaled to a number of people.
    """
    examples = materialize(_build_examples(snapshots), "open-shares")
    labelled_examples = examples.filter("most_recovered > 0 AND label IS NOT NULL")
    is_holdout = F.pmod(F.xxhash64("country_id"), _HOLDOUT_MODULUS) == 0
    estimator = LinearRegression(loss="huber", epsilon=1.1, tol=1e-4)
    model = train(
        estimator,
        labelled_examples.filter(~is_holdout),
        _NUM_FEATURES,
        [0.0, 1.0],
        model_path,
    )

    active_share = clamp(F.col("prediction"), 0.0, 1.0)
    p90_error = F.percentile_approx(
        F.abs(active_share - F.col("label")), 0.9, accuracy=200
    )
    holdout_error = (
        model.transform(vectorize_features(labelled_examples.filter(is_holdout)))
        .agg(p90_error)
        .scalar()
    )
    estimated_active = F.round(active_share * F.col("survivors")).cast("bigint")
    return model.transform(
        vectorize_features(examples.filter("most_recovered IS NULL"))
    ).select(
        *SNAPSHOT_KEY,
        "cases",
        "deaths",
        (F.col("survivors") - estimated_active).alias("estimated_recovered"),
        estimated_active.alias("estimated_active"),
        F.ceil(holdout_error * F.col("survivors")).alias("margin"),
    )
