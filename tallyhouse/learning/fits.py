"""Descriptive models of growth rates and the lagged relationship between cases and deaths."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import iso_weekday, month_label
from tallyhouse.models.snapshots import (
    country_range_window,
    lag_by_days,
    with_count_deltas,
)
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.operators.least_squares import fit_least_squares
from tallyhouse.sources.tables import create_local_df

_SUNDAY = 7


def fit_monthly_growth(snapshots: DataFrame, min_points: int = 3) -> DataFrame:
    """Fit a log-linear trend to active cases for each country and month."""
    log_active = F.ln("active")
    day = F.dayofmonth("snapshot_date")
    has_variance = F.min("active") != F.max("active")
    slope = F.when(has_variance, F.regr_slope(log_active, day)).otherwise(0.0)
    return (
        snapshots.filter("active > 0")
        .groupBy("country_id", F.trunc("snapshot_date", "month").alias("year_month"))
        .agg(
            F.count("*").alias("points"),
            F.round(slope, 6).alias("daily_growth"),
            F.when(has_variance, F.round(F.regr_r2(log_active, day), 6)).alias(
                "r_squared"
            ),
            F.exp(F.avg(log_active) + slope * (F.max(day) - F.avg(day))).alias(
                "fitted_active"
            ),
        )
        .filter(F.col("points") >= min_points)
        .withColumn("year_month", month_label("year_month"))
    )


def case_death_lag(
    snapshots: DataFrame, max_lag: int = 21, min_pairs: int = 20
) -> DataFrame:
    """Find the lag in days at which new deaths correlate best with new cases, per country.

    A window collects the deaths following each snapshot, which avoids a self-join and any shuffle
    beyond the one that orders the series. Near ties go to the shorter lag.
    """
    deaths_struct = F.when(
        F.isnotnull("new_deaths"),
        F.struct(
            F.col("snapshot_date").alias("later_date"),
            F.col("new_deaths").alias("later"),
        ),
    )
    following_deaths = F.collect_list(deaths_struct).over(
        country_range_window().rangeBetween(0, max_lag)
    )
    pairs = (
        with_count_deltas(snapshots, "cases", "deaths")
        .withColumn("following", following_deaths)
        .filter("new_cases IS NOT NULL")
        .select("country_id", "snapshot_date", "new_cases", F.inline("following"))
    )
    has_variance = (F.min("new_cases") != F.max("new_cases")) & (
        F.min("later") != F.max("later")
    )
    # Computed manually because ``corr`` raises on a zero-variance column in ANSI mode.
    correlation = F.try_divide(
        F.covar_pop("new_cases", "later"),
        F.stddev_pop("new_cases") * F.stddev_pop("later"),
    )
    lag_correlations = (
        pairs.groupBy(
            "country_id", F.datediff("later_date", "snapshot_date").alias("lag_days")
        )
        .agg(
            F.count("*").alias("pairs"),
            F.when(has_variance, correlation).alias("correlation"),
        )
        .filter((F.col("pairs") >= min_pairs) & F.isnotnull("correlation"))
    )
    return latest_per_key(
        lag_correlations,
        ["country_id"],
        [F.round("correlation", 6), -F.col("lag_days")],
    )


def regress_deaths_on_cases(snapshots: DataFrame, num_weeks: int = 4) -> DataFrame:
    """Regress weekly deaths on current and lagged weekly cases, all per million people.

    Each training example is a country's Sunday snapshot with a non-null label and features.
    Returns one row per term, or no rows if the fit has no unique solution.
    """
    sunday_snapshots = snapshots.filter(
        iso_weekday("snapshot_date") == _SUNDAY
    ).withColumns(
        {name: F.when(F.col(name) > 0, F.col(name)) for name in ("cases", "population")}
    )

    def compute_weekly_rate(metric: str, weeks_ago: int) -> Column:
        delta = lag_by_days(metric, 7 * weeks_ago) - lag_by_days(
            metric, 7 * (weeks_ago + 1)
        )
        return delta * 1e6 / F.col("population")

    feature_cols = [f"cases_week_{week}" for week in range(num_weeks)]
    examples = sunday_snapshots.select(
        compute_weekly_rate("deaths", 0).alias("deaths_week_0"),
        *(
            compute_weekly_rate("cases", week).alias(name)
            for week, name in enumerate(feature_cols)
        ),
    )
    fit = fit_least_squares(examples.dropna(), "deaths_week_0", feature_cols)
    terms = {"intercept": fit.intercept, **fit.coefficients} if fit else {}
    return create_local_df(
        snapshots.sparkSession,
        [(term, coefficient, fit.examples) for term, coefficient in terms.items()],
        "term string, coefficient double, examples bigint",
    )
