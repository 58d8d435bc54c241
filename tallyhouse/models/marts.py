"""The reporting marts. Ratios are fractions rounded to four decimal places, not percentages."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.dates import is_in_dates
from tallyhouse.functions.numbers import to_decimal_count, safe_ratio
from tallyhouse.models.star import FACT_COUNTS, series_order
from tallyhouse.operators.joins import MAX_BROADCAST_ROWS
from tallyhouse.operators.lookback import apply_lookback_window
from tallyhouse.operators.ranking import rank_descending
from tallyhouse.operators.windows import changes, with_moving_averages
from tallyhouse.sources.scratch import materialize

TREND_SNAPSHOTS = 7

_PER_MILLION_RATES = (
    "cases_per_one_million",
    "deaths_per_one_million",
    "tests_per_one_million",
)
_TOTALS = ("cases", "deaths", "recovered", "active", "tests")
_SUMMED_DELTAS = ("new_cases", "new_deaths")


def get_latest_fact_rows(fact_df: DataFrame, country_dim: DataFrame) -> DataFrame:
    """Return the fact rows for each country's latest snapshot date, joined to its population.

    Nearly all fall on the overall latest date. Earlier dates are pre-filtered to the countries
    that last reported then, so the join shuffles about one day of facts at any dimension size.
    """
    last_dates_df = country_dim.withColumnRenamed("last_snapshot_date", "date_id")
    date_counts = dict(last_dates_df.groupBy("date_id").count().dropna().collect())
    candidates_df = fact_df.filter(is_in_dates("date_id", date_counts))
    if (
        len(date_counts) > 1
        and sum(date_counts.values()) - date_counts[max(date_counts)]
        <= MAX_BROADCAST_ROWS
    ):
        is_current = F.col("date_id") == max(date_counts)
        key_hash = F.xxhash64("country_id", "date_id")
        inactive_keys_df = F.broadcast(
            last_dates_df.filter(~is_current).select(key_hash.alias("stop"))
        )
        candidates_df = candidates_df.filter(
            is_current | key_hash.isin(inactive_keys_df)
        )
    return candidates_df.join(
        last_dates_df, ["country_id", "date_id"]
    ).withColumnRenamed("date_id", "snapshot_date")


def country_latest(fact_df: DataFrame, country_dim: DataFrame) -> DataFrame:
    """Return each country's latest totals, four ratios, and ranks by cases and by mortality.

    Countries that stopped reporting keep their last reported values. Nulls rank first.
    """
    base_cols = ["country_id", "snapshot_date", "population", *FACT_COUNTS]
    latest_df = materialize(
        get_latest_fact_rows(fact_df, country_dim).select(
            *base_cols, *_PER_MILLION_RATES
        ),
        "newest",
    )
    rank_cols = {
        "rank_cases": "cases",
        "rank_deaths_per_million": "deaths_per_one_million",
    }
    return rank_descending(latest_df, rank_cols).select(
        *base_cols,
        safe_ratio("deaths", "cases").alias("case_fatality_rate"),
        safe_ratio("recovered", "cases").alias("recovery_rate"),
        safe_ratio("cases", "tests").alias("test_positivity_rate"),
        safe_ratio("cases", "population").alias("pct_population_infected"),
        *_PER_MILLION_RATES,
        *rank_cols,
    )


def country_daily_trend(
    fact_df: DataFrame, date_dim: DataFrame, *, unique_keys: bool = False
) -> DataFrame:
    """Return deltas and their seven-snapshot moving averages for each fact row with a date.

    Deltas are recomputed from the counts in the same pass as the averages. This needs no extra
    shuffle and keeps each delta on the right row when a country has duplicate rows for a date.
    Setting ``unique_keys`` skips hot key detection, since unique keys rule out hot countries.
    """

    def add_trend_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        deltas_df = df.withColumns(changes(("cases", "deaths", "tests"), window))
        average_cols = {
            "new_cases_7d_avg": "new_cases",
            "new_deaths_7d_avg": "new_deaths",
        }
        return with_moving_averages(deltas_df, average_cols, window, TREND_SNAPSHOTS)

    counts_df = fact_df.select("date_id", "country_id", *FACT_COUNTS).filter(
        "date_id IS NOT NULL"
    )
    # The oldest delta in a moving average needs one extra row of lookback.
    trends_df = apply_lookback_window(
        counts_df,
        "country_id",
        series_order(counts_df),
        TREND_SNAPSHOTS,
        add_trend_columns,
        bounded=unique_keys,
    )
    # The date dimension has one row per day, so it is always small enough to broadcast.
    return trends_df.join(F.broadcast(date_dim), "date_id").select(
        F.col("date_id").alias("snapshot_date"),
        "year",
        "month",
        "year_month",
        "country_id",
        "cases",
        "deaths",
        "new_cases",
        "new_deaths",
        "new_tests",
        "new_cases_7d_avg",
        "new_deaths_7d_avg",
    )


def pooled_ratios() -> dict[str, Column]:
    """Return fatality and positivity as ratios of the ``total_*`` columns, not means of ratios."""
    return {
        "case_fatality_rate": safe_ratio("total_deaths", "total_cases"),
        "test_positivity_rate": safe_ratio("total_cases", "total_tests"),
    }


def global_daily_kpis(
    fact_df: DataFrame, *, stored: bool = False, unique_keys: bool = False
) -> DataFrame:
    """Return each day's reporting country count, summed totals and deltas, and pooled ratios.

    Deltas are sums of the per-country deltas, because differences between daily totals would jump
    whenever a country starts reporting or skips a day. A ``stored`` fact table is cheap to scan
    twice, once for sums and once for keys, so only the keys are shuffled. With ``unique_keys``
    it is scanned once and only the daily sums are shuffled.
    """
    sum_cols = {f"total_{name}": name for name in _TOTALS} | {
        name: name for name in _SUMMED_DELTAS
    }
    sum_exprs = [
        F.sum(to_decimal_count(source)).alias(name) for name, source in sum_cols.items()
    ]
    # Deduplicating the keys first lets a plain count replace a distinct count.
    if unique_keys:
        partials_df = fact_df.withColumns(
            {name: to_decimal_count(source) for name, source in sum_cols.items()}
        )
    elif stored:
        keys_df = fact_df.select("date_id", "country_id").distinct()
        partials_df = (
            fact_df.groupBy("date_id")
            .agg(*sum_exprs)
            .unionByName(keys_df, allowMissingColumns=True)
        )
    else:
        partials_df = fact_df.groupBy("date_id", "country_id").agg(*sum_exprs)
    totals_df = partials_df.groupBy(F.col("date_id").alias("snapshot_date")).agg(
        F.count("country_id").alias("countries_reporting"),
        *(F.sum(name).cast("decimal(29,0)").alias(name) for name in sum_cols),
    )
    return totals_df.withColumns(pooled_ratios())
