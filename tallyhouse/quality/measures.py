"""Profiling and consistency rules for the raw, unrounded measures."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.schema import COUNTS, MEASURES, PEOPLE_PER_EVENT
from tallyhouse.sources.tables import create_local_df


def profile_measures(history: DataFrame) -> DataFrame:
    """Profile each measure, including counts of values that staging would round or fail to cast."""
    # Pre-aggregating by value yields every statistic from one scan, and reduces the most frequent
    # values, such as zero and null, to one row per task before the shuffle.
    frequencies = (
        history.unpivot([], list(MEASURES), "measure_name", "value")
        .groupBy("measure_name", "value")
        .count()
    )
    name = F.col("measure_name")
    value = F.col("value")
    rounded = F.round(value)
    staged = (
        F.when(name.isin(*COUNTS), rounded.try_cast("bigint"))
        .when(name.isin(*PEOPLE_PER_EVENT), rounded.try_cast("int"))
        .otherwise(0)
    )
    conditions = {
        "null_count": value.isNull(),
        "zero_count": value == 0,
        "negative_count": value < 0,
        "fraction_count": value % 1 != 0,
        "overflow_count": value.isNotNull() & staged.isNull(),
    }
    profile = frequencies.groupBy("measure_name").agg(
        *(
            F.sum(F.when(condition, F.col("count"))).alias(metric)
            for metric, condition in conditions.items()
        ),
        F.count(value).alias("distinct_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    all_measures = create_local_df(
        history.sparkSession, zip(MEASURES), "measure_name string"
    )
    return all_measures.join(profile, "measure_name", "left").fillna(
        0, [*conditions, "distinct_count"]
    )


def rule_report(history: DataFrame) -> DataFrame:
    """Count the ``tested`` and ``failed`` rows for each date and rule."""
    # A rule evaluates to null for rows it cannot test.
    rules = {
        "active_balance": _evaluate_as_decimal(
            lambda active, cases, deaths, recovered: active
            == cases - deaths - recovered,
            ["active", "cases", "deaths", "recovered"],
            "decimal(36,10)",
        ),
        "deaths_within_cases": F.expr("deaths <= cases"),
        "cases_within_tests": F.expr("cases <= tests"),
        "cases_within_population": F.expr("cases <= population"),
        "cases_rate": _evaluate_as_decimal(
            lambda rate, cases, population: F.when(
                population > 0,
                F.abs(rate * population - cases * 1_000_000) <= population,
            ),
            ["cases_per_one_million", "cases", "population"],
            "decimal(21,10)",
        ),
    }
    rule_counts = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count(name).alias("tested"),
            F.count_if(~F.col(name)).alias("failed"),
        )
        for name in rules
    ]
    daily = (
        history.withColumns(rules)
        .groupBy("snapshot_date")
        .agg(F.array(rule_counts).alias("rules"))
    )
    return daily.select("snapshot_date", F.inline("rules"))


def _evaluate_as_decimal(
    rule: Callable[..., Column], columns: list[str], decimal_type: str
) -> Column:
    """Evaluate ``rule`` in a decimal type narrow enough to avoid precision loss in Spark.

    Values that overflow that type are compared as doubles instead of failing the report.
    """
    return F.coalesce(
        *(
            rule(*(F.col(name).try_cast(data_type) for name in columns))
            for data_type in (decimal_type, "double")
        )
    )
