"""A daily index of new cases, adjusted for which countries reported."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.literals import array_literal
from tallyhouse.models.snapshots import SNAPSHOT_KEY, with_count_deltas
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import create_local_df


def fit_like_for_like_index(snapshots: DataFrame, iterations: int = 20) -> DataFrame:
    """Model new cases as a country factor times a day factor, using iterative proportional fitting.

    The day factors are embedded in each query as an array literal. The country factors are never
    materialized: each is derived from one row holding the country's total and reporting dates.
    Countries with the same dates contribute to every sum only through their combined total, so
    they are aggregated into a single row.
    """
    deltas = with_count_deltas(snapshots, "cases").select(*SNAPSHOT_KEY, "new_cases")
    observations = materialize(deltas.filter("new_cases >= 0"), "cells")
    daily_totals = sorted(
        observations.groupBy("snapshot_date")
        .agg(F.count("*"), F.sum("new_cases"))
        .collect()
    )
    date_lookup = create_local_df(
        observations.sparkSession,
        ((day, day_idx) for day_idx, (day, _, _) in enumerate(daily_totals)),
        "snapshot_date date, slot int",
    )
    # Safe to broadcast: the lookup has only one row per day.
    reporting_patterns = materialize(
        observations.join(F.broadcast(date_lookup), "snapshot_date")
        .groupBy("country_id")
        .agg(
            F.sort_array(F.collect_list("slot")).alias("slots"),
            F.sum("new_cases").alias("total"),
        )
        .groupBy("slots")
        .agg(F.sum("total").alias("total")),
        "calendars",
    )

    day_factors = [1.0] * len(daily_totals)
    for _ in range(iterations):
        country_factor_sums = _sum_country_factors_by_day(
            reporting_patterns, day_factors
        )
        day_factors = [
            (
                new_cases / country_factor_sums[day_idx]
                if country_factor_sums[day_idx]
                else 0.0
            )
            for day_idx, (_, _, new_cases) in enumerate(daily_totals)
        ]
    return create_local_df(
        observations.sparkSession,
        ((*row, factor) for row, factor in zip(daily_totals, day_factors, strict=True)),
        "snapshot_date date, cells bigint, new_cases bigint, day_index double",
    )


def _sum_country_factors_by_day(
    reporting_patterns: DataFrame, day_factors: list[float]
) -> dict[int, float | None]:
    """Sum the factors of each day's reporting countries, keyed by position in ``day_factors``."""
    factor_array = array_literal(day_factors, "double")
    exposure = F.aggregate(
        "slots", F.lit(0.0), lambda acc, day_idx: acc + factor_array[day_idx]
    )
    return dict(
        reporting_patterns.select(
            "slots", F.try_divide("total", exposure).alias("factor")
        )
        .select(F.explode("slots").alias("slot"), "factor")
        .groupBy("slot")
        .sum("factor")
        .collect()
    )
