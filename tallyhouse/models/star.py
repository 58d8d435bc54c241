"""The star schema: a country dimension, a date dimension and the daily snapshot fact table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import iso_weekday, month_label
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.operators.lookback import apply_lookback_window
from tallyhouse.operators.ordering import nulls_last
from tallyhouse.operators.windows import changes
from tallyhouse.schema import COUNTERS, COUNTS, RATES

FACT_COUNTS = tuple(name for name in COUNTS if name != "population")
FACT_DELTAS = tuple(f"new_{name}" for name in COUNTERS)


def country_dimension(staged_df: DataFrame) -> DataFrame:
    """Return one row per country with the population and date of its latest snapshot.

    A null date is treated as later than any other date. Ties on date go to the largest
    population.
    """
    candidates_df = staged_df.selectExpr(
        "country AS country_id", "population", "snapshot_date AS last_snapshot_date"
    )
    recency_order = [F.isnull("last_snapshot_date"), "last_snapshot_date"]
    return latest_per_key(candidates_df, ["country_id"], recency_order)


def build_date_dimension(staged_df: DataFrame) -> DataFrame:
    """Return one row per snapshot date with its calendar attributes. Gaps are not filled."""
    dates_df = staged_df.select(F.col("snapshot_date").alias("date_id")).distinct()
    return dates_df.withColumns(
        {
            "year": F.year("date_id"),
            "month": F.month("date_id"),
            "day": F.dayofmonth("date_id"),
            "day_of_week": iso_weekday("date_id"),
            "year_month": month_label("date_id"),
        }
    )


def select_fact_measures(staged_df: DataFrame) -> DataFrame:
    """Select the fact columns that do not depend on other rows: keys, counts and rates."""
    return staged_df.selectExpr(
        "snapshot_date AS date_id", "country AS country_id", *FACT_COUNTS, *RATES
    )


def series_order(measures_df: DataFrame) -> list[Column]:
    """Return a country's sort order: by date, with measures as deterministic tie-breakers."""
    return nulls_last(
        "date_id",
        *(name for name in FACT_COUNTS + RATES if name in measures_df.columns),
    )


def with_deltas(
    measures_df: DataFrame, packed: Sequence[str] = (), *, unique_keys: bool = False
) -> DataFrame:
    """Add each counter's delta from the country's previous row, even across date gaps.

    A delta is null on the first row or if either count is null. Downward revisions stay negative.
    The ``packed`` columns are shuffled as one compact value. Setting ``unique_keys`` skips hot key
    detection, since unique keys rule out hot countries.
    """
    return apply_lookback_window(
        measures_df,
        "country_id",
        series_order(measures_df),
        lookback=1,
        compute=lambda df, window: df.withColumns(changes(COUNTERS, window)),
        packed=packed,
        bounded=unique_keys,
    )


def build_daily_fact(staged_df: DataFrame, *, unique_keys: bool = False) -> DataFrame:
    """Build one fact row per staged row, with counts, deltas and the source-reported rates."""
    fact_df = with_deltas(
        select_fact_measures(staged_df),
        packed=FACT_COUNTS + RATES,
        unique_keys=unique_keys,
    )
    return fact_df.select("date_id", "country_id", *FACT_COUNTS, *FACT_DELTAS, *RATES)
