"""Per-country time series transforms: versioning, run-length encoding, gap filling and repair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import to_decimal_count
from tallyhouse.functions.series import closest_rising
from tallyhouse.models.snapshots import SNAPSHOT_KEY, country_window
from tallyhouse.operators.series import collect_series, explode_series
from tallyhouse.operators.windows import with_run_id
from tallyhouse.schema import COUNTS


def population_versions(snapshots: DataFrame) -> DataFrame:
    """Build a Type 2 slowly changing dimension for population. ``valid_to`` is exclusive."""
    previous_population = F.lag("population").over(country_window())
    change_rows = (
        snapshots.filter("population IS NOT NULL")
        .withColumn("is_new", ~F.col("population").eqNullSafe(previous_population))
        .filter("is_new")
    )
    versions = change_rows.select(
        "country_id",
        F.row_number().over(country_window()).alias("version_no"),
        "population",
        F.col("snapshot_date").alias("valid_from"),
        F.lead("snapshot_date").over(country_window()).alias("valid_to"),
    )
    return versions.withColumn("is_current", F.isnull("valid_to"))


def collapse_unchanged_snapshots(snapshots: DataFrame) -> DataFrame:
    """Collapse each country's consecutive snapshots with identical counts into one row."""
    return (
        with_run_id(snapshots, "stretch", COUNTS, country_window())
        .groupBy("country_id", "stretch")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            F.count("*").alias("snapshots"),
            *(F.any_value(metric).alias(metric) for metric in COUNTS),
        )
        .drop("stretch")
    )


def fill_missing_cases(snapshots: DataFrame) -> DataFrame:
    """Fill date gaps between each country's first and last non-null case counts.

    Each missing day gets both a forward-filled value and a linearly interpolated value.
    """
    day = F.col("snapshot_date")
    intervals = snapshots.filter("cases IS NOT NULL").withColumns(
        {
            "span": F.coalesce(
                F.datediff(F.lead(day).over(country_window()), day), F.lit(1)
            ),
            "rise": F.coalesce(
                F.lead("cases").over(country_window()) - F.col("cases"), F.lit(0)
            ),
        }
    )
    step, span = F.col("step"), F.col("span")
    increment = F.when(step > 0, to_decimal_count("rise") * step / span).otherwise(0)
    interpolated = F.round(to_decimal_count("cases") + increment, 2)
    return intervals.withColumn(
        "step", F.explode(F.sequence(F.lit(0), span - 1))
    ).select(
        "country_id",
        F.date_add(day, step).alias("calendar_date"),
        (step == 0).alias("observed"),
        F.col("cases").alias("cases_carried"),
        interpolated.alias("cases_interpolated"),
    )


def repaired_cases(snapshots: DataFrame) -> DataFrame:
    """Return each country's non-null cases with a non-decreasing least-squares (isotonic) fit."""
    series = collect_series(
        snapshots.filter("cases IS NOT NULL"), *SNAPSHOT_KEY, ["cases"]
    )
    repaired = series.withColumn("repaired_cases", closest_rising("cases"))
    return explode_series(repaired, "country_id")
