"""Reloads, corrections and backfills: batches that each fully overwrite one day of data."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import whole
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.operators.windows import preceding_window, cumulative_window

LOAD_ORDER = ("loaded_at", "load_id")

_COMPARED_METRICS = ("cases", "deaths", "tests")


def count_load_rows(load_rows: DataFrame) -> DataFrame:
    """Count rows per load and ``snapshot_date``. Partial counts can be unioned."""
    return load_rows.groupBy("load_id", "snapshot_date").agg(F.count("*").alias("rows"))


def validate_loads(runs: DataFrame, row_counts: DataFrame) -> DataFrame:
    """Add ``status`` and ``rows_offered`` to the runs.

    A load is ``accepted`` if it has rows and all match its ``load_date``. An ``empty`` load would
    erase a day's data and a ``wrong_day`` load would corrupt another day's, so both are rejected.
    """
    is_wrong_day = ~F.col("snapshot_date").eqNullSafe(F.col("load_date"))
    total_rows = F.coalesce(F.sum("rows"), F.lit(0))
    status = (
        F.when(total_rows == 0, "empty")
        .when(F.bool_or(is_wrong_day), "wrong_day")
        .otherwise("accepted")
    )
    return (
        runs.join(row_counts, "load_id", "left")
        .groupBy(runs.columns)
        .agg(status.alias("status"), total_rows.alias("rows_offered"))
    )


def filter_accepted_loads(runs: DataFrame, row_counts: DataFrame) -> DataFrame:
    """Return the runs whose load is accepted.

    The semi-join preserves the size estimate of ``runs``, so Spark can choose a broadcast join
    before shuffling any rows on ``load_id``, a skewed, low-cardinality key.
    """
    return runs.join(
        validate_loads(runs, row_counts).filter(_is_accepted()), "load_id", "left_semi"
    )


def get_latest_accepted_loads(runs: DataFrame, row_counts: DataFrame) -> DataFrame:
    """Return the latest accepted run per day. Applying it is equivalent to applying all in order."""
    accepted_runs = (
        validate_loads(runs, row_counts).filter(_is_accepted()).select(runs.columns)
    )
    return latest_per_key(accepted_runs, ["load_date"], LOAD_ORDER)


def get_latest_load_rows(runs: DataFrame, load_rows: DataFrame) -> DataFrame:
    """Return the rows of each day's latest accepted load."""
    # Safe to broadcast: there is at most one load per day.
    latest_loads = F.broadcast(
        get_latest_accepted_loads(runs, count_load_rows(load_rows))
    )
    return load_rows.join(latest_loads, "load_id", "left_semi")


def audit_loads(history: DataFrame, runs: DataFrame, load_rows: DataFrame) -> DataFrame:
    """Return each load's status and the row count for its date just before and after the load."""
    stored_counts = history.groupBy(F.col("snapshot_date").alias("load_date")).count()
    load_window = Window.partitionBy("load_date").orderBy(*LOAD_ORDER)

    def get_row_count(window: WindowSpec) -> Column:
        last_accepted_count = F.last(
            F.when(_is_accepted(), F.col("rows_offered")), ignorenulls=True
        )
        return F.coalesce(last_accepted_count.over(window), "count", F.lit(0))

    validated_runs = validate_loads(runs, count_load_rows(load_rows))
    return validated_runs.join(stored_counts, "load_date", "left").select(
        "load_id",
        "load_date",
        "status",
        "rows_offered",
        get_row_count(preceding_window(load_window)).alias("rows_before"),
        get_row_count(cumulative_window(load_window)).alias("rows_after"),
    )


def diff_pending_loads(
    history: DataFrame, runs: DataFrame, load_rows: DataFrame
) -> DataFrame:
    """Return the countries that the pending loads would add, remove or change on each date."""

    def aggregate_metrics(df: DataFrame, prefix: str) -> DataFrame:
        max_exprs = [
            F.max(whole(metric)).alias(f"{prefix}_{metric}")
            for metric in _COMPARED_METRICS
        ]
        return (
            df.filter("country IS NOT NULL")
            .groupBy("snapshot_date", F.col("country").alias("country_id"))
            .agg(F.lit(True).alias(prefix), *max_exprs)
        )

    def build_metric_array(prefix: str) -> Column:
        return F.array(*(f"{prefix}_{metric}" for metric in _COMPARED_METRICS))

    stored = aggregate_metrics(
        _filter_to_load_dates(
            history, filter_accepted_loads(runs, count_load_rows(load_rows))
        ),
        "stored",
    )
    loaded = aggregate_metrics(get_latest_load_rows(runs, load_rows), "loaded")
    change_type = (
        F.when(F.isnull("stored"), "added")
        .when(F.isnull("loaded"), "removed")
        .when(build_metric_array("stored") != build_metric_array("loaded"), "changed")
    )
    diff = stored.join(loaded, ["snapshot_date", "country_id"], "full").select(
        "snapshot_date",
        "country_id",
        change_type.alias("difference"),
        *(
            f"{prefix}_{metric}"
            for metric in _COMPARED_METRICS
            for prefix in ("stored", "loaded")
        ),
    )
    return diff.filter("difference IS NOT NULL")


def compute_daily_total_versions(
    history: DataFrame, runs: DataFrame, load_rows: DataFrame
) -> DataFrame:
    """Compute total cases per reloaded day and version: 0 as stored, then one per accepted load."""
    accepted_runs = filter_accepted_loads(runs, count_load_rows(load_rows))
    case_cols = ["snapshot_date", "country", whole("cases").alias("cases")]
    versioned_rows = (
        load_rows.join(accepted_runs, "load_id")
        .select(*LOAD_ORDER, *case_cols)
        .unionByName(
            _filter_to_load_dates(history, accepted_runs).select(case_cols),
            allowMissingColumns=True,
        )
    )
    version_key = ["snapshot_date", *LOAD_ORDER]
    totals = (
        versioned_rows.groupBy(*version_key, "country")
        .agg(F.max(F.when(F.isnotnull("country"), F.col("cases"))).alias("cases"))
        .groupBy(version_key)
        .agg(F.count("country").alias("countries"), F.sum("cases").alias("total_cases"))
    )
    # The stored version has a null load timestamp, so it sorts first.
    version_window = Window.partitionBy("snapshot_date").orderBy(*LOAD_ORDER)
    return totals.select(
        "snapshot_date",
        F.count("load_id")
        .over(cumulative_window(version_window))
        .cast("int")
        .alias("vintage"),
        "load_id",
        "countries",
        "total_cases",
        (F.col("total_cases") - F.lag("total_cases").over(version_window)).alias(
            "revision"
        ),
        F.lead("load_id").over(version_window).isNull().alias("is_final"),
    )


def _is_accepted() -> Column:
    return F.col("status") == "accepted"


def _filter_to_load_dates(history: DataFrame, runs: DataFrame) -> DataFrame:
    return history.join(runs, F.col("snapshot_date") == F.col("load_date"), "left_semi")
