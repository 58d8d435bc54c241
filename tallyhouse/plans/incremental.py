"""Incremental updates of stored models from new loads, without rescanning the raw history."""

from bisect import bisect
from collections.abc import Collection
from datetime import date
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType

from tallyhouse.functions.dates import is_in_dates
from tallyhouse.functions.numbers import whole
from tallyhouse.ingest.loads import (
    LOAD_ORDER,
    filter_accepted_loads,
    get_latest_accepted_loads,
    count_load_rows,
)
from tallyhouse.models import star
from tallyhouse.models.snapshots import SNAPSHOT_KEY, merge_snapshots, with_count_deltas
from tallyhouse.models.staging import stage_snapshots
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.operators.nearby import (
    SEARCH_KEY,
    CountryDateBounds,
    find_adjacent_snapshots,
)
from tallyhouse.plans.site import Deployment
from tallyhouse.schema import COUNTERS, struct_of
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.day_table import DatePartitionedTable, collect_distinct_dates
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.tables import create_local_df
from tallyhouse.sources.warehouse import Warehouse

_COUNTER_FACT_SCHEMA = struct_of(
    date_id=DateType(),
    country_id=StringType(),
    **dict.fromkeys(COUNTERS + star.FACT_DELTAS, LongType()),
)


def counter_fact(site: Deployment) -> DatePartitionedTable:
    """Return the incrementally maintained fact table of counters and deltas per snapshot."""
    return DatePartitionedTable(
        site.spark, f"{site.root}/counter_fact", _COUNTER_FACT_SCHEMA, "date_id"
    )


def _date_bounds(site: Deployment) -> CountryDateBounds:
    return CountryDateBounds(site.spark, f"{site.root}/counter_fact_extents")


def _read_fact(site: Deployment, days: Collection[date] | None = None) -> DataFrame:
    return counter_fact(site).read(days).withColumnRenamed("date_id", "snapshot_date")


def build_counter_fact(site: Deployment, history: DataFrame) -> None:
    """Write the fact table from the full history, as the baseline for ``merge_loads_into_fact``."""
    fact_rows = with_count_deltas(merge_snapshots(history), *COUNTERS)
    run_in_parallel(
        site.spark,
        lambda: counter_fact(site).replace_days(
            fact_rows.withColumnRenamed("snapshot_date", "date_id")
        ),
        lambda: _date_bounds(site).include(fact_rows),
    )


@scratch_scope()
def merge_loads_into_fact(
    site: Deployment, runs: DataFrame, load_rows: DataFrame
) -> None:
    """Insert, update and delete fact rows so that the table matches a full rebuild after the loads.

    Apart from the replaced dates, only partitions in which a delta changed are rewritten. These
    hold a country's next snapshot after one that was added, revised or removed. Reads are limited
    to the partitions needed to find those snapshots and the ones preceding the replaced dates.
    """
    latest_loads = get_latest_accepted_loads(runs, count_load_rows(load_rows)).collect()
    if not latest_loads:
        return
    replaced_days = {load.load_date for load in latest_loads}
    accepted_rows = load_rows.filter(
        F.col("load_id").isin([load.load_id for load in latest_loads])
    )
    incoming = materialize(
        merge_snapshots(accepted_rows).select(*SNAPSHOT_KEY, *COUNTERS), "incoming"
    )

    table = counter_fact(site)
    series = _find_adjacent_fact_rows(site, replaced_days, incoming).unionByName(
        incoming.withColumn("is_anchored", F.lit(True)), allowMissingColumns=True
    )
    deltas = F.array(*star.FACT_DELTAS)
    changed_rows = with_count_deltas(
        series.withColumn("stored_changes", deltas), *COUNTERS
    ).filter(
        F.col("is_anchored")
        & (
            is_in_dates("snapshot_date", replaced_days)
            | (deltas != F.col("stored_changes"))
        )
    )
    upserts = materialize(
        changed_rows.drop("is_anchored", "stored_changes"), "fact-upserts"
    )

    written_days = set(collect_distinct_dates(upserts))
    unchanged_rows = _read_fact(site, written_days - replaced_days).join(
        upserts, list(SNAPSHOT_KEY), "left_anti"
    )
    table.replace_days(
        upserts.unionByName(unchanged_rows).withColumnRenamed(
            "snapshot_date", "date_id"
        )
    )
    for day in replaced_days - written_days:
        table.empty_day(day)


def _find_adjacent_fact_rows(
    site: Deployment, replaced_days: set[date], incoming: DataFrame
) -> DataFrame:
    """Return the fact rows adjacent to each replaced date range, for the countries in that range.

    Rows that follow a range are flagged ``is_anchored``: their previous snapshot is guaranteed to
    be in the result or in ``incoming``, so their deltas can be recomputed.
    """
    date_bounds = _date_bounds(site)
    if not date_bounds.table.exists():
        date_bounds.include(_read_fact(site))
    date_bounds.include(incoming)

    retained_days = sorted(set(counter_fact(site).days()) - replaced_days)
    date_groups = groupby(
        sorted(replaced_days), key=lambda day: bisect(retained_days, day)
    )
    date_ranges = [list(days) for _, days in date_groups]
    range_lookup = create_local_df(
        site.spark,
        (
            (day, date_range[0], date_range[-1])
            for date_range in date_ranges
            for day in date_range
        ),
        "snapshot_date date, start date, end date",
    )
    replaced_rows = _read_fact(site, replaced_days)
    keys = incoming.select(*SNAPSHOT_KEY).union(replaced_rows.select(*SNAPSHOT_KEY))
    affected = (
        keys.join(F.broadcast(range_lookup), "snapshot_date")
        .drop("snapshot_date")
        .distinct()
    )

    adjacent = find_adjacent_snapshots(
        affected, 1, date_bounds, retained_days, partial(_read_fact, site)
    )
    nearest = latest_per_key(
        adjacent, SEARCH_KEY, [-F.abs(F.date_diff("snapshot_date", "edge"))]
    )
    columns = *SNAPSHOT_KEY, *COUNTERS, *star.FACT_DELTAS
    return nearest.groupBy(*columns).agg(F.max("forward").alias("is_anchored"))


def keyed_country_dimension(history: DataFrame) -> DataFrame:
    """Build the country dimension from rows with a non-null country and date."""
    valid_rows = history.filter("country IS NOT NULL AND snapshot_date IS NOT NULL")
    return star.country_dimension(stage_snapshots(valid_rows))


def merge_loads_into_countries(
    warehouse: Warehouse, runs: DataFrame, load_rows: DataFrame
) -> DataFrame:
    """Upsert the accepted loads into the stored ``country_dimension``.

    An incoming row replaces a stored row unless the stored row is newer, so late-arriving data
    never overwrites newer data. Returns the updated dimension with each row's ``merge_action``:
    ``inserted``, ``updated`` or ``unchanged``.
    """
    existing = warehouse.table("country_dimension")
    incoming = (
        load_rows.filter("country IS NOT NULL")
        .join(filter_accepted_loads(runs, count_load_rows(load_rows)), "load_id")
        .select(
            F.col("country").alias("country_id"),
            whole("population").alias("population"),
            F.col("load_date").alias("last_snapshot_date"),
            *LOAD_ORDER,
        )
    )
    # Stored rows have no load timestamp, so any incoming row for the same date takes precedence.
    candidates = existing.unionByName(incoming, allowMissingColumns=True)
    merged = latest_per_key(
        candidates, ["country_id"], ["last_snapshot_date", *LOAD_ORDER]
    )
    updated = warehouse.publish_table(
        "country_dimension", merged.select(existing.columns)
    )

    values = F.struct("population", "last_snapshot_date")
    action = (
        F.when(F.isnull("earlier"), "inserted")
        .when(values == F.col("earlier"), "unchanged")
        .otherwise("updated")
    )
    previous_values = existing.select("country_id", values.alias("earlier"))
    return updated.join(previous_values, "country_id", "left").select(
        *updated.columns, action.alias("merge_action")
    )
