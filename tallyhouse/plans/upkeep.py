"""History table maintenance: compaction, development samples and sorted exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import nulls_last, with_row_number
from tallyhouse.schema import RAW_COLUMNS
from tallyhouse.sources.warehouse import Warehouse

_SAMPLE_BUCKETS = 1_000_000


def compact(warehouse: Warehouse, history: DataFrame) -> DataFrame:
    """Publish ``compacted_history`` without exact duplicates and return statistics per date.

    Rows that share a key but differ in any column are all retained, and their countries are
    counted in ``conflicting_countries``. The output is a new table, so the original history stays
    readable throughout.
    """
    # Wrapping the row in a struct compares the wide decimals as bytes instead of decoding each one.
    deduplicated = history.select(F.struct("*").alias("row")).distinct().select("row.*")
    compacted = warehouse.publish_table(
        "compacted_history", deduplicated, "snapshot_date"
    )
    counts_before = history.groupBy("snapshot_date").agg(
        F.count("*").alias("rows_before")
    )
    counts_after = (
        compacted.groupBy(F.col("snapshot_date").alias("day"), "country")
        .count()
        .groupBy("day")
        .agg(
            F.sum("count").alias("rows_after"),
            F.count_if(F.col("count") > 1).alias("conflicting_countries"),
        )
    )
    return counts_before.join(
        counts_after, F.col("snapshot_date").eqNullSafe(F.col("day"))
    ).drop("day")


def sample_countries(
    history: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return all rows for approximately ``fraction`` of the countries.

    Sampling hashes the country name with ``seed``, so it is stable as the history grows.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), "country"), _SAMPLE_BUCKETS)
    return history.filter("country IS NOT NULL").filter(
        bucket < fraction * _SAMPLE_BUCKETS
    )


def export_sorted_history(history: DataFrame, path: str) -> DataFrame:
    """Write the history to the new directory ``path``, sorted by date and country.

    Returns the exported rows with their row numbers.
    """
    return with_row_number(history, nulls_last(*RAW_COLUMNS), "row_position", path)
