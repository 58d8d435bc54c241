"""Find dates missing from the history and the sources that can backfill them."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.calendar_days import fill_missing_dates


def find_backfill_options(
    history: DataFrame, source_counts: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per missing date, over the combined date range of the history and sources.

    ``source_counts`` maps each source to its available dates and their row counts, which become
    the ``<source>_rows`` columns. ``best_source`` is the source with the most rows, with ties going
    to the first listed. It is null if no source covers the date.
    """
    stored_counts = (
        history.filter("snapshot_date IS NOT NULL").groupBy("snapshot_date").count()
    )
    all_counts = {"stored": stored_counts, **source_counts}
    labelled_counts = (
        counts.toDF("calendar_date", "rows").withColumn(
            "source", F.lit(f"{source}_rows")
        )
        for source, counts in all_counts.items()
    )
    daily_counts = (
        reduce(DataFrame.unionByName, labelled_counts)
        .groupBy("calendar_date")
        .pivot("source", [f"{source}_rows" for source in all_counts])
        .sum("rows")
    )
    max_rows = F.array_max(F.array(*(f"{source}_rows" for source in source_counts)))
    best_source = F.coalesce(
        *(
            F.when(F.col(f"{source}_rows") == max_rows, source)
            for source in source_counts
        )
    )
    missing_dates = fill_missing_dates(daily_counts, "calendar_date").filter(
        "stored_rows IS NULL"
    )
    return missing_dates.drop("stored_rows").withColumn("best_source", best_source)
