"""Staging: the raw history cast to warehouse types, at the same grain."""

from pyspark.sql import DataFrame

from tallyhouse.functions.numbers import checked_cast
from tallyhouse.schema import COUNTS, PEOPLE_PER_EVENT, RATES


def stage_snapshots(history_df: DataFrame) -> DataFrame:
    """Round the counts to integers and keep keys and rates exactly as stored.

    Rows are not filtered or deduplicated, so the key checks see every violation. A value that
    does not fit its target type fails the job.
    """
    return history_df.select(
        "snapshot_date",
        "country",
        *(checked_cast(name, "bigint", rounded=True) for name in COUNTS),
        *RATES,
        *(checked_cast(name, "int", rounded=True) for name in PEOPLE_PER_EVENT),
    )
