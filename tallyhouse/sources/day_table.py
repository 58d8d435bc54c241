"""A date-partitioned Parquet table that is updated by overwriting whole partitions."""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.session import table_codec
from tallyhouse.sources import files
from tallyhouse.sources.tables import create_empty_df


@dataclass(frozen=True)
class DatePartitionedTable:
    """A partitioned Parquet directory with an explicit schema. Assumes a single writer."""

    spark: SparkSession
    path: str
    schema: StructType
    day_column: str = "snapshot_date"

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the table, creating an empty one if it does not exist.

        If ``dates`` is given, only the files in those partitions are listed and read.
        """
        files.make_directory(self.spark, self.path)
        if dates is None:
            paths = [self.path]
        else:
            paths = [self._folder(day) for day in self.days() if day in dates]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(self.schema.names)

    def days(self) -> list[date]:
        """Return the sorted partition dates without reading any data."""
        pattern = re.compile(rf"{self.day_column}=(\d{{4}}-\d\d-\d\d)")
        matches = map(pattern.fullmatch, files.list_directory(self.spark, self.path))
        return [date.fromisoformat(match[1]) for match in matches if match]

    def replace_days(self, df: DataFrame, *, arranged: bool = False) -> None:
        """Overwrite the date partitions present in ``df``, leaving the others unchanged.

        Spark stages the new files and commits them only after every task has succeeded, so a
        write that fails midway leaves existing partitions readable. Rebalancing writes one file
        per small partition and splits large ones across tasks. Set ``arranged`` to skip that
        shuffle when ``df`` is already range-partitioned by date.
        """
        df = df.to(self.schema)
        if not arranged:
            df = df.hint("rebalance", self.day_column)
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.day_column)
            .parquet(self.path, compression=table_codec(self.spark))
        )

    def upsert(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Upsert ``df``, replacing existing rows that match on non-null ``key_columns``.

        Only affected partitions are rewritten. ``df`` is read three times, so materialize it first.
        """
        unchanged_df = self.read(collect_distinct_dates(df, self.day_column)).join(
            df, list(key_columns), "left_anti"
        )
        self.replace_days(unchanged_df.unionByName(df))

    def empty_day(self, day: date) -> None:
        """Truncate a date partition, which ``replace_days`` cannot do."""
        empty_df = create_empty_df(self.spark, self.schema).drop(self.day_column)
        empty_df.write.mode("overwrite").parquet(self._folder(day))

    def _folder(self, day: date) -> str:
        return f"{self.path}/{self.day_column}={day}"


def collect_distinct_dates(
    df: DataFrame, date_column: str = "snapshot_date"
) -> list[date]:
    """Return the sorted, distinct non-null dates. Low cardinality makes them safe to collect."""
    return sorted(
        day for (day,) in df.select(date_column).dropna().distinct().collect()
    )
