"""An idempotent sink for streaming micro-batches.

Spark replays a batch if the query stopped before committing it. Rewriting a batch leaves the log
in the same state, so a restart neither loses nor duplicates rows.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.sources import files
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import create_empty_df


@dataclass(frozen=True)
class BatchLog:
    """An append-only Parquet table partitioned as ``<column>=<value>/batch=<id>``.

    ``column`` must hold dates or integers. A replayed batch overwrites its own partitions.
    """

    spark: SparkSession
    path: str
    schema: StructType
    column: str = "snapshot_date"

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch to the log."""
        (
            df.select(self.schema.names)
            .hint("rebalance", self.column)
            .withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.path, partitionBy=[self.column, "batch"])
        )

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return a materialized copy that is cheap to read repeatedly."""
        materialized_df = materialize(df, "batch")
        self.write(materialized_df, batch_id)
        return materialized_df

    def values(self) -> list[str]:
        """Return the partition values as strings without reading any data."""
        prefix = f"{self.column}="
        names = files.list_directory(self.spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def read(
        self, partition_values: Collection | None = None, batch_id: int | None = None
    ) -> DataFrame:
        """Read one batch or all batches, listing only files under ``partition_values`` if given."""
        selected_values = set(self.values())
        if partition_values is not None:
            selected_values &= set(map(str, partition_values))
        if not selected_values:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        paths = (
            f"{self.path}/{self.column}={value}" for value in sorted(selected_values)
        )
        batch_filter = F.lit(True) if batch_id is None else F.col("batch") == batch_id
        return reader.parquet(*paths).filter(batch_filter).select(self.schema.names)
