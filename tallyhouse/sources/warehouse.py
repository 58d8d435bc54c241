"""Tables published atomically under stable names, so readers never see a partial build."""

import json
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.session import table_codec
from tallyhouse.sources import files

_PUBLISH_MARKER = "_PUBLISHED"


def publish_view(name: str, df: DataFrame) -> DataFrame:
    """Register ``df`` as a temporary view and return it."""
    df.createOrReplaceTempView(name)
    return df


@dataclass(frozen=True)
class Warehouse:
    """Versioned tables under one root directory. Assumes a single writer per table.

    Each build is written to a new directory, ``<root>/<name>/v<number>``, and committed by adding
    a marker file containing its schema. Readers use the latest committed version. Older versions
    are retained for queries that are still reading them.

    Each table is also registered as a temporary view. If several warehouses publish the same
    name, the view points to the most recently published table.
    """

    spark: SparkSession
    root: str

    def publish_table(
        self, name: str, df: DataFrame, date_column: str | None = None
    ) -> DataFrame:
        """Write and commit ``df`` as a new version, partitioned by ``date_column`` if given."""
        version_dir = self._folder(name, max(self._versions(name), default=0) + 1)
        output_df = df.hint("rebalance", date_column) if date_column else df
        output_df.write.parquet(
            version_dir, partitionBy=date_column, compression=table_codec(self.spark)
        )
        files.write_marker(
            self.spark, f"{version_dir}/{_PUBLISH_MARKER}", df.schema.json()
        )
        return publish_view(name, self._read(version_dir, df.schema))

    def find(self, name: str) -> DataFrame | None:
        """Return the latest committed version of a table, or None if it was never published."""
        for version in sorted(self._versions(name), reverse=True):
            version_dir = self._folder(name, version)
            schema_json = files.read_marker(
                self.spark, f"{version_dir}/{_PUBLISH_MARKER}"
            )
            if schema_json is not None:
                return self._read(
                    version_dir, StructType.fromJson(json.loads(schema_json))
                )
        return None

    def table(self, name: str) -> DataFrame:
        """Return the latest committed version of a table, or raise ``LookupError``."""
        df = self.find(name)
        if df is None:
            raise LookupError(f"no table {name!r} has been published under {self.root}")
        return df

    def attach(self) -> None:
        """Register a view for every published table. Call before running SQL in a new session."""
        for name in files.list_directory(self.spark, self.root):
            df = self.find(name)
            if df is not None:
                publish_view(name, df)

    def _versions(self, name: str) -> list[int]:
        entries = files.list_directory(self.spark, f"{self.root}/{name}")
        return [int(entry[1:]) for entry in entries if re.fullmatch(r"v\d+", entry)]

    def _folder(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:06d}"

    def _read(self, version_dir: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(version_dir).select(schema.names)
