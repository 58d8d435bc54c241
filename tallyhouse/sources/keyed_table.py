"""A Parquet table hash-bucketed by key, where an upsert rewrites only the affected buckets."""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.session import key_buckets
from tallyhouse.sources import files
from tallyhouse.sources.scratch import materialized
from tallyhouse.sources.tables import create_empty_df

_EMPTY_BUCKET = "-"


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per non-null ``key``. Assumes a single writer.

    Each bucket is double-buffered across two slots, ``a`` and ``b``. An upsert overwrites the
    inactive slot of each affected bucket, then commits by recording the active slots in a small
    manifest file. A failed upsert therefore has no effect, and storage never exceeds twice the
    table size. A DataFrame returned by ``read`` stays valid through one subsequent upsert.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    schema: StructType

    def exists(self) -> bool:
        """Return whether any upsert has been committed."""
        return self._current()[0] > 0

    def read(self) -> DataFrame:
        """Read the current version of the table, which is empty before the first upsert."""
        _, slots = self._current()
        return self._read(slots, range(len(slots)))

    def upsert(self, df: DataFrame, merge: Sequence[Column] = ()) -> None:
        """Upsert ``df`` by key, replacing matches or combining them with ``merge`` aggregates."""
        version, slots = self._current()
        bucket_col = F.pmod(F.xxhash64(*self.key), F.lit(len(slots)))
        # Materialize first so updates are computed once and small ones avoid shuffling the buckets.
        with materialized(df.select(self.schema.names), "upserts") as updates_df:
            affected_buckets = {
                bucket_id
                for (bucket_id,) in updates_df.select(bucket_col).distinct().collect()
            }
            if not affected_buckets:
                return
            existing_df = self._read(slots, affected_buckets)
            if merge:
                merged_df = existing_df.union(updates_df).groupBy(*self.key).agg(*merge)
            else:
                merged_df = existing_df.join(
                    updates_df, list(self.key), "left_anti"
                ).unionByName(updates_df)
            slots = "".join(
                ("b" if slot == "a" else "a") if bucket_id in affected_buckets else slot
                for bucket_id, slot in enumerate(slots)
            )
            slot = F.substr(F.lit(slots), bucket_col + 1, F.lit(1))
            (
                merged_df.withColumn(
                    "bucket", F.concat(bucket_col.cast("string"), slot)
                )
                .hint("rebalance", "bucket")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .parquet(self.path, partitionBy="bucket")
            )
        files.write_text(
            self.spark, self._note(version + 1), f"{version + 1} {slots}\n"
        )

    def _current(self) -> tuple[int, str]:
        """Return the latest committed version and the active slot of each bucket."""
        manifests = (
            files.read_marker(self.spark, self._note(version)) or ""
            for version in (0, 1)
        )
        valid_matches = filter(
            None, (re.fullmatch(r"(\d+) (\S+)\n", manifest) for manifest in manifests)
        )
        initial_state = 0, _EMPTY_BUCKET * key_buckets(self.spark)
        return max(
            ((int(manifest[1]), manifest[2]) for manifest in valid_matches),
            default=initial_state,
        )

    def _note(self, version: int) -> str:
        return f"{self.path}/_SIDES_{version % 2}"

    def _read(self, slots: str, buckets: Collection[int]) -> DataFrame:
        paths = [
            f"{self.path}/bucket={n}{slots[n]}"
            for n in buckets
            if slots[n] != _EMPTY_BUCKET
        ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .select(self.schema.names)
        )
