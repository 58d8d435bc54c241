"""Storage layout of a deployment."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

from tallyhouse.models.staging import stage_snapshots
from tallyhouse.schema import RAW_SNAPSHOTS
from tallyhouse.sources.day_table import DatePartitionedTable
from tallyhouse.sources.scratch import create_scratch_dir
from tallyhouse.sources.warehouse import Warehouse, publish_view

TARGETS = ("dev", "prod")


@dataclass(frozen=True)
class Deployment:
    """Paths and tables under a ``root`` directory that all executors can access.

    The history and API responses use the input table names, so queries can run on ``root``.
    """

    spark: SparkSession
    root: str

    @classmethod
    def for_target(cls, spark: SparkSession, root: str, target: str = "dev") -> Self:
        """Return the ``<root>/dev`` or ``<root>/prod`` deployment, ignoring the target's case."""
        if target.lower() not in TARGETS:
            raise ValueError(
                f"unknown target {target!r}; choose from {', '.join(TARGETS)}"
            )
        return cls(spark, f"{root}/{target.lower()}")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty deployment that exists for the lifetime of the application."""
        return cls(spark, create_scratch_dir(spark, "site"))

    @property
    def responses(self) -> str:
        """Path to the raw API responses, organized by date and attempt."""
        return f"{self.root}/api_responses.parquet"

    @property
    def landing(self) -> str:
        """Path to the validated CSV files, organized by date."""
        return f"{self.root}/landing"

    @property
    def runs(self) -> str:
        """Path to the completed stages of each daily run."""
        return f"{self.root}/runs"

    @property
    def history(self) -> DatePartitionedTable:
        """The raw snapshots table, from which the entire warehouse can be rebuilt."""
        return DatePartitionedTable(
            self.spark, f"{self.root}/raw_snapshots.parquet", RAW_SNAPSHOTS
        )

    @property
    def warehouse(self) -> Warehouse:
        """The warehouse of published models and reports."""
        return Warehouse(self.spark, f"{self.root}/warehouse")

    def attach(self) -> None:
        """Register the history, staging and all published tables for SQL access in this session."""
        history = publish_view("raw_snapshots", self.history.read())
        publish_view("staged_snapshots", stage_snapshots(history))
        self.warehouse.attach()
