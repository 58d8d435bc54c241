"""Base class for checkpointed streaming jobs that can be stopped and resumed."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.session import session_defaults, session_setting, state_partitions
from tallyhouse.sources.scratch import scratch_scope

# State grows with the number of countries, so keep it off-heap in RocksDB.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its output tables and checkpoint under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that precede ``foreachBatch``, including stateful ones."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of the prepared stream. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, stream_df: DataFrame, **trigger: object) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .foreachBatch(scratch_scope()(self.apply))
        )
        # This setting determines the number of state partitions for a new query.
        partitions_conf = "spark.sql.shuffle.partitions", str(
            state_partitions(self.spark)
        )
        with session_defaults(self.spark, _ROCKSDB_STATE_CONFIG), session_setting(
            self.spark, *partitions_conf
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()
