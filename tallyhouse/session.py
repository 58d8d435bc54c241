"""Spark session defaults and the settings the library reads from a session."""

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

MIN_HOT_KEY_ROWS = "spark.tallyhouse.minHotKeyRows"
STATE_PARTITIONS = "spark.tallyhouse.statePartitions"
KEY_BUCKETS = "spark.tallyhouse.keyBuckets"
_DEFAULT_MIN_HOT_KEY_ROWS = 50_000

_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch or daily run generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tallyhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``settings``."""
    conf = SparkConf().setAll(list({**_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, where executors cannot be added or lost."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def min_hot_key_rows(spark: SparkSession) -> int:
    """Return the row count at which splitting a hot key across tasks is worth the extra passes."""
    return int(spark.conf.get(MIN_HOT_KEY_ROWS, str(_DEFAULT_MIN_HOT_KEY_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def table_codec(spark: SparkSession) -> str:
    """Return the compression codec for persistent tables: the session's if set, else Zstandard."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def state_partitions(spark: SparkSession) -> int:
    """Return the number of state partitions for a new stream. It cannot be changed later.

    Defaults to the number of shuffle partitions, capped at the default parallelism in local mode.
    It never depends on a cluster's current core count.
    """
    if configured := spark.conf.get(STATE_PARTITIONS, None):
        return int(configured)
    if is_local(spark):
        return min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    return shuffle_partitions(spark)


def key_buckets(spark: SparkSession) -> int:
    """Return the number of buckets for a new keyed table. It cannot be changed later."""
    return int(spark.conf.get(KEY_BUCKETS, None) or state_partitions(spark))


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a built-in Spark setting, restoring it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def aggregate_pushdown_session(spark: SparkSession) -> SparkSession:
    """Clone the session with Parquet aggregate pushdown enabled.

    The clone reads a whole table's count or maximum from the file footers. As a result, an empty
    table has a null count, and a maximum fails if a row group contains only nulls.
    """
    # Unlike a new session, a clone inherits runtime configuration, such as storage settings.
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return session


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure, if any.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]
