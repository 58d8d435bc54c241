"""Scratch storage for intermediate results in the cluster's shared checkpoint directory.

Scratch data survives executor loss. It is deleted when the innermost ``scratch_scope`` exits, or
on application shutdown if no scope is active.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import is_local
from tallyhouse.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def _create_directory(
    spark: SparkSession, label: str, cleanup_stack: ExitStack | None
) -> str:
    path = f"{_get_checkpoint_dir(spark).rstrip('/')}/tallyhouse-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    if cleanup_stack is not None:
        cleanup_stack.callback(fs.cancelDeleteOnExit, hadoop_path)
        cleanup_stack.callback(fs.delete, hadoop_path, True)
    return path


def _write_to_scratch(
    rows: DataFrame, label: str, cleanup_stack: ExitStack | None
) -> DataFrame:
    path = f"{_create_directory(rows.sparkSession, label, cleanup_stack)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage, with ``label`` identifying its purpose."""
    return _create_directory(spark, label, _scope.get())


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, truncating the lineage."""
    return _write_to_scratch(rows, label, _scope.get())


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the copy when the ``with`` block exits."""
    with ExitStack() as cleanup_stack:
        yield _write_to_scratch(rows, label, cleanup_stack)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete all scratch data created in the block or decorated function when it exits.

    Yields a variant of ``materialize`` for results that must outlive the scope.
    """
    parent_stack = _scope.get()
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield lambda rows, label: _write_to_scratch(rows, label, parent_stack)
