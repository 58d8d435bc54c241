"""Read corpus tables, prepare their labels and define the held-out fold."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_NUM_FOLDS = 5


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of ``doc_id`` values whose labels must not be trained on."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % _NUM_FOLDS
    ).eqNullSafe(0)


def select_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Select ``doc_id`` and ``label_col`` (as ``label``), excluding the held-out fold."""
    return labels.filter(~is_held_out()).select(
        "doc_id", F.col(label_col).alias("label")
    )


def binarize_labels(labels: DataFrame) -> DataFrame:
    """Return one boolean ``label`` per ``doc_id``, true if any is positive. Nulls are dropped."""
    binary_labels = labels.select(
        "doc_id", (F.col("label").cast("int") > 0).alias("label")
    ).dropna()
    return binary_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
