"""Synthetic text generators and DataFrame builders for corpus tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.tables import create_local_df

_SYLLABLES = "ba ce di fo gu ha je ki lo mü na pé qi ro su ta".split()


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random words of one to three syllables."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def random_sentence(rng: random.Random) -> str:
    """Generate a random sentence of 6 to 14 words."""
    return " ".join(words(rng, rng.randint(6, 14))).capitalize() + "."


def random_text(rng: random.Random, num_sentences: int) -> str:
    """Generate a single line of random sentences."""
    return " ".join(random_sentence(rng) for _ in range(num_sentences))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], id_col: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame from (id, text) tuples."""
    return create_local_df(spark, rows, f"{id_col} bigint, text string")


def make_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, label) tuples."""
    return create_local_df(spark, rows, "doc_id bigint, label int")


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or intermediate columns."""
    return df.withColumns(dict.fromkeys(column_names.split(), F.lit("extra")))
