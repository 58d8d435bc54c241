"""Convert raw documents to token IDs: filter, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` contains the labelled corpus and the benchmark. Every stage except the last filters rows
without changing the schema. All stages handle nulls, duplicate rows, extra columns and empty input.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import recipes
from tallyhouse.llm.bpe import encode_texts
from tallyhouse.llm.corpus import read_corpus
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.jaccard import drop_near_duplicates
from tallyhouse.llm.quality import drop_low_quality
from tallyhouse.llm.toxicity import drop_toxic
from tallyhouse.sources.scratch import materialize, materialized, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a toxic sentence. Rows with null or empty text are kept."""
    return drop_toxic(
        docs, recipes.train_toxicity_model(spark, sf_dir), recipes.TOXICITY_THRESHOLD
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including all those with no words."""
    return drop_low_quality(
        docs, recipes.train_quality_model(spark, sf_dir), recipes.QUALITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (lowest ID) per near-duplicate cluster. Rows with a null ID are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with a missing ID or text are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``ids``, ``n_tokens`` and ``decoded``, treating null text as empty."""
    return encode_texts(docs, recipes.get_word_tokenizer_path(), decode=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents under ``sf_dir``.

    Each stage's output is materialized as Parquet and cleaned up once the next output is written.
    """
    *filter_stages, (last_name, last_stage) = STAGES
    docs = read_corpus(spark, sf_dir, "documents")
    with ExitStack() as stack:
        for name, stage in filter_stages:
            with stack.pop_all(), scratch_scope():
                docs = stack.enter_context(
                    materialized(stage(spark, docs, sf_dir), name)
                )
        return materialize(last_stage(spark, docs, sf_dir), last_name)
