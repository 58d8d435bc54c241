"""Models and settings shared by the named queries and the corpus pipeline."""

import os
from pathlib import Path

from pyspark.sql import SparkSession

from tallyhouse.llm.corpus import read_corpus, select_training_labels
from tallyhouse.llm.quality import QualityModel, fit_quality_model
from tallyhouse.llm.toxicity import ToxicityModel, fit_toxicity_model

TOXICITY_THRESHOLD = 0.5
# Below 0.5 because dropping a good document costs more than keeping a borderline one.
QUALITY_THRESHOLD = 0.3


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train on the ``toxic`` labels under ``data_dir``, excluding the holdout set."""
    labels = select_training_labels(read_corpus(spark, data_dir, "labels"), "toxic")
    return fit_toxicity_model(read_corpus(spark, data_dir, "documents"), labels)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train on the ``quality`` labels under ``data_dir``, excluding the holdout set."""
    labels = select_training_labels(read_corpus(spark, data_dir, "labels"), "quality")
    return fit_quality_model(read_corpus(spark, data_dir, "documents"), labels)


def get_word_tokenizer_path(tokenizer_dir: str | None = None) -> Path:
    """Return the end-of-word BPE vocabulary path; the directory defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
