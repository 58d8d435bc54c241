"""Tests for the corpus pipeline. The toxic text, low-quality text and benchmark item are synthetic."""

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm.recipes import get_word_tokenizer_path
from tallyhouse.sources.tables import create_local_df
from tests.llm.support import make_documents_df, random_text, with_conflicting_columns
from tests.support import collect_sorted_rows

NUM_LABELLED = 240


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    """Write a test corpus as Parquet and return its directory.

    Every sixth labelled document is toxic and the one after it is low quality.
    Unlabelled edge cases follow the labelled documents.
    """
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [random_text(rng, rng.randint(8, 30)) for _ in range(NUM_LABELLED)]
    texts[0::6] = [f"{text} You zwxork." for text in texts[0::6]]
    texts[1::6] = [text.replace(" ", "### ") for text in texts[1::6]]
    benchmark_item = random_text(rng, 3)
    rows = [
        *enumerate(texts),
        (2, texts[2]),
        (1_000, texts[3]),
        (1_001, f"{texts[4]} Ba."),
        (1_002, f"{random_text(rng, 10)} {benchmark_item}"),
        (1_003, None),
        (1_004, ""),
        (1_005, random_text(rng, 5_000)),
        (None, random_text(rng, 10)),
    ]
    labels = [
        (doc_id, int(doc_id % 6 != 1), int(doc_id % 6 == 0))
        for doc_id in range(NUM_LABELLED)
    ]
    labels.append((5, None, None))
    tables = {
        "documents": with_conflicting_columns(
            make_documents_df(spark, rows), "score ids component_id item_id"
        ),
        "labels": create_local_df(
            spark, labels, "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": make_documents_df(spark, [(1, benchmark_item)], "item_id"),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_pipeline_encodes_only_first_occurrence_of_each_clean_text(spark, corpus_dir):
    reference = Tokenizer.from_file(str(get_word_tokenizer_path()))

    rows = collect_sorted_rows(
        corpus_pipeline.run(spark, corpus_dir), "doc_id", "score", "text", "ids"
    )

    clean_ids = [doc_id for doc_id in range(NUM_LABELLED) if doc_id % 6 > 1]
    assert [row[:2] for row in rows] == [
        (doc_id, "extra") for doc_id in (*clean_ids, 1_005, None)
    ]
    assert all(
        reference.encode(text, add_special_tokens=False).ids == ids
        for *_, text, ids in rows
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_preserves_columns_on_empty_input(spark, corpus_dir, name):
    documents_df = spark.read.parquet(f"{corpus_dir}/documents.parquet").limit(0)

    result_df = dict(corpus_pipeline.STAGES)[name](spark, documents_df, corpus_dir)

    added_columns = ["n_tokens", "decoded"] if name == "tokenization" else []
    assert (
        result_df.isEmpty()
        and result_df.columns == documents_df.columns + added_columns
    )
