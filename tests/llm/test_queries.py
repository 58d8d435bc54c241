"""Tests for the named corpus queries against the sample tables."""

import hashlib
import html
import re
import struct
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import select_training_labels
from tallyhouse.llm.recipes import get_word_tokenizer_path
from tallyhouse.statements import statement
from tests.llm.support import make_labels_df
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def samples(data_root) -> str:
    return f"{data_root}/sf0.01"


def column(data_dir: str, table_name: str, column_name: str) -> dict:
    """Read a sample table column into a dict keyed by the table's first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist(), strict=True))


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_page_main_texts_extracts_article_text(spark, samples):
    expected = []
    for page_id, page in column(samples, "pages", "html").items():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, text, len(text)))

    extracted_df = queries.page_main_texts(spark, samples)

    assert_same_rows(extracted_df.select("page_id", "text", "n_chars"), expected)


def test_training_labels_exclude_held_out_documents(spark):
    labels_df = select_training_labels(
        make_labels_df(spark, [(doc_id, 1) for doc_id in range(50)]), "label"
    )

    assert collect_sorted_rows(labels_df, "doc_id") == [
        (doc_id,) for doc_id in range(50) if not held_out(doc_id)
    ]


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [
        (queries.toxicity_scores, "toxic", 0.95),
        (queries.quality_scores, "quality", 0.98),
    ],
)
def test_held_out_accuracy(spark, samples, query, label, least):
    labels = column(samples, "labels", label)

    rows = query(spark, samples).collect()

    assert sorted(row.doc_id for row in rows) == sorted(
        column(samples, "documents", "text")
    )
    assert all(row.held_out == held_out(row.doc_id) for row in rows)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= least
    )


def test_token_digests_match_tokenizers_package(spark, samples):
    tokenizer = Tokenizer.from_file(str(get_word_tokenizer_path()))
    expected = []
    for doc_id, text in column(samples, "documents", "text").items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        outputs = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(out).hexdigest() for out in outputs))
        )

    assert_same_rows(queries.token_digests(spark, samples), expected)


def test_detects_licence_notices(spark, samples):
    notice = "Released under the MIT License."
    texts = column(samples, "documents", "text")

    rows = queries.document_licences(spark, samples).collect()

    mit_doc_ids = {row.doc_id for row in rows if "MIT" in row.licences}
    assert mit_doc_ids >= {
        doc_id for doc_id, text in texts.items() if notice in text.splitlines()
    }
    assert mit_doc_ids and all("MIT" in texts[doc_id] for doc_id in mit_doc_ids)


def test_detects_all_verbatim_benchmark_leaks(spark, samples):
    texts = column(samples, "documents", "text")
    items = column(samples, "benchmark", "text")
    exact_matches = {
        (doc_id, item_id)
        for doc_id in texts
        for item_id in items
        if items[item_id] in texts[doc_id]
    }

    leaks_df = queries.benchmark_leaks(spark, samples).filter("similarity = 1")

    assert (
        exact_matches
        and set(collect_sorted_rows(leaks_df, "doc_id", "item_id")) >= exact_matches
    )


def test_neighbour_recall(spark, samples):
    vectors = column(samples, "embeddings", "embedding")
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    similarities = matrix @ matrix.T
    np.fill_diagonal(similarities, -np.inf)
    nearest_ids = ids[np.argsort(-similarities)[:, :20]]
    expected = {
        (q, n)
        for q, row in zip(ids, nearest_ids, strict=True)
        if q % 20 == 0
        for n in row
    }

    actual = collect_sorted_rows(
        queries.embedding_neighbours(spark, samples), "query_id", "vec_id"
    )

    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_document_shards_match_reference_sql(spark, samples):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{samples}/documents.parquet'"
        )
        expected = connection.sql(statement("shard_places")).fetchall()
    texts = column(samples, "documents", "text")

    shards_df = queries.document_shards(spark, samples)

    assert_same_rows(shards_df.select("doc_id", "size", "shard", "slot"), expected)
    assert_same_rows(
        shards_df.select("doc_id", "text_crc32", "law", "grown_shard"),
        [
            (doc_id, zlib.crc32(text.encode()), "bytes", None)
            for doc_id, text in texts.items()
        ],
    )


def test_loss_spans_cover_each_non_system_turn_once(spark, samples):
    non_system_filter = [("role", "!=", "system")]
    turns = pq.read_table(
        f"{samples}/conversations.parquet", filters=non_system_filter
    ).to_pylist()
    expected = [(t["conv_id"], t["role"], f"{t['text']}<|im_end|>") for t in turns]

    rows = queries.chat_perspectives(spark, samples).collect()

    actual = [
        (row.conv_id, row.perspective, row.text[slice(*span)])
        for row in rows
        for span in row.loss_spans
    ]
    assert sorted(actual) == sorted(expected)
