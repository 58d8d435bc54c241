"""Build each document's word shingle set, reduced to the tokens shared with other documents.

Most shingles occur in only one document. They cannot be part of any intersection, so only their
count is needed. To find them, the corpus is hash-partitioned into blocks. Each block shuffles its
distinct shingles, as packed fingerprints, to hash-range buckets (the ``counter`` column) and gets
back the shared ones. Even a shingle in a third of all documents costs only one entry per block.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.batches import to_list_array, lengths_to_offsets, flatten_list_array
from tallyhouse.llm.words import (
    ngram_hashes,
    splitmix64_mix,
    sorted_distinct,
    tokenize_whitespace,
)

BLOCK_BYTES = 4 << 20

_COUNT_SCHEMA = "block bigint, counter bigint, prints array<int>, documents array<int>"
_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "signature": pa.int64(),
        "tokens": pa.list_(pa.int64()),
    }
)
# A token packs log2(document frequency) into the high bits and the shingle hash into the low bits.
_HASH_BITS = 57


def shingle_sets(
    documents: DataFrame,
    shingle_size: int,
    threshold_pct: int,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the shingle set ``size`` for each distinct ``doc_id`` and ``text``.

    A document with an id and at least ``threshold_pct`` percent of its shingles shared is a match
    candidate. Candidates also get their shared ``tokens`` (rarest first), a MinHash ``signature``
    of those tokens, and a ``digest`` of the full set. These are null for other documents.

    A fingerprint collision only makes a shingle appear shared; it does not affect intersections.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")
    )
    (total_bytes,) = texts.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)
    ).first()
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    blocks = (
        texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)))
        .repartition("block")
        .distinct()
        .groupBy("block")
    )

    def count_shingles(block: pa.Table) -> pa.Table:
        return _count_in_block(block, shingle_size, n_blocks)

    def reduce_sets(block: pa.Table, shared_counts: pa.Table) -> pa.Table:
        return _reduce_sets(block, shared_counts, shingle_size, n_blocks, threshold_pct)

    counts = blocks.applyInArrow(count_shingles, _COUNT_SCHEMA)
    shared = counts.groupBy("counter").applyInArrow(
        _filter_shared_fingerprints, _COUNT_SCHEMA
    )
    cogrouped = blocks.cogroup(shared.groupBy("block"))
    return cogrouped.applyInArrow(reduce_sets, from_arrow_schema(_SET_SCHEMA))


def _hash_shingles(block: pa.Table, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    texts = pc.ascii_lower(block["text"].combine_chunks().fill_null(""))
    words = tokenize_whitespace(texts.cast(pa.string()))
    hashes, offsets = ngram_hashes(
        words.hashes(), words.bounds, shingle_size, keep_short=True
    )
    return [sorted_distinct(shingles) for shingles in np.split(hashes, offsets[1:-1])]


def _pack_shingle_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Pack each shingle's bucket id (high 32 bits) and fingerprint (low 32 bits) into an int64."""
    shift = np.uint64(32)
    low_mask = np.uint64(0xFFFFFFFF)
    return (
        (hashes >> shift) * np.uint64(n_buckets) & ~low_mask | hashes & low_mask
    ).view(np.int64)


def _count_in_block(block: pa.Table, shingle_size: int, n_buckets: int) -> pa.Table:
    keys = _pack_shingle_keys(
        np.concatenate(_hash_shingles(block, shingle_size)), n_buckets
    )
    keys, doc_freqs = np.unique(keys, return_counts=True)
    bucket_ids, lengths = np.unique(keys >> 32, return_counts=True)
    return pa.table(
        {
            "block": np.full(len(bucket_ids), block["block"][0].as_py()),
            "counter": bucket_ids,
            "prints": to_list_array(keys.astype(np.int32), lengths_to_offsets(lengths)),
            "documents": to_list_array(
                doc_freqs.astype(np.int32), lengths_to_offsets(lengths)
            ),
        }
    )


def _filter_shared_fingerprints(counts: pa.Table) -> pa.Table:
    """Filter each block's row to fingerprints found in multiple documents, with global counts."""
    fingerprints, offsets = flatten_list_array(counts["prints"])
    codes, _ = pd.factorize(fingerprints)
    totals = np.bincount(codes, flatten_list_array(counts["documents"])[0])[codes]
    shared_idx = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(shared_idx, offsets)
    doc_freqs = np.minimum(totals[shared_idx], np.iinfo(np.int32).max).astype(np.int32)
    columns = {
        "block": counts["block"],
        "counter": counts["counter"],
        "prints": to_list_array(fingerprints[shared_idx], offsets),
        "documents": to_list_array(doc_freqs, offsets),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)


def _reduce_sets(
    block: pa.Table,
    shared_counts: pa.Table,
    shingle_size: int,
    n_buckets: int,
    threshold_pct: int,
) -> pa.Table:
    fingerprints, offsets = flatten_list_array(shared_counts["prints"])
    bucket_ids = np.repeat(shared_counts["counter"].to_numpy(), np.diff(offsets))
    shared_keys = pd.Index(bucket_ids << 32 | fingerprints.view(np.uint32))
    # Unshared shingles miss the lookup (index -1) and get the appended log frequency of 0.
    log_freq_lookup = np.log2(
        np.append(flatten_list_array(shared_counts["documents"])[0], 1)
    ).astype(np.uint64)

    sets = _hash_shingles(block, shingle_size)
    flat_log_freqs = log_freq_lookup[
        shared_keys.get_indexer(_pack_shingle_keys(np.concatenate(sets), n_buckets))
    ]
    log_freqs_by_doc = np.split(
        flat_log_freqs, lengths_to_offsets([len(hashes) for hashes in sets])[1:-1]
    )
    rows = []
    for doc_id, hashes, log_freqs in zip(
        block["doc_id"].to_pylist(), sets, log_freqs_by_doc, strict=True
    ):
        rows.append({"doc_id": doc_id, "size": len(hashes)})
        if doc_id is not None and 100 * np.count_nonzero(log_freqs) >= max(
            threshold_pct * len(hashes), 1
        ):
            packed = log_freqs << np.uint64(_HASH_BITS) | hashes >> np.uint64(
                64 - _HASH_BITS
            )
            tokens = sorted_distinct(packed[log_freqs > 0])
            rows[-1] |= {
                "digest": xxhash.xxh3_128_digest(hashes),
                # Rehash the minimum, or long documents would all get low signatures.
                "signature": splitmix64_mix(
                    splitmix64_mix(tokens).min(keepdims=True)
                ).view(np.int64)[0],
                "tokens": tokens.view(np.int64),
            }
    return pa.Table.from_pylist(rows, _SET_SCHEMA)
