"""Detect benchmark items in training text, including edited copies.

Rare word n-grams from the items act as seeds: join keys between corpus passages and items. Each
candidate pair is scored with a Smith-Waterman alignment. The corpus is scanned twice, to count the
n-grams and to extract the passages; only those passages are ever shuffled.

A frequent n-gram is also a seed wherever enough of its item's words occur nearby for an alignment
to reach the score threshold. A copy sharing an n-gram with its item is therefore detected
regardless of that n-gram's frequency.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.alignment import GAP, MATCH, MISMATCH, align
from tallyhouse.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    to_numpy_views,
    iter_keyed_text_chunks,
    ranges,
)
from tallyhouse.llm.words import ngram_hashes, tokenize_alphanumeric, splitmix64_mix
from tallyhouse.operators.joins import broadcast_if_small, join_aggregate
from tallyhouse.sources.scratch import materialize, scratch_scope

# Each Bloom filter has 2 ** _BLOOM_FILTER_LOG_BITS bits, regardless of benchmark size.
_BLOOM_FILTER_LOG_BITS = 26
# Number of hash buckets for counting an n-gram's contexts, regardless of its frequency.
_CONTEXT_BUCKETS = 64


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for matching a passage to a benchmark item.

    Seeds have ``seed_words`` words. An n-gram is rare if its corpus count is at most ``rare_count``
    plus twice the item's median n-gram count. An item thus keeps at least half of its n-grams
    however often it has leaked, while a common phrase seeds only where it could be part of a copy.

    A heavily duplicated excerpt or edited copy makes all its n-grams frequent, so an n-gram is also
    rare if its effective number of contexts is at most ``rare_contexts``. A context is the pair of
    words ``context_words`` positions before and after the n-gram.

    An alignment must score at least as high as an exact match of ``min_share`` of the item. That
    length is capped at ``enough_words``, with a floor of ``min_words`` or the full item if shorter.
    """

    seed_words: int = 3
    rare_count: int = 20
    min_share: float = 0.5
    min_words: int = 8
    enough_words: int = 13
    rare_contexts: int = 8
    context_words: int = 13

    def least_score(self, item_length: int) -> int:
        """Return the minimum alignment score for an item of ``item_length`` words."""
        required_words = min(math.ceil(self.min_share * item_length), self.enough_words)
        return MATCH * max(required_words, min(item_length, self.min_words))


@dataclass(frozen=True)
class _BloomFilters:
    """Filters for ``rare`` n-grams, ``frequent`` ones and the latter's contexts (``company``)."""

    rare: np.ndarray
    frequent: np.ndarray
    company: np.ndarray


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return one row per ``doc_id`` and ``item_id`` pair that meets the alignment threshold.

    Matching ignores case and punctuation. ``score`` comes from the best alignment (the first on
    ties), and ``similarity`` is its ratio to a perfect score. ``start_word`` and ``end_word`` give
    the alignment's zero-based, end-exclusive span in the document.

    Rows with a null id, null text or text shorter than a seed never match. Long texts are not
    truncated, and duplicate rows count once. Other columns are ignored. If either input is empty,
    the result is empty.
    """
    n = rule.seed_words
    texts = _select_id_and_text(documents, "doc_id")
    with scratch_scope() as materialize_result:
        items = _select_id_and_text(benchmark, "item_id").distinct()
        items = items.mapInArrow(
            partial(_tokenize_items, n),
            "item_id bigint, item array<bigint>, grams array<bigint>",
        )
        items = materialize(items, "items")
        seeds = materialize(_find_seed_ngrams(texts, items, rule), "seeds")

        max_item_length = items.agg(F.max(F.size("item"))).first()[0] or 0
        top_score = rule.least_score(max_item_length)
        frequent_seeds = seeds.filter("NOT rare")
        seed_contexts = frequent_seeds.join(items.drop("grams"), "item_id").mapInArrow(
            partial(_hash_seed_contexts, rule, top_score), "gram bigint"
        )
        bloom_filters = _BloomFilters(
            _build_bloom_filter(seeds.filter("rare")),
            _build_bloom_filter(frequent_seeds),
            _build_bloom_filter(seed_contexts),
        )
        # The gap penalty is half the match score, so alignments are under 3x the item length.
        passages = texts.mapInArrow(
            partial(
                _extract_passages, bloom_filters, n, 3 * max_item_length, top_score
            ),
            "doc_id bigint, offset bigint, passage array<bigint>, grams array<bigint>",
        ).withColumn("passage_id", F.xxhash64("passage", "grams"))
        passages = materialize(passages, "passages")

        hits = passages.select(
            "passage_id", F.explode(F.array_distinct("grams")).alias("gram")
        )
        pairs = hits.join(seeds, "gram").select("passage_id", "item_id").distinct()
        unique_passages = passages.select("passage_id", "passage").distinct()
        scored = join_aggregate(
            pairs.join(items.drop("grams"), "item_id"), unique_passages, "passage_id"
        )
        scored = scored.mapInArrow(
            partial(_align_pairs, rule),
            "passage_id bigint, item_id bigint, score bigint, similarity double, "
            "start bigint, end bigint",
        )
        aligned = passages.join(materialize(scored, "alignments"), "passage_id").select(
            "doc_id",
            "item_id",
            "score",
            "similarity",
            (F.col("offset") + F.col("start")).alias("start_word"),
            (F.col("offset") + F.col("end")).alias("end_word"),
        )
        rank_window = Window.partitionBy("doc_id", "item_id").orderBy(
            F.desc("score"), "start_word"
        )
        ranked = aligned.withColumn("place", F.row_number().over(rank_window))
        return materialize_result(
            ranked.filter("place = 1").drop("place"), "contamination"
        )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop rows whose ``doc_id`` is contaminated by a benchmark item, preserving all columns."""
    matched_ids = broadcast_if_small(
        find_contamination(documents, benchmark, rule).select("doc_id")
    )
    return documents.join(
        matched_ids, documents["doc_id"] == matched_ids["doc_id"], "left_anti"
    )


def _select_id_and_text(df: DataFrame, id_col: str) -> DataFrame:
    return df.select(
        F.col(id_col).cast("bigint"), F.col("text").cast("string")
    ).dropna()


def _find_seed_ngrams(texts: DataFrame, items: DataFrame, rule: MatchRule) -> DataFrame:
    """Return each item's n-grams that occur in the corpus, with a ``rare`` flag."""
    ngrams = items.select("item_id", F.explode(F.array_distinct("grams")).alias("gram"))
    count_fn = partial(_count_ngrams, _build_bloom_filter(ngrams), rule)
    counts = texts.mapInArrow(count_fn, "gram bigint, context bigint, uses bigint")
    frequency = F.sum("uses").alias("uses")
    # Use the inverse Simpson index, which is robust to a few altered copies among thousands.
    contexts = (F.sum("uses") ** 2 / F.sum(F.col("uses") ** 2)).alias("contexts")
    totals = (
        counts.groupBy("gram", "context")
        .agg(frequency)
        .groupBy("gram")
        .agg(frequency, contexts)
    )
    is_low_frequency = F.col("uses").between(1, rule.rare_count + 2 * F.col("usual"))
    median_frequency = F.median("uses").over(Window.partitionBy("item_id"))
    return (
        join_aggregate(ngrams, totals, "gram", "left")
        .fillna(0, ["uses"])
        .withColumn("usual", median_frequency)
        .filter("uses > 0")
        .withColumn(
            "rare", is_low_frequency | (F.col("contexts") <= rule.rare_contexts)
        )
        .select("gram", "item_id", "rare")
    )


def _build_bloom_filter(ngrams: DataFrame) -> np.ndarray:
    """Build a Bloom filter over the ``gram`` column. Downstream joins remove false positives."""
    cell = F.shiftrightunsigned("gram", 64 - _BLOOM_FILTER_LOG_BITS + 6).alias("cell")
    bits = F.expr("bit_or(shiftleft(1L, int(gram & 63))) AS bits")
    cells = ngrams.groupBy(cell).agg(bits).toArrow()
    bitmap = np.zeros(1 << _BLOOM_FILTER_LOG_BITS - 6, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _probe_bloom_filter(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cells = sieve[hashes >> np.uint64(64 - _BLOOM_FILTER_LOG_BITS + 6)]
    return np.flatnonzero(cells >> (hashes & np.uint64(63)) & np.uint64(1))


def _tokenize_items(
    n: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ids, texts in iter_keyed_text_chunks(batches):
        words = tokenize_alphanumeric(texts)
        hashes = words.hashes()
        ngrams, ngram_offsets = ngram_hashes(hashes, words.bounds, n)
        yield pa.record_batch(
            {
                "item_id": ids,
                "item": to_list_array(hashes.view(np.int64), words.bounds),
                "grams": to_list_array(ngrams.view(np.int64), ngram_offsets),
            }
        )


def _count_ngrams(
    sieve: np.ndarray, rule: MatchRule, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the n-grams that pass the Bloom filter ``sieve``, per chunk and context bucket."""
    for _, texts in iter_keyed_text_chunks(batches):
        words = tokenize_alphanumeric(texts)
        hashes = words.hashes()
        ngrams, ngram_offsets = ngram_hashes(hashes, words.bounds, rule.seed_words)
        hits = _probe_bloom_filter(sieve, ngrams)
        doc_idx = np.searchsorted(ngram_offsets, hits, side="right") - 1
        first_idx = words.bounds[doc_idx]
        last_idx = words.bounds[doc_idx + 1] - 1
        starts = first_idx + hits - ngram_offsets[doc_idx]
        before = hashes[np.maximum(starts - rule.context_words, first_idx)]
        after = hashes[
            np.minimum(starts + rule.seed_words - 1 + rule.context_words, last_idx)
        ]
        buckets = (splitmix64_mix(before) + after).view(np.int64) % _CONTEXT_BUCKETS

        occurrences = pa.table(
            {"gram": ngrams[hits].view(np.int64), "context": buckets}
        )
        grouped = occurrences.group_by(occurrences.column_names, use_threads=False)
        counts = grouped.aggregate([([], "count_all")]).rename_columns(
            {"count_all": "uses"}
        )
        yield from counts.to_batches()


def _hash_seed_contexts(
    rule: MatchRule, top_score: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash each ``gram`` with every ``item`` word and every passing score up to ``top_score``."""
    for batch in batches:
        ngrams = batch["gram"].to_numpy().view(np.uint64)
        for ngram, item in zip(ngrams, to_numpy_views(batch["item"]), strict=True):
            scores = np.arange(rule.least_score(len(item)), top_score + 1)
            keys = splitmix64_mix(
                ngram + np.concatenate([item, scores]).view(np.uint64)
            )
            yield pa.record_batch({"gram": keys.view(np.int64)})


def _may_align(
    context_filter: np.ndarray,
    top_score: int,
    n: int,
    hashes: np.ndarray,
    ngrams: np.ndarray,
    starts: np.ndarray,
    extension_limits: tuple[np.ndarray, np.ndarray],
) -> np.ndarray:
    """Return the indices of ``ngrams`` whose alignments could reach the score threshold.

    Each n-gram, located at ``starts`` in ``hashes``, is extended left and right up to its
    ``extension_limits``. A word scores a match if it occurs anywhere in the item and the smallest
    penalty otherwise, giving an upper bound on the score of any alignment through the n-gram.
    """
    upper_bound = np.full(len(ngrams), MATCH * n)
    for edge, step, limit in zip(
        (starts, starts + n - 1), (-1, 1), extension_limits, strict=True
    ):
        gain = np.zeros_like(upper_bound)
        max_gain = np.zeros_like(upper_bound)
        active = np.arange(len(ngrams))
        for distance in range(1, limit.max(initial=0) + 1):
            active = active[
                (limit[active] >= distance)
                & (upper_bound[active] + max_gain[active] < top_score)
            ]
            matched = _probe_bloom_filter(
                context_filter,
                splitmix64_mix(ngrams[active] + hashes[edge[active] + step * distance]),
            )
            word_scores = np.full(len(active), max(MISMATCH, GAP))
            word_scores[matched] = MATCH
            gain[active] += word_scores
            max_gain[active] = np.maximum(max_gain[active], gain[active])
        upper_bound += max_gain
    return _probe_bloom_filter(
        context_filter,
        splitmix64_mix(ngrams + np.minimum(upper_bound, top_score).view(np.uint64)),
    )


def _extract_passages(
    sieves: _BloomFilters,
    n: int,
    margin: int,
    top_score: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Extract passages covering ``margin`` words on either side of each seed.

    Seeds in the same ``margin``-word window share a passage, which bounds its length.
    """
    for ids, texts in iter_keyed_text_chunks(batches):
        words = tokenize_alphanumeric(texts)
        hashes = words.hashes()
        ngrams, ngram_offsets = ngram_hashes(hashes, words.bounds, n)
        frequent_hits = _probe_bloom_filter(sieves.frequent, ngrams)
        doc_idx = np.searchsorted(ngram_offsets, frequent_hits, side="right") - 1
        before = frequent_hits - ngram_offsets[doc_idx]
        after = ngram_offsets[doc_idx + 1] - 1 - frequent_hits
        limits = np.minimum(before, margin), np.minimum(after, margin)
        starts = words.bounds[doc_idx] + before
        candidates = _may_align(
            sieves.company, top_score, n, hashes, ngrams[frequent_hits], starts, limits
        )
        if not len(
            hits := np.union1d(
                _probe_bloom_filter(sieves.rare, ngrams), frequent_hits[candidates]
            )
        ):
            continue

        doc_idx = np.searchsorted(ngram_offsets, hits, side="right") - 1
        positions = hits - ngram_offsets[doc_idx]
        _, counts = np.unique(doc_idx << 32 | positions // margin, return_counts=True)
        hit_offsets = lengths_to_offsets(counts)

        doc_idx = doc_idx[hit_offsets[:-1]]
        starts = np.maximum(positions[hit_offsets[:-1]] - margin, 0)
        lengths = (
            np.minimum(positions[hit_offsets[1:] - 1] + margin, words.lengths[doc_idx])
            - starts
        )
        passage_words = hashes[ranges(words.bounds[doc_idx] + starts, lengths)]
        yield pa.record_batch(
            {
                "doc_id": ids[doc_idx],
                "offset": starts,
                "passage": to_list_array(
                    passage_words.view(np.int64), lengths_to_offsets(lengths)
                ),
                "grams": to_list_array(ngrams[hits].view(np.int64), hit_offsets),
            }
        )


def _align_pairs(
    rule: MatchRule, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matches = []
        pairs = batch.select(["passage_id", "item_id"]).to_pylist()
        sequences = zip(
            to_numpy_views(batch["item"]), to_numpy_views(batch["passage"]), strict=True
        )
        for pair, (item, passage) in zip(pairs, sequences, strict=True):
            if alignment := align(item, passage, rule.least_score(len(item))):
                matches.append(
                    {
                        "passage_id": pair["passage_id"],
                        "item_id": pair["item_id"],
                        "score": alignment.score,
                        "similarity": alignment.score / (MATCH * len(item)),
                        "start": alignment.start,
                        "end": alignment.end,
                    }
                )
        if matches:
            yield pa.RecordBatch.from_pylist(matches)
