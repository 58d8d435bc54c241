"""Tokenize the blocks of several pages into a single stream and index its n-grams."""

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import lengths_to_offsets, ranges
from tallyhouse.llm.html_blocks import FlatOutline
from tallyhouse.llm.suffix_array import count_repeat_sources
from tallyhouse.llm.words import (
    ngram_hashes,
    splitmix64_mix,
    sorted_distinct,
    tokenize_whitespace,
)

_ANCHORS_PER_SLOT = 4
_ANCHOR_BITS = 37


class PageTokens:
    """All n-grams of ``ngram_size`` tokens within each page, with their hashes in ``keys``.

    Tokens are words, plus a slot marker at each end of a block. N-grams are selected by boolean
    masks over ``keys``. Only pages marked as ``counted`` contribute to page counts and anchors.
    """

    def __init__(
        self, pages: Sequence[FlatOutline], counted: np.ndarray, ngram_size: int
    ):
        words = tokenize_whitespace(
            pa.array(chain.from_iterable(p.texts for p in pages), pa.string())
        )
        self._slots = np.fromiter(
            chain.from_iterable(page.slots for page in pages), np.int64
        )
        slot_markers = np.repeat(splitmix64_mix(self._slots.astype(np.uint64) + 1), 2)
        self._tokens = np.insert(
            words.hashes(), np.repeat(words.bounds, 2)[1:-1], slot_markers
        )
        self._block_sizes = words.lengths + 2
        self._page_blocks = lengths_to_offsets([len(page.texts) for page in pages])
        page_offsets = lengths_to_offsets(self._block_sizes)[self._page_blocks]
        self._page_sizes = np.diff(page_offsets)
        self._counted = counted
        self._length = ngram_size

        keys, key_offsets = ngram_hashes(self._tokens, page_offsets, ngram_size)
        self.keys = keys.view(np.int64)
        self._starts = ranges(page_offsets[:-1], np.diff(key_offsets))
        self._owners = np.repeat(np.arange(len(pages)), np.diff(key_offsets))

    def repeats(self, min_pages: float) -> tuple[np.ndarray, np.ndarray]:
        """Find n-grams on ``min_pages`` or more pages by suffix array; return keys and counts."""
        mask = np.repeat(self._counted, self._page_sizes)
        sizes = self._page_sizes[self._counted]
        page_idx = np.arange(len(sizes))
        ends = np.cumsum(sizes)
        # Terminate each page with a unique sentinel token.
        stream = np.insert(self._tokens[mask].view(np.int64), ends, page_idx)
        source_counts = count_repeat_sources(
            stream, np.repeat(page_idx, sizes + 1), self._length
        )
        page_frequency = np.zeros(len(mask), np.int64)
        page_frequency[mask] = np.delete(source_counts, ends + page_idx)
        keys, counts = self.page_counts(page_frequency[self._starts] >= min_pages)
        return keys[counts >= min_pages], counts[counts >= min_pages]

    def page_counts(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams in ``mask`` and the number of pages each is selected on."""
        keys, key_idx = np.unique(self.keys[mask], return_inverse=True)
        page_idx = self._owners[mask]
        num_pages = len(self._counted)
        pairs = sorted_distinct(
            (key_idx * num_pages + page_idx)[self._counted[page_idx]]
        )
        return keys, np.bincount(pairs // num_pages, minlength=len(keys))

    def holders(
        self, mask: np.ndarray, labels: np.ndarray, min_labels: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split the n-grams in ``mask`` by the number of distinct page ``labels`` they occur with.

        Return the keys with at least ``min_labels`` labels, the remaining keys repeated once per
        label, and the corresponding labels.
        """
        keys, key_idx = np.unique(self.keys[mask], return_inverse=True)
        labels, label_idx = np.unique(labels, return_inverse=True)
        pairs = sorted_distinct(key_idx * len(labels) + label_idx[self._owners[mask]])
        key_idx, label_idx = np.divmod(pairs, len(labels))
        is_frequent = np.bincount(key_idx) >= min_labels
        is_rare = ~is_frequent[key_idx]
        return keys[is_frequent], keys[key_idx[is_rare]], labels[label_idx[is_rare]]

    def touching(self, slots: Sequence[int]) -> np.ndarray:
        """Return a mask of the n-grams that overlap a block in any of ``slots``."""
        prefix_sums = lengths_to_offsets(
            np.repeat(np.isin(self._slots, slots), self._block_sizes)
        )
        return prefix_sums[self._starts + self._length] > prefix_sums[self._starts]

    def among(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the n-grams whose hash is in ``keys``."""
        # Prefilter with a lookup table on the low bits, which is much faster than the exact search.
        mask = np.isin(self.keys & 0xFFFF, keys & 0xFFFF, kind="table")
        mask[mask] = np.isin(self.keys[mask], keys)
        return mask

    def covered_blocks(self, mask: np.ndarray, min_coverage: float) -> list[set[int]]:
        """Return each page's blocks with at least ``min_coverage`` by the n-grams in ``mask``."""
        is_covered = np.zeros(len(self._tokens), bool)
        starts = self._starts[mask]
        for offset in range(self._length):
            is_covered[starts + offset] = True
        coverage = (
            np.diff(
                lengths_to_offsets(is_covered)[lengths_to_offsets(self._block_sizes)]
            )
            / self._block_sizes
        )
        per_page = np.split(coverage >= min_coverage, self._page_blocks[1:-1])
        return [set(np.flatnonzero(covered).tolist()) for covered in per_page]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of slots and anchors: a bottom-k MinHash sketch per page and slot.

        Similar texts tend to share these hashes. N-grams that cross into another slot are used
        only when there are too few others.
        """
        page_idx = np.repeat(np.arange(len(self._counted)), np.diff(self._page_blocks))
        page_slots, block_groups = np.unique(
            page_idx << 32 | self._slots, return_inverse=True
        )
        token_groups = np.repeat(block_groups, self._block_sizes)
        counted = self._counted[self._owners]
        start_groups, end_groups = (
            token_groups[self._starts[counted] + i] for i in (0, self._length - 1)
        )
        crosses = start_groups != end_groups
        mask = (1 << _ANCHOR_BITS) - 1
        shift = _ANCHOR_BITS + 1
        ranks = crosses.astype(np.int64) << _ANCHOR_BITS | self.keys[counted] & mask
        packed = np.concatenate(
            [
                start_groups << shift | ranks,
                end_groups[crosses] << shift | ranks[crosses],
            ]
        )
        packed = sorted_distinct(packed)
        offsets = np.searchsorted(packed, np.arange(len(page_slots) + 1) << shift)
        bottom_k = packed[
            ranges(offsets[:-1], np.minimum(np.diff(offsets), _ANCHORS_PER_SLOT))
        ]
        return page_slots[bottom_k >> shift] & 0xFFFFFFFF, bottom_k & mask
