"""Groups of similar sets, stored as their token union and a membership bit matrix.

See Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021). A query's overlap
with the union is an upper bound on its overlap with any member, so most groups can be pruned.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from tallyhouse.llm.words import sorted_distinct

# Small enough that float32 matrix products give exact counts and fit in cache.
_COLUMNS_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class TokenGroup:
    """Member ``i`` has token ``union[j]`` if bit ``j`` of ``bits[i]`` is set.

    ``sizes`` includes tokens unique to a single set, which ``union`` omits.
    """

    ids: np.ndarray
    sizes: np.ndarray
    union: np.ndarray
    bits: np.ndarray

    @classmethod
    def of_sets(
        cls, ids: Sequence[int], sizes: Sequence[int], sets: Sequence[np.ndarray]
    ) -> Self:
        """Build a group from its members' ids, set sizes and shared tokens."""
        union = sorted_distinct(np.concatenate(sets))
        membership = np.zeros((len(sets), len(union)), bool)
        for row, tokens in zip(membership, sets, strict=True):
            row[np.searchsorted(union, tokens)] = True
        return cls(
            np.array(ids), np.array(sizes), union, np.packbits(membership, axis=1)
        )

    def links(
        self, target: Self, threshold_pct: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the member index, ``target`` member index and overlap of each similar pair.

        Members whose overlap with the ``target`` union is too small are pruned before comparison.
        """
        _, left_cols, right_cols = np.intersect1d(
            self.union, target.union, True, return_indices=True
        )
        membership = np.unpackbits(self.bits, axis=1)[:, left_cols]
        max_overlaps = membership.sum(axis=1, dtype=np.int64)
        # Best case: the match is the smallest target member and has no tokens outside the overlap.
        min_sizes = np.maximum(max_overlaps, target.sizes.min())
        candidates = np.flatnonzero(
            _meets_jaccard_threshold(max_overlaps, self.sizes, min_sizes, threshold_pct)
        )
        if not len(candidates):
            return candidates, candidates, candidates

        left = membership[candidates]
        right = np.unpackbits(target.bits, axis=1)[:, right_cols]
        overlaps = np.zeros((len(left), len(right)), np.int64)
        for start in range(0, len(left_cols), _COLUMNS_PER_BATCH):
            columns = np.s_[:, start : start + _COLUMNS_PER_BATCH]
            product = (
                left[columns].astype(np.float32) @ right[columns].astype(np.float32).T
            )
            overlaps += product.astype(np.int64)
        is_match = _meets_jaccard_threshold(
            overlaps, self.sizes[candidates, None], target.sizes, threshold_pct
        )
        left_idx, right_idx = is_match.nonzero()
        return candidates[left_idx], right_idx, overlaps[left_idx, right_idx]


def _meets_jaccard_threshold(
    overlap: np.ndarray,
    left_size: np.ndarray,
    right_size: np.ndarray,
    threshold_pct: int,
) -> np.ndarray:
    """Return whether each pair's Jaccard similarity is at least ``threshold_pct`` percent."""
    return 100 * overlap >= threshold_pct * (left_size + right_size - overlap)


def get_prefix_tokens(
    size: int, tokens: np.ndarray, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prefix-filter the shared ``tokens`` to those that can be a match's rarest common token.

    Also returns, per token, the size of the largest set that can still match if no earlier token
    is in common. See Xiao et al., "Efficient Similarity Joins" (2008).
    """
    remaining = len(tokens) - np.arange(len(tokens))
    remaining = remaining[100 * remaining >= threshold_pct * size]
    return (
        tokens[: len(remaining)],
        remaining * (100 + threshold_pct) // threshold_pct - size,
    )


def label_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node id in its component, given edges ``src``-``dst``."""
    labels = np.arange(n_nodes)
    while (labels[src] != labels[dst]).any():
        min_labels = np.minimum(labels[src], labels[dst])
        np.minimum.at(labels, src, min_labels)
        np.minimum.at(labels, dst, min_labels)
        labels = labels[labels]
    return labels


def batch_members(
    members: Iterator[tuple[int, int, np.ndarray]],
    max_members: int,
    max_bits: int = 1 << 25,
) -> Iterator[list[tuple[int, int, np.ndarray]]]:
    """Split a stream of ``(id, size, tokens)`` into batches with a bounded bit matrix size."""
    batch, n_tokens = [], 0
    for member in members:
        n_tokens += len(member[2])
        if batch and (
            len(batch) == max_members or (len(batch) + 1) * n_tokens > max_bits
        ):
            yield batch
            batch, n_tokens = [], len(member[2])
        batch.append(member)
    yield batch
