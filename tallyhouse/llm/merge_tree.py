"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` stores ``rank * width + i`` for the pair that starts at symbol ``i``, and each internal
node stores the minimum of its children. The root therefore identifies the leftmost pair of lowest
rank. A merge updates three leaves, so a piece of ``n`` symbols takes ``O(n log n)`` steps.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from tallyhouse.llm.batches import lengths_to_offsets

_TOMBSTONE = -1
# With fewer pieces of a given width, vectorization is not worth its fixed overhead.
_MIN_LOCKSTEP_PIECES = 32
_LOCKSTEP_LEAVES = 1 << 17


class MergeTable:
    """A vocabulary's BPE merge rules as ``(left id, right id, merged id)``, lowest rank first."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        self._never = len(merges)
        self._merged = np.array([merged for _, _, merged in merges], np.int64)
        self._rank = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self._pairs = pd.Index(list(self._rank), dtype=np.int64)
        self._ranks = np.array([*self._rank.values(), self._never], np.int64)

    def merge_all(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each piece ``symbols[offsets[i]:offsets[i + 1]]``; return token ids and offsets."""
        merged = symbols.astype(np.int32)
        lengths = np.diff(offsets)
        heights = np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
        for height in np.unique(heights[heights > 0]).tolist():
            width = 1 << height
            pieces = np.flatnonzero(heights == height)
            batch_size = max(_LOCKSTEP_LEAVES // width, 1)
            for batch in np.split(pieces, range(batch_size, len(pieces), batch_size)):
                mask = np.arange(width) < lengths[batch, None]
                positions = (offsets[batch, None] + np.arange(width))[mask]
                padded = np.full(mask.shape, _TOMBSTONE, np.int64)
                padded[mask] = symbols[positions]
                if len(batch) < _MIN_LOCKSTEP_PIECES:
                    padded = np.array(
                        [self._merge_one(piece) for piece in padded.tolist()]
                    )
                else:
                    padded = self._merge_in_lockstep(padded)
                merged[positions] = padded[mask]
        is_live = merged != _TOMBSTONE
        return merged[is_live], lengths_to_offsets(is_live)[offsets]

    def _merge_one(self, piece: list[int]) -> list[int]:
        """Merge a piece padded to a power of two, marking removed symbols with ``_TOMBSTONE``."""
        width = len(piece)
        # The sentinel follows the last symbol and, as index -1, also precedes the first.
        symbols = [*piece, _TOMBSTONE]
        succ = list(range(1, width + 2))
        pred = list(range(-1, width))

        def compute_leaf(pos: int) -> int:
            return (
                self._rank.get(symbols[pos] << 32 | symbols[succ[pos]], self._never)
                * width
                + pos
            )

        tree = [0] * width + [compute_leaf(pos) for pos in range(width)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] < self._never * width:
            rank, left = divmod(tree[1], width)
            right = succ[left]
            symbols[left], symbols[right] = int(self._merged[rank]), _TOMBSTONE
            succ[left], pred[succ[right]] = succ[right], left
            for changed in (max(pred[left], 0), left, right):
                node = width + changed
                tree[node] = compute_leaf(changed)
                while node := node // 2:
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return symbols[:-1]

    def _merge_in_lockstep(self, padded: np.ndarray) -> np.ndarray:
        """Vectorized ``_merge_one``: each iteration applies one merge to every unfinished row."""
        num_pieces, width = padded.shape
        symbols = np.column_stack([padded, np.full(num_pieces, _TOMBSTONE)])
        succ = np.tile(np.arange(1, width + 2), (num_pieces, 1))
        pred = succ - 2

        def compute_leaves(rows: np.ndarray, pos: np.ndarray) -> np.ndarray:
            pairs = symbols[rows, pos] << 32 | symbols[rows, succ[rows, pos]]
            ranks = self._ranks[self._pairs.get_indexer(pairs.ravel())]
            return ranks.reshape(pairs.shape) * width + pos

        rows = np.arange(num_pieces)
        tree = np.zeros((num_pieces, 2 * width), np.int64)
        tree[:, width:] = compute_leaves(rows[:, None], np.arange(width))
        for node in range(width - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])

        while len(rows := rows[tree[rows, 1] < self._never * width]):
            rank, left = np.divmod(tree[rows, 1], width)
            right = succ[rows, left]
            symbols[rows, left], symbols[rows, right] = self._merged[rank], _TOMBSTONE
            succ[rows, left], pred[rows, succ[rows, right]] = succ[rows, right], left
            changed = np.stack([np.maximum(pred[rows, left], 0), left, right])
            nodes = width + changed
            tree[rows, nodes] = compute_leaves(rows, changed)
            for _ in range(width.bit_length() - 1):
                nodes >>= 1
                tree[rows, nodes] = np.minimum(
                    tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1]
                )
        return symbols[:, :-1]
