"""Hilbert curve indexing in any number of dimensions."""

import numpy as np


def compute_hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Compute each row's Hilbert index in a grid with ``2 ** bits`` cells per dimension.

    Consecutive indices are adjacent cells. The column count times ``bits`` must not exceed 63.
    Uses Skilling's algorithm from "Programming the Hilbert Curve" (2004), vectorized over rows.
    """
    axes = np.array(coords.T, np.int64, order="C")
    # Undo each level's reflection or axis swap, from the most significant bit down.
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_reflected, low_bits_mask, swap_mask)
            axis ^= swap_mask

    # Interleaving the transformed bits gives the Gray code of the Hilbert index.
    keys = np.zeros(len(coords), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (axis >> level ^ keys) & 1
    return keys
