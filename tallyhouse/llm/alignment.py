"""Local alignment of word sequences (Smith and Waterman, 1981)."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """The best alignment score and its matching word span, ``passage[start:end]``."""

    score: int
    start: int
    end: int


def align(
    item: np.ndarray, passage: np.ndarray, min_score: int = 1
) -> Alignment | None:
    """Return the best local alignment of ``item`` in ``passage``, or None if below ``min_score``.

    Only one row of the score matrix is stored, so the start is found by a reverse alignment.
    """
    score, item_end, end = _find_best_alignment_end(item, passage)
    if score < min_score:
        return None
    _, _, length = _find_best_alignment_end(item[:item_end][::-1], passage[:end][::-1])
    return Alignment(score, end - length, end)


def _find_best_alignment_end(
    item: np.ndarray, passage: np.ndarray
) -> tuple[int, int, int]:
    """Return the score matrix's maximum with its row and column, taking the first on ties."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for row_idx, word in enumerate(item, start=1):
        diagonal_scores = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal_scores, row[1:] + GAP), 0)
        # With a linear gap penalty, scoring horizontal gaps reduces to a cumulative maximum.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        if row[col_idx := int(row.argmax())] > best[0]:
            best = (int(row[col_idx]), row_idx, col_idx)
    return best
