"""Suffix array construction and repeated substring detection for token streams."""

import numpy as np

from tallyhouse.llm.words import sorted_distinct


def build_suffix_array(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's longest common prefix (LCP) with the previous one.

    Uses prefix doubling (Manber and Myers, 1993). Each pass sorts only the suffixes that are
    still tied, so text without repeats is resolved in one or two passes.
    """
    n_tokens = len(tokens)
    suffixes = np.arange(n_tokens)
    tied = np.arange(n_tokens)
    # The sentinel entry ranks the empty suffix before all others.
    rank = np.full(n_tokens + 1, -1, np.int32)
    rank_history = []
    keys = tokens
    while len(tied):
        sort_order = np.argsort(keys)
        suffixes[tied], keys = suffixes[tied][sort_order], keys[sort_order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffixes[tied]] = np.maximum.accumulate(
            np.where(is_boundary[:-1], tied, 0)
        )
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]

        prefix_length = 1 << len(rank_history)
        rank_history.append((prefix_length, rank.copy(), tied))
        starts = suffixes[tied]
        keys = (
            rank[starts].astype(np.int64) * (n_tokens + 1)
            + rank[starts + prefix_length]
        )

    lcp = np.zeros(n_tokens, np.int64)
    for prefix_length, rank, tied in reversed(rank_history):
        idx = tied[tied > 0]
        is_match = rank[suffixes[idx] + lcp[idx]] == rank[suffixes[idx - 1] + lcp[idx]]
        lcp[idx[is_match]] += prefix_length
    return suffixes, lcp


def count_repeat_sources(
    tokens: np.ndarray, sources: np.ndarray, min_length: int
) -> np.ndarray:
    """Return, per token, the maximum source count of any ``min_length`` substring covering it.

    ``sources`` holds each token's source id as a small integer. Streams must be separated by
    unique sentinel tokens. Tokens outside any substring shared between sources get 1.
    """
    suffixes, lcp = build_suffix_array(tokens)
    # Adjacent suffixes with an LCP of at least min_length are occurrences of the same substring.
    substring_ids = np.cumsum(lcp < min_length) - 1
    n_sources = int(sources.max(initial=0)) + 1
    source_counts = np.bincount(
        sorted_distinct(substring_ids * n_sources + sources[suffixes]) // n_sources
    )[substring_ids]

    starts = suffixes[source_counts > 1]
    source_counts = source_counts[source_counts > 1]
    max_counts = np.ones(len(tokens), np.int64)
    for offset in range(min_length):
        max_counts[starts + offset] = np.maximum(
            max_counts[starts + offset], source_counts
        )
    return max_counts
