"""Statistics that distinguish prose from low-quality text in any whitespace-delimited language."""

import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import lengths_to_offsets, to_code_points
from tallyhouse.llm.words import ngram_hashes, sorted_distinct, tokenize_whitespace

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "capitals",
    "digits",
    "symbols",
    "letterless_words",
    "short_words",
    "sentence_ends",
    "doubled_words",
    "repeated_words",
    "repeated_trigrams",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text; texts without words get all zeros.

    All but the first three are fractions of the text's characters, words or trigrams. These are
    square-root transformed to stabilize the variance across small and large fractions.
    """
    words = tokenize_whitespace(texts)
    lengths = words.lengths
    text_idx = words.owners
    n_texts = len(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    n_words = np.maximum(lengths, 1)
    n_characters = np.maximum(words.totals(word_lengths), 1)

    code_points = to_code_points(words.vocabulary)
    offsets = lengths_to_offsets(word_lengths)
    alphabet = np.flatnonzero(np.bincount(code_points))

    def match_chars(predicate: Callable[[str], bool]) -> np.ndarray:
        is_match = np.zeros(code_points.max(initial=0) + 1, bool)
        is_match[alphabet] = [predicate(chr(character)) for character in alphabet]
        return is_match[code_points]

    def count_chars(predicate: Callable[[str], bool]) -> np.ndarray:
        return np.diff(lengths_to_offsets(match_chars(predicate))[offsets])

    hashes = words.hashes()
    repeats_previous = (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])
    fractions = [
        words.totals(count_chars(str.isupper)) / n_characters,
        words.totals(count_chars(str.isdigit)) / n_characters,
        words.totals(count_chars(_is_symbol)) / n_characters,
        words.totals(count_chars(str.isalpha) == 0) / n_words,
        words.totals(word_lengths <= 3) / n_words,
        words.totals(match_chars(".!?".__contains__)[offsets[1:] - 1]) / n_words,
        np.bincount(text_idx[1:], repeats_previous, n_texts) / n_words,
        _duplicate_fraction(hashes, words.bounds),
        _duplicate_fraction(*ngram_hashes(hashes, words.bounds, 3)),
    ]
    n_lines = pc.count_substring(texts, "\n").to_numpy() + 1
    log_stats = [
        np.log1p(lengths),
        np.log(n_characters / n_words),
        np.log1p(lengths / n_lines),
    ]
    return np.column_stack([*log_stats, *np.sqrt(fractions)])


def _is_symbol(character: str) -> bool:
    return unicodedata.category(character)[0] not in "LMN" and character not in ".,"


def _duplicate_fraction(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's hashes that duplicate an earlier one in the same text."""
    lengths = np.diff(offsets)
    n_bits = len(lengths).bit_length()
    text_idx = np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths)
    distinct = sorted_distinct(hashes << np.uint64(n_bits) | text_idx) & np.uint64(
        (1 << n_bits) - 1
    )
    distinct_counts = np.bincount(distinct.astype(np.int64), minlength=len(lengths))
    return (lengths - distinct_counts) / np.maximum(lengths, 1)
