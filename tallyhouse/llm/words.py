"""Vectorised tokenization of batches of texts.

Tokens are dictionary-encoded, so expensive operations run once per distinct token.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    flatten_list_array,
    ranges,
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Text ``i`` consists of the ``vocabulary`` entries ``codes[bounds[i]:bounds[i + 1]]``."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of_lists(cls, token_lists: pa.ListArray) -> Self:
        """Build from one list of tokens per text, dropping empty strings."""
        tokens = token_lists.flatten()
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        offsets = lengths_to_offsets(non_empty)[
            lengths_to_offsets(
                pc.list_value_length(token_lists).fill_null(0).to_numpy()
            )
        ]
        encoded = tokens.filter(non_empty).dictionary_encode()
        return cls(encoded.indices.to_numpy(), offsets, encoded.dictionary)

    @property
    def lengths(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def totals(self, vocab_counts: np.ndarray) -> np.ndarray:
        """Sum counts over each text's tokens, given one count per vocabulary entry."""
        return np.diff(lengths_to_offsets(vocab_counts[self.codes])[self.bounds])

    def expand(self, vocab_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Map each token to its list in ``vocab_lists``; return flat values and text offsets."""
        values, token_offsets = flatten_list_array(vocab_lists.take(self.codes))
        return values, token_offsets[self.bounds]

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (text index, token code) pairs as two arrays."""
        pairs = sorted_distinct(self.owners << 32 | self.codes)
        return pairs >> 32, pairs.astype(np.int32)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token that is stable across processes."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.codes
        ]


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace without normalising the tokens."""
    return TokenizedTexts.of_lists(pc.ascii_split_whitespace(texts))


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric tokens, ignoring case and punctuation."""
    raw_tokens = tokenize_whitespace(texts)
    cleaned_vocab = pc.replace_substring_regex(
        pc.utf8_lower(raw_tokens.vocabulary), r"[^\pL\pN\pM]+", " "
    )
    subtokens = tokenize_whitespace(cleaned_vocab)
    return TokenizedTexts(
        *raw_tokens.expand(to_list_array(subtokens.codes, subtokens.bounds)),
        subtokens.vocabulary
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def ngram_hashes(
    token_hashes: np.ndarray, offsets: np.ndarray, n: int, *, keep_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash for every n-gram within a text, and each text's offsets into the hashes.

    With ``keep_short``, a non-empty text with fewer than ``n`` tokens gets one hash of all of them.
    """
    lengths = np.diff(offsets)
    padded = np.insert(token_hashes, np.repeat(offsets[1:], n - 1), 0)
    ngrams = np.zeros(max(len(padded) - n + 1, 0), np.uint64)
    for shift in range(n):
        ngrams *= np.uint64(0x9E3779B97F4A7C15)
        ngrams += padded[shift : shift + len(ngrams)]

    counts = np.maximum(lengths - n + 1, (lengths > 0) & keep_short)
    padded_starts = offsets[:-1] + np.arange(len(lengths)) * (n - 1)
    return splitmix64_mix(ngrams[ranges(padded_starts, counts)]), lengths_to_offsets(
        counts
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like ``numpy.unique``, but always sort-based, which is several times faster on hashes."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
