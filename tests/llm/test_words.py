import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.batches import group_batches_by_key, iter_text_chunks
from tallyhouse.llm.sentences import split_sentences
from tallyhouse.llm.words import (
    TokenizedTexts,
    ngram_hashes,
    tokenize_alphanumeric,
    tokenize_whitespace,
)

TEXTS = st.lists(st.text("abé.! \t\n ", max_size=25), min_size=1, max_size=8)


def decode_words(tokenized: TokenizedTexts) -> list[list[str]]:
    codes_per_text = np.split(tokenized.codes, tokenized.bounds[1:-1])
    return [tokenized.vocabulary.take(codes).to_pylist() for codes in codes_per_text]


@given(TEXTS)
@settings(deadline=None)
def test_tokenize_whitespace_splits_on_ascii_whitespace_only(texts):
    expected = [[word.decode() for word in text.encode().split()] for text in texts]

    assert (
        decode_words(tokenize_whitespace(pa.array(["skipped", *texts])[1:])) == expected
    )


def test_tokenize_alphanumeric_ignores_case_and_punctuation():
    texts = pa.array(["Don't STOP—Éa, 42!", "...", ""])

    assert decode_words(tokenize_alphanumeric(texts)) == [
        ["don", "t", "stop", "éa", "42"],
        [],
        [],
    ]


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_ngram_hashes_match_iff_ngrams_are_equal(texts, n):
    tokenized = tokenize_whitespace(pa.array(texts))
    hashes, _ = ngram_hashes(tokenized.hashes(), tokenized.bounds, n, keep_short=True)
    ngrams = [
        tuple(tokens[start : start + n])
        for tokens in filter(None, decode_words(tokenized))
        for start in range(max(len(tokens) - n + 1, 1))
    ]

    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


@given(TEXTS)
@settings(deadline=None)
def test_split_sentences_is_lossless(texts):
    sentences = split_sentences(pa.array(["skipped", *texts])[1:])
    sentences_per_text = np.split(
        sentences.texts.to_numpy(zero_copy_only=False), sentences.bounds[1:-1]
    )

    assert ["".join(parts) for parts in sentences_per_text] == texts


def test_chunking_preserves_text_boundaries_and_order():
    chunks = list(
        iter_text_chunks([pa.array(["aaaa", None, "b" * 50, "cc"])], max_bytes=5)
    )

    assert len(chunks) > 1
    assert pa.concat_arrays(chunks).to_pylist() == ["aaaa", "", "b" * 50, "cc"]


def test_key_groups_span_batch_boundaries():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2, 2], [3])]

    assert [sum(map(len, group)) for group in group_batches_by_key(batches, "key")] == [
        1,
        3,
        1,
    ]
