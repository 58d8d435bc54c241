import json
import random
import struct
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.batches import lengths_to_offsets
from tallyhouse.llm.bpe import BpeCodec, decode_ids, encode_texts
from tallyhouse.llm.merge_tree import MergeTable
from tallyhouse.llm.recipes import get_word_tokenizer_path
from tallyhouse.sources.tables import create_local_df
from tests.llm.support import make_documents_df, random_text, with_conflicting_columns
from tests.support import collect_sorted_rows

EDGE_CASE_TEXTS = [
    "",
    " \t\n",
    "It's  THEY'LL 'tis 2024!",
    "ΟΔΟΣ İstanbul ẞ é ́x",
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|>",
    "no break\u0085next\x1cfile​zero\x00",
    "日本語 👩‍🔬 </w>",
    "a" * 20_001,
    random_text(random.Random(1), 500),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codecs(request) -> tuple[BpeCodec, Tokenizer]:
    tokenizer_json = (
        get_word_tokenizer_path().with_name(request.param).read_text(encoding="utf-8")
    )
    return BpeCodec(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_codecs_agree(codecs: tuple[BpeCodec, Tokenizer], texts: list[str]) -> None:
    codec, reference = codecs
    expected_ids = [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]

    ids = codec.encode(pa.array(texts, pa.string()))

    assert ids.to_pylist() == expected_ids
    expected_texts = [
        reference.decode(token_ids, skip_special_tokens=False)
        for token_ids in expected_ids
    ]
    assert codec.decode(ids).to_pylist() == expected_texts


@pytest.mark.parametrize("pieces", [5, 2_000])
def test_merge_table_merges_leftmost_lowest_rank_pair_first(pieces):
    rng = random.Random(pieces)
    pairs = rng.sample([(left, right) for left in range(6) for right in range(6)], 24)
    merges = [(*pair, rng.randrange(6)) for pair in pairs]
    input_pieces = [rng.choices(range(4), k=rng.randint(1, 20)) for _ in range(pieces)]

    def merge_naively(piece: list[int]) -> list[int]:
        while candidates := [
            (pairs.index(p), pos) for pos, p in enumerate(pairwise(piece)) if p in pairs
        ]:
            rank, pos = min(candidates)
            piece = [*piece[:pos], merges[rank][2], *piece[pos + 2 :]]
        return piece

    ids, offsets = MergeTable(merges).merge_all(
        np.concatenate(input_pieces), lengths_to_offsets(list(map(len, input_pieces)))
    )

    assert list(map(list, np.split(ids, offsets[1:-1]))) == list(
        map(merge_naively, input_pieces)
    )


def test_codec_matches_tokenizers_library_on_edge_cases(codecs):
    assert_codecs_agree(codecs, EDGE_CASE_TEXTS)


@given(texts=st.lists(st.text(max_size=30), max_size=5))
@settings(deadline=None)
def test_codec_matches_tokenizers_library_on_arbitrary_text(codecs, texts):
    assert_codecs_agree(codecs, texts)


def test_byte_level_round_trip_is_lossless(spark):
    path = get_word_tokenizer_path().with_name("byte_bpe_50k.json")
    rows = [*enumerate(EDGE_CASE_TEXTS), (2, EDGE_CASE_TEXTS[2]), (None, None)]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows), "ids n_tokens decoded other"
    ).coalesce(1)

    decoded_df = decode_ids(encode_texts(documents_df, path), path)

    assert decoded_df.columns == documents_df.columns
    matching_df = decoded_df.filter(
        "decoded = coalesce(text, '') AND n_tokens = size(ids)"
    )
    assert matching_df.count() == len(rows)
    assert encode_texts(make_documents_df(spark, []), path).isEmpty()


def test_packed_ids_are_little_endian(spark):
    documents_df = make_documents_df(spark, [(1, "Hello <|endoftext|>")])

    row = encode_texts(
        documents_df, get_word_tokenizer_path(), packed=True, decode=True
    ).first()

    assert row.ids == struct.pack("<2I", 3306, 49407)
    assert row.decoded == "hello</w> <|endoftext|>"


def test_decode_skips_null_and_unknown_ids(spark):
    encoded_df = create_local_df(
        spark, [(None,), ([3306, None, -1, 10**6, 3306],)], "ids array<int>"
    )

    decoded_df = decode_ids(encoded_df, get_word_tokenizer_path())

    assert collect_sorted_rows(decoded_df, "decoded") == [
        ("",),
        ("hello</w> hello</w>",),
    ]


def test_rejects_unsupported_model():
    tokenizer_config = json.loads(get_word_tokenizer_path().read_text(encoding="utf-8"))
    tokenizer_config["model"]["dropout"] = 0.1

    with pytest.raises(ValueError, match="byte-level BPE"):
        BpeCodec(json.dumps(tokenizer_config))
