"""Byte-pair encoding and decoding with a vocabulary in the ``tokenizer.json`` format.

Merges are applied by ``merge_tree``. The ``tokenizers`` package runs only the normalization and
pre-tokenization rules declared in the file, because token ids depend on the exact Unicode tables
used with a vocabulary. No shuffle is required.
"""

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    to_code_points,
    flatten_list_array,
    iter_text_chunks,
    iter_text_slices,
)
from tallyhouse.llm.merge_tree import MergeTable
from tallyhouse.llm.words import TokenizedTexts, tokenize_whitespace

# Larger than the default chunk size, since merges run only once per distinct word in a chunk.
_ENCODE_BYTES = 8 << 20


def _build_byte_alphabet() -> list[str]:
    """Build the byte-level BPE byte-to-character table. Printable bytes map to themselves."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_codes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(fallback_codes))
        for byte in range(0x100)
    ]


class BpeCodec:
    """Encodes and decodes arrays of texts with the byte-level BPE model in ``definition``."""

    def __init__(self, tokenizer_json: str) -> None:
        settings = json.loads(tokenizer_json)
        _validate_tokenizer_settings(settings)
        model = settings["model"]
        vocab = settings["model"]["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )

        alphabet = _build_byte_alphabet()
        self._inner_ids, self._final_ids = np.zeros((2, 0x200), np.int32)
        for character in alphabet:
            self._inner_ids[ord(character)] = vocab[character]
            self._final_ids[ord(character)] = vocab[character + suffix]

        self._added = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        without_merges = settings | {"model": model | {"vocab": {}, "merges": []}}
        tokenizer = Tokenizer.from_str(json.dumps(without_merges))
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._cut = tokenizer.pre_tokenizer.pre_tokenize_str
        self._drops_spaces = not self._cut(" \t\n\v\f\r")

        self._joins_bytes = settings["decoder"] is not None
        byte_decoder = {ord(character): byte for byte, character in enumerate(alphabet)}
        if self._joins_bytes:
            id_to_bytes = {
                vocab[token]: token.translate(byte_decoder).encode("latin-1")
                for token in vocab
            }
        else:
            id_to_bytes = {vocab[token]: token.encode() for token in vocab}
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        if self._drops_spaces:
            segments = tokenize_whitespace(texts)
        else:
            segments = TokenizedTexts.of_lists(
                to_list_array(texts, np.arange(len(texts) + 1))
            )
        pre_token_lists = map(
            self._pieces, segments.vocabulary.to_numpy(zero_copy_only=False)
        )
        pre_tokens = TokenizedTexts.of_lists(
            pa.array(pre_token_lists, pa.list_(pa.string()))
        )
        segment_token_ids = to_list_array(
            *pre_tokens.expand(self._merged(pre_tokens.vocabulary))
        )
        return to_list_array(*segments.expand(segment_token_ids))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, skipping null and unknown ids.

        If the tokenizer declares no decoder, the raw token strings are joined with spaces.
        """
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        valid_tokens = to_list_array(tokens.drop_null(), offsets)
        if not self._joins_bytes:
            return pc.binary_join(valid_tokens, b" ").cast(pa.string())
        joined = pc.binary_join(valid_tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _pieces(self, segment: str) -> list[str]:
        """Split into pre-tokens, which merges never cross. A leading space marks added tokens."""
        pre_tokens = []
        for index, part in enumerate(self._added_pattern.split(segment)):
            if index % 2:
                pre_tokens.append(f" {part}")
            elif part:
                pre_tokens += [
                    pre_token for pre_token, _ in self._cut(self._normalize(part))
                ]
        return pre_tokens

    def _merged(self, pre_tokens: pa.Array) -> pa.ListArray:
        added_idx = pc.index_in(
            pre_tokens, pa.array([f" {token}" for token in self._added], pa.string())
        )
        # Added tokens are atomic, so replace each with a single placeholder symbol.
        pre_tokens = pc.if_else(added_idx.is_valid(), " ", pre_tokens)
        offsets = lengths_to_offsets(pc.utf8_length(pre_tokens).to_numpy())
        code_points = to_code_points(pre_tokens)

        symbols = self._inner_ids[code_points]
        last_idx = offsets[1:] - 1
        added_ids = pa.array(self._added.values(), pa.int32()).take(added_idx)
        symbols[last_idx] = pc.coalesce(
            added_ids, self._final_ids[code_points[last_idx]]
        ).to_numpy()
        return to_list_array(*self._merges.merge_all(symbols, offsets))


def _validate_tokenizer_settings(settings: dict) -> None:
    model = settings["model"]
    options = [
        model.get(key)
        for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in settings["added_tokens"]:
        options += [token.get(key) for key in ("single_word", "lstrip", "rstrip")]
        options.append(settings["normalizer"] and token.get("normalized"))
        options.append(re.search(r"\s", token["content"]))
    is_byte_level = "ByteLevel" in json.dumps(settings["pre_tokenizer"])
    is_decodable = (
        settings["decoder"] is None or settings["decoder"]["type"] == "ByteLevel"
    )
    if (
        model.get("type") != "BPE"
        or not is_byte_level
        or not is_decodable
        or any(options)
    ):
        raise ValueError(
            "only byte-level BPE with plain added tokens and no dropout is supported"
        )


def _read_tokenizer_definition(path: str | Path) -> str:
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    _validate_tokenizer_settings(json.loads(tokenizer_json))
    return tokenizer_json


def _packed(id_lists: pa.ListArray) -> pa.Array:
    ids, offsets = flatten_list_array(id_lists)
    buffers = [
        None,
        pa.py_buffer((4 * offsets).astype(np.int32)),
        pa.py_buffer(ids.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(id_lists), buffers)


def encode_texts(
    documents: DataFrame,
    tokenizer_path: str | Path,
    *,
    packed: bool = False,
    decode: bool = False,
) -> DataFrame:
    """Tokenize ``text``, adding the token ``ids`` and the token count ``n_tokens``.

    The ids are an array or, if ``packed``, little-endian uint32 bytes as in a training file.
    With ``decode``, the same task also decodes them into a ``decoded`` column.
    The tokenizer file is read on the driver and serialized with the tasks.

    Null or empty text yields no ids and decodes to an empty string. Special tokens are recognized
    but never added, and nothing is truncated. Duplicate rows are preserved, and empty input gives
    empty output. Other columns pass through, unless an output column of the same name replaces one.
    """
    tokenizer_json = _read_tokenizer_definition(tokenizer_path)
    fields = {"ids": "binary" if packed else "array<int>", "n_tokens": "bigint"}
    if decode:
        fields["decoded"] = "string"

    @F.arrow_udf(", ".join(f"{name} {data_type}" for name, data_type in fields.items()))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = BpeCodec(tokenizer_json)
        for texts in iter_text_chunks(batches, _ENCODE_BYTES):
            id_lists = codec.encode(texts)
            for ids in (id_lists[rows] for rows in iter_text_slices(texts)):
                columns = [
                    _packed(ids) if packed else ids,
                    ids.value_lengths().cast(pa.int64()),
                ]
                if decode:
                    columns.append(codec.decode(ids))
                yield pa.StructArray.from_arrays(columns, list(fields))

    encoded = documents.withColumn("ids", encode(F.col("text").cast("string")))
    return encoded.withColumns({name: F.col("ids")[name] for name in fields})


def decode_ids(encoded: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Add or replace ``decoded`` by decoding ``ids``. A null array decodes to an empty string."""
    tokenizer_json = _read_tokenizer_definition(tokenizer_path)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(BpeCodec(tokenizer_json).decode, batches)

    return encoded.withColumn("decoded", decode("ids"))
