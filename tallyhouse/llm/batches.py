"""Utilities for processing Arrow data in bounded-size chunks."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` of about ``max_bytes``, never splitting a text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    yield from iter_key_slices(np.cumsum(sizes, dtype=np.int64) // max_bytes)
    # Workers are reused across tasks, and Arrow would otherwise retain their peak allocation.
    pa.default_memory_pool().release_unused()


def iter_text_chunks(
    batches: Iterable[pa.Array], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield texts in order, in chunks of about ``max_bytes``, with nulls as empty strings."""
    for texts in batches:
        for rows in iter_text_slices(texts, max_bytes):
            yield texts[rows].fill_null("").cast(pa.string())


def iter_keyed_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Like ``iter_text_chunks``, for two non-null columns: a key (id or label) and text."""
    for batch in batches:
        keys, texts = batch.columns
        for rows in iter_text_slices(texts):
            yield keys[rows].to_numpy(zero_copy_only=False), texts[rows].cast(
                pa.string()
            )


def to_code_points(strings: pa.Array) -> np.ndarray:
    """Return the concatenated Unicode code points of ``strings``, which must be non-null."""
    joined = pc.binary_join(to_list_array(strings, np.array([0, len(strings)])), "")[
        0
    ].as_py()
    return np.frombuffer(joined.encode("utf-32-le"), "<u4")


def iter_key_slices(keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal ``keys``."""
    if len(keys):
        boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(keys)]):
            yield slice(start, stop)


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield one batch iterator per key from a partition sorted by a non-null numeric ``key``."""

    def iter_keyed_batches() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for rows in iter_key_slices(keys):
                yield keys[rows.start], batch[rows]

    for _, group in groupby(iter_keyed_batches(), key=itemgetter(0)):
        yield map(itemgetter(1), group)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert list ``lengths`` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat ``values`` and list ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``to_list_array`` for numeric lists, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths)


def to_numpy_views(lists: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Return one NumPy view per numeric list."""
    values, offsets = flatten_list_array(lists)
    return [values[start:stop] for start, stop in pairwise(offsets.tolist())]
