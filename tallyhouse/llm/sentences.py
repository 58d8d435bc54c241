"""Zero-copy sentence splitting for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import lengths_to_offsets

_STOPS, _SPACES = (np.isin(np.arange(256), list(chars)) for chars in (b".!?", b" \t\r"))


@dataclass(frozen=True)
class Sentences:
    """Text ``i`` is the concatenation of ``texts[bounds[i]:bounds[i + 1]]``."""

    texts: pa.Array
    bounds: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of each sentence's source text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def spans(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each selected sentence's trimmed span in its text, in zero-based code points."""
        offsets = lengths_to_offsets(pc.utf8_length(self.texts).to_numpy())
        text_starts = offsets[self.bounds[self.owners[indices]]]
        selected = self.texts.take(indices)
        ltrim_lengths = pc.utf8_length(pc.ascii_ltrim_whitespace(selected)).to_numpy()
        rtrim_lengths = pc.utf8_length(pc.ascii_rtrim_whitespace(selected)).to_numpy()
        return (
            offsets[indices + 1] - text_starts - ltrim_lengths,
            offsets[indices] - text_starts + rtrim_lengths,
        )


def split_sentences(texts: pa.StringArray) -> Sentences:
    """Split non-null texts after each newline, and after ``.``, ``!`` or ``?`` before a space."""
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[:-1] == ord("\n")) | (
        _STOPS[data[:-1]] & _SPACES[data[1:]]
    )
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary).astype(np.int32)
    sentences = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return Sentences(sentences, np.searchsorted(starts, offsets))
