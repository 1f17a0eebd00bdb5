"""Flat array representations of texts and lists for vectorized NumPy processing of documents."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
SLICE_BYTES = 1 << 20

_ASCII_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else SPACE for b in range(256)
)
# UTF-8 prefix and encoded byte length of Latin-1, general and CJK punctuation.
_MULTIBYTE_PUNCTUATION = {b"\xc2": 2, b"\xe2\x80": 3, b"\xe3\x80": 3}


@dataclass(frozen=True)
class TextBuffer:
    """Texts in a contiguous byte buffer: text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text(self, index: int) -> bytes:
        return self.data[self.bounds[index] : self.bounds[index + 1]].tobytes()

    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


def to_text_buffer(texts: pa.Array | pa.ChunkedArray) -> TextBuffer:
    """Return a `TextBuffer` view of `texts`, which must not contain nulls."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return TextBuffer(np.empty(0, np.uint8), np.zeros(1, np.int64))
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return TextBuffer(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def normalize_texts(texts: pa.Array | pa.ChunkedArray) -> TextBuffer:
    """Lowercase each text, replace punctuation with spaces and leave one space around each word."""
    lowered = pc.utf8_lower(texts).cast(pa.string())
    padded = to_text_buffer(pc.binary_join_element_wise("", lowered, "", " "))
    data = np.frombuffer(
        bytearray(padded.data).translate(_ASCII_PUNCTUATION_TO_SPACE), np.uint8
    )
    for prefix, length in _MULTIBYTE_PUNCTUATION.items():
        matches = np.flatnonzero(data == prefix[0])
        matches = matches[data[matches + len(prefix) - 1] == prefix[-1]]
        data[matches[:, None] + np.arange(length)] = SPACE
    is_extra_space = data == SPACE
    is_extra_space[1:] &= data[:-1] == SPACE
    is_extra_space[padded.bounds[:-1]] = False
    dropped_before = np.searchsorted(np.flatnonzero(is_extra_space), padded.bounds)
    return TextBuffer(data[~is_extra_space], padded.bounds - dropped_before)


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Return possibly overlapping byte ranges of `data` as an Arrow binary array."""
    view = memoryview(data)
    spans = zip(starts.tolist(), (starts + lengths).tolist())
    return pa.array([view[start:end].tobytes() for start, end in spans], pa.binary())


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `target_bytes` bytes of `text`."""
    for batch in batches:
        for chunk in chunk_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch[chunk]


def chunk_by_weight(weights: np.ndarray, target_weight: int) -> list[slice]:
    """Split items into consecutive slices, each under `target_weight` excluding its last item."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(weights)[:-1] // target_weight)
    ).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(weights)])]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements and the length of each list."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()


def build_list_array(elements: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), elements
    )
