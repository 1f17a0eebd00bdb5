"""Best-fit-decreasing packing of tokenized documents into fixed-length sequences.

Only documents longer than a sequence are split. Segments are placed, longest first, in the open
sequence with the tightest fit, which a segment tree over the remaining capacities finds in
logarithmic time (Ding et al., "Fewer Truncations Improve Language Modeling", 2024). Each task packs
its own partition in pools of bounded size, so no shuffle is needed.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pollhouse.llm.arrays import (
    TextBuffer,
    lengths_to_offsets,
    to_text_buffer,
    build_list_array,
    parent_indices,
    concat_ranges,
    rebatch_by_text_size,
)
from pollhouse.llm.documents import select_with_id, sanitized_text
from pollhouse.llm.tokenizer import Tokenizer

SEQUENCE_LENGTH = 2_048
POOL_TOKENS = 8_000_000

_TOKENS_PER_BATCH = 1 << 19
_SEQUENCES_SCHEMA = (
    "sequence_id bigint, sequence_length int, n_tokens int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<bigint>, doc_offsets array<bigint>"
)


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    sequence_length: int = SEQUENCE_LENGTH,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Return one row per packed sequence, with a unique `sequence_id` and its `sequence_length`.

    - `input_ids` and `position_ids` are matrix rows encoded as little-endian uint16, or uint32 when
      needed; decode them with `as_matrix`. After `n_tokens`, input ids are padded with the end
      token and positions with 0. Positions restart at 0 for each segment.
    - `cu_seqlens` holds the cumulative segment lengths, from 0 to `n_tokens`.
    - `doc_ids` and `doc_offsets` hold each segment's source document and starting token offset.

    Every document ends with the end token, and no tokens are dropped. Null and empty texts carry no
    training signal and are skipped. Duplicate rows are packed separately. Segments of equal length
    are placed in input order. Which documents share a sequence depends on the partitioning.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    texts = select_with_id(docs.filter("text != ''"), sanitized_text())
    return texts.mapInArrow(
        _Packer(tokenizer, sequence_length, pool_tokens).pack, _SEQUENCES_SCHEMA
    )


def write_packed(sequences: DataFrame, output_dir: str) -> None:
    """Write the sequences to a new `output_dir` as Parquet files that each hold both matrices."""
    sequences.write.option("parquet.enable.dictionary", "false").parquet(
        output_dir, compression="zstd"
    )


def as_matrix(
    sequences: pa.Table | pa.RecordBatch, column: str = "input_ids"
) -> np.ndarray:
    """Decode `input_ids` or `position_ids` into a matrix with one row per sequence."""
    if not sequences.num_rows:
        return np.empty((0, 0), np.uint16)
    shape = (sequences.num_rows, sequences["sequence_length"][0].as_py())
    data = to_text_buffer(sequences[column]).data
    return data.view(f"<u{len(data) // (shape[0] * shape[1])}").reshape(shape)


class CapacityTree:
    """Segment tree of open bins by remaining capacity. A node is set if its subtree has a bin."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._has_bin = [False] * (2 * self._leaves)
        self._bins = defaultdict(list)

    def add(self, remaining: int, bin_id: int) -> None:
        self._bins[remaining].append(bin_id)
        node = self._leaves + remaining
        while node and not self._has_bin[node]:
            self._has_bin[node] = True
            node //= 2

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `size` as (remaining capacity, bin id), or None if none fits."""
        node = self._leaves + size
        while not self._has_bin[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._has_bin[2 * node])

        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        self._has_bin[node] = bool(self._bins[remaining])
        while node > 1 and not (self._has_bin[node] or self._has_bin[node ^ 1]):
            node //= 2
            self._has_bin[node] = False
        return remaining, bin_id


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> np.ndarray:
    """Return the bin id of each item. Bins are numbered from 0 in the order they are opened."""
    open_bins, n_bins = CapacityTree(capacity), 0
    bin_ids = np.empty(len(sizes), np.int64)
    for item_idx in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        remaining, bin_id = open_bins.take_tightest(sizes[item_idx]) or (
            capacity,
            n_bins,
        )
        bin_ids[item_idx], n_bins = bin_id, max(n_bins, bin_id + 1)
        if remaining > sizes[item_idx]:
            open_bins.add(remaining - sizes[item_idx], bin_id)
    return bin_ids


@dataclass(frozen=True)
class _Packer:
    tokenizer: Tokenizer
    length: int
    pool_tokens: int

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 32
        for doc_ids, tokens in self._pools(batches):
            for columns in self._sequences(np.array(doc_ids), tokens):
                n_rows = len(columns["n_tokens"])
                yield pa.record_batch(
                    {"sequence_id": next_id + np.arange(n_rows), **columns}
                )
                next_id += n_rows

    def _pools(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
        doc_ids, tokens, n_tokens = [], [], 0
        for batch in rebatch_by_text_size(batches):
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            ):
                doc_ids.append(doc_id)
                tokens.append(
                    self.tokenizer.encode(text).astype(
                        _select_dtype(self.tokenizer.end_id)
                    )
                )
                n_tokens += len(tokens[-1])
                if n_tokens >= self.pool_tokens:
                    yield doc_ids, tokens
                    doc_ids, tokens, n_tokens = [], [], 0
        if doc_ids:
            yield doc_ids, tokens

    def _sequences(
        self, doc_ids: np.ndarray, tokens: list[np.ndarray]
    ) -> Iterator[dict]:
        doc_lengths = np.array([len(ids) for ids in tokens])
        segments_per_doc = -(-doc_lengths // self.length)
        doc_indices = parent_indices(segments_per_doc)
        offsets = concat_ranges(0, segments_per_doc) * self.length
        sizes = np.minimum(self.length, doc_lengths[doc_indices] - offsets)
        bin_ids = best_fit_decreasing(sizes.tolist(), self.length)

        pool = np.concatenate(tokens)
        pool_offsets = lengths_to_offsets(doc_lengths)[doc_indices] + offsets
        by_bin = np.argsort(bin_ids, kind="stable")
        bin_offsets = lengths_to_offsets(np.bincount(bin_ids))
        rows_per_batch = max(1, _TOKENS_PER_BATCH // self.length)
        for start in range(0, len(bin_offsets) - 1, rows_per_batch):
            bounds = bin_offsets[start : start + rows_per_batch + 1]
            segments = by_bin[bounds[0] : bounds[-1]]
            segments_per_row = np.diff(bounds)
            packed_tokens = pool[concat_ranges(pool_offsets[segments], sizes[segments])]
            yield {
                **self._matrices(packed_tokens, sizes[segments], segments_per_row),
                "doc_ids": build_list_array(
                    doc_ids[doc_indices[segments]], segments_per_row
                ),
                "doc_offsets": build_list_array(offsets[segments], segments_per_row),
            }

    def _matrices(
        self, tokens: np.ndarray, sizes: np.ndarray, segments_per_row: np.ndarray
    ) -> dict:
        """Build the padded matrices and length columns for segments of the given `sizes`."""
        segment_bounds = lengths_to_offsets(sizes)
        first_segments = lengths_to_offsets(segments_per_row)
        row_bounds = segment_bounds[first_segments]
        n_tokens = np.diff(row_bounds)
        token_mask = np.arange(self.length) < n_tokens[:, None]
        input_ids = np.full(token_mask.shape, self.tokenizer.end_id, tokens.dtype)
        position_ids = np.zeros(token_mask.shape, _select_dtype(self.length - 1))
        input_ids[token_mask], position_ids[token_mask] = tokens, concat_ranges(
            0, sizes
        )
        cu_seqlens = segment_bounds[
            concat_ranges(first_segments[:-1], segments_per_row + 1)
        ]
        cu_seqlens -= np.repeat(row_bounds[:-1], segments_per_row + 1)
        return {
            "sequence_length": np.full(len(segments_per_row), self.length, np.int32),
            "n_tokens": n_tokens.astype(np.int32),
            "input_ids": _to_binary_rows(input_ids),
            "position_ids": _to_binary_rows(position_ids),
            "cu_seqlens": build_list_array(
                cu_seqlens.astype(np.int32), segments_per_row + 1
            ),
        }


def _select_dtype(max_value: int) -> str:
    return "<u2" if max_value < 2**16 else "<u4"


def _to_binary_rows(matrix: np.ndarray) -> pa.Array:
    bounds = matrix[0].nbytes * np.arange(len(matrix) + 1)
    return TextBuffer(matrix.view(np.uint8).ravel(), bounds).to_arrow()
