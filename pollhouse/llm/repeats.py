"""Exact substring deduplication of a corpus, using a distributed suffix array.

A *window* is a substring of the minimum length. Sorting the suffixes makes equal windows adjacent,
and all but the first occurrence are removed. To distribute the sort without shuffling each byte
once per window, suffixes are partitioned by their window's *anchor* (its minimizer): the smallest
hash of any n-gram a third as long. Equal windows have equal anchors, and consecutive windows
usually share an anchor, so they are shuffled together as one *segment* of text.

1. Hash-partition the documents into blocks and count the anchors across all blocks.
2. Skip segments whose anchor occurs once, as they cannot be duplicates. Deduplicate the rest within
   each chunk of a block and shuffle them by anchor. To avoid skew, the windows of a hot anchor are
   partitioned by their own hashes instead.
3. Sort the suffixes in each task, then shuffle the duplicate spans to their blocks for removal.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pollhouse.llm.arrays import (
    TextBuffer,
    lengths_to_offsets,
    extract_byte_ranges,
    to_text_buffer,
    build_list_array,
    concat_ranges,
    run_start_mask,
    flatten_lists,
)
from pollhouse.llm.documents import select_with_id, text_bytes
from pollhouse.llm.suffix_sort import sort_suffixes

BLOCK_BYTES = 4 << 20
HOT_ANCHOR_THRESHOLD = 10_000

_STRETCH_BYTES = 1 << 19
_BLOCKS_PER_COUNTER = 4
_HASH_BASE = 0x9E3779B97F4A7C15

_COUNTS_SCHEMA = (
    "counter bigint, block bigint, anchors array<bigint>, counts array<int>"
)
_TOTALS_SCHEMA = "block bigint, anchors array<bigint>, is_common array<boolean>"
_DUPLICATES_SCHEMA = "block bigint, start bigint, end bigint"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
# Offsets are relative to the start of the block. A null text marks a known duplicate span.
_SEGMENTS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("anchor", "doc_id", "block", "start", "end")]
    + [("text", pa.binary())]
)


def deduplicate_substrings(
    docs: DataFrame,
    min_length: int = 100,
    block_bytes: int = BLOCK_BYTES,
    common_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that also occurs earlier.

    Occurrences are ordered by document id, then by offset. Substrings are matched against the
    original input, may overlap, and never cross documents. Returns one row per input row: `doc_id`,
    `n_bytes`, the maximal removed `spans` (`start`, `end`) and the `kept` bytes. A span may split a
    multi-byte character; use `make_valid_utf8(cast(kept as string))` to get valid text.

    Null, empty and short texts have nothing removed. Rows that share an id are ordered by text, so
    one copy of a duplicate row is retained. The other two parameters only affect performance:
    `block_bytes` is the target block size, and `common_anchor` is the count above which an anchor
    is treated as a hot key and its windows are spread across tasks.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    texts = select_with_id(docs, text_bytes())
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text").cast("bigint") + 16)).first()[0] or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)
    dedup = _SubstringDeduplicator(
        min_length, common_anchor, math.ceil(n_blocks / _BLOCKS_PER_COUNTER)
    )

    # All three consumers of the blocks are in the same query plan, so they reuse this shuffle.
    block_id = F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks))
    blocks = texts.withColumn("block", block_id).repartition("block")

    def group_by_block(df: DataFrame):
        return df.toDF(*df.columns).groupBy("block")

    counts = group_by_block(blocks).applyInArrow(
        lambda docs: dedup.count_anchors(docs), _COUNTS_SCHEMA
    )
    totals = counts.groupBy("counter").applyInArrow(
        lambda table: dedup.total_anchors(table), _TOTALS_SCHEMA
    )
    segment_schema = from_arrow_schema(_SEGMENTS_SCHEMA)
    segments = (
        group_by_block(blocks)
        .cogroup(group_by_block(totals))
        .applyInArrow(
            lambda docs, table: dedup.cut_segments(docs, table), segment_schema
        )
    )
    sorted_segments = segments.repartition("anchor").sortWithinPartitions("anchor")
    duplicates = sorted_segments.mapInArrow(dedup.find_repeats, _DUPLICATES_SCHEMA)
    return (
        group_by_block(blocks)
        .cogroup(group_by_block(duplicates))
        .applyInArrow(_remove_spans, _RESULT_SCHEMA)
    )


@dataclass(frozen=True)
class _SubstringDeduplicator:
    """The executor-side stages of substring deduplication."""

    window: int
    common_anchor: int
    counters: int

    def count_anchors(self, docs: pa.Table) -> pa.Table:
        """Count a block's anchors, returning one row of partial counts per reducer."""
        chunks = self._stretches(_sort_documents(docs)[1])
        chunk_counts = [
            np.unique(anchors, return_counts=True) for _, anchors, _, _ in chunks
        ]
        anchors, counts = (np.concatenate(parts) for parts in zip(*chunk_counts))
        anchors, inverse = np.unique(anchors, return_inverse=True)
        counts = np.bincount(inverse, counts).astype(np.int32)
        table = _collect_lists_by_key(
            "counter", (anchors >> 20) % self.counters, anchors=anchors, counts=counts
        )
        return table.add_column(1, "block", pa.repeat(docs["block"][0], table.num_rows))

    def total_anchors(self, partial_counts: pa.Table) -> pa.Table:
        """Sum the partial counts and return each block's repeated anchors, flagging hot ones."""
        anchors, anchors_per_block = flatten_lists(partial_counts["anchors"])
        inverse = np.unique(anchors, return_inverse=True)[1]
        totals = np.bincount(inverse, flatten_lists(partial_counts["counts"])[0])[
            inverse
        ]
        is_repeated = totals > 1
        blocks = np.repeat(partial_counts["block"].to_numpy(), anchors_per_block)[
            is_repeated
        ]
        is_hot = totals[is_repeated] > self.common_anchor
        return _collect_lists_by_key(
            "block", blocks, anchors=anchors[is_repeated], is_common=is_hot
        )

    def cut_segments(self, docs: pa.Table, totals: pa.Table) -> pa.Table:
        doc_ids, texts = _sort_documents(docs)
        repeated_anchors = flatten_lists(totals["anchors"])[0]
        hot_anchors = np.sort(
            repeated_anchors[flatten_lists(totals["is_common"])[0].astype(bool)]
        )
        repeated_anchors = np.sort(repeated_anchors)
        parts = []
        for chunk, anchors, starts, n_windows in self._stretches(texts):
            data = texts.data[chunk]
            is_hot = _isin_sorted(anchors, hot_anchors)
            is_regular = _isin_sorted(anchors, repeated_anchors) & ~is_hot
            hot_starts = concat_ranges(starts[is_hot], n_windows[is_hot])
            hot_hashes = (
                _rolling_hashes(data, self.window)[hot_starts]
                if len(hot_starts)
                else hot_starts
            )
            anchors = np.concatenate([anchors[is_regular], hot_hashes])
            starts = np.concatenate([starts[is_regular], hot_starts])
            lengths = (
                np.concatenate([n_windows[is_regular], np.ones_like(hot_starts)])
                + self.window
                - 1
            )

            is_dup = _flag_duplicates(data, starts, lengths, precedence=starts)
            starts += chunk.start
            candidates = {
                "anchor": anchors[~is_dup],
                "doc_id": doc_ids[texts.owners(starts[~is_dup])],
                "start": starts[~is_dup],
                "end": (starts + lengths)[~is_dup],
                "text": extract_byte_ranges(
                    texts.data, starts[~is_dup], lengths[~is_dup]
                ),
            }
            dup_starts, dup_ends = _merge_intervals(
                starts[is_dup], (starts + lengths)[is_dup]
            )
            synthetic_anchors = dup_starts + (docs["block"][0].as_py() << 32)
            known_duplicates = {
                "anchor": synthetic_anchors,
                "start": dup_starts,
                "end": dup_ends,
            }
            parts += [pa.table(candidates), pa.table(known_duplicates)]
        segments = pa.concat_tables(parts, promote_options="default")
        segments = segments.append_column(
            "block", pa.repeat(docs["block"][0], segments.num_rows)
        )
        return segments.select(_SEGMENTS_SCHEMA.names)

    def find_repeats(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Find duplicate spans by suffix sorting. The input segments must be sorted by anchor.

        Whole segments are deduplicated first, so only the windows of distinct ones need sorting.
        The last anchor's distinct segments are carried over, as the next batch may contain more.
        """
        pending = _SEGMENTS_SCHEMA.empty_table()
        for batch in batches:
            table = pa.Table.from_batches([batch]).cast(_SEGMENTS_SCHEMA)
            yield from _places(table.filter(table["text"].is_null()))
            segments = pa.concat_tables(
                [pending, table.filter(table["text"].is_valid())]
            )
            texts = to_text_buffer(segments["text"])
            starts = texts.bounds[:-1]
            lengths = texts.lengths()
            is_dup = _flag_duplicates(
                texts.data, starts, lengths, _rank_segments(segments)
            )
            yield from _places(segments.filter(is_dup))
            is_last_anchor = (
                segments["anchor"].to_numpy() == table["anchor"][-1].as_py()
            )
            yield self._repeated_windows(segments.filter(~is_dup & ~is_last_anchor))
            pending = segments.filter(~is_dup & is_last_anchor)
        yield self._repeated_windows(pending)

    def _repeated_windows(self, segments: pa.Table) -> pa.RecordBatch:
        is_run_start = run_start_mask(segments["anchor"].to_numpy())
        segments = segments.filter(~(is_run_start & np.roll(is_run_start, -1)))
        segments = segments.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        texts = to_text_buffer(segments["text"])
        starts = concat_ranges(texts.bounds[:-1], texts.lengths() - self.window + 1)
        lengths = np.broadcast_to(self.window, len(starts))
        dup_starts = starts[
            _flag_duplicates(texts.data, starts, lengths, precedence=starts)
        ]

        segment_idx = texts.owners(dup_starts)
        is_run_start = run_start_mask(
            dup_starts - np.arange(len(dup_starts))
        ) | run_start_mask(segment_idx)
        segment_idx = segment_idx[is_run_start]
        shift = segments["start"].to_numpy()[segment_idx] - texts.bounds[segment_idx]
        return pa.record_batch(
            {
                "block": segments["block"].to_numpy()[segment_idx],
                "start": dup_starts[is_run_start] + shift,
                "end": dup_starts[np.roll(is_run_start, -1)] + shift + self.window,
            }
        )

    def _stretches(
        self, texts: TextBuffer
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each chunk's slice and its segments' anchors, relative starts and window counts."""
        ngram_length = max(1, self.window // 3)
        for offset in range(0, max(1, len(texts.data)), _STRETCH_BYTES):
            chunk = slice(offset, offset + _STRETCH_BYTES + self.window - 1)
            hashes = _rolling_hashes(texts.data[chunk], ngram_length)
            anchor_idx = _sliding_argmin(hashes, self.window - ngram_length + 1)

            # Windows that cross a document boundary have no anchor.
            bounds = texts.bounds[
                slice(*np.searchsorted(texts.bounds, [offset, chunk.stop]))
            ]
            low, high = np.clip(
                [bounds - self.window + 1, bounds], offset, offset + len(anchor_idx)
            )
            anchor_idx[concat_ranges(low - offset, high - low)] = -1

            starts = np.flatnonzero(run_start_mask(anchor_idx))
            n_windows = np.diff(starts, append=len(anchor_idx))
            is_valid = anchor_idx[starts] >= 0
            yield chunk, hashes[anchor_idx[starts[is_valid]]], starts[
                is_valid
            ], n_windows[is_valid]


def _remove_spans(docs: pa.Table, repeats: pa.Table) -> pa.Table:
    doc_ids, texts = _sort_documents(docs)
    starts, ends = _merge_intervals(
        repeats["start"].to_numpy(), repeats["end"].to_numpy()
    )
    # Each range between adjacent split points lies in one document and is fully removed or kept.
    split_points = np.unique(np.concatenate([starts, ends, texts.bounds]))
    offsets = split_points[:-1]
    lengths = np.diff(split_points)
    is_removed = np.searchsorted(starts, offsets, "right") > np.searchsorted(
        ends, offsets, "right"
    )
    doc_idx = texts.owners(offsets)
    span_bounds = [offsets[is_removed], split_points[1:][is_removed]] - texts.bounds[
        doc_idx[is_removed]
    ]
    spans = pa.StructArray.from_arrays(span_bounds, ["start", "end"])
    kept_lengths = np.bincount(
        doc_idx[~is_removed], lengths[~is_removed], len(doc_ids)
    ).astype(np.int64)
    kept_texts = TextBuffer(
        texts.data[np.repeat(~is_removed, lengths)], lengths_to_offsets(kept_lengths)
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_bytes": texts.lengths(),
            "spans": build_list_array(
                spans, np.bincount(doc_idx[is_removed], minlength=len(doc_ids))
            ),
            "kept": kept_texts.to_arrow(),
        }
    )


def _flag_duplicates(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, precedence: np.ndarray
) -> np.ndarray:
    """Return a mask of the substrings that equal another with a lower `precedence` value."""
    order, equals_previous = sort_suffixes(data, starts, lengths)
    min_precedence = np.minimum.reduceat(
        precedence[order], np.flatnonzero(~equals_previous)
    )
    is_dup = np.empty(len(order), bool)
    is_dup[order] = precedence[order] > min_precedence[np.cumsum(~equals_previous) - 1]
    return is_dup


def _sort_documents(docs: pa.Table) -> tuple[np.ndarray, TextBuffer]:
    """Return a block's ids and texts in a deterministic order, so offsets match across stages."""
    docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return docs["doc_id"].to_numpy(), to_text_buffer(docs["text"])


def _rank_segments(segments: pa.Table) -> np.ndarray:
    return np.argsort(
        np.lexsort([segments["start"].to_numpy(), segments["doc_id"].to_numpy()])
    )


def _places(segments: pa.Table) -> list[pa.RecordBatch]:
    return segments.select(["block", "start", "end"]).to_batches()


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes. Used only for routing, so collisions are harmless."""
    count = max(0, len(data) - length + 1)
    powers = np.full(len(data), _HASH_BASE, np.uint64).cumprod()
    prefix_hashes = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(powers[::-1] * data, out=prefix_hashes[1:])
    hashes = prefix_hashes[length:] - prefix_hashes[:count]
    hashes *= powers[:count]
    hashes *= np.uint64(pow(_HASH_BASE, length - len(data), 2**64))
    return hashes.view(np.int64)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum, by upper 32 bits, in each window of `width` hashes."""
    minima = hashes & -(1 << 32)
    minima |= np.arange(len(hashes))
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima & (1 << 32) - 1


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = starts[1:] > ends[:-1]
    return starts[is_run_start], ends[np.roll(is_run_start, -1)]


def _isin_sorted(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    if not len(ascending):
        return np.zeros(len(values), bool)
    return ascending.take(np.searchsorted(ascending, values), mode="clip") == values


def _collect_lists_by_key(
    name: str, keys: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Collect each column into one list per key, which greatly reduces the shuffle size."""
    order = np.argsort(keys)
    unique_keys, sizes = np.unique(keys, return_counts=True)
    lists = {
        column: build_list_array(values[order], sizes)
        for column, values in columns.items()
    }
    return pa.table({name: unique_keys, **lists})
