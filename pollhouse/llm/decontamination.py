"""Fuzzy matching of benchmark items in documents, using CGK embeddings and bit-sampling LSH.

Every word in a document starts one candidate window per item, of that item's length. Embedding
every window in full would cost thousands of steps per word, so hashing runs in two stages:

1. CGK walks over the short piece at each word produce keys shared by all windows containing that
   word. These keys are looked up in an index of the pieces at every word of every item.
2. Only windows aligned with an item in stage 1 are embedded in full. Their keys are compared with
   the item's keys over several rounds.

Windows that collide in both stages are verified by exact edit distance. The repetitions of each
stage are calibrated to reach the target recall on synthetic copies with the maximum allowed edits.
"""

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.llm.arrays import (
    SPACE,
    TextBuffer,
    lengths_to_offsets,
    to_text_buffer,
    parent_indices,
    normalize_texts,
    chunk_by_weight,
    concat_ranges,
    rebatch_by_text_size,
)
from pollhouse.llm.cgk import PieceHasher, compute_window_keys
from pollhouse.llm.documents import select_with_id, sanitized_text, exclude_documents
from pollhouse.operators.frames import union_all
from pollhouse.scratch import materialize

MAX_EDIT_RATE = 0.15
TARGET_RECALL = 0.99
MIN_ITEM_BYTES = 20
PASS_BYTES = 2 << 20

_PIECE_BYTES = 20
_PIECE_COORDINATES = 18
_MAX_REPETITIONS = 48
_CALIBRATION_TRIALS = 600
_STRETCH_BYTES = 1 << 16
_CELLS_PER_BATCH = 1 << 18
_FILTER_BITS = 22

_MATCHES_SCHEMA = pa.schema(
    {"doc_id": "int64", "item_id": "int64", "edits": "int64", "similarity": "double"}
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_rate: float = MAX_EDIT_RATE,
    target_recall: float = TARGET_RECALL,
    min_item_bytes: int = MIN_ITEM_BYTES,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Return each matching `doc_id` and `item_id`, with its minimum `edits` and its `similarity`.

    Texts are lowercased, stripped of punctuation and compared as UTF-8 bytes. A document matches an
    item of `benchmark` (`item_id`, `text`) if any substring is within `max_edit_rate` edits per
    byte of the item. There are no false positives, and exact copies are always found. Copies at the
    edit limit are found at `target_recall`; otherwise a warning reports the expected recall.

    Items with a null id are ignored, as are items under `min_item_bytes`, which would match by
    chance. Null or empty documents never match. Duplicate rows produce one match. A benchmark
    larger than `pass_bytes` takes several passes over the documents. Each pass is materialized
    before the next one's items are collected, so no process holds much more than `pass_bytes` of
    items, and completed passes are not recomputed after a failure.
    """
    if not 0 <= max_edit_rate < 0.5 or not 0 < target_recall < 1:
        raise ValueError(
            "max_edit_rate must be under 0.5, and target_recall between 0 and 1"
        )
    texts = select_with_id(docs, sanitized_text())
    items = (
        benchmark.select(F.col("item_id").cast("bigint"), sanitized_text())
        .dropna()
        .distinct()
    )
    n_passes = math.ceil(
        (items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0) / pass_bytes
    )
    item_pass = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_passes))

    match_dfs = [docs.sparkSession.createDataFrame(_MATCHES_SCHEMA.empty_table())]
    for pass_idx in range(n_passes):
        shard = items.filter(item_pass == pass_idx).toArrow()
        shard = shard.sort_by([("text", "ascending"), ("item_id", "ascending")])
        shard = shard.filter(
            normalize_texts(shard["text"]).lengths() - 2 >= max(1, min_item_bytes)
        )
        if shard.num_rows:
            lsh_params = calibrate(
                normalize_texts(shard["text"]), max_edit_rate, target_recall
            )
            search = partial(_search_batches, shard, lsh_params, max_edit_rate)
            match_dfs.append(materialize(texts.mapInArrow(search, match_dfs[0].schema)))
    grouped = union_all(match_dfs).groupBy("doc_id", "item_id")
    return grouped.agg(
        F.min("edits").alias("edits"), F.max("similarity").alias("similarity")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop all documents whose id has a benchmark match, preserving all columns."""
    return exclude_documents(docs, find_contamination(docs, benchmark, **options))


def substring_edit_distance(pattern: bytes, text: bytes) -> int:
    """Return the minimum edit distance from `pattern` to any substring of `text`.

    Uses Myers's bit-vector algorithm.
    """
    if pattern in text:
        return 0
    symbol_masks = [0] * 256
    for pos, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << pos
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vp, vn = full_mask, 0
    min_edits = edits = len(pattern)
    for symbol in text:
        eq = symbol_masks[symbol]
        d0 = (((eq & vp) + vp) ^ vp) | eq | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        edits += (hp >> last_bit & 1) - (hn >> last_bit & 1)
        min_edits = min(min_edits, edits)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = d0 & hp << 1 & full_mask
    return min_edits


@dataclass(frozen=True)
class LshParams:
    """Repetition counts for both hashing stages, and the recall measured during calibration."""

    piece_repetitions: int
    window_rounds: int
    recall: float


def calibrate(
    items: TextBuffer, max_edit_rate: float, target_recall: float
) -> LshParams:
    """Tune the repetitions to reach `target_recall` on items randomly edited at `max_edit_rate`."""
    rng = np.random.default_rng(0)
    samples = [
        items.text(item_idx)
        for item_idx in np.resize(rng.permutation(len(items)), _CALIBRATION_TRIALS)
    ]
    originals = to_text_buffer(pa.array(samples))
    copies = to_text_buffer(
        pa.array([_apply_random_edits(text, max_edit_rate, rng) for text in samples])
    )

    # Stage 1 runs at every word, so it gets two thirds of the false negative budget.
    windows = np.empty((3, 0), np.int64)
    for repetitions in range(1, _MAX_REPETITIONS + 1):
        for aligned in _PieceIndex(originals, [repetitions - 1]).aligned_windows(
            copies
        ):
            windows = np.unique(
                np.hstack([windows, aligned[:, aligned[0] == aligned[1]]]), axis=1
            )
        if (
            len(np.unique(windows[0]))
            >= (1 - (1 - target_recall) * 2 / 3) * _CALIBRATION_TRIALS
        ):
            break
    is_found = np.zeros(_CALIBRATION_TRIALS, bool)
    for rounds in range(1, _MAX_REPETITIONS + 1):
        is_found[
            windows[0, _has_key_collision(originals, copies, windows, rounds - 1)]
        ] = True
        windows = windows[:, ~is_found[windows[0]]]
        if is_found.mean() >= target_recall:
            break
    else:
        warnings.warn(
            f"Only {is_found.mean():.0%} of the most heavily edited copies will be found"
        )
    return LshParams(repetitions, rounds, float(is_found.mean()))


class _PieceIndex:
    """Hash index of the pieces starting at each word of each item. A very short item is one piece."""

    def __init__(self, items: TextBuffer, seeds: list[int]):
        starts = _find_word_starts(items.data)
        item_indices = items.owners(starts)
        offsets = starts - items.bounds[item_indices]
        # Short items have few pieces. Halving the piece length makes an unedited piece more likely.
        max_lengths = np.where(
            items.lengths() < 3 * _PIECE_BYTES, _PIECE_BYTES // 2, _PIECE_BYTES
        )
        lengths = np.minimum(items.lengths(), max_lengths)[item_indices]
        in_bounds = offsets + lengths <= items.lengths()[item_indices]
        starts = starts[in_bounds]
        item_indices = item_indices[in_bounds]
        offsets = offsets[in_bounds]
        lengths, length_indices = np.unique(lengths[in_bounds], return_inverse=True)

        self._lengths = lengths.tolist()
        self._hashes = [
            PieceHasher(seed, _PIECE_BYTES, _PIECE_COORDINATES) for seed in seeds
        ]
        keys = np.empty((len(seeds), len(starts)), np.int64)
        for chunk in chunk_by_weight(
            np.full(len(starts), _PIECE_BYTES), _CELLS_PER_BATCH
        ):
            by_length = self._keys_at(items.data, starts[chunk])
            keys[:, chunk] = by_length[
                :, length_indices[chunk], np.arange(by_length.shape[2])
            ]
        order = np.argsort(keys, axis=None, kind="stable")
        keys = keys.ravel()[order]
        pieces = order % len(starts)
        # Deduplicate pieces with the same key within an item, keeping the first.
        is_first = np.append(
            True, (np.diff(keys) != 0) | (np.diff(item_indices[pieces]) != 0)
        )
        self._keys = keys[is_first]
        self._pieces = pieces[is_first]
        self._owners = item_indices
        self._offsets = offsets
        self._might_occur = np.zeros(1 << _FILTER_BITS, bool)
        self._might_occur[self._keys & (1 << _FILTER_BITS) - 1] = True

    def aligned_windows(self, texts: TextBuffer) -> Iterator[np.ndarray]:
        """Yield candidate windows as columns of (text index, item index, start in `texts.data`)."""
        for offset in range(0, len(texts.data), _STRETCH_BYTES):
            starts = offset + _find_word_starts(
                texts.data[offset : offset + _STRETCH_BYTES]
            )
            keys = self._keys_at(texts.data, starts).ravel()
            candidates = np.flatnonzero(
                self._might_occur[keys & (1 << _FILTER_BITS) - 1]
            )
            lo, hi = (
                self._keys.searchsorted(keys[candidates], side)
                for side in ("left", "right")
            )
            for chunk in chunk_by_weight(hi - lo, _CELLS_PER_BATCH):
                match_counts = (hi - lo)[chunk]
                pieces = self._pieces[concat_ranges(lo[chunk], match_counts)]
                hits = np.repeat(starts[candidates[chunk] % len(starts)], match_counts)
                window_starts = hits - self._offsets[pieces]
                windows = np.stack(
                    [texts.owners(hits), self._owners[pieces], window_starts]
                )
                windows = windows[:, np.lexsort(windows)]
                yield windows[:, np.diff(windows, prepend=-1).any(0)]

    def _keys_at(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return hash keys indexed by repetition, piece length and start position."""
        columns = data.take(
            starts + np.arange(_PIECE_BYTES)[:, None], mode="clip"
        ).astype(np.int64)
        return np.array(
            [hasher.keys(columns, self._lengths) for hasher in self._hashes]
        )


def _search_batches(
    benchmark: pa.Table,
    effort: LshParams,
    max_edit_rate: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    items = normalize_texts(benchmark["text"])
    item_ids = benchmark["item_id"].to_numpy()
    index = _PieceIndex(items, list(range(effort.piece_repetitions)))
    for batch in rebatch_by_text_size(batches, 8 << 20):
        texts = normalize_texts(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        min_edits = {}
        for windows in _rebatch_windows(index.aligned_windows(texts)):
            for round_number in range(effort.window_rounds):
                collides = _has_key_collision(items, texts, windows, round_number)
                _verify_candidates(
                    items, texts, windows[:, collides], max_edit_rate, min_edits
                )
                windows = windows[:, ~collides]
        text_indices, item_indices = (
            np.array(list(min_edits), np.int64).reshape(-1, 2).T
        )
        edits = np.array(list(min_edits.values()), np.int64)
        similarity = 1 - edits / items.lengths()[item_indices]
        yield pa.record_batch(
            [doc_ids[text_indices], item_ids[item_indices], edits, similarity],
            _MATCHES_SCHEMA,
        )


def _rebatch_windows(chunks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Coalesce window arrays into fewer batches of bounded size."""
    buffer, n_cells = [], 0
    for windows in chunks:
        buffer.append(windows)
        n_cells += windows.size
        if n_cells >= _CELLS_PER_BATCH:
            yield np.hstack(buffer)
            buffer, n_cells = [], 0
    if buffer:
        yield np.hstack(buffer)


def _has_key_collision(
    items: TextBuffer, texts: TextBuffer, windows: np.ndarray, round_number: int
) -> np.ndarray:
    """Return a mask of the windows whose full embedding shares a key with their item this round."""
    collides = np.zeros(windows.shape[1], bool)
    by_length = np.argsort(items.lengths()[windows[1]])
    for chunk in chunk_by_weight(
        items.lengths()[windows[1, by_length]], _CELLS_PER_BATCH
    ):
        text_indices, item_indices, starts = windows[:, by_length[chunk]]
        unique_items, inverse = np.unique(item_indices, return_inverse=True)
        lengths = items.lengths()[np.append(item_indices, unique_items)]
        window_rows = _extract_padded_rows(
            texts, text_indices, starts, lengths[: len(item_indices)]
        )
        item_rows = _extract_padded_rows(
            items,
            unique_items,
            items.bounds[unique_items],
            lengths[len(item_indices) :],
        )
        keys = compute_window_keys(
            np.vstack([window_rows, item_rows]), lengths, round_number
        )
        collides[by_length[chunk]] = (
            keys[: len(item_indices)] == keys[len(item_indices) + inverse]
        ).any(1)
    return collides


def _verify_candidates(
    items: TextBuffer,
    texts: TextBuffer,
    windows: np.ndarray,
    max_edit_rate: float,
    min_edits: dict,
) -> None:
    """Update `min_edits` with the lowest edit distance per (text, item), if within the limit."""
    for text_idx, item_idx, start in windows.T.tolist():
        pattern = items.text(item_idx)
        max_edits = int(max_edit_rate * len(pattern))
        lo = max(start - max_edits, texts.bounds[text_idx])
        hi = min(start + len(pattern) + max_edits, texts.bounds[text_idx + 1])
        threshold = min_edits.get((text_idx, item_idx), max_edits + 1)
        if (
            threshold
            and (edits := substring_edit_distance(pattern, texts.data[lo:hi].tobytes()))
            < threshold
        ):
            min_edits[text_idx, item_idx] = edits


def _extract_padded_rows(
    texts: TextBuffer, text_indices: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Extract substrings as zero-padded rows. Positions outside the source text read as spaces."""
    row_indices = parent_indices(lengths)
    first = texts.bounds[text_indices]
    last = texts.bounds[text_indices + 1] - 1
    positions = concat_ranges(starts, lengths).clip(
        first[row_indices], last[row_indices]
    )
    rows = np.zeros((len(lengths), lengths.max()), np.uint8)
    rows[
        row_indices,
        np.arange(len(row_indices)) - lengths_to_offsets(lengths)[row_indices],
    ] = texts.data[positions]
    return rows


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces and of 3- or 4-byte characters, whose scripts may lack spaces."""
    return np.flatnonzero((data == SPACE) | (data >= 0xE0))


def _apply_random_edits(
    text: bytes, edit_rate: float, rng: np.random.Generator
) -> bytes:
    edited = bytearray(text)
    for _ in range(int(edit_rate * len(text))):
        pos, symbol_pos, edit_type = rng.integers([len(edited), len(text), 3])
        inserted = b"" if edit_type == 0 else text[symbol_pos : symbol_pos + 1]
        edited[pos : pos + (edit_type < 2)] = inserted
    return bytes(edited)
