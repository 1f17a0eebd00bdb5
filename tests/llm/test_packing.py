import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

from pollhouse.llm import tokenizer as tokenizing
from pollhouse.llm.packing import (
    as_matrix,
    best_fit_decreasing,
    pack_documents,
    write_packed,
)
from pollhouse.llm.queries import build_packed_sequences
from pollhouse.llm.tokenizer import Tokenizer
from tests.llm.corpus import make_documents, random_text
from tests.support import read_input_rows


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer()


def segments_by_document(packed, end_id) -> dict:
    segments = defaultdict(list)
    for row, ids, positions in zip(
        packed.to_pylist(), as_matrix(packed), as_matrix(packed, "position_ids")
    ):
        assert (row["cu_seqlens"][0], row["cu_seqlens"][-1]) == (0, row["n_tokens"])
        assert (ids[row["n_tokens"] :] == end_id).all() and not positions[
            row["n_tokens"] :
        ].any()
        spans = zip(
            row["doc_ids"], row["doc_offsets"], pairwise(row["cu_seqlens"]), strict=True
        )
        for doc_id, offset, (start, end) in spans:
            assert positions[start:end].tolist() == list(range(end - start))
            segments[doc_id].append((offset, ids[start:end].tolist()))
    return {doc_id: sorted(doc_segments) for doc_id, doc_segments in segments.items()}


def decode_segments(segments, tokenizer) -> str:
    return tokenizer.decode(np.concatenate([ids for _, ids in segments]))


@pytest.mark.parametrize("capacity", [1, 7, 8, 100])
def test_assigns_each_item_to_best_fit_bin(capacity):
    rng = random.Random(capacity)
    sizes = [rng.randint(1, capacity) for _ in range(300)]
    bins = best_fit_decreasing(sizes, capacity)
    remaining = {}
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        best_fit = min(
            (free for free in remaining.values() if free >= sizes[i]), default=capacity
        )
        assert remaining.get(bins[i], capacity) == best_fit
        remaining[bins[i]] = best_fit - sizes[i]


def test_packed_documents_round_trip_through_parquet(spark, tokenizer, tmp_path):
    rng = random.Random(1)
    texts = {doc_id: random_text(rng, rng.randint(1, 60)) for doc_id in range(80)}
    texts |= {
        100: random_text(rng, 30_000),
        101: " " * 40_000 + "x" * 40_000,
        102: "<|endoftext|> 😀 é",
    }
    edge_cases = [
        (200, None),
        (201, ""),
        (None, "no id"),
        (202, "twice"),
        (202, "twice"),
    ]
    packed = pack_documents(
        make_documents(spark, [*texts.items(), *edge_cases]), tokenizer, 64, 1_000
    )
    write_packed(packed, str(tmp_path / "packed"))
    stored = pq.read_table(tmp_path / "packed")

    segments = segments_by_document(stored, tokenizer.end_id)
    assert segments.pop(202) == [(0, tokenizer.encode("twice").tolist())] * 2
    assert {
        doc_id: decode_segments(doc_segments, tokenizer)
        for doc_id, doc_segments in segments.items()
    } == texts
    for doc_segments in segments.values():
        assert all(len(ids) == 64 for _, ids in doc_segments[:-1])
        assert sum(ids.count(tokenizer.end_id) for _, ids in doc_segments) == 1
    assert len(set(stored["sequence_id"].to_pylist())) == stored.num_rows


def test_chunked_encoding_matches_unchunked(tokenizer, monkeypatch):
    text = "It's  a test,\n\n isn't it?  12 34 \n" * 50
    expected = tokenizer.encode(text)
    monkeypatch.setattr(tokenizing, "_PART_CHARS", 23)
    assert tokenizer.encode(text).tolist() == expected.tolist()


def test_position_ids_do_not_overflow_for_long_sequences(spark, tokenizer):
    packed = pack_documents(
        make_documents(spark, [(1, " a" * 66_000)]), tokenizer, 70_000
    ).toArrow()
    assert as_matrix(packed, "position_ids").max() == 66_000


def test_empty_input_returns_no_sequences(spark, tokenizer):
    assert pack_documents(make_documents(spark, []), tokenizer).collect() == []


def test_packs_corpus_losslessly_with_high_utilization(spark, small_dir, tokenizer):
    packed = build_packed_sequences(spark, small_dir).toArrow()
    segments = segments_by_document(packed, tokenizer.end_id)
    texts = {
        row["doc_id"]: row["text"] for row in read_input_rows(small_dir, "documents")
    }
    assert {
        doc_id: decode_segments(doc_segments, tokenizer)
        for doc_id, doc_segments in segments.items()
    } == texts
    assert packed["n_tokens"].to_numpy().mean() > 0.97 * 2_048
