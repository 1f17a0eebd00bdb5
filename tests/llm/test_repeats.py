import hashlib
import random
import re

import numpy as np
import pytest

from pollhouse.llm import repeats
from pollhouse.llm.queries import summarize_repeated_passages
from pollhouse.llm.repeats import deduplicate_substrings
from pollhouse.llm.suffix_sort import sort_suffixes
from tests.llm.corpus import make_documents, random_text
from tests.support import read_input_rows, collect_rows, settings


def find_repeats_brute_force(rows, length) -> list[tuple]:
    seen, results = set(), []
    for doc_id, data in sorted(
        (n, (text or "").encode()) for n, text in rows if n is not None
    ):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        retained = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append((doc_id, len(data), spans, retained))
    return sorted(results)


def find_repeats_with_spark(spark, rows, length, **options) -> list[tuple]:
    results = deduplicate_substrings(
        make_documents(spark, rows), length, **options
    ).collect()
    return sorted(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in results
    )


@pytest.mark.parametrize(
    "letters, shortest", [(b"a", 1), (b"\0\xff", 1), (b"aaaaaaab", 12)]
)
def test_sorts_suffixes_in_byte_order(letters, shortest):
    rng = random.Random(0)
    text = bytes(rng.choices(letters, k=3_000))
    starts = np.arange(2_900)
    lengths = np.array([rng.randint(shortest, 40) for _ in range(2_900)])
    order, is_repeat = sort_suffixes(np.frombuffer(text, np.uint8), starts, lengths)
    suffixes = [
        text[start : start + length] for start, length in zip(order, lengths[order])
    ]
    assert sorted(order) == starts.tolist() and suffixes == sorted(suffixes)
    assert is_repeat.tolist() == [
        curr == prev for curr, prev in zip(suffixes, [None, *suffixes])
    ]


def test_detects_hash_collision_and_retries_with_next_base():
    # With base 1, all anagrams collide.
    words = [b"same head " + tail for tail in (b"bca", b"cab", b"abc", b"cba", b"acb")]
    suffixes = (
        np.frombuffer(b"".join(words), np.uint8),
        13 * np.arange(5),
        np.full(5, 13),
    )
    with pytest.raises(ValueError, match="collided"):
        sort_suffixes(*suffixes, bases=[1])
    order, is_repeat = sort_suffixes(*suffixes, bases=[1, 1_000_003])
    assert order.tolist() == [2, 4, 0, 1, 3] and not is_repeat.any()


def test_duplicate_substring_requires_min_length_within_one_document(spark):
    rows = [
        (2, "abcde"),
        (3, "-abcd-"),
        (4, "xxabcdexx"),
        (5, "ab"),
        (6, "cde"),
        (1, "zzzzzzz"),
    ]
    retained = {
        doc_id: text for doc_id, _, _, text in find_repeats_with_spark(spark, rows, 5)
    }
    assert retained == {
        1: b"z",
        2: b"abcde",
        3: b"-abcd-",
        4: b"xxxx",
        5: b"ab",
        6: b"cde",
    }


@pytest.mark.parametrize(
    "length, common_anchor", [(1, 5), (7, 10_000), (30, 3), (100, 10_000)]
)
def test_deduplication_with_small_blocks_matches_brute_force(
    spark, monkeypatch, length, common_anchor
):
    monkeypatch.setattr(repeats, "_STRETCH_BYTES", 700)
    rng = random.Random(length)
    passages = [random_text(rng, rng.randint(3, 50), "abé") for _ in range(12)]

    def make_text() -> str:
        return "".join(
            rng.choice(passages)[rng.randint(0, 9) :] + random_text(rng, 2)
            for _ in range(4)
        )

    rows = [(doc_id, make_text()) for doc_id in rng.sample(range(-50, 500), 80)]
    rows += [rows[0], (rows[1][0], make_text()), (None, make_text())]
    rows += [(600, None), (601, ""), (602, "ab" * 900)]
    options = {"block_bytes": 4_000, "common_anchor": common_anchor}
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        assert find_repeats_with_spark(
            spark, rows, length, **options
        ) == find_repeats_brute_force(rows, length)


def test_handles_very_long_texts(spark):
    text = random_text(random.Random(1), 100_000)
    rows = [(1, text), (2, f"{text[:300_000]}!{text[300_000:]}"), (3, "x" * 600_000)]
    assert find_repeats_with_spark(spark, rows, 100) == find_repeats_brute_force(
        rows, 100
    )


def test_handles_empty_input_and_null_text(spark):
    assert find_repeats_with_spark(spark, [], 100) == []
    assert find_repeats_with_spark(spark, [(1, None)], 100) == [(1, 0, [], b"")]


def test_repeated_passage_summary_matches_brute_force(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_input_rows(small_dir, "documents")
    ]
    assert sorted(collect_rows(summarize_repeated_passages(spark, small_dir))) == [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in find_repeats_brute_force(rows, 100)
    ]
