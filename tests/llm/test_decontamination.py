import random

import numpy as np
import pyarrow as pa

from pollhouse.llm.arrays import normalize_texts
from pollhouse.llm.cgk import PieceHasher, draw_random_bits, embed
from pollhouse.llm.decontamination import (
    MAX_EDIT_RATE,
    TARGET_RECALL,
    calibrate,
    drop_contaminated,
    substring_edit_distance,
    find_contamination,
)
from pollhouse.llm.queries import find_benchmark_leaks
from tests.llm.corpus import make_documents, random_text, table
from tests.support import read_input_rows, collect_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_edit_distance(pattern: bytes, text: bytes) -> int:
    symbols = np.frombuffer(text, np.uint8)
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for symbol in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (symbols != symbol))
        )
        row = np.minimum.accumulate(row - positions) + positions
    return row.min()


def add_typos(text: str, num_edits: int, rng: random.Random) -> str:
    """Apply random character deletions, substitutions and insertions, then normalize whitespace."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", f"x{text[pos]}"]) + text[pos + 1 :]
    return " ".join(text.split())


def test_normalizes_case_punctuation_and_whitespace():
    normalized = normalize_texts(
        pa.array(["It’s  ÉASY—isn't\xa0it?", "", "..", "日本。語"])
    )
    texts = [normalized.text(i).decode() for i in range(4)]
    assert texts == [" it s éasy isn t it ", " ", " ", " 日本 語 "]


def test_bit_vector_edit_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(300):
        pattern, text = (
            bytes(rng.choices(b"abc", k=rng.randint(n, 80))) for n in (1, 0)
        )
        assert substring_edit_distance(pattern, text) == reference_edit_distance(
            pattern, text
        )


def test_embedding_is_robust_to_insertion():
    rng = np.random.default_rng(0)
    text, other = rng.integers(1, 27, (2, 400), np.uint8)
    embeddings = embed(
        np.array([text, np.insert(text, 20, 5)[:-1], other]), draw_random_bits(rng, 700)
    )
    edited_dist, unrelated_dist = (
        np.median((embeddings[:, 0] != embeddings[:, row]).mean(0)) for row in (1, 2)
    )
    assert edited_dist < 0.1 and unrelated_dist > 0.8


def test_hash_keys_match_iff_sampled_embedding_coordinates_match():
    strings = np.random.default_rng(0).integers(1, 3, (500, 8), np.uint8)
    hasher = PieceHasher(0, 8, 5)
    sampled = embed(strings, hasher.coins)[hasher.coordinates, :, 0].T
    (keys,) = hasher.keys(strings.T.astype(np.int64), [8])
    assert ((keys[:, None] == keys) == (sampled[:, None] == sampled).all(2)).all()


def test_higher_edit_rate_requires_more_repetitions():
    items = normalize_texts(
        pa.array([random_text(random.Random(seed), 15) for seed in range(30)])
    )
    low_rate, high_rate = (calibrate(items, rate, 0.95) for rate in (0.02, 0.2))
    assert low_rate.piece_repetitions < high_rate.piece_repetitions
    assert min(low_rate.recall, high_rate.recall) >= 0.95


def test_short_items_reach_target_recall():
    items = normalize_texts(
        pa.array([random_text(random.Random(seed), 6) for seed in range(30)])
    )
    assert calibrate(items, MAX_EDIT_RATE, TARGET_RECALL).recall >= TARGET_RECALL


def test_finds_matches_up_to_max_edit_rate_with_exact_distance(spark):
    rng = random.Random(1)
    items = [random_text(rng, rng.randint(12, 50)) for _ in range(40)]
    texts = []
    for doc_id in range(800):
        item = items[doc_id % 40]
        rate = MAX_EDIT_RATE if doc_id < 500 else 2 * MAX_EDIT_RATE
        edited_item = add_typos(item, int(rate * len(item)), rng)
        texts.append(f"{random_text(rng, 20)} {edited_item} {random_text(rng, 9)}")
    expected = set()
    for doc_id, text in enumerate(texts):
        pattern = f" {items[doc_id % 40]} ".encode()
        if (
            edits := reference_edit_distance(pattern, text.encode())
        ) <= MAX_EDIT_RATE * len(pattern):
            expected.add((doc_id, doc_id % 40, edits))

    benchmark = table(spark, list(enumerate(items)), ITEMS_SCHEMA)
    matches = find_contamination(
        make_documents(spark, enumerate(texts)), benchmark, pass_bytes=4_000
    )
    actual = set(collect_rows(matches.drop("similarity")))
    assert actual <= expected
    assert len(actual) >= (TARGET_RECALL - 0.02) * len(expected)


def test_finds_and_drops_contaminated_edge_case_rows(spark):
    rng = random.Random(2)
    item = random_text(rng, 20)
    cjk_item = "".join(rng.choices("日本語文字列検索", k=30))
    items = [(1, item), (1, item), (2, cjk_item), (3, None), (4, ""), (5, "too short")]
    items += [(6, "ha " * 20), (None, "nobody can refer to this item")]
    benchmark = table(spark, items, ITEMS_SCHEMA)
    contaminated = [
        (1, item.upper().replace(" ", ",\n")),
        (2, f"{random_text(rng, 200_000)} {item}"),
    ]
    contaminated += [(3, f"前{cjk_item}後"), (4, item), (4, item), (5, "ha " * 3_000)]
    clean = [(6, None), (7, ""), (8, item[:50]), (9, item[50:]), (10, "too short")]
    docs = make_documents(
        spark,
        [*contaminated, *clean, (11, "nobody can refer to this item"), (None, item)],
    )
    matches = sorted(
        collect_rows(find_contamination(docs, benchmark).drop("similarity"))
    )
    assert matches == [(1, 1, 0), (2, 1, 0), (3, 2, 2), (4, 1, 0), (5, 6, 0)]
    filtered = drop_contaminated(docs, benchmark, min_item_bytes=1)
    assert filtered.columns == docs.columns
    assert sorted(row.doc_id for row in filtered.collect()) == [6, 7, 8, 9, 11]


def test_empty_input_returns_no_matches(spark):
    rows = [(1, "a text that is long enough to be an item")]
    assert (
        find_contamination(
            make_documents(spark, rows), table(spark, [], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert (
        find_contamination(
            make_documents(spark, []), table(spark, rows, ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_finds_all_verbatim_matches_in_corpus(spark, medium_dir):
    docs, items = (
        read_input_rows(medium_dir, name) for name in ("documents", "benchmark")
    )
    verbatim = {
        (d["doc_id"], i["item_id"])
        for d in docs
        for i in items
        if i["text"] in d["text"]
    }
    matches = (
        find_benchmark_leaks(spark, medium_dir)
        .filter("edits = 0")
        .select("doc_id", "item_id")
    )
    assert verbatim and set(collect_rows(matches)) >= verbatim
