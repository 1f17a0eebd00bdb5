import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from pollhouse.llm.queries import find_near_duplicates
from pollhouse.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    fingerprint,
    cluster_near_duplicates,
)
from tests.llm.corpus import make_documents, random_text, table
from tests.support import (
    read_input_rows,
    collect_rows,
    settings,
    reference_connected_components,
)


def plain_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        words[start : start + 3] for start in range(max(bool(words), len(words) - 2))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_fingerprint_matches_reference_implementation():
    texts = [
        "",
        " \n",
        "One",
        "one TWO",
        "a b c",
        "a b c d",
        "É é\x0b\xa0x \x1f y\0z",
        "a b " * 9,
    ]
    texts += [
        random_text(random.Random(0), 50_000),
        "x" * 300_000 + " y",
        "a" + " " * 600_000 + "b c d",
    ]
    assert [fingerprint(text.encode()) for text in texts] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize("bucket_limit", [2_048, 30])
def test_blocking_preserves_connectivity_in_dense_cluster(spark, bucket_limit):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) | 1 << 63] * 150 + [
        rng.getrandbits(64) for _ in range(40)
    ] * 3
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for _ in centres
    ]
    fingerprints = [centre ^ mask for centre, mask in zip(centres, flip_masks)]
    signed = dict(
        zip(fingerprints, np.array(fingerprints, np.uint64).view(np.int64).tolist())
    )
    similar_pairs = [
        (signed[a], signed[b])
        for a, b in combinations(signed, 2)
        if (a ^ b).bit_count() <= 3
    ]
    fingerprints_df = table(
        spark, [(signed[value],) for value in fingerprints], "fingerprint bigint"
    )
    edges = collect_rows(
        find_near_duplicate_edges(
            fingerprints_df.select("fingerprint"), 3, bucket_limit
        )
    )
    assert reference_connected_components(edges) == reference_connected_components(
        similar_pairs
    )
    assert len(edges) < len(similar_pairs)


def test_handles_edge_cases_and_keeps_lowest_id_per_cluster(spark):
    text = random_text(random.Random(2), 3_000)
    rows = [
        (5, text),
        (3, text.upper()),
        (9, f"{text} more"),
        (7, None),
        (8, ""),
        (None, text),
    ]
    docs_df = make_documents(spark, [*rows, (4, "twice"), (4, "twice")])
    clusters = sorted(
        collect_rows(cluster_near_duplicates(docs_df).select("doc_id", "component_id"))
    )
    assert clusters == [(3, 3), (4, 4), (4, 4), (5, 3), (7, 7), (8, 7), (9, 3)]
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [3, 4, 7]


def test_keeps_one_document_per_cluster_with_duplicate_ids(spark):
    text_a, text_b, text_c = (random_text(random.Random(seed), 50) for seed in range(3))
    rows = [
        (1, text_a),
        (1, text_b),
        (1, text_b.upper()),
        (5, text_b),
        (5, text_c),
        (6, text_c),
    ]
    deduped = collect_rows(
        drop_near_duplicates(make_documents(spark, rows)).select("doc_id", "text")
    )
    assert sorted((n, text.lower()) for n, text in deduped) == sorted(
        [*rows[:2], (5, text_c)]
    )
    reversed_deduped_df = drop_near_duplicates(make_documents(spark, reversed(rows)))
    assert sorted(collect_rows(reversed_deduped_df.select("doc_id", "text"))) == sorted(
        deduped
    )


def test_shuffles_text_once_when_broadcast_is_disabled(spark, capsys):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        drop_near_duplicates(make_documents(spark, [(1, "a"), (2, "b")])).explain(
            "formatted"
        )
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert (
        sum(bool(re.search(r"\b(row|text)#", columns)) for columns in exchange_inputs)
        == 1
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).collect() == []


def test_corpus_clusters_match_brute_force(spark, small_dir):
    docs = read_input_rows(small_dir, "documents")
    hashes = {row["doc_id"]: plain_fingerprint(row["text"]) for row in docs}
    similar_pairs = [
        (a, b)
        for a in hashes
        for b in hashes
        if (hashes[a] ^ hashes[b]).bit_count() <= 3
    ]
    clusters = reference_connected_components(similar_pairs)
    expected = [
        (doc_id, f"{value:016x}", clusters[doc_id]) for doc_id, value in hashes.items()
    ]
    assert sorted(collect_rows(find_near_duplicates(spark, small_dir))) == sorted(
        expected
    )
