import random
import zlib
from collections import defaultdict

import numpy as np

from pollhouse.llm.queries import assign_balanced_shards
from pollhouse.llm.sharding import (
    assign_shards,
    partition_by_differencing,
    write_shards,
)
from tests.llm.corpus import make_documents
from tests.support import read_input_rows


def get_shard_loads(rows) -> list[int]:
    sizes_by_shard = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.doc_id, row.slot)):
        assert row.slot == len(sizes_by_shard[row.shard])
        sizes_by_shard[row.shard].append(row.size)
    return sorted(map(sum, sizes_by_shard.values()))


def test_differencing_matches_known_partitions():
    sizes = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(partition_by_differencing(sizes, [0, 0]), sizes)) == [
        14,
        16,
    ]
    assert sorted(np.bincount(partition_by_differencing(sizes, [0, 0, 0]), sizes)) == [
        8,
        11,
        11,
    ]


def test_differencing_balances_better_than_greedy_assignment():
    rng = random.Random(0)
    sizes = [rng.randint(1, 10**9) for _ in range(400)]
    greedy_loads = [0] * 5
    for size in sorted(sizes, reverse=True):
        greedy_loads[np.argmin(greedy_loads)] += size
    assert 10 * np.ptp(
        np.bincount(partition_by_differencing(sizes, [0] * 5), sizes)
    ) < np.ptp(greedy_loads)


def test_differencing_accounts_for_initial_shard_loads():
    assert np.bincount(partition_by_differencing([1] * 9, [5, 0, 1])).tolist() == [
        0,
        5,
        4,
    ]


def test_balances_shards_across_tasks_with_large_duplicate_group(spark):
    rng = random.Random(1)
    texts = [str(i).ljust(rng.randint(1, 400)) for i in range(900)] + ["x" * 84] * 550
    docs_df = make_documents(spark, enumerate(texts))
    rows = assign_shards(docs_df, 4, groups_per_task=50).collect()
    assert np.ptp(get_shard_loads(rows)) < 50
    assert len({row.shard for row in rows if row.doc_id >= 900}) == 1
    assert set(
        assign_shards(docs_df.repartition(7), 4, groups_per_task=50).collect()
    ) == set(rows)


def test_writes_edge_case_rows_to_assigned_shards(spark, tmp_path):
    edge_cases = [
        (1, None),
        (2, None),
        (3, ""),
        (4, "é"),
        (4, "é"),
        (5, "x" * 10**6),
        (None, "a"),
    ]
    docs_df = make_documents(spark, edge_cases)
    write_shards(docs_df, assign_shards(docs_df, 6), str(tmp_path / "shards"))
    assert get_shard_loads(assign_shards(docs_df, 6).collect()) == [
        16,
        32,
        36,
        10**6 + 16,
    ]
    written = (
        spark.read.parquet(str(tmp_path / "shards")).orderBy("doc_id", "slot").collect()
    )
    assert [(row.doc_id, row.text) for row in written] == edge_cases[:-1]
    assert [row.slot for row in written] == [0, 1, 0, 0, 1, 0]


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents(spark, []), 3).collect() == []


def test_corpus_shards_are_balanced_within_tolerance(spark, medium_dir):
    rows = assign_balanced_shards(spark, medium_dir).collect()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_input_rows(medium_dir, "documents")
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    loads = get_shard_loads(rows)
    assert len(loads) == 40 and np.ptp(loads) < 0.002 * loads[0]


def test_documents_with_duplicate_ids_are_sharded_by_text(spark, tmp_path):
    rows = [(1, "aaaa"), (1, "bbbb"), (1, "bbbb"), (2, "aaaa")]
    docs_df = make_documents(spark, rows)
    write_shards(docs_df, assign_shards(docs_df, shards=2), f"{tmp_path}/shards")
    written = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert sorted((row.doc_id, row.text) for row in written) == rows
    assert len({(row.text, row.shard) for row in written}) == 2
    assert sorted((row.shard, row.slot) for row in written) == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
    ]
