import random
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from pollhouse.llm.packing import as_matrix
from pollhouse.llm.tokenizer import Tokenizer
from tests.llm.corpus import random_text, table

DOCS_SCHEMA = "doc_id bigint, text string, source string"

BENCHMARK_ITEM = random_text(random.Random(1), 25)
# "zxqwy" is a synthetic placeholder for toxic language.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, "a repeated row", "a"),
    (3, "a repeated row", "a"),
    (4, "one of two equal texts", None),
    (5, "one of two equal texts", None),
    (
        6,
        f"{random_text(random.Random(2), 100_000)} {BENCHMARK_ITEM}{' zxqwy' * 200}",
        "a",
    ),
    (None, "no id", "a"),
    (None, None, None),
]


@pytest.fixture
def folder_with(spark, tmp_path):
    def write_inputs(docs=(), labels=(), items=()) -> str:
        for name, rows, schema in (
            ("documents", docs, DOCS_SCHEMA),
            ("labels", labels, "doc_id bigint, toxic int"),
            ("benchmark", items, "item_id bigint, text string"),
        ):
            table(spark, list(rows), schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_inputs


def test_pipeline_applies_all_stages(spark, folder_with):
    rng = random.Random(0)
    item = random_text(rng, 25)
    long_text = random_text(rng, 3_000)
    clean = [(doc_id, random_text(rng, 40), "ab"[doc_id % 2]) for doc_id in range(100)]
    # "zxqwy" is a synthetic placeholder for toxic language.
    toxic = [
        (doc_id, f"{random_text(rng, 40)} zxqwy", "a") for doc_id in range(100, 130)
    ]
    duplicates = [
        (200, long_text, "a"),
        (201, f"{long_text} end", "a"),
        (202, *clean[0][1:]),
        clean[2],
    ]
    edge_cases = [
        (300, None, None),
        (301, "", "a"),
        (None, "no id", "a"),
        (302, "no source", None),
    ]
    contaminated = (400, f"{random_text(rng, 30)} {item}", "a")
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(40, 120)]
    data_dir = folder_with(
        [*clean, *toxic, *duplicates, *edge_cases, contaminated], labels, [(1, item)]
    )

    packed = corpus_pipeline.run(spark, data_dir).collect()
    doc_counts = Counter(
        doc_id
        for row in packed
        for doc_id, offset in zip(row.doc_ids, row.doc_offsets)
        if not offset
    )
    assert doc_counts.keys() == {*range(100), 200, 302}
    # Sources a and b have 5,000 and 2,000 of the 7,002 words, so the weights give 1.5 epochs each.
    assert sum(doc_counts[doc_id] for doc_id in range(1, 100, 2)) == 75
    assert doc_counts[302] == max(doc_counts.values()) == 2


@pytest.mark.parametrize(
    "stage, kept_ids",
    [
        (corpus_pipeline.remove_toxic, [1, 2, 3, 3, 4, 5]),
        (corpus_pipeline.remove_near_duplicates, [1, 3, 4, 6]),
        (corpus_pipeline.remove_contaminated, [1, 2, 3, 3, 4, 5]),
    ],
)
def test_filter_keeps_expected_edge_case_rows_unchanged(
    spark, folder_with, stage, kept_ids
):
    rng = random.Random(3)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(100, 180)]
    examples = [
        (doc_id, random_text(rng, 30) + " zxqwy" * toxic, "b")
        for doc_id, toxic in labels
    ]
    items = [(1, BENCHMARK_ITEM), (1, BENCHMARK_ITEM), (2, None), (3, ""), (None, None)]
    data_dir = folder_with(
        labels=[*labels, labels[0], (None, 1), (4, None)], items=items
    )
    docs = table(spark, EDGE_CASE_ROWS + examples, DOCS_SCHEMA)

    filtered = stage(spark, docs, data_dir)
    input_by_id = {row.doc_id: row for row in docs.collect()}
    assert filtered.dtypes == docs.dtypes
    assert filtered.filter("NVL(doc_id, 0) < 100").sort("doc_id").collect() == [
        input_by_id[doc_id] for doc_id in kept_ids
    ]


def test_mixing_samples_edge_case_rows_at_source_rate(spark):
    docs = table(spark, EDGE_CASE_ROWS, DOCS_SCHEMA)
    mixed = corpus_pipeline.mix_sources(spark, docs, "unused").collect()
    copies = Counter(row.doc_id for row in mixed)
    assert set(mixed) == set(docs.dropna(subset="doc_id").collect())
    # The small null source hits the two-epoch cap; the other's target is just under 1.5 epochs.
    assert (copies[4], copies[5], copies[3], copies[1] + copies[2]) == (2, 2, 3, 3)
    assert copies[6] in (1, 2)


def test_packed_edge_case_rows_decode_to_original_text(spark):
    packed = corpus_pipeline.pack_tokens(
        spark, table(spark, EDGE_CASE_ROWS, DOCS_SCHEMA), "unused"
    ).toArrow()
    tokenizer, segment_counts = Tokenizer(), Counter()
    for row, ids in zip(packed.to_pylist(), as_matrix(packed)):
        segments = np.split(ids, row["cu_seqlens"][1:])
        segment_counts.update(
            zip(row["doc_ids"], row["doc_offsets"], map(tokenizer.decode, segments))
        )
    decoded = defaultdict(str)
    for (doc_id, _, text), count in sorted(segment_counts.items()):
        decoded[doc_id] += text
        assert count == (2 if doc_id == 3 else 1)
    assert decoded == {
        doc_id: text for doc_id, text, _ in EDGE_CASE_ROWS if doc_id and text
    }


def test_stages_handle_empty_input_and_preserve_schema(spark, folder_with):
    data_dir = folder_with()
    docs = table(spark, [], DOCS_SCHEMA)
    results = [stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES]
    assert [result.count() for result in results] == [0] * 5
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
