import random
from collections import Counter

from pyspark.sql import functions as F

from pollhouse.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from pollhouse.llm.prefix_sums import with_prefix_sum
from pollhouse.llm.queries import plan_standard_mix
from tests.llm.corpus import table
from tests.support import collect_rows, settings

DOCS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_prefix_sums_carry_across_partitions_of_skewed_group(spark):
    rows = [(None if i % 5 else "rare", i, i % 3) for i in range(300)]
    df = table(spark, rows, "kind string, place int, value int")
    with settings(spark, NO_COALESCE_SETTINGS):
        actual = with_prefix_sum(
            df, "before", F.col("value"), ["kind"], ["place"]
        ).collect()
    assert {row.place: row.before for row in actual} == {
        position: sum(
            value for other_kind, _, value in rows[:position] if other_kind == kind
        )
        for kind, position, _ in rows
    }


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["b", None, "😀", "￿", "B", "b"]
    docs = table(
        spark,
        [(doc_id, "", source) for doc_id, source in enumerate(sources)],
        DOCS_SCHEMA,
    )
    assert dict(collect_rows(assign_cyclic_weights(docs, (5, 2, 1)))) == {
        "B": 5,
        "b": 2,
        "￿": 1,
        "😀": 5,
        None: 2,
    }


def test_sources_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sizes = {"a": [10] * 10, "b": [5, 15, 80] * 7, None: [1, 2, 3, 44] * 24}
    rows = [(size, source) for source, doc_sizes in sizes.items() for size in doc_sizes]
    rng.shuffle(rows)
    docs = table(
        spark,
        [(n, "w\t" * size, source) for n, (size, source) in enumerate(rows)],
        DOCS_SCHEMA,
    )
    plan = plan_standard_mix(docs).collect()

    # Of 3,000 words, source a is allocated 1,875 and capped; b is then allocated 1,867 and capped.
    for source, target in {"a": 200, "b": 1_400, None: 1_400}.items():
        source_rows = [row for row in plan if row.source == source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (sum(sizes[source]), target)
        }
        assert abs(sum(row.taken for row in source_rows) - target) < max(sizes[source])
        assert all(
            abs(row.copies - target / row.source_size) < 1 for row in source_rows
        )
    with settings(spark, NO_COALESCE_SETTINGS):
        assert set(plan_standard_mix(docs.repartition(7)).collect()) == set(plan)


def test_plans_and_emits_copies_for_edge_case_rows(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (2, None, "x"), (3, "w " * 100_000, "x")]
    rows += [
        (4, "", "empty"),
        (5, "a", "unweighted"),
        (6, "a", "negative"),
        (None, "a", "x"),
    ]
    docs = table(spark, rows, DOCS_SCHEMA)
    weights = table(
        spark, [("x", 1), ("x", None), ("empty", 1), ("negative", -1)], WEIGHTS_SCHEMA
    )
    plan = plan_mix(docs, weights, volume=10, max_epochs=3)
    copies = sorted(collect_rows(plan.select("doc_id", "copies")))
    assert copies == [(1, 3), (1, 3), (2, 3), (3, 3), (4, 0), (5, 0), (6, 0)]
    mixed = apply_mix(docs, plan)
    assert mixed.columns == docs.columns
    assert Counter(row.doc_id for row in mixed.collect()) == {1: 6, 2: 3, 3: 3}


def test_rows_with_duplicate_ids_preserve_text_and_source(spark):
    weighted_rows = [
        (1, "a b", "x"),
        (1, "c d", "x"),
        (1, "c d", "y"),
        (1, None, "x"),
        (1, "", "x"),
    ]
    docs = table(spark, [*weighted_rows, (1, "a b", "unweighted")], DOCS_SCHEMA)
    docs = docs.withColumn("page.tags", F.create_map(F.lit("kind"), "source"))
    plan = plan_mix(
        docs,
        table(spark, [("x", 1), ("y", 1)], WEIGHTS_SCHEMA),
        volume=10,
        max_epochs=2,
    )
    mixed = apply_mix(docs, plan)
    assert mixed.dtypes == docs.dtypes
    assert Counter(row[:3] for row in mixed.collect()) == dict.fromkeys(
        weighted_rows, 2
    )


def test_empty_input_returns_empty_plan(spark):
    assert plan_standard_mix(table(spark, [], DOCS_SCHEMA)).collect() == []
