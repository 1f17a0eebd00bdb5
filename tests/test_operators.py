import random
import statistics
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pollhouse.operators import ordered
from pollhouse.operators.components import component_roots
from pollhouse.operators.coverage import build_coverage_blocks, with_coverage
from pollhouse.operators.ordered import exact_medians, ordered_groups
from pollhouse.operators.star import full_outer_star_join
from tests.support import assert_same_rows, collect_rows, reference_connected_components


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where keys 0 and null each hold about a third of the rows."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice([0, None, rng.randrange(200)]),
            rng.randrange(3),
            number,
            rng.choice([None] * 30 + [number]),
        )
        for number in range(6_000)
    ]
    return spark.createDataFrame(rows, "key int, day int, number bigint, rare bigint")


@pytest.mark.parametrize("slice_rows", [1, 20, 10**9])
def test_ordered_groups_match_native_window_functions(skewed, slice_rows):
    groups = (
        ordered_groups(skewed, ["key"], ["day", "number"], slice_rows)
        .with_previous("previous", F.col("rare"))
        .with_running_total("so_far", F.col("number"))
        .with_total("total", F.col("number"))
    )
    window = Window.partitionBy("key").orderBy("day", "number")
    expected_df = skewed.select(
        "*",
        F.last("rare", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.sum("number").over(window),
        F.sum("number").over(Window.partitionBy("key")),
    )
    assert_same_rows(collect_rows(groups.rows()), collect_rows(expected_df))


def test_hot_key_is_split_into_small_slices(skewed):
    groups = ordered_groups(skewed, ["key"], ["day", "number"], slice_rows=20)
    max_slice_rows = (
        groups.sliced.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
    )
    assert max_slice_rows < 250


def test_slices_grow_when_boundary_limit_is_exceeded(skewed, monkeypatch):
    monkeypatch.setattr(ordered, "MOST_CUTS", 40)
    groups = ordered_groups(skewed, ["key"], ["day", "number"], slice_rows=2)
    assert 20 < groups.sliced.agg(F.max("_slice")).first()[0] < 60
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("day", "number"))
    numbered_df = groups.with_running_total("place", F.lit(1)).rows()
    assert_same_rows(
        collect_rows(numbered_df), collect_rows(skewed.select("*", row_number))
    )


def test_coverage_counts_distinct_members_per_day(spark):
    rng, start = random.Random(10), date(1969, 6, 1)
    ranges = []
    for _ in range(60):
        first_day = start + timedelta(rng.randrange(500))
        last_day = first_day + timedelta(rng.choice([0, 1, 5, 63, 64, 200]))
        ranges.append(
            (rng.randrange(3), rng.choice([None, *range(5)]), first_day, last_day)
        )
    key_days = [
        (key, start + timedelta(offset))
        for key in range(4)
        for offset in range(-70, 800)
    ]

    def get_active_members(key, day):
        return {
            row[1] for row in ranges if row[0] == key and row[2] <= day <= row[3]
        } - {None}

    ranges_df = spark.createDataFrame(
        ranges, "key int, member int, first_day date, last_day date"
    )
    blocks = build_coverage_blocks(ranges_df, ["key"], "member", "members")
    actual_df = with_coverage(
        spark.createDataFrame(key_days, "key int, day date"), "day", blocks
    )
    assert_same_rows(
        collect_rows(actual_df),
        [(*key_day, len(get_active_members(*key_day))) for key_day in key_days],
    )


def test_exact_medians(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.randrange(9) / 2 for _ in range(size)] for size in range(1, 40)
    }
    counts = [
        (key, *count)
        for key, values in groups.items()
        for count in Counter(values).items()
    ]
    counts_df = spark.createDataFrame(counts, ["key", "value", "count"])
    medians_df = exact_medians(counts_df, ["key"], "value")
    expected = [
        (key, statistics.median(values), len(values)) for key, values in groups.items()
    ]
    assert_same_rows(collect_rows(medians_df), expected)


@pytest.mark.parametrize("edges_in_memory", [3, 10**6])
def test_connected_components_of_path_star_and_random_graphs(spark, edges_in_memory):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(1_000, 1_200), 200)
    edges = [
        *zip(range(200), range(1, 201)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2_500, leaf) for leaf in range(2_400, 2_600)),
        *((-rng.randrange(1, 300), -rng.randrange(1, 300)) for _ in range(200)),
        (9_000, 9_000),
    ]
    roots_df = component_roots(
        spark.createDataFrame(edges * 2, ["a", "b"]), edges_in_memory
    )
    expected = [
        (node, root)
        for node, root in reference_connected_components(edges).items()
        if node != root
    ]
    assert_same_rows(collect_rows(roots_df), expected)


def test_star_join_matches_chained_full_outer_joins(spark):
    rng = random.Random(4)

    def sample_key():
        return rng.choice([None, *range(12)])

    fact_df = spark.createDataFrame(
        [(sample_key(), sample_key(), i) for i in range(15)], "a int, b int, at int"
    )
    dim_a_df, dim_b_df = (
        spark.createDataFrame(
            [(sample_key(), i) for i in range(14)], f"{name} int, of_{name} int"
        )
        for name in "ab"
    )
    expected_df = fact_df.join(dim_a_df, "a", "full").join(dim_b_df, "b", "full")
    actual_df = full_outer_star_join(fact_df, {"a": dim_a_df, "b": dim_b_df}).select(
        *expected_df.columns
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))
