import numpy as np
import pytest

from pollhouse.llm.cover_tree import EXPANSION, DualTreeSearch, build_cover_tree
from pollhouse.llm.queries import nearest_embeddings
from pollhouse.llm.search import find_top_inner_products
from pollhouse.statements import statement
from tests.llm.corpus import table
from tests.support import assert_same_rows, assert_same_table, collect_rows, run_sql

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def make_cover_tree(points):
    return build_cover_tree(np.arange(len(points)), points.astype(float))


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = make_cover_tree(np.random.default_rng(0).integers(-6, 6, (400, 3)))
    for node in np.flatnonzero(~tree.is_leaf(np.arange(len(tree.start)))):
        members = tree.points[tree.start[node] : tree.stop[node]]
        max_distance = np.linalg.norm(members - members[0], axis=1).max()
        assert max_distance == pytest.approx(tree.radius[node])
        children = tree.children(np.array([node]))[0]
        assert tree.start[children[0]] == tree.start[node]
        assert (tree.stop - tree.start)[children].sum() == len(members)
        assert (tree.radius[children] <= tree.radius[node] / EXPANSION).all()
        centres = tree.points[tree.start[children]]
        distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
            np.triu_indices(len(centres), 1)
        ]
        assert (distances >= tree.radius[node] / EXPANSION).all()


@pytest.mark.parametrize("dimensions, spread", [(2, 3), (3, 1000), (40, 20)])
def test_dual_tree_search_matches_brute_force(dimensions, spread):
    rng = np.random.default_rng(dimensions)
    queries, data = (
        rng.integers(-spread, spread, (num_rows, dimensions))
        for num_rows in (200, 1500)
    )
    query_tree = make_cover_tree(queries)
    search = DualTreeSearch(query_tree, make_cover_tree(data), 5)
    scores = (queries @ data.T)[query_tree.ids]
    assert (search.ids == np.argsort(-scores, axis=1, kind="stable")[:, :5]).all()
    assert (search.scores == -np.sort(-scores, axis=1)[:, :5]).all()


def test_prunes_most_pairs_in_low_dimensions():
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(300, 3))
    data = rng.normal(size=(3000, 3))
    assert (
        DualTreeSearch(make_cover_tree(queries), make_cover_tree(data), 3).pairs_visited
        < 0.1 * 300 * 3000
    )


@pytest.mark.parametrize("scales", [(100, 10, 1), (1, 10, 100), (10, 10, 10)])
def test_search_across_multiple_trees_matches_brute_force(scales):
    rng = np.random.default_rng(0)
    queries = rng.integers(-9, 9, (200, 3))
    data = np.vstack(
        [rng.integers(-2 * scale, 9 * scale, (300, 3)) for scale in scales]
    )
    query_tree = make_cover_tree(queries)
    search = DualTreeSearch(query_tree, make_cover_tree(data[:300]), 5)
    for ids in np.split(np.arange(300, 900), 2):
        search.add(build_cover_tree(ids, data[ids].astype(float)))
    scores = (queries @ data.T)[query_tree.ids]
    assert (search.ids == np.argsort(-scores, axis=1, kind="stable")[:, :5]).all()


def test_previous_scores_prune_low_norm_tree_at_root():
    queries, first_batch, second_batch = np.random.default_rng(0).normal(
        size=(3, 500, 30)
    )
    search = DualTreeSearch(
        make_cover_tree(queries), make_cover_tree(20 * first_batch), 3
    )
    visited_before = search.pairs_visited
    search.add(make_cover_tree(second_batch))
    assert search.pairs_visited == visited_before + 1


@pytest.mark.parametrize("sizes", [{"block_rows": 20}, {"tree_rows": 3}])
def test_blocked_search_matches_brute_force_on_skewed_data(spark, sizes):
    points = np.random.default_rng(1).integers(-4, 4, (150, 4)).astype(float)
    points[::3] = 3
    vectors_df = table(spark, list(enumerate(points.tolist())), VECTORS_SCHEMA)
    expected = []
    for query_id in range(0, 150, 4):
        ranked = sorted(
            (-(points[query_id] @ points[i]), i) for i in range(150) if i != query_id
        )
        expected += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(ranked[:3], 1)
        ]
    result_df = find_top_inner_products(
        vectors_df.filter("vec_id % 4 = 0"), vectors_df, 3, **sizes
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_handles_invalid_duplicate_and_variable_length_vectors(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [3.0]), (2, [3.0]), (2, [9.0]), (3, [])]
    invalid_rows = [
        (4, None),
        (5, [None, 1.0]),
        (6, [np.nan]),
        (7, [-np.inf]),
        (None, [5.0, 5.0]),
    ]
    vectors_df = table(spark, valid_rows + invalid_rows, VECTORS_SCHEMA)
    result_df = find_top_inner_products(
        vectors_df.filter("vec_id IN (1, 4, 6)"), vectors_df, 5
    )
    assert sorted(collect_rows(result_df)) == [(1, 1, 2, 3.0), (1, 2, 3, 0.0)]


def test_returns_no_rows_when_either_input_is_empty(spark):
    vectors_df = table(spark, [(1, [1.0])], VECTORS_SCHEMA)
    empty_df = table(spark, [], VECTORS_SCHEMA)
    assert find_top_inner_products(vectors_df, empty_df, 2).collect() == []
    assert find_top_inner_products(empty_df, vectors_df, 2).collect() == []


def test_find_nearest_embeddings_matches_reference_sql(spark, small_dir):
    expected = run_sql(small_dir, statement("nearest_embeddings"), ["embeddings"])
    assert_same_table(nearest_embeddings(spark, small_dir), expected)
