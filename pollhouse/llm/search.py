"""Exact top-k search by inner product, with cover trees over both the queries and the data.

Both sides are hash-partitioned by id into blocks of bounded size, so heavily duplicated vectors
cause no skew. Each row is replicated once per block of the other side, so blocks are as large as a
task can hold. Each task splits its blocks into trees that fit the CPU cache and searches each query
tree against all data trees, carrying the kth best scores from one to the next.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from pollhouse.llm.arrays import run_start_mask, flatten_lists
from pollhouse.llm.cover_tree import CoverTree, DualTreeSearch, build_cover_tree

BLOCK_ROWS = 65_536
TREE_ROWS = 4_096

# Blocks of high-dimensional vectors have fewer rows, which caps them at roughly 32 MB.
_BLOCK_COMPONENTS = 1 << 22
_BLOCK_PAIRS_PER_CORE = 4
_MATCHES_SCHEMA = pa.schema({"query_id": "int64", "vec_id": "int64", "score": "double"})


def find_top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_rows: int = BLOCK_ROWS,
    tree_rows: int = TREE_ROWS,
) -> DataFrame:
    """Return the top `k` rows of `data` by inner product for each query, or all rows if fewer.

    Both tables have a `vec_id` and an `embedding`. Returns `query_id`, `rank` (1-based), `vec_id`
    and the `score`, a double, which is exact for integer vectors up to 2**53. Ties go to the
    smaller id. With `exclude_self`, the row with the query's own id is excluded.

    Rows are ignored if the id or vector is null, or a component is null or not finite. Short or
    empty vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically
    smallest vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    block_counts = _choose_block_counts(queries, data, block_rows, tree_rows)
    search = partial(_search_blocks, k + exclude_self, tree_rows)
    matches = (
        _group_by_block_pair(queries, "query_block", block_counts)
        .cogroup(_group_by_block_pair(data, "data_block", block_counts))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    if exclude_self:
        matches = matches.filter("query_id != vec_id")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _choose_block_counts(
    queries: DataFrame, data: DataFrame, block_rows: int, tree_rows: int
) -> dict[str, int]:
    """Choose the fewest blocks per side that each fit in a task and still keep all cores busy."""
    shape_aggs = F.count("*"), F.greatest(F.max(F.size("embedding")), F.lit(1))
    (n_queries, n_data), dimensions = zip(
        *(df.agg(*shape_aggs).first() for df in (queries, data))
    )
    block_rows = min(block_rows, math.ceil(_BLOCK_COMPONENTS / max(dimensions)))
    query_blocks = math.ceil(n_queries / block_rows) or 1
    target_pairs = (
        _BLOCK_PAIRS_PER_CORE * data.sparkSession.sparkContext.defaultParallelism
    )
    data_blocks = max(
        n_data / block_rows, min(target_pairs / query_blocks, n_data / tree_rows), 1
    )
    return {"query_block": query_blocks, "data_block": math.ceil(data_blocks)}


def _group_by_block_pair(
    df: DataFrame, block_col: str, block_counts: dict[str, int]
) -> GroupedData:
    """Group valid rows by block pair, replicating each once per block of the other side."""
    vectors = df.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    (other_col,) = block_counts.keys() - {block_col}
    replicated = vectors.filter(F.col("vec_id").isNotNull() & is_finite).select(
        "*",
        F.pmod(F.xxhash64("vec_id"), F.lit(block_counts[block_col]))
        .cast("int")
        .alias(block_col),
        F.explode(F.sequence(F.lit(0), F.lit(block_counts[other_col] - 1))).alias(
            other_col
        ),
    )
    # The CPU cost per byte is high, so fix the partition count to stop AQE coalescing by size.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return replicated.repartition(n_partitions, *block_counts).groupBy(*block_counts)


def _search_blocks(
    k: int, tree_rows: int, queries: pa.Table, data: pa.Table
) -> pa.Table:
    if not queries.num_rows or not data.num_rows:
        return _MATCHES_SCHEMA.empty_table()
    dimensions = max(
        flatten_lists(table["embedding"])[1].max() for table in (queries, data)
    )
    first_tree, *remaining_trees = _build_trees(data, dimensions, tree_rows)
    matches = []
    for query_tree in _build_trees(queries, dimensions, tree_rows):
        top_k = DualTreeSearch(query_tree, first_tree, k)
        for data_tree in remaining_trees:
            top_k.add(data_tree)
        row, rank = np.nonzero(top_k.scores > -np.inf)
        columns = [query_tree.ids[row], top_k.ids[row, rank], top_k.scores[row, rank]]
        matches.append(pa.table(columns, schema=_MATCHES_SCHEMA))
    return pa.concat_tables(matches)


def _build_trees(table: pa.Table, dimensions: int, tree_rows: int) -> list[CoverTree]:
    """Build trees over one vector per id, largest norms first, as these tend to score highest."""
    components, lengths = flatten_lists(table["embedding"])
    points = np.zeros((table.num_rows, dimensions))
    points[np.arange(dimensions) < lengths[:, None]] = components
    ids = table["vec_id"].to_numpy()
    order = np.argsort(ids)
    if not run_start_mask(ids[order]).all():
        order = np.lexsort([*points.T[::-1], ids])
        order = order[run_start_mask(ids[order])]
    order = order[
        np.argsort(-np.einsum("ij,ij->i", points, points)[order], kind="stable")
    ]
    chunks = np.array_split(order, math.ceil(len(order) / tree_rows))
    return [build_cover_tree(ids[chunk], points[chunk]) for chunk in chunks]
