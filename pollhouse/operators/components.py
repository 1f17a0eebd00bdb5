"""Connected components of a graph given as an edge table.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), which never add edges and need few iterations even on long chains.
Before each iteration, every task collapses its local edges, which is often enough to converge.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.scratch import IterationTables, materialize

MAX_EDGES_IN_MEMORY = 2_000_000


def component_roots(
    edges: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    `edges` must have two bigint columns. Root nodes have no row of their own in the result.
    """
    src_col, dst_col = edges.columns
    links = edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )

    def collapse_partitions(links: DataFrame) -> DataFrame:
        collapse = partial(collapse_links, edges_in_memory=edges_in_memory)
        return links.distinct().mapInArrow(collapse, "node bigint, root bigint")

    tables = IterationTables(edges.sparkSession)
    links = tables.advance(collapse_partitions, links)
    while not _has_converged(links):
        links = tables.advance(
            lambda links: collapse_partitions(_small_star(_large_star(links))), links
        )
    return links


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    return materialize(links.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _find_min_neighbours(links).withColumnRenamed("node", "root")
    joined = links.join(min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = links.join(_find_min_neighbours(links), "node")
    return joined.select(new_node.alias("node"), F.col("lowest").alias("root"))


def _has_converged(links: DataFrame) -> bool:
    """Check whether the edges form stars, i.e. every non-root node has exactly one edge."""
    endpoints = links.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("links") > 1)).isEmpty()


def collapse_links(
    batches: Iterator[pa.RecordBatch], edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> Iterator[pa.RecordBatch]:
    """Collapse a partition's edges into (`node`, `root`) stars, preserving connectivity."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, edges_in_memory):
            buffer.append(batch.slice(start, edges_in_memory))
            buffered_rows += buffer[-1].num_rows
            if buffered_rows >= edges_in_memory:
                yield _collapse_to_stars(pa.Table.from_batches(buffer))
                buffer, buffered_rows = [], 0
    if buffer:
        yield _collapse_to_stars(pa.Table.from_batches(buffer))


def _collapse_to_stars(links: pa.Table) -> pa.RecordBatch:
    """Collapse an in-memory edge table into one star per connected component."""
    endpoints = np.concatenate([column.to_numpy() for column in links.columns])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    left, right = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root[root], root):
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    is_non_root = nodes[root] != nodes
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[root[is_non_root]]}
    )
