"""Size-balanced sharding of indivisible groups, using Karmarkar-Karp differencing.

Every group starts as a partial partition with one non-empty subset. The two partial partitions with
the largest spread are merged, pairing the largest subset of one with the smallest of the other,
until one is left.

The algorithm handles large groups first, so the distributed version processes groups in waves of
decreasing group size. Each wave is hash-partitioned across tasks. Every task runs differencing on
its groups, starting from an equal share of the shard loads from earlier waves, so that together
the tasks correct the existing imbalance.
"""

import heapq
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollhouse.llm.documents import (
    ROW_KEY_COLUMNS,
    select_with_id,
    row_key,
    text_bytes,
    join_source_rows,
)
from pollhouse.llm.prefix_sums import with_prefix_sum
from pollhouse.operators.frames import union_all
from pollhouse.scratch import materialize

ROW_OVERHEAD_BYTES = 16
GROUPS_PER_TASK = 8_000

# Group sizes within a wave differ by less than this factor, so there are at most 11 waves.
_WAVE_FACTOR = 64.0


def assign_shards(
    docs: DataFrame,
    shards: int,
    group: Column | None = None,
    keep: Sequence[Column] = (),
    groups_per_task: int = GROUPS_PER_TASK,
) -> DataFrame:
    """Assign each row a `shard` and a contiguous, 0-based `slot` within it, ordered by id.

    Rows with the same `group` (by default: the same text) share a shard. A row's `size` is the
    UTF-8 length of its text plus 16. Returns `doc_id`, `size`, the `keep` columns, a `row_key` that
    distinguishes texts with the same id, `shard` and `slot`.

    Null texts count as zero bytes and form one group. A group larger than the target shard size is
    not split and gets its own shard. With fewer groups than shards, some shards stay empty.
    Duplicate rows each get a slot. The result doesn't depend on input order or partitioning.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    group = F.unhex(F.sha2("text", 256)) if group is None else group
    size = F.octet_length(text_bytes()).cast("bigint") + ROW_OVERHEAD_BYTES
    # A hash collision is harmless: the two groups are just assigned to the same shard.
    group_key = F.xxhash64(group).alias("_key")
    doc_sizes = materialize(
        select_with_id(docs, size.alias("size"), *keep, row_key(), group_key)
    )
    groups = materialize(doc_sizes.groupBy("_key").agg(F.sum("size").alias("size")))
    assignments = _assign_groups(groups, shards, max(groups_per_task, 8 * shards))
    sharded = materialize(doc_sizes.join(assignments, "_key").drop("_key"))
    return with_prefix_sum(sharded, "slot", F.lit(1), ["shard"], ROW_KEY_COLUMNS)


def write_shards(docs: DataFrame, assignment: DataFrame, output_dir: str) -> None:
    """Write the documents to a new `output_dir` as Parquet under `shard=N`, sorted by `slot`.

    A large shard spans multiple files. Columns named `shard` or `slot` are replaced. Among rows
    with the same id and text, the one whose other columns sort first is written to all their slots.
    """
    slots = assignment.select(*ROW_KEY_COLUMNS, "shard", "slot")
    sharded = join_source_rows(slots, docs.drop("shard", "slot"), row_key())
    sorted_docs = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.select("row.*", "shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def partition_by_differencing(sizes: Sequence[int], loads: Sequence[int]) -> np.ndarray:
    """Return the shard index of each item, given the shards' existing `loads`.

    A partial partition is a list of its non-empty subsets, largest first. A subset is a tuple of
    its total size and its union-find root. The shards themselves are the lowest-numbered nodes.
    """
    n_shards = len(loads)
    parent = np.arange(n_shards + len(sizes))

    def make_heap_entry(subsets: list[tuple[int, int]]) -> tuple:
        subsets.sort(reverse=True)
        min_total = subsets[-1][0] if len(subsets) == n_shards else 0
        return min_total - subsets[0][0], subsets[0][1], subsets

    heap = [
        make_heap_entry([(size, node)]) for node, size in enumerate(sizes, n_shards)
    ]
    heap.append(make_heap_entry([(load, shard) for shard, load in enumerate(loads)]))
    heapq.heapify(heap)
    while len(heap) > 1:
        left = heapq.heappop(heap)[2]
        right = heapq.heappop(heap)[2]
        # Subsets pair up in opposite order, so each side's largest match the other's empty ones.
        n_left_only = n_shards - len(right)
        n_right_only = n_shards - len(left)
        merged = left[:n_left_only] + right[:n_right_only]
        for (left_total, left_root), (right_total, right_root) in zip(
            left[n_left_only:], reversed(right[n_right_only:])
        ):
            parent[max(left_root, right_root)] = min(left_root, right_root)
            merged.append((left_total + right_total, min(left_root, right_root)))
        heapq.heappush(heap, make_heap_entry(merged))
    while parent.max() >= n_shards:
        parent = parent[parent]
    return parent[n_shards:]


def _assign_groups(groups: DataFrame, shards: int, groups_per_task: int) -> DataFrame:
    wave = F.floor(F.log(_WAVE_FACTOR, "size"))
    loads = np.zeros(shards, np.int64)
    assignments = []
    for wave_id, n_groups in sorted(
        groups.groupBy(wave).count().collect(), reverse=True
    ):
        if assignments:
            for shard, size in assignments[-1].groupBy("shard").sum("size").collect():
                loads[shard] += size
        n_tasks = math.ceil(n_groups / groups_per_task)
        assignments.append(
            _assign_wave(
                groups.filter(wave == wave_id), (loads // n_tasks).tolist(), n_tasks
            )
        )
    return union_all(assignments or [groups.withColumn("shard", F.lit(0))]).drop("size")


def _assign_wave(
    groups: DataFrame, loads_per_task: Sequence[int], n_tasks: int
) -> DataFrame:
    def assign(task_groups: pa.Table) -> pa.Table:
        task_groups = task_groups.select(["_key", "size"]).sort_by("_key")
        shard_ids = partition_by_differencing(
            task_groups["size"].to_pylist(), loads_per_task
        )
        return task_groups.append_column("shard", pa.array(shard_ids, pa.int32()))

    groups_by_task = groups.withColumn("task", F.pmod("_key", F.lit(n_tasks))).groupBy(
        "task"
    )
    return materialize(
        groups_by_task.applyInArrow(assign, "_key bigint, size bigint, shard int")
    )
