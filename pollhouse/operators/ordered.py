"""Window calculations over groups that may be too large for one task.

A standard window sends a whole group to one task. Here large groups are split into slices of
consecutive rows. The window runs within each slice, and a one-row summary per slice supplies
the contribution of the other slices. Small groups are not split, and if no group is large the
plan is a standard window.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from pollhouse.operators.frames import left_join_null_safe
from pollhouse.scratch import materialize

SLICE_ROWS = 16_000

# A group with fewer sampled split points than this is almost certainly small enough for one task.
_MIN_SPLIT_POINTS = 8
# A group's split points are stored in one array. Slices are enlarged if it would exceed this size.
MOST_CUTS = 50_000
# Broadcast up to this many split points in total. Above that, replicate them with a salted join.
BROADCAST_CUTS = 500_000
_MAX_REPLICAS = 1_024


@dataclass(frozen=True)
class OrderedGroups:
    """Window column builder. Create it with `ordered_groups`, add columns, then call `rows()`."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_cuts: bool

    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice", "_is_cut")

    def with_previous(self, name: str, value: Column) -> "OrderedGroups":
        """Add the last non-null `value` among the group's preceding rows."""

        def last_preceding(column: Column, window: WindowSpec) -> Column:
            preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
            return F.last(column, ignorenulls=True).over(preceding_window)

        return self._with(
            name,
            within=last_preceding(value, self._slice_window()),
            summary=F.max_by(value, F.when(value.isNotNull(), F.struct(*self.order))),
            carry=last_preceding,
            combine=F.coalesce,
        )

    def with_running_total(self, name: str, value: Column) -> "OrderedGroups":
        """Add the group's cumulative sum of the non-null `value`, including the current row."""

        def cumulative_sum(
            column: Column, window: WindowSpec, frame_end: int
        ) -> Column:
            return F.sum(column).over(
                window.rowsBetween(Window.unboundedPreceding, frame_end)
            )

        return self._with(
            name,
            within=cumulative_sum(value, self._slice_window(), Window.currentRow),
            summary=F.sum(value),
            carry=lambda summary, window: cumulative_sum(summary, window, -1),
            combine=_add_offset,
        )

    def with_total(self, name: str, value: Column) -> "OrderedGroups":
        """Add the sum of the non-null `value` over the whole group."""

        def sum_over_partition(column: Column, window: WindowSpec) -> Column:
            unbounded_window = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            return F.sum(column).over(unbounded_window)

        return self._with(
            name,
            within=sum_over_partition(value, self._slice_window()),
            summary=F.sum(value),
            carry=sum_over_partition,
            combine=lambda within, carried: F.coalesce(carried, within),
        )

    def _slice_window(self) -> WindowSpec:
        slice_cols = ["_is_cut", "_slice"] if self.has_cuts else []
        return Window.partitionBy(*self.keys, *slice_cols).orderBy(*self.order)

    def _with(
        self,
        name: str,
        within: Column,
        summary: Column,
        carry: Callable[[Column, WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        df = self.sliced.withColumn(name, within)
        if self.has_cuts:
            slice_key = [*self.keys, "_slice"]
            cross_slice_window = Window.partitionBy(*self.keys).orderBy("_slice")
            carried = (
                self.sliced.filter("_is_cut")
                .groupBy(*slice_key)
                .agg(summary.alias("_summary"))
                .select(
                    *slice_key,
                    carry(F.col("_summary"), cross_slice_window).alias("_carried"),
                )
            )
            df = (
                left_join_null_safe(df, materialize(carried), slice_key)
                .withColumn(name, combine(F.col(name), F.col("_carried")))
                .drop("_carried")
            )
        return replace(self, sliced=df)


def ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_rows: int | None = None,
) -> OrderedGroups:
    """Group `df` by `keys`, ascending by `order_by`, which must be non-null and unique per group.

    A slice starts at each row whose hash falls in the lowest 1 / `slice_rows` of the hash range.
    Slices therefore average `slice_rows` rows regardless of the data distribution, and are
    deterministic across task retries. `df` is read more than once.
    """

    def sample_split_points(interval: int) -> GroupedData:
        hash_threshold = -(2**63) + (2**64 - 1) // interval
        return df.filter(F.xxhash64(*keys, *order_by) <= hash_threshold).groupBy(*keys)

    slice_rows = slice_rows or SLICE_ROWS
    sample_counts = sample_split_points(slice_rows).agg(F.count("*").alias("_draws"))
    large_groups = sample_counts.filter(F.col("_draws") >= _MIN_SPLIT_POINTS)
    max_splits, total_splits = large_groups.agg(
        F.max("_draws"), F.sum("_draws")
    ).first()
    if not max_splits:
        return OrderedGroups(df, keys, order_by, has_cuts=False)

    sort_key = F.struct(*order_by)
    split_points = materialize(
        sample_split_points(slice_rows * math.ceil(max_splits / MOST_CUTS))
        .agg(F.sort_array(F.collect_list(sort_key)).alias("_cuts"))
        .filter(F.size("_cuts") >= _MIN_SPLIT_POINTS)
    )
    if total_splits <= BROADCAST_CUTS:
        sliced = left_join_null_safe(df, F.broadcast(split_points), keys)
    else:
        num_salts = F.lit(min(max_splits, _MAX_REPLICAS))
        replicated = split_points.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        salted = df.withColumn("_salt", F.pmod(F.hash(*order_by), num_salts))
        sliced = left_join_null_safe(
            salted, replicated.hint("merge"), [*keys, "_salt"]
        ).drop("_salt")
    sliced = sliced.withColumns(
        {"_is_cut": F.col("_cuts").isNotNull(), "_slice": F.lit(0)}
    )
    # Binary search for the number of split points at or before the row.
    for bit in reversed(range(max_splits.bit_length())):
        candidate = F.col("_slice") + 2**bit
        reached_split = F.get("_cuts", candidate - 1) <= sort_key
        sliced = sliced.withColumn(
            "_slice", F.when(reached_split, candidate).otherwise(F.col("_slice"))
        )
    return OrderedGroups(sliced.drop("_cuts"), keys, order_by, has_cuts=True)


def exact_medians(counts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute the exact `median` of `value` and the `total` number of observations per group.

    `counts` has one row per group and value, with its frequency in `count`. Unlike Spark's
    built-in median, this does not hold all of a group's distinct values in one task's memory.
    """
    count = F.col("count")
    midpoint = F.col("total") / 2
    return (
        ordered_groups(counts, keys, [value])
        .with_running_total("reached", count)
        .with_total("total", count)
        .rows()
        .filter((F.col("reached") - count <= midpoint) & (midpoint <= F.col("reached")))
        .groupBy(*keys)
        .agg(F.avg(value).alias("median"), F.max("total").alias("total"))
    )


def _add_offset(within: Column, carried: Column) -> Column:
    return within + F.coalesce(carried, F.lit(0))
