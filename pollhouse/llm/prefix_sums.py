"""Prefix sums within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pollhouse.operators.frames import left_join_null_safe
from pollhouse.scratch import materialize


def with_prefix_sum(
    df: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add column `name` with the exclusive prefix sum of the integer `value`, grouped by `keys`.

    Rows are range-partitioned regardless of group boundaries, so a skewed group is spread across
    many tasks. Each partition computes a local prefix sum and adds the group's total from preceding
    partitions. The result does not depend on the partition boundaries. `df` is scanned twice.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = [*keys, "_slice"]
    totals = partitioned.groupBy(*partition_keys).agg(F.sum(value).alias("_total"))
    preceding_total = _exclusive_prefix_sum(
        F.col("_total"), Window.partitionBy(*keys).orderBy("_slice")
    )
    offsets = totals.select(*partition_keys, preceding_total.alias("_carried"))
    local_sum = _exclusive_prefix_sum(
        value, Window.partitionBy(*partition_keys).orderBy(*order_by)
    )
    joined = left_join_null_safe(partitioned, offsets, partition_keys)
    return joined.withColumn(name, local_sum + F.col("_carried")).drop(
        "_slice", "_carried"
    )


def _exclusive_prefix_sum(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
