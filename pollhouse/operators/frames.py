"""General-purpose DataFrame helpers."""

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

HOT_KEY_ROWS = 50_000
TASK_ROWS = 1_000_000

# Only the most frequent keys are salted; the rest each have too small a share to cause skew.
_MAX_HOT_KEYS = 20_000
_MAX_IN_LIST_KEYS = 1_000


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*null_cols).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def all_not_null(*columns: str) -> Column:
    """Check that no given column is null. Unlike `dropna`, this pushes down to the Parquet scan."""
    return all_of(F.col(name).isNotNull() for name in columns)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order_by`. Each task shuffles only one candidate per key."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("last")
    return df.groupBy(*keys).agg(latest).select(*keys, "last.*")


def left_join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join on `keys`, treating null keys as equal."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, "left").drop(
        *right_keys.values()
    )


def salted_join(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], count: str, salt_by: str
) -> DataFrame:
    """Join `df` to its materialized `summary`, which has one row per key with a row `count`.

    Hot keys are salted by a hash of `salt_by`, and their summary rows are replicated for each salt.
    """
    num_salts = F.ceil(F.col(count) / HOT_KEY_ROWS).cast("int").alias("_parts")
    ranked_keys = summary.filter(F.col(count) > HOT_KEY_ROWS).orderBy(F.desc(count))
    hot_keys = ranked_keys.limit(_MAX_HOT_KEYS).select(*keys, num_salts).toArrow()
    hot_keys_df = F.broadcast(df.sparkSession.createDataFrame(hot_keys))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(hot_keys_df, list(keys), "left")
            .withColumn("_salt", salt)
            .drop("_parts")
        )

    num_salts = F.coalesce("_parts", F.lit(1))
    replicated_summary = add_salt(
        summary.drop(count), F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    # Force a sort-merge join: `df` often compresses far better than `summary` and can look smaller.
    salted_df = add_salt(df, F.pmod(F.hash(salt_by), num_salts)).hint("merge")
    return salted_df.join(replicated_summary, [*keys, "_salt"]).drop("_salt")


def prefilter_by_keys(df: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Filter `df` by the join keys in `members`, if there are few, to enable predicate pushdown."""
    key_values = [value for (value,) in members.select(key).take(_MAX_IN_LIST_KEYS + 1)]
    return (
        df.filter(F.col(key).isin(key_values))
        if len(key_values) <= _MAX_IN_LIST_KEYS
        else df
    )


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not recompute them.

    Spark pushes a filter below a projection by inlining the projected expressions, once per
    reference. It does not do so for the output of a generator.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores if it has few splits. Large inputs are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame by key across all cores.

    Adaptive query execution coalesces partitions by size and would otherwise use a single task.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def estimate_num_partitions(df: DataFrame, *other_dfs: DataFrame) -> int:
    """Return a partition count that uses all cores and averages at most `TASK_ROWS` rows per task."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(
        parallelism,
        math.ceil(sum(input_df.count() for input_df in (df, *other_dfs)) / TASK_ROWS),
    )


def repartition_by_survey(df: DataFrame, *join_dfs: DataFrame) -> DataFrame:
    """Repartition results by survey, targeting at most about `TASK_ROWS` rows per partition.

    Deduplicating, grouping or joining by survey then needs no further shuffle, and task memory
    does not grow with the table. A survey's rows also stay adjacent, so their shared values
    compress well, both here and in downstream shuffles and writes.

    Rows in `join_dfs` count towards the sizing, as a later join sends them to the same partitions.
    """
    return df.repartition(estimate_num_partitions(df, *join_dfs), "survey_id")


def distinct_semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct rows whose key occurs in `keys_df`.

    If Spark can broadcast `keys_df`, it pushes the join down and shuffles only matching rows.
    Otherwise deduplication runs first, so duplicate rows cannot skew the join.
    """
    return df.distinct().join(keys_df, key, "left_semi")
