"""Joins between a fact table and its dimensions.

These joins use no broadcast hints. Spark broadcasts dimensions below its size threshold; larger
ones are shuffled, and adaptive query execution then splits the fact table's skewed partitions.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from pollhouse.operators.frames import union_all


def left_star_join(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Left join the fact table to each dimension on its join key. Unmatched keys yield nulls."""
    for key, dimension in dimensions.items():
        fact = fact.join(dimension, key, "left")
    return fact


def find_unreferenced_members(
    dimension: DataFrame, fact: DataFrame, key: str
) -> DataFrame:
    """Return the dimension rows that no fact row references."""
    return dimension.join(fact.select(key).distinct(), key, "left_anti")


def full_outer_star_join(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the same rows as a chain of full outer joins, without shuffling the fact table.

    Spark can neither broadcast a full outer join nor split its skewed partitions, so all results
    for one party would go to a single task. Left joins support both, and omit only the
    unreferenced dimension rows, which are found with one pruned scan per dimension.
    """
    unreferenced = (
        find_unreferenced_members(dimension, fact, key)
        for key, dimension in dimensions.items()
    )
    return union_all([left_star_join(fact, dimensions), *unreferenced])
