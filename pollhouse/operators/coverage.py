"""Daily distinct member counts over date ranges, without exploding to a row per member and day.

Dates are bucketed into 64-day blocks, and a member's days in a block are stored as an integer
bitmask. Overlapping ranges therefore merge before the shuffle, however many a member has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollhouse.functions.bit_sets import BLOCK_SIZE, range_mask, block_index, bit_offset


def build_coverage_blocks(
    ranges: DataFrame, keys: Sequence[str], member_col: str, output_col: str
) -> DataFrame:
    """Build an array of daily distinct member counts, `output_col`, per `keys` and `block`.

    `ranges` has inclusive `first_day` and `last_day` columns. Null members are not counted.
    """
    first_day = F.unix_date("first_day")
    last_day = F.unix_date("last_day")
    daily_counts = (
        F.sum(F.getbit("days", F.lit(offset))) for offset in range(BLOCK_SIZE)
    )
    return (
        ranges.filter(F.col(member_col).isNotNull())
        .withColumn(
            "block",
            F.explode(F.sequence(block_index(first_day), block_index(last_day))),
        )
        .groupBy(*keys, "block", member_col)
        .agg(F.bit_or(range_mask(first_day, last_day, F.col("block"))).alias("days"))
        .groupBy(*keys, "block")
        .agg(F.array(*daily_counts).alias(output_col))
    )


def with_coverage(df: DataFrame, date_col: str, blocks: DataFrame) -> DataFrame:
    """Add the member count from `build_coverage_blocks` for each row's keys and date."""
    *join_keys, count_col = blocks.columns
    epoch_day = F.unix_date(date_col)
    return (
        df.withColumn("block", block_index(epoch_day))
        .join(blocks, join_keys, "left")
        .select(
            *df.columns,
            F.zeroifnull(F.get(count_col, bit_offset(epoch_day))).alias(count_col)
        )
    )


def date_at_offset(offset: Column) -> Column:
    """Return the date at `offset` within the row's `block`."""
    return F.date_from_unix_date(F.col("block") * BLOCK_SIZE + offset)
