"""Integer bitsets, stored as one bigint per block of 64 consecutive numbers.

`bit_or` computes their union in constant space, so partial aggregation removes duplicates.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_SIZE = 64


def block_index(number: Column) -> Column:
    return F.shiftright(number, BLOCK_SIZE.bit_length() - 1)


def bit_offset(number: Column) -> Column:
    return F.pmod(number, BLOCK_SIZE).cast("int")


def bit_mask(number: Column) -> Column:
    """Return a mask with only the bit for `number` set within its block."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset(number))


def range_mask(first: Column, last: Column, block: Column) -> Column:
    """Return the block's mask for `first` to `last`, inclusive. The range must overlap the block."""
    all_bits = F.lit(-1).cast("bigint")
    block_start = block * BLOCK_SIZE
    left_shift = F.greatest(first - block_start, F.lit(0))
    right_shift = F.greatest(block_start + BLOCK_SIZE - 1 - last, F.lit(0))
    lower_bound_mask = F.call_function("shiftleft", all_bits, left_shift)
    return lower_bound_mask.bitwiseAND(
        F.call_function("shiftrightunsigned", all_bits, right_shift)
    )
