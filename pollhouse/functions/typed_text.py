"""Strict casts from strings to column types. Invalid input returns null.

A plain cast is too lenient for ingestion: it accepts "2025-03" as a date and "NaN" as a number.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, LongType, StringType

_ID_PATTERN = r"\A(0|[1-9][0-9]{0,17})\z"
_INTEGER_PATTERN = r"\A *-?[0-9]{1,18} *\z"
_NUMBER_PATTERN = r"\A *[-+]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][-+]?[0-9]++)? *\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def as_id(text: Column) -> Column:
    """Parse an ID of up to 18 digits, rejecting leading zeros so each ID has one canonical form."""
    return F.when(text.rlike(_ID_PATTERN), text.try_cast("bigint"))


def as_integer(text: Column) -> Column:
    """Parse an integer of up to 18 digits, allowing a minus sign and surrounding spaces."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def as_number(text: Column) -> Column:
    """Parse a finite number, allowing a decimal point, an exponent and surrounding spaces."""
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < math.inf), number)


def as_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Strictly cast `text` to `data_type`. Empty strings become null for every type."""
    if data_type == StringType():
        return F.when(text != "", text)
    return {LongType(): as_integer, DoubleType(): as_number, DateType(): as_date}[
        data_type
    ](text)
