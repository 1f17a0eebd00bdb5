"""Let bindings for intermediate values in column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it.

    Spark eliminates common subexpressions only in codegen, which does not support lambda functions.
    """
    return F.transform(F.array(value), func)[0]
