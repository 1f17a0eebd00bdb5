"""Calendar period helpers, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def week_start(date: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date, "week")


def month_start(date: Column | str) -> Column:
    return F.trunc(date, "month")


def quarter_start(date: Column | str) -> Column:
    return F.trunc(date, "quarter")


def date_range(start: Column | str, end: Column | str, step: int = 1) -> Column:
    """Return an array of dates from `start` to `end`, inclusive, at intervals of `step` days."""
    epoch_days = F.sequence(F.unix_date(start), F.unix_date(end), F.lit(step))
    return F.transform(epoch_days, lambda epoch_day: F.date_from_unix_date(epoch_day))
