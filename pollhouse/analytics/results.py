"""Filters, grouping keys and aggregations shared by the analytics queries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollhouse.functions.periods import month_start, week_start
from pollhouse.operators.frames import all_not_null
from pollhouse.schemas import (
    OTHER_PARTIES_ID,
    PERCENT_COL,
    PUBLISH_DATE_COL,
    RESULT_KEY,
    SAMPLE_SIZE_COL,
)

# A series is the results of one party for one parliament.
SERIES_KEYS = ["parliament_id", "party_id"]

# Standard normal quantile for a two-sided 95% confidence interval.
Z_95 = 1.96


def valid_results(
    surveys: DataFrame, *required_cols: str, also: Sequence[str] = ()
) -> DataFrame:
    """Return rows with a percent from 0 to 100 and no nulls in `required_cols`.

    Selects only the result key, the percent, `required_cols` and `also`. Duplicates are kept.
    """
    valid = surveys.filter(
        F.col(PERCENT_COL).between(0, 100) & all_not_null(*required_cols)
    )
    return valid.select(*RESULT_KEY, PERCENT_COL, *required_cols, *also)


def get_distinct_results(
    surveys: DataFrame, *required_cols: str, also: Sequence[str] = ()
) -> DataFrame:
    """Return deduplicated valid results. Shuffling on whole rows avoids key skew."""
    return valid_results(surveys, *required_cols, also=also).distinct()


def get_results_with_sample_size(surveys: DataFrame) -> DataFrame:
    """Return valid results with a parliament, a publish date and a positive sample size."""
    return valid_results(
        surveys.filter(F.col(SAMPLE_SIZE_COL) > 0),
        "parliament_id",
        PUBLISH_DATE_COL,
        SAMPLE_SIZE_COL,
    )


def filter_named_parties(surveys: DataFrame) -> DataFrame:
    """Keep rows for individual parties, excluding the aggregate "other parties" category."""
    return surveys.filter(F.col("party_id") != OTHER_PARTIES_ID)


def summarize_series(surveys: DataFrame, period: Column) -> DataFrame:
    """Compute the result count and mean, min and max percent per series and publication period."""
    return (
        get_distinct_results(surveys, "parliament_id", PUBLISH_DATE_COL)
        .groupBy(*SERIES_KEYS, period)
        .agg(
            F.count("*").alias("survey_count"),
            F.avg(PERCENT_COL).alias("mean_percent"),
            F.min(PERCENT_COL).alias("min_percent"),
            F.max(PERCENT_COL).alias("max_percent"),
        )
    )


def weighted_aggregates() -> list[Column]:
    """Return aggregate expressions for the output of `get_results_with_sample_size`.

    The respondent count is null if it overflows 64 bits.
    """
    sample_size = F.col(SAMPLE_SIZE_COL).cast("double")
    return [
        F.count("*").alias("survey_count"),
        F.try_sum(SAMPLE_SIZE_COL).alias("respondents"),
        (F.sum(F.col(PERCENT_COL) * sample_size) / F.sum(sample_size)).alias(
            "weighted_percent"
        ),
    ]


def publish_week() -> Column:
    return week_start(PUBLISH_DATE_COL).alias("week_start")


def publish_month() -> Column:
    return month_start(PUBLISH_DATE_COL).alias("publish_month")


def publish_year() -> Column:
    return F.year(PUBLISH_DATE_COL).alias("publish_year")


def round_float_noise(value: Column | str) -> Column:
    """Round to 9 decimals to remove floating-point noise caused by summation order."""
    return F.round(value, 9)
