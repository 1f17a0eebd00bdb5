"""Estimation of underlying party support from noisy surveys with a random-walk Kalman filter."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.analytics.results import SERIES_KEYS, get_results_with_sample_size
from pollhouse.schemas import PERCENT_COL, PUBLISH_DATE_COL, SAMPLE_SIZE_COL
from pollhouse.sources.tables import read_table

# The maximum variance of a single response, and the variance of the daily change in true support
# (process noise). Both are in squared percentage points.
RESPONSE_VARIANCE = 2_500.0
DAILY_DRIFT = 0.02

_SMOOTHED_SCHEMA = (
    f"parliament_id bigint, party_id bigint, {PUBLISH_DATE_COL} date, "
    "observed_percent double, smoothed_percent double, variance double"
)


def apply_kalman_filter(
    surveys: DataFrame, daily_drift: float = DAILY_DRIFT
) -> DataFrame:
    """Return the filtered support and its variance for each series and day with results.

    The filter is sequential, but results are pre-aggregated so that a task processes only one row
    per series and day.
    """
    sample_size = F.col(SAMPLE_SIZE_COL).cast("double")
    daily_observations = (
        get_results_with_sample_size(surveys)
        .distinct()
        .groupBy(*SERIES_KEYS, PUBLISH_DATE_COL)
        .agg(
            (F.sum(F.col(PERCENT_COL) * sample_size) / F.sum(sample_size)).alias(
                "observed_percent"
            ),
            (RESPONSE_VARIANCE / F.sum(sample_size)).alias("noise"),
        )
    )

    def filter_series(series: pa.Table) -> pa.Table:
        series = series.sort_by(PUBLISH_DATE_COL)
        dates = series[PUBLISH_DATE_COL].cast(pa.int32()).to_pylist()
        observed = series["observed_percent"].to_pylist()
        noise_variance = series["noise"].to_pylist()
        smoothed = observed[:1]
        variance = noise_variance[:1]
        for i in range(1, len(dates)):
            prior_variance = variance[-1] + daily_drift * (dates[i] - dates[i - 1])
            gain = prior_variance / (prior_variance + noise_variance[i])
            smoothed.append(smoothed[-1] + gain * (observed[i] - smoothed[-1]))
            variance.append(gain * noise_variance[i])
        return (
            series.drop_columns("noise")
            .append_column("smoothed_percent", [smoothed])
            .append_column("variance", [variance])
        )

    return daily_observations.groupBy(*SERIES_KEYS).applyInArrow(
        filter_series, _SMOOTHED_SCHEMA
    )


def smoothed_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each party's underlying support, giving more weight to large and recent surveys."""
    return apply_kalman_filter(read_table(spark, data_dir, "surveys"))
