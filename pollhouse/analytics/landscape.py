"""Party system metrics for each parliament: fragmentation, volatility and party correlations."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollhouse.analytics.results import (
    SERIES_KEYS,
    publish_month,
    summarize_series,
    round_float_noise,
    valid_results,
)
from pollhouse.functions.ballots import iter_ballot_matrices
from pollhouse.schemas import PERCENT_COL
from pollhouse.scratch import materialize
from pollhouse.sources.tables import read_table

MIN_SHARED_SURVEYS = 3

_PAIR_SUMS_SCHEMA = (
    "parliament_id bigint, party_a bigint, party_b bigint, surveys bigint, products double, "
    "sum_a double, squares_a double, least_a double, greatest_a double, "
    "sum_b double, squares_b double, least_b double, greatest_b double"
)


def compute_volatility(surveys: DataFrame) -> DataFrame:
    """Compute the effective number of parties and the Pedersen index per parliament and month.

    Shares sum to 1 in both months, so half the sum of their absolute differences equals 1 minus the
    total retained share. This avoids adding rows for parties that are missing from either month.
    """
    month = F.col("publish_month")
    parliament_window = Window.partitionBy("parliament_id")
    month_window = parliament_window.orderBy(month)
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy(month)
    shares = (
        summarize_series(surveys, publish_month())
        .withColumn(
            "total", F.sum("mean_percent").over(month_window.rangeBetween(0, 0))
        )
        .filter(F.col("total") > 0)
        .withColumns(
            {
                "share": F.col("mean_percent") / F.col("total"),
                "step": F.dense_rank().over(month_window),
            }
        )
    )
    in_previous_month = F.lag("step").over(series_window) == F.col("step") - 1
    retained_share = F.when(
        in_previous_month, F.least("share", F.lag("share").over(series_window))
    ).otherwise(0.0)
    volatility = round_float_noise(100 * (1 - F.col("kept")))
    return (
        shares.withColumn("kept", retained_share)
        .groupBy("parliament_id", month)
        .agg(
            F.count("*").alias("party_count"),
            (1 / F.sum(F.col("share") * F.col("share"))).alias("effective_parties"),
            F.sum("kept").alias("kept"),
        )
        .withColumn("previous_month", F.lag(month).over(month_window))
        .withColumn(
            "volatility", F.when(F.col("previous_month").isNotNull(), volatility)
        )
        .drop("kept")
    )


def compute_correlations(surveys: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per parliament and party pair over surveys that list both.

    Surveys are not exploded into party pairs. Each task computes partial sums for its surveys by
    matrix multiplication, and only those sums are shuffled. Parties with too few results to appear
    in the output are filtered out first, so a survey's row is no wider than its parliament's party
    list.
    """
    results = valid_results(surveys, "parliament_id")
    eligible_series = (
        results.groupBy(*SERIES_KEYS)
        .agg(F.count("*").alias("rows"), F.avg(PERCENT_COL).alias("centre"))
        .filter(F.col("rows") >= MIN_SHARED_SURVEYS)
    )
    # Centring preserves the correlation and avoids catastrophic cancellation in sums of squares.
    centred = F.struct(
        "party_id", (F.col(PERCENT_COL) - F.col("centre")).alias("value")
    )
    ballots = (
        results.join(materialize(eligible_series), SERIES_KEYS)
        .groupBy("parliament_id", "survey_id")
        .agg(F.collect_set(centred).alias("ballot"))
    )
    survey_count = F.sum("surveys")

    def sum_squared_deviations(side: str) -> Column:
        has_variance = F.min(f"least_{side}") < F.max(f"greatest_{side}")
        sum_of_squares = (
            F.sum(f"squares_{side}") - F.pow(F.sum(f"sum_{side}"), 2) / survey_count
        )
        return F.when(has_variance & (sum_of_squares > 0), sum_of_squares)

    sum_of_products = F.sum("products") - F.sum("sum_a") * F.sum("sum_b") / survey_count
    pearson = F.try_divide(
        sum_of_products,
        F.sqrt(sum_squared_deviations("a") * sum_squared_deviations("b")),
    )
    clamped_pearson = F.when(F.abs(pearson) > 1, F.signum(pearson)).otherwise(pearson)
    return (
        ballots.mapInArrow(_compute_pair_sums, _PAIR_SUMS_SCHEMA)
        .groupBy("parliament_id", "party_a", "party_b")
        .agg(
            survey_count.alias("survey_count"),
            round_float_noise(clamped_pearson).alias("correlation"),
        )
        .filter(F.col("survey_count") >= MIN_SHARED_SURVEYS)
    )


def _compute_pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for parliament_id, party_ids, (values,) in iter_ballot_matrices(
        batches, ["ballot"]
    ):
        is_present = ~np.isnan(values)
        weights = is_present.astype(float)
        zero_filled = np.nan_to_num(values)
        # Entry (i, j) of each matrix aggregates party j's values over surveys that list party i.
        pair_stats = {
            "sum": weights.T @ zero_filled,
            "squares": weights.T @ zero_filled**2,
            "least": np.array([np.fmin.reduce(values[mask]) for mask in is_present.T]),
            "greatest": np.array(
                [np.fmax.reduce(values[mask]) for mask in is_present.T]
            ),
        }
        survey_counts = (weights.T @ weights).astype(np.int64)
        a, b = np.nonzero(np.triu(survey_counts, 1))
        yield pa.record_batch(
            {
                "parliament_id": np.full(len(a), parliament_id),
                "party_a": party_ids[a],
                "party_b": party_ids[b],
                "surveys": survey_counts[a, b],
                "products": (zero_filled.T @ zero_filled)[a, b],
                **{f"{name}_a": matrix[b, a] for name, matrix in pair_stats.items()},
                **{f"{name}_b": matrix[a, b] for name, matrix in pair_stats.items()},
            }
        )


def monthly_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure party system fragmentation and month-to-month volatility for each parliament."""
    return compute_volatility(read_table(spark, data_dir, "surveys"))


def party_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between parties' results in each parliament."""
    return compute_correlations(read_table(spark, data_dir, "surveys"))
