"""Predicting what a new survey will report.

A ridge regression blends the series' averages over several spans of earlier days with the lean of
the institute that asks. Weights and leans are learnt before the cut-off day, and the averages end
the day before the result that they predict, so no prediction knows its own day or a later one.
"""

import logging
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollhouse.analytics.results import SERIES_KEYS, round_float_noise, valid_results
from pollhouse.lake import Lake
from pollhouse.operators.frames import repartition_by_survey, all_not_null, salted_join
from pollhouse.schemas import PERCENT_COL, PUBLISH_DATE_COL, RESULT_KEY
from pollhouse.scratch import materialize
from pollhouse.sources.tables import read_table, replace_table

log = logging.getLogger(__name__)

CUTOFF = date(2024, 7, 1)

# Spans in days, longest first. Each average takes the longer one before it as one more result, so a
# short span without surveys falls back on a longer one.
SPANS = (240, 80, 25, 8)
_ANCHOR_FEATURE = "mean_25"

# A lean is drawn towards zero as if by this many results without one.
HOUSE_EFFECT_PRIOR = 10
RIDGE_PENALTY = 1.0


def forecast(surveys: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Each result from `cutoff` on whose series has history, with a baseline and a prediction."""
    valid = valid_results(
        surveys, "parliament_id", PUBLISH_DATE_COL, also=["institute_id"]
    )
    results = materialize(repartition_by_survey(valid).distinct())
    is_past = F.col(PUBLISH_DATE_COL) < F.lit(cutoff)
    averages = materialize(_compute_lagged_averages(results, is_past))

    # The averages are far larger than a result. They join last, so no result is moved with them.
    def with_averages(rows: DataFrame) -> DataFrame:
        return salted_join(
            rows, averages, [*SERIES_KEYS, PUBLISH_DATE_COL], "results", "survey_id"
        )

    house = ["institute_id", "party_id"]
    surprise = F.col(PERCENT_COL) - F.col(_ANCHOR_FEATURE)
    leans = (
        with_averages(results)
        .filter(is_past)
        .groupBy(*house)
        .agg(F.sum(surprise).alias("surprises"), F.count("*").alias("seen"))
    )
    # A training row is left out of its own lean, or the lean would look better than it is.
    own = is_past.cast("int")
    lean = (F.col("surprises") - own * surprise) / (
        F.col("seen") - own + HOUSE_EFFECT_PRIOR
    )
    others = [
        name
        for name in averages.columns
        if name.startswith("mean_") and name != _ANCHOR_FEATURE
    ]
    features = [
        F.coalesce(lean, F.lit(0.0)),
        *(F.col(name) - F.col(_ANCHOR_FEATURE) for name in others),
    ]

    rows = with_averages(results.join(materialize(leans), house, "left"))
    weights = _fit_ridge(rows.filter(is_past), features, surprise)
    predicted = F.col(_ANCHOR_FEATURE) + sum(
        feature * weight for feature, weight in zip(features, weights)
    )
    return rows.filter(~is_past).select(
        *RESULT_KEY,
        F.col(PERCENT_COL).alias("actual_percent"),
        "baseline_percent",
        round_float_noise(F.least(F.greatest(predicted, F.lit(0)), F.lit(100))).alias(
            "predicted_percent"
        ),
    )


def evaluate_forecast(predictions: DataFrame) -> DataFrame:
    """One row with the mean absolute errors of the model and of the baseline."""
    actual = F.col("actual_percent")
    return predictions.agg(
        F.count("*").alias("predictions"),
        F.avg(F.abs(F.col("predicted_percent") - actual)).alias("model_error"),
        F.avg(F.abs(F.col("baseline_percent") - actual)).alias("baseline_error"),
    )


def _compute_lagged_averages(results: DataFrame, is_past: Column) -> DataFrame:
    """Per series and day, the averages of earlier days and the mean of all training rows."""
    days = results.groupBy(*SERIES_KEYS, PUBLISH_DATE_COL).agg(
        F.count("*").alias("results"), F.sum(PERCENT_COL).alias("total")
    )
    in_order = Window.partitionBy(*SERIES_KEYS).orderBy("day")
    whole = in_order.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Spark adds up a sliding frame anew for every row, but a growing one only once. So a span's sum
    # is taken as the difference of two running sums.
    running = {
        f"{name}_beyond_{span}": F.sum(name).over(
            in_order.rangeBetween(Window.unboundedPreceding, -span - 1)
        )
        for name in ("total", "results")
        for span in (0, *SPANS)
    }

    def within(span: int, name: str) -> Column:
        return F.col(f"{name}_beyond_0") - F.zeroifnull(f"{name}_beyond_{span}")

    def in_training(name: str) -> Column:
        return F.sum(F.when(is_past, F.col(name))).over(whole)

    longer = F.col("total_beyond_0") / F.col("results_beyond_0")
    averages = {"mean_all": longer}
    for span in SPANS:
        longer = (within(span, "total") + longer) / (within(span, "results") + 1)
        averages[f"mean_{span}"] = longer
    return (
        days.withColumn("day", F.unix_date(PUBLISH_DATE_COL))
        .withColumns(
            {
                **running,
                "baseline_percent": in_training("total") / in_training("results"),
            }
        )
        .withColumns(averages)
        .filter(all_not_null("mean_all", "baseline_percent"))
        .select(
            *SERIES_KEYS, PUBLISH_DATE_COL, "results", *averages, "baseline_percent"
        )
    )


def _fit_ridge(rows: DataFrame, features: list[Column], target: Column) -> list[float]:
    """The regression weights, from the normal equations that one pass over the rows sums up."""
    names = [f"term_{number}" for number in range(len(features) + 1)]
    terms = rows.select(*features, target).toDF(*names)
    products = (
        F.sum(F.col(one) * F.col(other)) for one in names[:-1] for other in names
    )
    sums = np.nan_to_num(np.array(terms.agg(*products).first(), float)).reshape(
        len(features), -1
    )
    weights = np.linalg.solve(
        sums[:, :-1] + RIDGE_PENALTY * np.eye(len(features)), sums[:, -1]
    )
    return weights.round(6).tolist()


def forecast_survey_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the results published since the cut-off, and report how well that went."""
    predictions = materialize(forecast(read_table(spark, data_dir, "surveys")))
    folder = Lake.at(spark, out_dir).folder("models/forecast_errors")
    log.info(
        "Forecast: %s", replace_table(evaluate_forecast(predictions), folder).first()
    )
    return predictions
