"""Naive Bayes classification of survey method from institute, sample size and fieldwork duration.

The model is a table of counts that is joined to the surveys. Unlike a model stored as a single
dense matrix, it scales to any number of institutes.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollhouse.analytics.results import round_float_noise
from pollhouse.lake import Lake
from pollhouse.models.forecast import CUTOFF
from pollhouse.operators.frames import all_not_null
from pollhouse.schemas import (
    END_DATE_COL,
    PUBLISH_DATE_COL,
    SAMPLE_SIZE_COL,
    START_DATE_COL,
)
from pollhouse.scratch import materialize
from pollhouse.sources.tables import read_table, replace_table

log = logging.getLogger(__name__)

# Weight of a feature value's marginal probability when interpolated with its per-method likelihood,
# so that a value never seen with a method does not give that method zero probability.
SMOOTHING = 0.05


def classify_methods(surveys: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Return each survey's reported method, `data_split` and predicted method."""
    split = (
        F.when(F.col("method_id").isNull(), "unlabelled")
        .when(F.col(PUBLISH_DATE_COL) >= F.lit(cutoff), "test")
        .otherwise("train")
    )
    survey_cols = (
        "method_id",
        "institute_id",
        SAMPLE_SIZE_COL,
        START_DATE_COL,
        END_DATE_COL,
        PUBLISH_DATE_COL,
    )
    dataset = materialize(
        surveys.groupBy("survey_id")
        .agg(*(F.max(name).alias(name) for name in survey_cols))
        .select(
            "survey_id",
            "method_id",
            split.alias("data_split"),
            _encode_features().alias("traits"),
        )
    )
    features = dataset.select(
        "*", F.posexplode("traits").alias("trait", "value")
    ).filter(all_not_null("value"))
    feature_scores = materialize(
        _compute_feature_scores(features.filter(F.col("data_split") == "train"))
    )
    predictions = (
        features.join(feature_scores, ["trait", "value"])
        .groupBy("survey_id", "candidate")
        .agg(round_float_noise(F.sum("weight")).alias("score"))
        .groupBy("survey_id")
        .agg(
            F.max_by("candidate", F.struct("score", "candidate")).alias(
                "predicted_method_id"
            )
        )
    )
    return dataset.drop("traits").join(predictions, "survey_id", "left")


def evaluate_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the test accuracy of the model and of a majority-class baseline."""
    method = F.col("method_id")
    train_df = predictions.filter(F.col("data_split") == "train")
    majority_class = (
        train_df.groupBy(method)
        .count()
        .agg(F.max_by(method, F.struct("count", method)))
    )
    return (
        predictions.filter(F.col("data_split") == "test")
        .withColumn("commonest", majority_class.scalar())
        .agg(
            F.count("*").alias("test_surveys"),
            F.avg((method == F.col("predicted_method_id")).cast("int")).alias(
                "accuracy"
            ),
            F.avg((method == F.col("commonest")).cast("int")).alias(
                "baseline_accuracy"
            ),
        )
    )


def _encode_features() -> Column:
    """Encode survey features as integers, null if unknown. The first is a constant bias feature."""

    def log_bucket(value: Column, buckets_per_doubling: int) -> Column:
        return F.floor(F.log2(F.when(value > 0, value)) * buckets_per_doubling)

    days_in_field = F.datediff(END_DATE_COL, START_DATE_COL) + 1
    return F.array(
        F.lit(0),
        "institute_id",
        log_bucket(F.col(SAMPLE_SIZE_COL), 4),
        log_bucket(days_in_field, 3),
    )


def _compute_feature_scores(train_df: DataFrame) -> DataFrame:
    """Compute the score weight for each observed feature (`trait`), `value` and `candidate` method.

    Each value's per-method likelihood is interpolated with its marginal probability. Dividing by
    the marginal term preserves the ranking and gives unseen (value, method) pairs a weight of zero,
    so they need no row. The bias feature holds the class priors.
    """
    counts = materialize(
        train_df.groupBy(
            "trait", "value", F.col("method_id").alias("candidate")
        ).count()
    )
    # In both windows, each partition holds one row per method.
    feature_window = Window.partitionBy("trait")
    value_window = Window.partitionBy("trait", "value")
    method_totals = (
        counts.groupBy("trait", "candidate")
        .agg(F.sum("count").alias("of_method"))
        .withColumn("of_all", F.sum("of_method").over(feature_window))
    )
    counts_with_totals = counts.withColumn(
        "of_value", F.sum("count").over(value_window)
    ).join(materialize(method_totals), ["trait", "candidate"])
    lift = (F.col("count") / F.col("of_method")) / (F.col("of_value") / F.col("of_all"))
    smoothed_log_lift = F.log1p(lift * (1 - SMOOTHING) / SMOOTHING)
    weight = F.when(F.col("trait") == 0, F.log("count")).otherwise(smoothed_log_lift)
    return counts_with_totals.select(
        "trait", "value", "candidate", weight.alias("weight")
    )


def classify_survey_method(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each survey's method, then write and log the accuracy on the held-out test set."""
    predictions = materialize(classify_methods(read_table(spark, data_dir, "surveys")))
    folder = Lake.at(spark, out_dir).folder("models/method_accuracy")
    log.info(
        "Method classifier: %s",
        replace_table(evaluate_accuracy(predictions), folder).first(),
    )
    return predictions
