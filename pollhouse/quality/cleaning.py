"""Clean the fact table by removing incomplete, implausible and republished results."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollhouse.lake import Lake
from pollhouse.operators.frames import repartition_by_survey, all_not_null, union_all
from pollhouse.plans.curated import SCHEMA, read_names
from pollhouse.plans.report import build_report
from pollhouse.quality.duplicates import find_identical_surveys
from pollhouse.schemas import (
    END_DATE_COL,
    PERCENT_COL,
    PUBLISH_DATE_COL,
    SAMPLE_SIZE_COL,
    START_DATE_COL,
    SURVEYS_SCHEMA,
)
from pollhouse.scratch import materialize, scratch_scope
from pollhouse.session import run_concurrently
from pollhouse.sources import storage
from pollhouse.sources.catalog import replace_catalog_table
from pollhouse.sources.tables import read_table, replace_table

CLEANED_REPORT_TABLE = "cleaned_result_by_party"
KEPT = "kept"
# Maximum deviation of a survey's total from 100, in percentage points.
TOTAL_TOLERANCE = 3


def classify_results(surveys: DataFrame) -> DataFrame:
    """Deduplicate rows and add a `verdict`, plus the `original_id` for republished surveys."""
    total_percent = F.round(F.sum(PERCENT_COL).over(Window.partitionBy("survey_id")), 6)
    total_out_of_range = all_not_null("survey_id") & ~total_percent.between(
        100 - TOTAL_TOLERANCE, 100 + TOTAL_TOLERANCE
    )
    is_implausible = (
        ~F.col(PERCENT_COL).between(0, 100)
        | ~F.col(SAMPLE_SIZE_COL).between(1, 2**31 - 1)
        | (F.col(START_DATE_COL) > F.col(END_DATE_COL))
        | (F.col(END_DATE_COL) > F.col(PUBLISH_DATE_COL))
    )
    rejection_reason = (
        F.when(
            ~all_not_null("parliament_id", PUBLISH_DATE_COL, PERCENT_COL), "incomplete"
        )
        .when(is_implausible, "implausible")
        .when(total_out_of_range, "total_off")
    )
    validated_df = (
        repartition_by_survey(surveys).distinct().withColumn("fault", rejection_reason)
    )
    identical_surveys = find_identical_surveys(validated_df.filter(F.isnull("fault")))
    duplicates = materialize(
        identical_surveys.filter(F.col("survey_id") != F.col("original_id"))
    )
    original_id = F.when(F.isnull("fault"), F.col("original_id"))
    verdict = F.coalesce(
        "fault", F.when(original_id.isNotNull(), "republished"), F.lit(KEPT)
    )
    return validated_df.join(duplicates, "survey_id", "left").select(
        *SURVEYS_SCHEMA.names,
        verdict.alias("verdict"),
        original_id.alias("original_id"),
    )


def publish_cleaned_surveys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a cleaned fact table and report, and quarantine rejected rows with their verdicts.

    The lake's `cleaned` folder includes parliaments and parties, so analyses can use it as input.
    """
    lake = Lake.at(spark, out_dir)
    cleaned_dir = lake.folder("cleaned")
    storage.require_disjoint_paths(spark, data_dir, cleaned_dir)
    parliaments, parties = read_names(spark, data_dir)
    with scratch_scope(spark):
        classified_df = materialize(
            classify_results(read_table(spark, data_dir, "surveys"))
        )
        is_valid = F.col("verdict") == KEPT
        valid_df = classified_df.filter(is_valid).select(*SURVEYS_SCHEMA.names)
        cleaned_df, quarantined_df, *_ = run_concurrently(
            spark,
            [
                lambda: replace_table(valid_df, f"{cleaned_dir}/surveys.parquet"),
                lambda: replace_table(
                    classified_df.filter(~is_valid), lake.quarantine("results")
                ),
                lambda: replace_table(
                    parliaments, f"{cleaned_dir}/parliaments.parquet"
                ),
                lambda: replace_table(parties, f"{cleaned_dir}/parties.parquet"),
            ],
        )
    report_df = build_report(cleaned_df, parliaments, parties)
    replace_catalog_table(report_df, SCHEMA, CLEANED_REPORT_TABLE, lake.warehouse)
    return union_all([cleaned_df.withColumn("verdict", F.lit(KEPT)), quarantined_df])
