"""Referential integrity and plausibility audits to run before publishing a report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.operators.frames import repartition_by_survey, all_not_null, union_all
from pollhouse.operators.star import find_unreferenced_members
from pollhouse.schemas import (
    DIMENSIONS,
    END_DATE_COL,
    PERCENT_COL,
    PUBLISH_DATE_COL,
    RESULT_KEY,
    SAMPLE_SIZE_COL,
    START_DATE_COL,
    SURVEYS_SCHEMA,
    Dimension,
)
from pollhouse.sources.tables import read_table

MAX_SAMPLE_SIZE = 2**31 - 1
PLAUSIBLE_TOTAL_RANGE = (97, 103)


def check_referential_integrity(
    surveys: DataFrame, dim_df: DataFrame, join_key: str
) -> DataFrame:
    """Find orphaned foreign keys, unused dimension members and null keys."""
    member_id = F.col(join_key).alias("member_id")
    # If the dimension can be broadcast, Spark pushes the anti join below the aggregation.
    unmatched_keys = (
        surveys.groupBy(join_key, "survey_id")
        .count()
        .join(dim_df, join_key, "left_anti")
        .groupBy(member_id)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("survey_count"))
    )
    unused_members = find_unreferenced_members(dim_df, surveys, join_key).select(
        member_id
    )
    finding = (
        F.when(F.isnull("member_id"), "blank")
        .when(F.isnull("row_count"), "unused")
        .otherwise("orphan")
    )
    count_cols = (
        F.zeroifnull(name).alias(name) for name in ("row_count", "survey_count")
    )
    return union_all([unmatched_keys, unused_members]).select(
        "member_id", finding.alias("finding"), *count_cols
    )


def check_plausibility(surveys: DataFrame) -> DataFrame:
    """Count the distinct failing rows for each survey and violated rule."""
    row_rules = {
        "missing_value": ~all_not_null(*SURVEYS_SCHEMA.names),
        "percent_range": ~F.col(PERCENT_COL).between(0, 100),
        "size_range": ~F.col(SAMPLE_SIZE_COL).between(1, MAX_SAMPLE_SIZE),
        "period_reversed": F.col(START_DATE_COL) > F.col(END_DATE_COL),
        "published_early": F.col(PUBLISH_DATE_COL) < F.col(END_DATE_COL),
    }
    flagged_df = repartition_by_survey(surveys.withColumns(row_rules))
    row_counts = flagged_df.groupBy(*RESULT_KEY, PERCENT_COL, *row_rules).count()
    total_out_of_range = ~F.round(F.sum(PERCENT_COL), 6).between(*PLAUSIBLE_TOTAL_RANGE)
    violation_counts = row_counts.groupBy("survey_id").agg(
        *(F.count_if(rule).alias(rule) for rule in row_rules),
        F.count_if(F.col("count") > 1).alias("repeated_row"),
        F.when(total_out_of_range, F.count(PERCENT_COL)).alias("total_off"),
    )
    return violation_counts.unpivot("survey_id", None, "rule", "row_count").filter(
        F.col("row_count") > 0
    )


def audit_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every dimension for orphaned fact table keys and members that no survey references."""
    surveys = read_table(spark, data_dir, "surveys")

    def audit_dimension(dimension: Dimension) -> DataFrame:
        dim_df = read_table(spark, data_dir, dimension.name)
        findings = check_referential_integrity(surveys, dim_df, dimension.key)
        return findings.select(F.lit(dimension.name).alias("entity"), "*")

    return union_all(map(audit_dimension, DIMENSIONS.values()))


def audit_survey_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag surveys with implausible percentages, totals, sample sizes or dates."""
    return check_plausibility(read_table(spark, data_dir, "surveys"))
