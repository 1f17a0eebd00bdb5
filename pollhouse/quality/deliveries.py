"""Monitor the poll source for schema drift, delivery delays and unresolved validation errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.functions.json_values import (
    may_contain_non_ascii,
    is_object,
    json_type,
    parse_json_object,
)
from pollhouse.functions.periods import utc_day
from pollhouse.operators.frames import all_not_null
from pollhouse.plans.entries import (
    validate_entries,
    is_invalid,
    is_valid,
    parse_raw_entries,
    read_landed_files,
    get_valid_surveys,
)
from pollhouse.schemas import DELIVERY_ORDER, PUBLISH_DATE_COL
from pollhouse.sources.tables import read_table

LATE_AFTER_DAYS = 7


def profile_json_fields(files: DataFrame) -> DataFrame:
    """Return entry and file counts and first/last seen times per entity, field and JSON type."""
    value, text = F.col("value"), F.col("text")
    field_map = F.when(
        may_contain_non_ascii(text) & is_object(value), parse_json_object(text)
    ).otherwise(value.try_cast("map<string,variant>"))
    fields = parse_raw_entries(files).select(
        "entity", *DELIVERY_ORDER, F.explode(field_map).alias("field_name", "field")
    )
    group_cols = ["entity", "field_name", "json_type"]
    grouped_by_file = fields.withColumn("json_type", json_type(F.col("field"))).groupBy(
        *group_cols, *DELIVERY_ORDER
    )
    return (
        grouped_by_file.count()
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("entry_count"),
            F.count("*").alias("file_count"),
            F.min("landed_at").alias("first_seen"),
            F.max("landed_at").alias("last_seen"),
        )
    )


def compute_landing_delays(files: DataFrame, surveys: DataFrame) -> DataFrame:
    """Aggregate days from publication to first landing by institute, for ids not in `surveys`."""
    delay_days = F.datediff(utc_day("landed_at"), PUBLISH_DATE_COL).alias("delay")
    first_deliveries = (
        get_valid_surveys(validate_entries(files))
        .filter(F.size("results") > 0)
        .groupBy("survey_id")
        .agg(
            F.min_by(
                F.struct("institute_id", delay_days), F.struct(*DELIVERY_ORDER)
            ).alias("first")
        )
    )
    new_surveys = first_deliveries.join(
        surveys.select("survey_id").distinct(), "survey_id", "left_anti"
    )
    # The exact median keeps one counter per distinct delay, so the date range bounds its memory.
    return (
        new_surveys.select("first.*")
        .filter(all_not_null("delay"))
        .groupBy("institute_id")
        .agg(
            F.count("*").alias("survey_count"),
            F.avg("delay").alias("mean_delay"),
            F.median("delay").alias("median_delay"),
            F.max("delay").alias("max_delay"),
            F.count_if(F.col("delay") > LATE_AFTER_DAYS).alias("late_count"),
        )
    )


def find_unresolved_errors(files: DataFrame) -> DataFrame:
    """Find surveys and dimension members whose latest entry is invalid, with its file and reason.

    The trusted tables hold their version as of `last_sound_at`, or omit them if that is null.
    """
    return (
        validate_entries(files)
        .filter(all_not_null("member_id"))
        .groupBy("entity", "member_id")
        .agg(
            F.max(F.struct(*DELIVERY_ORDER, "reason")).alias("newest"),
            F.count_if(is_invalid()).alias("faulty_deliveries"),
            F.max(F.when(is_valid(), F.col("landed_at"))).alias("last_sound_at"),
        )
        .select("entity", "member_id", "newest.*", "faulty_deliveries", "last_sound_at")
        .filter(all_not_null("reason"))
    )


def landing_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by counting the fields and JSON types that the source delivers."""
    return profile_json_fields(read_landed_files(spark, data_dir))


def delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay between publication and landing of new surveys, per institute."""
    return compute_landing_delays(
        read_landed_files(spark, data_dir, ["surveys"]),
        read_table(spark, data_dir, "surveys"),
    )


def unresolved_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined entries that no later delivery has corrected."""
    return find_unresolved_errors(read_landed_files(spark, data_dir))
