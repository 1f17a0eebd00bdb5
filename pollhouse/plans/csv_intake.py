"""Parse trusted-zone CSV files and validate them against their declared schemas.

Spark's CSV reader accepts NaN as a number and does not report why it rejects a record, so the
files are read as raw text from a table of `csv_id`, `table_name` and `body`.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.functions.csv_text import csv_fields, split_csv_records
from pollhouse.functions.typed_text import strict_cast
from pollhouse.lake import Lake
from pollhouse.operators.frames import all_of, any_of
from pollhouse.schemas import TRUSTED_TABLES
from pollhouse.scratch import materialize
from pollhouse.sources.tables import read_repartitioned, replace_table

VALID = "sound"


def validate_records(files: DataFrame, tables: Iterable[str]) -> DataFrame:
    """Return one row per CSV record in `tables`, with `status` "sound", "wrong_width" or "bad_value".

    Valid records have their typed values in a struct named after the table, with empty fields as
    null. Invalid records keep only their original text, in `raw`.
    """
    table_names = list(tables)
    status = (
        F.when(all_of(map(F.isnull, table_names)), "wrong_width")
        .when(any_of(map(_has_bad_value, table_names)), "bad_value")
        .otherwise(VALID)
    )
    is_valid = F.col("status") == VALID
    return (
        files.filter(F.col("table_name").isin(table_names))
        .withColumn("record", F.explode(split_csv_records(F.col("body"))))
        .withColumn("fields", csv_fields(F.col("record")))
        .withColumns({name: _cast_fields(name) for name in table_names})
        .withColumn("status", status)
        .select(
            "csv_id",
            "table_name",
            "status",
            F.when(~is_valid, F.col("record")).alias("raw"),
            *(F.when(is_valid, F.col(name)).alias(name) for name in table_names),
        )
    )


def _cast_fields(table: str) -> Column:
    """Cast fields to the table's schema, or return null if the table name or field count differs."""
    schema = TRUSTED_TABLES[table]
    fields = F.col("fields")
    typed_cols = (
        strict_cast(fields[i], field.dataType).alias(field.name)
        for i, field in enumerate(schema)
    )
    matches_table = (F.col("table_name") == table) & (F.size(fields) == len(schema))
    return F.when(matches_table, F.struct(*typed_cols))


def _has_bad_value(table: str) -> Column:
    parsed = F.col(table)
    field_names = TRUSTED_TABLES[table].names
    cast_failures = (
        parsed[name].isNull() & (F.get("fields", i) != "")
        for i, name in enumerate(field_names)
    )
    return parsed.isNotNull() & any_of(cast_failures)


def get_valid_records(validated_df: DataFrame, table: str) -> DataFrame:
    valid_df = validated_df.filter(
        (F.col("table_name") == table) & (F.col("status") == VALID)
    )
    return valid_df.select(f"{table}.*")


def get_invalid_records(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col("status") != VALID).select(
        "csv_id", "table_name", "status", "raw"
    )


def read_surveys_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read and validate the survey CSV files, and quarantine invalid records."""
    validated_df = materialize(
        validate_records(
            read_repartitioned(spark, data_dir, "trusted_csv"), ["surveys"]
        )
    )
    replace_table(
        get_invalid_records(validated_df), Lake.at(spark, out_dir).quarantine("records")
    )
    return validated_df.select("csv_id", "status", "surveys.*")
