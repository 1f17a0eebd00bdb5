"""The load job: build the trusted tables from landed documents.

Entries are deduplicated by entity and id, keeping the latest valid one. Invalid entries and
unreadable files never supersede valid data; they go to a quarantine table with their reason.
"""

from collections.abc import Collection, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.lake import Lake
from pollhouse.operators.frames import create_empty_df, union_all
from pollhouse.plans.entries import (
    UNREADABLE,
    validate_entries,
    to_dimension_rows,
    get_quarantine_rows,
    is_invalid,
    is_first_of_file,
    is_valid,
    get_latest_members,
    get_latest_surveys,
    read_landed_files,
    to_result_rows,
)
from pollhouse.schemas import DIMENSIONS, MEMBER_ATTRIBUTES, TRUSTED_TABLES
from pollhouse.scratch import materialize
from pollhouse.session import run_concurrently
from pollhouse.sources.csv_tables import read_csv, write_csv
from pollhouse.sources.tables import replace_table


class InvalidInputError(Exception):
    """Raised when a strict load finds invalid entries or unreadable files."""


def build_trusted_table(entries: DataFrame, table_name: str) -> DataFrame:
    """Build one trusted table from the latest valid entries."""
    if table_name == "surveys":
        return to_result_rows(get_latest_surveys(entries))
    return to_dimension_rows(get_latest_members(entries), DIMENSIONS[table_name])


def load(
    files: DataFrame,
    lake: Lake,
    tables: Iterable[str] = TRUSTED_TABLES,
    strict: bool = False,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Overwrite the lake's trusted CSV tables and quarantined entries, reading each file once.

    Returns the stored tables by name and the validated entries they were built from. If a `strict`
    load finds invalid input, it writes the quarantine and raises, leaving the tables unchanged.
    """
    table_names = list(tables)
    quarantine_folder = lake.quarantine("entries")
    entries = materialize(
        validate_entries(files.filter(F.col("entity").isin(table_names)))
    )
    if strict and not get_quarantine_rows(entries).isEmpty():
        error_count = replace_table(
            get_quarantine_rows(entries), quarantine_folder
        ).count()
        raise InvalidInputError(
            f"Nothing was loaded. Faults listed in {quarantine_folder}: {error_count}"
        )

    def write_table(name: str) -> DataFrame:
        return write_csv(build_trusted_table(entries, name), f"{lake.trusted}/{name}")

    writes = [partial(write_table, name) for name in table_names]
    *stored_tables, _ = run_concurrently(
        files.sparkSession,
        [
            *writes,
            partial(replace_table, get_quarantine_rows(entries), quarantine_folder),
        ],
    )
    return dict(zip(table_names, stored_tables)), entries


def read_trusted(
    spark: SparkSession, lake: Lake, tables: Collection[str] = TRUSTED_TABLES
) -> dict[str, DataFrame]:
    """Return the six tables written by `load`. Only `tables` are read; the rest are empty."""
    return {
        name: (
            read_csv(spark, f"{lake.trusted}/{name}", schema)
            if name in tables
            else create_empty_df(spark, schema)
        )
        for name, schema in TRUSTED_TABLES.items()
    }


def build_load_summary(
    stored_tables: dict[str, DataFrame], entries: DataFrame
) -> DataFrame:
    """Return load metrics per table: file and entry counts by outcome, and output statistics."""
    per_member = entries.groupBy(
        F.col("entity").alias("table_name"), F.when(is_valid(), F.col("member_id"))
    ).agg(
        F.count_if(is_first_of_file()).alias("file_count"),
        F.count_if(F.col("reason") == UNREADABLE).alias("unreadable_files"),
        F.count("position").alias("entries"),
        F.count_if(is_invalid()).alias("faulty_entries"),
        F.greatest(F.count_if(is_valid()) - 1, F.lit(0)).alias("superseded_entries"),
    )
    stored_ids = union_all(
        table.select(
            F.lit(name).alias("table_name"), F.col(table.columns[0]).alias("id")
        )
        for name, table in stored_tables.items()
    )
    per_id = stored_ids.groupBy("table_name", "id").agg(
        F.count("*").alias("row_count"), F.lit(1).alias("id_count")
    )
    all_tables = entries.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(stored_tables))).alias("table_name")
    )
    count_cols = [*per_member.columns[2:], *per_id.columns[2:]]
    return (
        union_all([all_tables, per_member, per_id])
        .groupBy("table_name")
        .agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols),
            F.max("id").alias("max_id"),
        )
    )


def load_trusted_zone(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all six trusted tables and return a summary covering every landed file and entry."""
    return build_load_summary(*_load_from(spark, data_dir, out_dir, TRUSTED_TABLES))


def load_survey_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load only the fact table: one row per survey and party."""
    stored_tables, _ = _load_from(spark, data_dir, out_dir, ["surveys"])
    return stored_tables["surveys"]


def load_dimensions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the five dimensions and return every member with its source file id."""
    _, entries = _load_from(spark, data_dir, out_dir, DIMENSIONS)
    return get_latest_members(entries).select(
        "entity", "member_id", *MEMBER_ATTRIBUTES, "file_id"
    )


def quarantine_faulty_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine every unreadable file and invalid entry with its reason and raw text."""
    entries = validate_entries(read_landed_files(spark, data_dir))
    return replace_table(
        get_quarantine_rows(entries), Lake.at(spark, out_dir).quarantine("entries")
    )


def _load_from(
    spark: SparkSession, data_dir: str, out_dir: str | None, tables: Iterable[str]
) -> tuple[dict[str, DataFrame], DataFrame]:
    return load(
        read_landed_files(spark, data_dir, tables), Lake.at(spark, out_dir), tables
    )
