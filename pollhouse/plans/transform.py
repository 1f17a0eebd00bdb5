"""Transform job that builds the curated segments and the report from the trusted tables."""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.lake import Lake
from pollhouse.operators.frames import union_all
from pollhouse.plans.csv_intake import (
    validate_records,
    get_invalid_records,
    get_valid_records,
)
from pollhouse.plans.curated import segment_records
from pollhouse.plans.load import read_trusted
from pollhouse.plans.report import REPORT_VIEW, publish, read_report, build_report
from pollhouse.schemas import DIMENSIONS, REPORT_SCHEMA, TRUSTED_TABLES
from pollhouse.scratch import materialize, scratch_scope
from pollhouse.session import run_concurrently
from pollhouse.sources.database import Database
from pollhouse.sources.segments import read_segments, write_segments
from pollhouse.sources.tables import read_repartitioned, register_views, replace_table


def transform(
    tables: Mapping[str, DataFrame], lake: Lake, database: Database | None
) -> None:
    """Overwrite the curated zone, then refresh the report. Scans the input tables repeatedly."""
    star_tables = tables["surveys"], tables["parliaments"], tables["parties"]
    write_segments(segment_records(*star_tables), lake.curated)
    publish(build_report(*star_tables), lake.warehouse, database)


def ingest_csv(files: DataFrame, quarantine_path: str) -> dict[str, DataFrame]:
    """Build the six trusted tables from valid records and write invalid ones to `quarantine_path`.

    Dimension records are deduplicated so that joins do not fan out the fact rows.
    """
    spark = files.sparkSession
    validated_dfs = (
        validate_records(files, table_names)
        for table_names in (["surveys"], DIMENSIONS)
    )
    fact_df, dim_df = run_concurrently(
        spark, [partial(materialize, df) for df in validated_dfs]
    )
    invalid_df = get_invalid_records(fact_df).unionByName(get_invalid_records(dim_df))
    # Materialize each dimension separately so Spark knows its size and can plan a broadcast join.
    writes = [
        partial(materialize, get_valid_records(dim_df, name).distinct())
        for name in DIMENSIONS
    ]
    *dimensions, _ = run_concurrently(
        spark, [*writes, partial(replace_table, invalid_df, quarantine_path)]
    )
    return dict(
        zip(DIMENSIONS, dimensions), surveys=get_valid_records(fact_df, "surveys")
    )


def transform_csv(
    files: DataFrame, lake: Lake, database: Database | None = None
) -> None:
    """Validate and transform CSV files, and register their tables as SQL views."""
    tables = ingest_csv(files, lake.quarantine("records"))
    register_views(tables)
    transform(tables, lake, database)


def transform_loaded(
    spark: SparkSession,
    lake: Lake,
    database: Database | None = None,
    table_names: Collection[str] = TRUSTED_TABLES,
) -> None:
    """Transform the tables written by the load job, and register them as SQL views."""
    tables = read_trusted(spark, lake, table_names)
    with scratch_scope(spark):
        # Every scan of a CSV table parses it in full, so convert the large one to Parquet first.
        transform({**tables, "surveys": materialize(tables["surveys"])}, lake, database)
    register_lake(spark, lake, table_names)


def register_lake(
    spark: SparkSession, lake: Lake, table_names: Collection[str] = TRUSTED_TABLES
) -> None:
    """Register SQL views for the lake's trusted tables and the report derived from them."""
    tables = read_trusted(spark, lake, table_names)
    report_df = build_report(
        tables["surveys"], tables["parliaments"], tables["parties"]
    )
    register_views({**tables, REPORT_VIEW: report_df})


def transform_trusted_zone(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Transform the trusted CSV files and return the union of the segment and report rows."""
    lake = Lake.at(spark, out_dir)
    transform_csv(read_repartitioned(spark, data_dir, "trusted_csv"), lake)
    curated_df = read_segments(spark, lake.curated).select(
        F.lit("curated").alias("target"),
        F.col("parliament_id").alias("segment_id"),
        *REPORT_SCHEMA.names
    )
    report_df = read_report(spark, lake.warehouse).withColumn("target", F.lit("report"))
    return union_all([curated_df, report_df])
