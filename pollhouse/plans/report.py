"""Build the results-by-party report for dashboards and publish it with a full refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.lake import Lake
from pollhouse.plans.curated import SCHEMA, enrich, read_names
from pollhouse.schemas import PUBLISH_DATE_COL, REPORT_SCHEMA
from pollhouse.sources.catalog import get_current_version_path, replace_catalog_table
from pollhouse.sources.database import (
    Database,
    embedded_database,
    read_database_table,
    replace_database_table,
)
from pollhouse.sources.tables import read_table

REPORT_TABLE = "survey_result_by_party"
REPORT_VIEW = "survey_result_by_party_view"
DATABASE_URL_SETTING = "spark.pollhouse.report.url"


def build_report(
    surveys: DataFrame, parliaments: DataFrame, parties: DataFrame
) -> DataFrame:
    """Cast enriched results to the report schema. Sample sizes that overflow 32 bits become null."""
    report_cols = (
        F.col(field.name).try_cast(field.dataType).alias(field.name)
        for field in REPORT_SCHEMA
    )
    return enrich(surveys, parliaments, parties).select(*report_cols)


def publish(
    report_df: DataFrame, warehouse: str, database: Database | None = None
) -> DataFrame:
    """Register the report view and overwrite its catalog table and optional database table."""
    report_df.createOrReplaceTempView(REPORT_VIEW)
    published_df = replace_catalog_table(report_df, SCHEMA, REPORT_TABLE, warehouse)
    if database:
        replace_database_table(published_df, database, SCHEMA, REPORT_TABLE)
    return published_df


def read_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read the published report from its Parquet files, so no persistent catalog is required."""
    return spark.read.schema(REPORT_SCHEMA).parquet(
        get_current_version_path(spark, warehouse, REPORT_TABLE)
    )


def default_database(spark: SparkSession, out_dir: str | None) -> Database:
    """Return the session's configured database, falling back to an embedded one in local mode."""
    url = spark.conf.get(DATABASE_URL_SETTING, None)
    if url:
        return Database(url)
    embedded = embedded_database(spark, Lake.at(spark, out_dir).folder("database"))
    if not embedded:
        raise RuntimeError(
            "An embedded database is seen only by its own process. "
            f"Pass a database or set {DATABASE_URL_SETTING} to one that all executors can reach."
        )
    return embedded


def publish_report_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, refreshes: int = 2
) -> DataFrame:
    """Publish the report as a catalog table. Each refresh fully overwrites the previous one."""
    warehouse = Lake.at(spark, out_dir).warehouse
    report_df = build_report(
        read_table(spark, data_dir, "surveys"), *read_names(spark, data_dir)
    )
    for _ in range(refreshes):
        publish(report_df, warehouse)
    return spark.table(f"{SCHEMA}.{REPORT_TABLE}")


def publish_report_database(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Atomically replace the report table in a relational database and read it back."""
    database = database or default_database(spark, out_dir)
    report_df = build_report(
        read_table(spark, data_dir, "surveys"), *read_names(spark, data_dir)
    )
    replace_database_table(report_df, database, SCHEMA, REPORT_TABLE)
    return read_database_table(
        spark, database, SCHEMA, REPORT_TABLE, split_by=PUBLISH_DATE_COL
    )
