"""Spark catalog tables with all-or-nothing full refreshes.

A refresh writes a new version alongside the existing ones, records it in the table's log, and only
then points the catalog at it. If the refresh fails partway, readers still see the previous version.
"""

from posixpath import basename

from pyspark.sql import DataFrame, SparkSession

from pollhouse.session import use_concurrent_writers
from pollhouse.sources import storage

# In-flight readers can keep using a version until this many newer versions have been written.
KEPT_VERSIONS = 2

# Kept low because each open Parquet file buffers a row group in memory.
_MAX_OPEN_FILES = 16


def replace_catalog_table(
    df: DataFrame, schema: str, table: str, folder: str, partition_by: str | None = None
) -> DataFrame:
    """Fully refresh `schema.table`, stored as Parquet under `folder`, and return it.

    The schema is created if it does not exist.
    """
    spark = df.sparkSession
    full_name = f"{schema}.{table}"
    folder = storage.qualify_path(spark, folder)
    versions_dir = f"{folder}/{table}/versions"
    version_path = storage.new_owned_folder_path(versions_dir)
    try:
        with use_concurrent_writers(spark, _MAX_OPEN_FILES):
            df.write.parquet(version_path, partitionBy=partition_by)
    except Exception:
        storage.delete_owned_path(spark, version_path)
        raise
    log = _log(spark, folder, table)
    version_number = len(log)
    log.write(version_number, {"version": basename(version_path)})

    def run_sql(statement: str) -> None:
        spark.sql(
            statement,
            {"schema": schema, "folder": folder, "name": full_name, "at": version_path},
        )

    run_sql("CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:schema) LOCATION :folder")
    has_same_schema = (
        spark.catalog.tableExists(full_name)
        and spark.table(full_name).dtypes == df.dtypes
    )
    if has_same_schema and not partition_by:
        run_sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :at")
    else:
        # The catalog stores the columns and each partition's location, so recreate the table entry.
        partition_clause = f"PARTITIONED BY ({partition_by})" if partition_by else ""
        columns_ddl = df.schema.toNullable().toDDL()
        run_sql("DROP TABLE IF EXISTS IDENTIFIER(:name)")
        run_sql(
            f"CREATE TABLE IDENTIFIER(:name) ({columns_ddl}) USING parquet {partition_clause} LOCATION :at"
        )
        if partition_by:
            spark.catalog.recoverPartitions(full_name)
    if version_number >= KEPT_VERSIONS:
        storage.delete_owned_path(
            spark,
            f"{versions_dir}/{log.read(version_number - KEPT_VERSIONS)['version']}",
        )
    return spark.table(full_name)


def get_current_version_path(spark: SparkSession, folder: str, table: str) -> str:
    """Return the path of the table's current version, for readers without a persistent catalog."""
    log = _log(spark, folder, table)
    if not len(log):
        raise FileNotFoundError(f"{table} has not been published in {folder}")
    return f"{folder}/{table}/versions/{log.read(len(log) - 1)['version']}"


def _log(spark: SparkSession, folder: str, table: str) -> storage.RecordLog:
    return storage.RecordLog(spark, f"{folder}/{table}/log")
