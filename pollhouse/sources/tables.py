"""Input tables in a data directory, each a Parquet file or folder named `<table>.parquet`.

A lake can also be used as a data directory, exposing the trusted tables written by its load job.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from pollhouse.lake import Lake
from pollhouse.operators.frames import spread
from pollhouse.schemas import INPUT_TABLES
from pollhouse.sources import storage
from pollhouse.sources.csv_tables import read_csv


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    parquet_path = f"{data_dir}/{name}.parquet"
    trusted_path = f"{Lake(str(data_dir)).trusted}/{name}"
    if not storage.exists(spark, parquet_path) and storage.exists(spark, trusted_path):
        return read_csv(spark, trusted_path, INPUT_TABLES[name])
    return spark.read.schema(INPUT_TABLES[name]).parquet(parquet_path)


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read and repartition for work far costlier than the scan, such as parsing or writing text."""
    return spread(read_table(spark, data_dir, name))


def replace_table(
    rows: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite `folder` with `rows` as Parquet and return the stored table."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(folder, partitionBy=partition_by)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(folder).select(*rows.columns)
    )


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each table as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
