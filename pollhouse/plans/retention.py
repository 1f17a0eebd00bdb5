"""Retention policy that limits landing zone growth without changing the result of a full reload."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.lake import Lake
from pollhouse.operators.frames import spread
from pollhouse.plans.entries import validate_entries, is_valid
from pollhouse.schemas import DELIVERY_ORDER, TRUSTED_TABLES
from pollhouse.scratch import materialize
from pollhouse.session import run_concurrently
from pollhouse.sources import storage
from pollhouse.sources.tables import read_table, replace_table

RETENTION = timedelta(days=30)


def classify_file_expiry(
    files: DataFrame, retention: timedelta = RETENTION
) -> DataFrame:
    """Classify each file as `recent`, `needed` (has the latest valid entry of a key) or `expired`.

    Age is relative to the latest file, so nothing expires while deliveries are paused.
    """
    entries = validate_entries(
        spread(files.filter(F.col("entity").isin(*TRUSTED_TABLES)))
    )
    latest_entry_counts = (
        entries.filter(is_valid())
        .groupBy("entity", "member_id")
        .agg(F.max(F.struct(*DELIVERY_ORDER))["file_id"].alias("file_id"))
        .groupBy("file_id")
        .agg(F.count("*").alias("winning_entries"))
    )
    landed_micros = F.unix_micros("landed_at")
    latest_micros = files.agg(F.max(landed_micros)).first()[0] or 0
    decision = (
        F.when(
            landed_micros >= latest_micros - retention // timedelta(microseconds=1),
            "recent",
        )
        .when(F.col("winning_entries") > 0, "needed")
        .otherwise("expired")
    )
    file_stats = files.select("file_id", "entity", "landed_at").join(
        latest_entry_counts, "file_id", "left"
    )
    return file_stats.fillna({"winning_entries": 0}).withColumn("decision", decision)


def expire_landing_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    retention: timedelta = RETENTION,
) -> DataFrame:
    """Write a copy of the landing zone without expired files, and log the files that expired.

    The copy goes to the lake's `retained` data folder. The source is not modified.
    """
    lake = Lake.at(spark, out_dir)
    storage.require_disjoint_paths(spark, data_dir, lake.folder("retained"))
    files = read_table(spark, data_dir, "landing_files")
    decisions = materialize(classify_file_expiry(files, retention))
    expired_files = decisions.filter(F.col("decision") == "expired")
    retained_files = files.join(expired_files, "file_id", "left_anti")
    written_files, _ = run_concurrently(
        spark,
        [
            lambda: replace_table(
                retained_files, lake.folder("retained/landing_files.parquet")
            ),
            lambda: replace_table(expired_files, lake.folder("logs/expired_files")),
        ],
    )
    retained_flags = written_files.select("file_id", F.lit(True).alias("retained"))
    return decisions.join(retained_flags, "file_id", "left").fillna({"retained": False})
