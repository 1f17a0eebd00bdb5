"""Low-cost archival of raw files as deduplicated documents plus an index of all files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.lake import Lake
from pollhouse.schemas import DELIVERY_ORDER, LANDING_FILES_SCHEMA
from pollhouse.scratch import materialize
from pollhouse.session import run_concurrently
from pollhouse.sources.tables import read_table, replace_table


def compact(files: DataFrame, archive_dir: str) -> DataFrame:
    """Write the deduplicated `documents` and an `index` under `archive_dir`, and return the index.

    Duplicates are detected by SHA-256 digest, which avoids shuffling bodies to compare them.
    """
    digests = materialize(
        files.withColumns(
            {
                "digest": F.coalesce(F.sha2("body", 256), F.lit("")),
                "body_bytes": F.octet_length("body").cast("bigint"),
            }
        ).drop("body")
    )
    canonical_files = materialize(
        digests.groupBy("entity", "digest").agg(
            F.min_by("file_id", F.struct(*DELIVERY_ORDER)).alias("kept_file_id"),
            F.count("*").alias("copy_count"),
        )
    )
    bodies = files.select(F.col("file_id").alias("kept_file_id"), "body")
    documents = bodies.join(canonical_files, "kept_file_id", "left_semi")
    index = digests.join(canonical_files, ["entity", "digest"]).drop("digest")
    _, stored_index = run_concurrently(
        files.sparkSession,
        [
            lambda: documents.write.parquet(
                f"{archive_dir}/documents", "overwrite", compression="zstd"
            ),
            lambda: replace_table(index, f"{archive_dir}/index"),
        ],
    )
    return stored_index


def restore(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Losslessly restore the landing files that `compact` archived in `archive_dir`."""
    index, documents = (
        spark.read.parquet(f"{archive_dir}/{name}") for name in ("index", "documents")
    )
    # Force a sort-merge join: documents compress so well that Spark would underestimate their size
    # and broadcast them.
    return index.join(documents.hint("merge"), "kept_file_id").select(
        *LANDING_FILES_SCHEMA.names
    )


def compact_landing_zone(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate and archive the landing files, and map each file to its retained copy."""
    files = read_table(spark, data_dir, "landing_files")
    index = compact(files, Lake.at(spark, out_dir).folder("archive"))
    return index.select("file_id", "entity", "kept_file_id", "copy_count", "body_bytes")
