"""Strict, all-or-nothing load: a fetch is accepted only if it is complete and fully valid."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.lake import Lake
from pollhouse.operators.frames import get_latest_per_key, union_all
from pollhouse.plans.entries import (
    UNREADABLE,
    validate_entries,
    get_quarantine_rows,
    is_invalid,
    to_result_rows,
    get_valid_surveys,
)
from pollhouse.schemas import DELIVERY_ORDER, TRUSTED_TABLES
from pollhouse.scratch import materialize
from pollhouse.session import run_concurrently
from pollhouse.sources.tables import read_repartitioned, replace_table


def strict_load(
    files: DataFrame, results_folder: str, quarantine_folder: str
) -> DataFrame:
    """Validate each fetch using its latest file per table, and return one decision per fetch.

    Writes the result rows of accepted fetches and the quarantine rows of rejected ones. Superseded
    files are validated too, since filtering them out first would shuffle all file bodies.
    """
    entries = materialize(
        validate_entries(files.filter(F.col("entity").isin(*TRUSTED_TABLES)))
    )
    latest_files = materialize(
        get_latest_per_key(
            _summarize_files(entries), ["fetch_id", "entity"], DELIVERY_ORDER
        )
    )
    decisions = materialize(
        _build_fetch_decisions(files.select("fetch_id"), latest_files)
    )

    accepted_files = latest_files.join(
        decisions.filter("accepted"), "fetch_id", "left_semi"
    )
    surveys = get_valid_surveys(entries, "fetch_id").join(
        accepted_files, "file_id", "left_semi"
    )
    quarantine_rows = get_quarantine_rows(entries, "fetch_id").join(
        latest_files, ["fetch_id", "file_id"], "left_semi"
    )
    run_concurrently(
        files.sparkSession,
        [
            lambda: replace_table(
                to_result_rows(surveys, before=["fetch_id"]), results_folder
            ),
            lambda: replace_table(quarantine_rows, quarantine_folder),
        ],
    )
    return decisions


def _summarize_files(entries: DataFrame) -> DataFrame:
    """Count validation errors and result rows per file."""
    return entries.groupBy("fetch_id", "entity", *DELIVERY_ORDER).agg(
        F.count_if(F.col("reason") == UNREADABLE).alias("unreadable_files"),
        F.count_if(is_invalid()).alias("faulty_entries"),
        F.sum(F.array_size("results")).alias("rows"),
    )


def _build_fetch_decisions(fetches: DataFrame, file_summaries: DataFrame) -> DataFrame:
    def sum_or_zero(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0))

    missing_count = len(TRUSTED_TABLES) - F.count("file_id")
    accepted = (
        missing_count + sum_or_zero("unreadable_files") + sum_or_zero("faulty_entries")
        == 0
    )
    return (
        union_all([fetches, file_summaries])
        .groupBy("fetch_id")
        .agg(
            missing_count.alias("missing_entities"),
            sum_or_zero("unreadable_files").alias("unreadable_files"),
            sum_or_zero("faulty_entries").alias("faulty_entries"),
            accepted.alias("accepted"),
            F.when(accepted, sum_or_zero("rows")).otherwise(0).alias("loaded_rows"),
        )
    )


def strict_load_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Accept each fetch only if all its documents are present and valid."""
    lake = Lake.at(spark, out_dir)
    files = read_repartitioned(spark, data_dir, "landing_files")
    return strict_load(
        files, f"{lake.trusted}/accepted_results", lake.quarantine("fetches")
    )
