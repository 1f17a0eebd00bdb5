"""Tests for merges, incremental refreshes, exports and archiving."""

import json

from pollhouse.plans.archive import compact_landing_zone, restore
from pollhouse.plans.entries import (
    validate_entries,
    get_latest_members,
    get_latest_surveys,
    read_landed_files,
)
from pollhouse.plans.merge import (
    open_dimension_table,
    open_fact_table,
    merge_members,
    merge_surveys,
    upsert_dimensions,
    upsert_survey_results,
)
from pollhouse.schemas import DIMENSIONS
from pollhouse.sources.tables import read_table
from pollhouse.statements import statement
from tests.support import (
    assert_same_rows,
    result,
    collect_rows,
)


def test_merge_surveys_is_idempotent(spark, awkward_dir, tmp_path):
    initial_rows = collect_rows(
        upsert_survey_results(spark, awkward_dir, str(tmp_path))
    )
    table = open_fact_table(spark, f"{tmp_path}/merged/surveys")
    merge_surveys(
        table,
        get_latest_surveys(validate_entries(read_landed_files(spark, awkward_dir))),
    )
    assert_same_rows(collect_rows(table.read()), initial_rows)


def test_merge_members_is_idempotent(spark, awkward_dir, tmp_path):
    initial_df = upsert_dimensions(spark, awkward_dir, str(tmp_path)).filter(
        "entity = 'parties'"
    )
    parties = DIMENSIONS["parties"]
    table = open_dimension_table(spark, f"{tmp_path}/merged/parties", parties)
    members_df = get_latest_members(
        validate_entries(read_landed_files(spark, awkward_dir))
    )
    rerun_df = merge_members(table, parties, members_df)
    assert_same_rows(
        collect_rows(rerun_df.drop("action")), collect_rows(initial_df.drop("action"))
    )
    assert {row.action for row in rerun_df.collect()} == {"unchanged", "untouched"}


def test_archive_deduplicates_bodies_and_restores_all_files(
    spark, awkward_dir, tmp_path
):
    compact_landing_zone(spark, awkward_dir, str(tmp_path))
    files_df = read_table(spark, awkward_dir, "landing_files")
    assert_same_rows(
        collect_rows(restore(spark, f"{tmp_path}/archive")), collect_rows(files_df)
    )
    archived_count = spark.read.parquet(f"{tmp_path}/archive/documents").count()
    assert (
        archived_count
        == files_df.select("entity", "body").distinct().count()
        < files_df.count()
    )
