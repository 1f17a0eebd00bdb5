"""Test the storage, shuffle and memory footprint of jobs using synthetic survey data."""

import json
import re
from contextlib import contextmanager
from datetime import date, timedelta

import pytest

from pollhouse import scratch
from pollhouse.lake import Lake
from pollhouse.operators import frames
from pollhouse.queries import QUERIES
from pollhouse.schemas import ENTITIES, PERCENT_COL
from pollhouse.session import RECOMMENDED_SETTINGS
from pollhouse.streaming.boards import WeeklyTrend
from tests.support import (
    NOON,
    get_file_mtimes,
    make_landed_file,
    result,
    settings,
    make_survey_entry,
    write_tables,
)

SURVEYS, PARTIES = 400, 10
NUM_ROWS = SURVEYS * PARTIES
# An uncompressed JSON record takes about 400 bytes.
MAX_BYTES = 40 * NUM_ROWS


@pytest.fixture(scope="module")
def polls(tmp_path_factory) -> str:
    def make_survey_rows(survey: int) -> list[dict]:
        day = date(2023, 12, 1) + timedelta(survey)
        return [
            result(
                survey,
                party,
                5.5 + party,
                day,
                1000 + survey,
                parliament_id=1 + survey % 2,
            )
            for party in range(PARTIES)
        ]

    return write_tables(
        tmp_path_factory.mktemp("polls"),
        surveys=[row for survey in range(SURVEYS) for row in make_survey_rows(survey)],
        parliaments=[(1, "North", "N", None), (2, "South", "S", None)],
        parties=[(party, f"Party {party}", "P") for party in range(PARTIES)],
        landing_files=[
            make_landed_file(1, "surveys", {"0": make_survey_entry({"1": 30, "77": 5})})
        ],
    )


@pytest.fixture(scope="module")
def fetched(tmp_path_factory) -> str:
    entry = make_survey_entry(dict.fromkeys(range(PARTIES), 10))
    response = {entity.capitalize(): {} for entity in ENTITIES} | {
        "Parliaments": {"1": {"Name": "North", "Shortcut": "N", "Election": None}},
        "Surveys": dict.fromkeys(range(SURVEYS), entry),
    }
    snapshots = [(1, NOON, json.dumps(response))]
    return write_tables(tmp_path_factory.mktemp("fetched"), api_snapshots=snapshots)


@pytest.fixture
def scratch_sizes(monkeypatch) -> list[int]:
    """Record the size in bytes of each scratch directory just before it is released."""
    original_release, sizes = scratch._give_up, []

    def measure_and_release(spark, folder):
        sizes.append(stored_bytes(folder.removeprefix("file:")))
        original_release(spark, folder)

    monkeypatch.setattr(scratch, "_give_up", measure_and_release)
    return sizes


@pytest.fixture
def ten_tasks(spark, monkeypatch):
    """Set rows per task so the test data needs ten tasks, and disable automatic broadcast joins."""
    monkeypatch.setattr(frames, "TASK_ROWS", NUM_ROWS // 10, raising=False)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def stored_bytes(folder) -> int:
    return sum(path.stat().st_size for path in get_file_mtimes(folder))


@contextmanager
def plans_run(spark):
    """Yield a list that is populated on exit with the physical plans executed in the block."""

    def get_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(100)
        )
        return [executions.apply(i) for i in range(executions.size())]

    plans = []
    last_id = max((e.executionId() for e in get_executions()), default=-1)
    yield plans
    plans += [
        e.physicalPlanDescription()
        for e in get_executions()
        if e.executionId() > last_id
    ]


def find_shuffles_with_column(column: str, plans: list[str]) -> set[str]:
    """Return the keys and partition count of each hash shuffle whose input includes the column."""
    plan_text = re.sub(r"#\d+L?", "", "\n".join(plans))
    exchanges = re.findall(
        r"Exchange\nInput \S+ \[(.*)\]\nArguments: hashpartitioning\((.*)\), ",
        plan_text,
    )
    return {
        partitioning
        for columns, partitioning in exchanges
        if column in columns.split(", ")
    }


def find_document_writes(plans: list[str]) -> list[str]:
    scan_plans = (plan for plan in plans if "Scan parquet" in plan)
    return [
        plan
        for plan in scan_plans
        if re.search(r"WriteFiles\nInput .*documents?#", plan)
    ]


@pytest.mark.usefixtures("ten_tasks")
def test_segment_refresh_partitions_by_survey_id(spark, polls, tmp_path):
    with plans_run(spark) as plans:
        changes = QUERIES["refresh_changed_segments"](
            spark, polls, str(tmp_path)
        ).collect()
    assert sorted(changes) == [
        (1, 2000, 1992, 2, 10, True),
        (2, 2000, 2000, 0, 0, False),
    ]
    assert "survey_id, 10" in find_shuffles_with_column(PERCENT_COL, plans)
    assert stored_bytes(tmp_path / "curated") < MAX_BYTES


def test_streamed_segments_are_compressed_and_shuffled_only_by_survey_id(
    spark, polls, tmp_path
):
    with plans_run(spark) as plans:
        records_df = QUERIES["stream_curate_segments"](spark, polls, str(tmp_path))
    assert records_df.count() == NUM_ROWS
    assert 0 < stored_bytes(tmp_path / "streams/curate_segments/curated") < MAX_BYTES
    assert find_shuffles_with_column(PERCENT_COL, plans) == {"survey_id, 4"}


@pytest.mark.usefixtures("ten_tasks")
def test_reconciliation_shuffles_results_once(spark, polls):
    reconciled_df = QUERIES["reconcile_landing_with_trusted"](spark, polls)
    with plans_run(spark) as plans:
        assert reconciled_df.collect() == [(0, 1, 9, 1, 0, "changed")]
    assert find_shuffles_with_column("survey_id", plans) == {"survey_id, 10"}


@pytest.mark.usefixtures("ten_tasks")
def test_fact_table_write_avoids_extra_deduplication_shuffle(spark, polls):
    with plans_run(spark) as plans:
        merged_df = QUERIES["upsert_survey_results"](spark, polls)
    assert merged_df.count() == NUM_ROWS - PARTIES + 2
    scan_plans = [plan for plan in plans if "surveys.parquet" in plan]
    assert scan_plans and find_shuffles_with_column(PERCENT_COL, scan_plans) == set()


@pytest.mark.usefixtures("ten_tasks")
def test_cleaning_shuffles_results_only_by_survey_id(spark, polls):
    with plans_run(spark) as plans:
        validated_df = QUERIES["publish_cleaned_surveys"](spark, polls)
    assert validated_df.groupBy("verdict").count().collect() == [("kept", NUM_ROWS)]
    validation_plans = [plan for plan in plans if "party_name" not in plan]
    assert find_shuffles_with_column("party_id", validation_plans) == {"survey_id, 10"}


def test_refresh_with_arrays_stays_within_scratch_space_limit(
    spark, fetched, tmp_path, scratch_sizes
):
    trend_rows = QUERIES["refresh_lake_for_analysts"](
        spark, fetched, str(tmp_path)
    ).collect()
    assert sum(row.exported_count for row in trend_rows) == NUM_ROWS
    assert 0 < sum(scratch_sizes) < MAX_BYTES
    assert stored_bytes(tmp_path / "curated") < MAX_BYTES


def test_refresh_writes_each_document_once(spark, fetched, tmp_path):
    with plans_run(spark) as plans:
        trend_df = QUERIES["refresh_lake_for_analysts"](spark, fetched, str(tmp_path))
    assert sum(row.exported_count for row in trend_df.collect()) == NUM_ROWS
    assert len(find_document_writes(plans)) == 1
    assert {path.parent for path in tmp_path.rglob("entity=*")} == {
        tmp_path / "landing"
    }


@pytest.mark.usefixtures("ten_tasks")
def test_audit_partition_count_scales_with_row_count(spark, polls):
    with plans_run(spark) as plans:
        assert QUERIES["audit_survey_plausibility"](spark, polls).collect() == []
    assert find_shuffles_with_column("survey_id", plans) == {"survey_id, 10"}


def assert_no_task_holds_a_whole_split(spark, data_dir, monkeypatch, query_name):
    monkeypatch.setattr(frames, "TASK_ROWS", NUM_ROWS // 16, raising=False)
    with plans_run(spark) as plans:
        QUERIES[query_name](spark, data_dir)
    (scan_plan,) = [plan for plan in plans if "surveys.parquet" in plan]
    assert ") Sort" not in scan_plan
    assert "survey_id, 6" in find_shuffles_with_column(PERCENT_COL, plans)


def test_latest_results_partition_count_scales_with_batch_size(
    spark, polls, monkeypatch
):
    assert_no_task_holds_a_whole_split(
        spark, polls, monkeypatch, "stream_latest_results"
    )


def test_weekly_trend_partition_count_scales_with_batch_size(spark, polls, monkeypatch):
    assert_no_task_holds_a_whole_split(spark, polls, monkeypatch, "stream_weekly_trend")


def test_weekly_trend_partition_count_scales_with_history_size(
    spark, polls, tmp_path, monkeypatch
):
    monkeypatch.setattr(frames, "TASK_ROWS", NUM_ROWS // 10)
    job = WeeklyTrend(spark, Lake(str(tmp_path)))
    input_dir = str(tmp_path / "inbox")
    late_dir = write_tables(
        tmp_path / "late", surveys=[result(0, 1, 6.5), result(0, PARTIES, 1)]
    )
    for batch_dir in (polls, late_dir):
        spark.read.parquet(f"{batch_dir}/surveys.parquet").write.mode("append").parquet(
            input_dir
        )
        with plans_run(spark) as plans:
            job.catch_up(input_dir)
    assert sum(row.survey_count for row in job.result().collect()) == 2 * (NUM_ROWS + 1)
    assert find_shuffles_with_column("survey_id", plans) == {"survey_id, 11"}
    assert not any("Broadcast" in plan for plan in plans)


def test_weekly_trend_reads_small_splits_in_unconfigured_session(
    spark, polls, tmp_path, monkeypatch
):
    conf_key = "spark.sql.files.maxPartitionBytes"
    partition_counts = []
    session = spark.newSession()
    input_dir = str(tmp_path / "inbox")
    session.conf.unset(conf_key)
    monkeypatch.setitem(RECOMMENDED_SETTINGS, conf_key, "64k")
    job = WeeklyTrend(session, Lake(str(tmp_path)))
    monkeypatch.setattr(
        job,
        "_take_in",
        lambda df, _: partition_counts.append(df.rdd.getNumPartitions()),
    )
    spark.read.parquet(f"{polls}/surveys.parquet").repartition(16).write.parquet(
        input_dir
    )
    job.catch_up(input_dir)
    assert partition_counts == [16]
    assert session.conf.get(conf_key, None) is None


@pytest.mark.usefixtures("ten_tasks")
def test_forecast_does_not_shuffle_results_with_averages(spark, polls):
    with plans_run(spark) as plans:
        assert not QUERIES["forecast_survey_results"](spark, polls).isEmpty()
    exchange_inputs = re.findall(r"Exchange\nInput \S+ \[(.*)\]", "\n".join(plans))
    inputs_with_averages = [
        columns for columns in exchange_inputs if "mean_25" in columns
    ]
    assert inputs_with_averages and not any(
        PERCENT_COL in columns for columns in inputs_with_averages
    )


def test_resumed_refresh_writes_compressed_segments(spark, fetched, tmp_path):
    assert (
        QUERIES["resume_stopped_refresh"](spark, fetched, str(tmp_path)).count()
        == NUM_ROWS
    )
    assert stored_bytes(tmp_path / "curated") < MAX_BYTES


def test_resumed_refresh_writes_compressed_landing_files_without_sorting(
    spark, fetched, tmp_path
):
    with plans_run(spark) as plans:
        records_df = QUERIES["resume_stopped_refresh"](spark, fetched, str(tmp_path))
    assert records_df.count() == NUM_ROWS
    (landing_plan,) = find_document_writes(plans)
    assert ") Sort" not in landing_plan
    raw_json = spark.read.parquet(f"{fetched}/api_snapshots.parquet").first().body
    assert 0 < stored_bytes(tmp_path / "landing/entity=surveys") < len(raw_json) / 40
