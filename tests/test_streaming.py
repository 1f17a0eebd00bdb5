"""Test streaming jobs with late-arriving data, restarts and replayed micro-batches."""

import gzip
import json
import os
import shutil
from datetime import date, timedelta
from pathlib import Path

import pytest
from pollhouse.lake import Lake
from pollhouse.schemas import ENTITIES, PERCENT_COL
from pollhouse.sources import mergeable
from pollhouse.statements import statement
from pollhouse.streaming.boards import LatestResults, PollingWaves
from pollhouse.streaming.ingest import LandAndFlatten, UpsertSurveys
from pollhouse.streaming.job import StreamJob
from tests.support import (
    read_input_rows,
    make_landed_file,
    result,
    collect_rows,
    settings,
    make_survey_entry,
    write_tables,
)

MONDAY = date(2024, 1, 8)


class Inbox:
    def __init__(self, folder: Path):
        self._drafts = folder / "drafts"
        self._folder = folder / "inbox"
        self._folder.mkdir()
        self.path = str(self._folder)

    def deliver(self, job: StreamJob, rows: list) -> None:
        write_tables(self._drafts, **{job.reads: rows})
        file_index = len(list(self._folder.iterdir()))
        shutil.copy(
            self._drafts / f"{job.reads}.parquet",
            self._folder / f"{file_index}.parquet",
        )

    def take_in(self, job: StreamJob, rows: list, *columns: str) -> list[tuple]:
        self.deliver(job, rows)
        job.catch_up(self.path)
        return sorted(collect_rows(job.result().select(*columns)))


@pytest.fixture
def inbox(tmp_path) -> Inbox:
    return Inbox(tmp_path)


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake(str(tmp_path / "lake"))


@pytest.mark.parametrize("job_type", [UpsertSurveys, PollingWaves])
def test_small_batch_skips_files_outside_its_key_range(
    spark, inbox, lake, monkeypatch, job_type
):
    def make_input_row(key_index: int, file_id: int):
        if job_type is PollingWaves:
            return result(file_id, 1, 5.0, MONDAY, institute_id=10_000 * key_index)
        return make_landed_file(
            file_id, "surveys", {10_000 * key_index: make_survey_entry({"1": 10})}
        )

    monkeypatch.setattr(mergeable, "SMALL_FILE_BYTES", 0)
    job = job_type(spark, lake)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        inbox.take_in(job, [make_input_row(i, i) for i in range(40)], "institute_id")
    file_contents = {
        path: path.read_bytes() for path in Path(job.lake.root).glob("*/data/*/part-*")
    }
    out_of_range = [
        path for path in file_contents if not path.name.startswith("part-00000")
    ]
    assert len(out_of_range) == 0.75 * len(file_contents)

    # Corrupt the out-of-range files so the batch fails if it reads any of them.
    for path in out_of_range:
        path.write_bytes(bytes(len(file_contents[path])))
    inbox.deliver(job, [make_input_row(0, 100)])
    job.catch_up(inbox.path)
    for path in out_of_range:
        path.write_bytes(file_contents[path])
    updated_filter = "survey_count = 2" if job_type is PollingWaves else "file_id = 100"
    assert (job.result().count(), job.result().filter(updated_filter).count()) == (
        40,
        1,
    )


def test_stream_lands_documents_and_quarantines_invalid_records(
    spark, awkward_dir, lake
):
    job = LandAndFlatten(spark, lake)
    job.replay(awkward_dir, deliveries=2)
    landed_df = spark.read.parquet(job.lake.landing)
    rejected_df = spark.read.parquet(job.lake.quarantine("snapshots"))
    assert landed_df.select("batch").distinct().count() == 2
    valid_count = (
        len(read_input_rows(awkward_dir, "api_snapshots")) - rejected_df.count()
    )
    assert dict(collect_rows(landed_df.groupBy("entity").count())) == dict.fromkeys(
        ENTITIES, valid_count
    )
    assert not spark.read.parquet(job.lake.quarantine("entries")).isEmpty()


def test_stale_file_does_not_restore_deleted_survey(spark, inbox, lake):
    job = UpsertSurveys(spark, lake)

    def ingest_survey(file_id, results, hours):
        file = make_landed_file(
            file_id, "surveys", {"7": make_survey_entry(results)}, hours
        )
        return inbox.take_in(job, [file], PERCENT_COL, "file_id")

    assert ingest_survey(1, {"1": 10}, hours=0) == [(10.0, 1)]
    assert ingest_survey(2, {}, hours=5) == []
    assert ingest_survey(3, {"1": 20}, hours=2) == []
    assert ingest_survey(4, {"1": 30}, hours=5) == [(30.0, 4)]


def test_running_job_ingests_json_files_regardless_of_age(spark, tmp_path, inbox, lake):
    def ingest_json(fetch_name: str, surveys: dict, epoch_day: int) -> list[tuple]:
        file = tmp_path / fetch_name / "surveys.json"
        file.parent.mkdir()
        file.write_text(json.dumps(surveys))
        os.utime(file, (epoch_day * 86_400, epoch_day * 86_400))
        file.parent.rename(f"{inbox.path}/{fetch_name}")
        query.processAllAvailable()
        return sorted(collect_rows(job.result().select("survey_id", PERCENT_COL)))

    job = UpsertSurveys(spark, lake)
    query = job.start(inbox.path, "100 milliseconds", plain_files=True)
    try:
        assert ingest_json(
            "recent", {"7": make_survey_entry({"1": 10})}, epoch_day=20_000
        ) == [(7, 10.0)]
        late_surveys = dict.fromkeys("78", make_survey_entry({"1": 20}))
        assert ingest_json("mislaid", late_surveys, epoch_day=19_000) == [
            (7, 10.0),
            (8, 20.0),
        ]
    finally:
        query.stop()


def test_late_survey_merges_two_waves_without_double_counting(spark, inbox, lake):
    job = PollingWaves(spark, lake)
    first, middle, last = (MONDAY + timedelta(days) for days in (0, 14, 28))
    columns = "first_date", "last_date", "survey_count"
    initial_rows = [result(1, 1, 5.0, first), result(1, 2, 5.0, last)]
    assert inbox.take_in(job, initial_rows, *columns) == [
        (first, first, 1),
        (last, last, 1),
    ]
    assert inbox.take_in(job, [result(2, 1, 5.0, middle)], *columns) == [
        (first, last, 2)
    ]


def test_duplicate_result_is_not_used_as_previous_result(spark, inbox, lake):
    job = LatestResults(spark, lake)
    current_row = result(5, 1, 30.1, MONDAY)
    late_row = result(9, 1, 27.1, MONDAY - timedelta(400))
    columns = PERCENT_COL, "previous_percent", "large_swing"
    assert inbox.take_in(job, [current_row], *columns) == [(30.1, None, False)]
    assert inbox.take_in(job, [current_row], *columns) == [(30.1, None, False)]
    assert inbox.take_in(job, [late_row], *columns) == [(30.1, 27.1, True)]
