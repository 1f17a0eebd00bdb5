import csv
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from pollhouse import scratch
from pollhouse.schemas import TRUSTED_TABLES
from pollhouse.sources import mergeable, storage
from pollhouse.sources.csv_tables import write_csv
from pollhouse.sources.mergeable import MergeableTable, cluster_by_id_range
from pollhouse.sources.storage import RecordLog, TaskLocation
from tests.support import assert_same_rows, get_file_mtimes, collect_rows, settings


def failing(rows):
    """Return a DataFrame with the same columns that raises an error when evaluated."""
    first_field = rows.schema.fields[0]
    return rows.withColumn(
        first_field.name, F.raise_error("lost").cast(first_field.dataType)
    )


def test_csv_round_trips_special_characters_with_spark_and_csv_reader(spark, tmp_path):
    rng = random.Random(7)
    tokens = [*'a ",\n\r\\\t\0#é😀\ufeff', "NA", "null"]

    def random_text():
        return "".join(rng.choices(tokens, k=rng.randrange(5)))

    parties = [
        (i, random_text(), rng.choice([None, random_text()])) for i in range(3_000)
    ]
    stored_df = write_csv(
        spark.createDataFrame(parties, TRUSTED_TABLES["parties"]), str(tmp_path)
    )
    assert_same_rows(
        collect_rows(stored_df), [(i, a or None, b or None) for i, a, b in parties]
    )

    records = []
    for path in get_file_mtimes(tmp_path):
        with path.open(encoding="utf-8", newline="") as file:
            header, *data_rows = csv.reader(file)
        assert header == TRUSTED_TABLES["parties"].names
        records += map(tuple, data_rows)
    assert_same_rows(records, [(str(i), a, b or "") for i, a, b in parties])


class TestMergeableTable:
    OLD = dict.fromkeys(range(80), "old")

    @pytest.fixture
    def table(self, spark, tmp_path, monkeypatch):
        """Create a multi-file table with small-file compaction disabled."""
        monkeypatch.setattr(mergeable, "SMALL_FILE_BYTES", 0)
        df = spark.createDataFrame(self.OLD.items(), "id bigint, text string")
        table = MergeableTable(
            spark, str(tmp_path / "a table"), df.schema, cluster_by_id_range("id", 3)
        )
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            table.overwrite(df)
        assert len(table.read().inputFiles()) > 2
        return table

    def changes(self, table, *ids):
        return table.spark.createDataFrame(
            [(row_id, "new") for row_id in ids], table.schema
        )

    def assert_holds(self, table, expected):
        assert_same_rows(collect_rows(table.read()), list(expected.items()))

    def test_upsert_rewrites_only_files_with_matching_keys(self, table):
        before_df = table.read()
        table.upsert(self.changes(table, 3, 5, 95), ["id"])
        self.assert_holds(table, self.OLD | dict.fromkeys([3, 5, 95], "new"))
        (replaced_file,) = set(before_df.inputFiles()) - set(table.read().inputFiles())
        assert [file.split("/")[-2:] for file in table.superseded_files()] == [
            replaced_file.split("/")[-2:]
        ]
        assert_same_rows(collect_rows(before_df), list(self.OLD.items()))

    def test_inserting_new_keys_rewrites_no_files(self, table):
        table.upsert(self.changes(table, -1, 80), ["id"])
        self.assert_holds(table, self.OLD | {-1: "new", 80: "new"})
        assert table.superseded_files() == []

    def test_upsert_compacts_small_files(self, table, monkeypatch):
        monkeypatch.undo()
        table.upsert(self.changes(table, 80), ["id"])
        self.assert_holds(table, self.OLD | {80: "new"})
        assert len(table.read().inputFiles()) == 1

    def test_deletes_files_unreferenced_by_retained_versions(self, table, monkeypatch):
        monkeypatch.setattr(mergeable, "KEPT_VERSIONS", 2)
        for _ in range(3):
            snapshot_df = table.read()
            table.upsert(self.changes(table, 3), ["id"])
            assert len(table.superseded_files()) == 1
            assert len(snapshot_df.collect()) == len(self.OLD)

    def test_superseded_files_from_previous_run_are_listed_not_deleted(
        self, table, monkeypatch
    ):
        monkeypatch.setattr(mergeable, "KEPT_VERSIONS", 1)
        monkeypatch.setattr(storage, "_own_folders", set())
        for _ in range(2):
            table.upsert(self.changes(table, 3), ["id"])
        assert len(table.superseded_files()) == 1

    def test_merge_can_delete_all_rows(self, table):
        table.merge(
            self.changes(table, *self.OLD), ["id"], lambda stored_df: stored_df.limit(0)
        )
        self.assert_holds(table, {})

    def test_write_failure_leaves_table_unchanged(self, table):
        with pytest.raises(Exception, match="lost"):
            table.merge(self.changes(table, 3, 15), ["id"], failing)
        self.assert_holds(table, self.OLD)

    def test_commit_failure_leaves_table_unchanged(self, table, monkeypatch):
        def fail_commit(*_):
            raise OSError("lost")

        monkeypatch.setattr(RecordLog, "write", fail_commit)
        with pytest.raises(OSError, match="lost"):
            table.upsert(self.changes(table, 3, 15), ["id"])
        self.assert_holds(table, self.OLD)

    def test_merge_fails_on_concurrent_commit(self, table):
        def commit_concurrent_upsert(stored_df):
            table.upsert(self.changes(table, 3), ["id"])
            return stored_df

        with pytest.raises(FileExistsError):
            table.merge(self.changes(table, 3), ["id"], commit_concurrent_upsert)
        self.assert_holds(table, self.OLD | {3: "new"})


def test_task_location_uses_spark_s3a_config(spark):
    # The endpoints and credentials are dummy values.
    s3a_config = {
        "fs.s3a.endpoint": "other.invalid",
        "fs.s3a.bucket.polls.endpoint": "store.invalid:9000",
        "fs.s3a.endpoint.region": "home",
        "fs.s3a.connection.ssl.enabled": "false",
        "fs.s3a.access.key": "someone",
        "fs.s3a.secret.key": "hunter2",
    }
    hadoop_conf = spark._jsc.hadoopConfiguration()
    for name, value in s3a_config.items():
        hadoop_conf.set(name, value)
    try:
        location = TaskLocation.of(spark, "s3a://polls/lake/exports")
    finally:
        for name in s3a_config:
            hadoop_conf.unset(name)
    filesystem, path = location.open()
    options = filesystem.__reduce__()[1][0]
    assert path == "polls/lake/exports" and "hunter2" not in repr(location)
    assert (options["scheme"], options["endpoint_override"]) == (
        "http",
        "store.invalid:9000",
    )
    assert (options["access_key"], options["secret_key"]) == ("someone", "hunter2")


class TestScratch:
    def test_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(
        self, spark, tmp_path
    ):
        (tmp_path / "other").mkdir()
        with settings(
            spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
        ):
            with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
                with scratch.scratch_scope(spark):
                    assert scratch.materialize(spark.range(5)).count() == 5
                    assert get_file_mtimes(tmp_path)
        assert [path.name for path in tmp_path.iterdir()] == ["other"]

    def test_cluster_requires_shared_scratch_folder(self, spark, monkeypatch):
        monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "a.setting.that.is.unset")
        monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
        monkeypatch.setattr(spark.sparkContext, "master", "yarn")
        with pytest.raises(RuntimeError, match="all executors share"):
            scratch.create_scratch_folder(spark)


def test_record_log_rejects_overwrite(spark, tmp_path):
    log = RecordLog(spark, str(tmp_path / "log"))
    log.write(0, {"text": "é"})
    with pytest.raises(FileExistsError):
        log.write(0, {"text": "other"})
    assert (len(log), log.read(0)) == (1, {"text": "é"})
