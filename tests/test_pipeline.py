"""What the land, load and transform jobs write, and how they behave when run again or stopped."""

import gzip
import json
from pathlib import Path

import pytest

from pollhouse import cli
from pollhouse.analytics.trends import monthly_party_trend
from pollhouse.lake import Lake
from pollhouse.plans import daily
from pollhouse.plans.daily import DailyRun, daily_refresh, resume_stopped_refresh
from pollhouse.plans.gate import strict_load_gate
from pollhouse.plans.journal import read_journal
from pollhouse.plans.landing import land_api_snapshots
from pollhouse.plans.load import (
    InvalidInputError,
    load_dimensions,
    load_survey_results,
    load_trusted_zone,
    quarantine_faulty_entries,
)
from pollhouse.plans.report import REPORT_TABLE, REPORT_VIEW, read_report
from pollhouse.plans.retention import expire_landing_files
from pollhouse.plans.transform import transform_trusted_zone
from pollhouse.quality.deliveries import landing_field_census
from pollhouse.schemas import ENTITIES, PERCENT_COL, TRUSTED_TABLES
from pollhouse.sources.tables import read_table
from tests.json_rules import get_validation_error, read_object
from tests.support import (
    NOON,
    assert_same_rows,
    get_file_mtimes,
    read_input_rows,
    make_landed_file,
    collect_rows,
    make_survey_entry,
    write_tables,
)

RESPONSE = {
    "Database": {"Edition": 1},
    "Parliaments": {
        "1": {"Name": "North", "Shortcut": "N", "Election": "North election"},
        "2": {"Name": "North", "Shortcut": "S", "Election": None},
        "3": {"Name": "Empty", "Shortcut": "E", "Election": ""},
    },
    "Institutes": {"1": {"Name": "Askers"}},
    "Taskers": {},
    "Methods": {"4": {"Name": "Phone"}},
    "Parties": {
        "1": {"Name": "Alpha", "Shortcut": "A"},
        "2": {"Name": "Beta", "Shortcut": "NA"},
        "3": {"Name": "Gamma", "Shortcut": "G"},
    },
    "Surveys": {
        "100": make_survey_entry({"1": 30.5, "2": "15"}),
        "101": make_survey_entry({"1": 20, "9": 4.5}, Parliament_ID=2),
        "102": make_survey_entry({"2": 10}, Parliament_ID="8"),
        "103": make_survey_entry({}),
        "104": {"Date": "2025-01-03"},
        "105": make_survey_entry({"1": 5}, Tasker_ID=7.0),
        "106": 5,
    },
}
EXPECTED_REPORT_ROWS = [
    (30.5, "Alpha", "A", "N"),
    (15.0, "Beta", "NA", "N"),
    (20.0, "Alpha", "A", "S"),
    (4.5, None, None, "S"),
    (10.0, "Beta", "NA", None),
    (None, "Gamma", "G", None),
    (None, None, None, "E"),
]


def assert_expected_report(report_df) -> None:
    actual_df = report_df.select(
        PERCENT_COL, "party_name", "party_shortcut", "parliament_shortcut"
    )
    assert_same_rows(collect_rows(actual_df), EXPECTED_REPORT_ROWS)


def read_journal_steps(spark, lake: Lake) -> list[str]:
    events = read_journal(spark, lake.journal).orderBy("number").collect()
    return [f"{event.step} {event.status}" for event in events]


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake(str(tmp_path / "lake"))


@pytest.fixture
def responses(tmp_path) -> str:
    incomplete_body = json.dumps({"Surveys": {"100": make_survey_entry({})}})
    snapshots = [
        (1, NOON, json.dumps(RESPONSE)),
        (2, NOON, incomplete_body),
        (3, NOON, None),
    ]
    return write_tables(tmp_path / "data", api_snapshots=snapshots)


class TestLand:
    @pytest.mark.parametrize("data", ["awkward_dir", "small_dir"])
    def test_lands_complete_snapshots_and_quarantines_invalid_ones(
        self, spark, request, data, lake
    ):
        data_dir = request.getfixturevalue(data)
        documents, rejected = {}, []
        for row in read_input_rows(data_dir, "api_snapshots"):
            response = read_object(row["body"])
            if (
                response is None
                or not {name.capitalize() for name in ENTITIES} <= response.keys()
            ):
                reason = "unreadable" if response is None else "missing_entity"
                rejected.append((row["snapshot_id"], reason, row["body"]))
                continue
            for name in ENTITIES:
                value = response[name.capitalize()]
                key_count = len(value) if isinstance(value, dict) else None
                documents[row["snapshot_id"], name, row["fetched_at"], key_count] = (
                    value
                )

        landed_rows = collect_rows(land_api_snapshots(spark, data_dir, lake.root))
        assert len(landed_rows) == len(documents)
        assert {row[:-1]: json.loads(row[-1]) for row in landed_rows} == documents
        quarantine_df = spark.read.parquet(lake.quarantine("snapshots"))
        assert_same_rows(
            collect_rows(quarantine_df.select("snapshot_id", "reason", "raw")), rejected
        )

    def test_rerun_with_different_entities_overwrites_documents(
        self, spark, responses, lake
    ):
        assert land_api_snapshots(spark, responses, lake.root).count() == 7
        landed_df = land_api_snapshots(
            spark, responses, lake.root, entities=["surveys"]
        )
        assert sorted(collect_rows(landed_df.select("snapshot_id", "key_count"))) == [
            (1, 7),
            (2, 1),
        ]
        assert {path.parent.name for path in get_file_mtimes(lake.landing)} == {
            "entity=surveys"
        }

    def test_source_read_failure_preserves_existing_documents(
        self, spark, responses, lake
    ):
        land_api_snapshots(spark, responses, lake.root)
        original_mtimes = get_file_mtimes(lake.root)
        failing_df = read_table(spark, responses, "api_snapshots").filter(
            "raise_error('lost') IS NULL"
        )
        with pytest.raises(Exception, match="lost"):
            DailyRun(failing_df, lake).land()
        assert original_mtimes and get_file_mtimes(lake.root) == original_mtimes


class TestLoad:
    @pytest.mark.parametrize("data", ["awkward_dir", "medium_dir"])
    def test_quarantines_all_invalid_entries_with_raw_text(self, spark, request, data):
        data_dir = request.getfixturevalue(data)
        expected = {}
        for file in read_input_rows(data_dir, "landing_files"):
            file_key = (file["file_id"], file["entity"])
            document = read_object(file["body"])
            if file["entity"] not in TRUSTED_TABLES:
                continue
            if document is None:
                expected[*file_key, None, "unreadable"] = file["body"]
            for key, entry in (document or {}).items():
                if reason := get_validation_error(file["entity"], key, entry):
                    expected[*file_key, key, reason] = entry

        rows = collect_rows(quarantine_faulty_entries(spark, data_dir))
        assert len(rows) == len(expected)
        actual = {
            row[:-1]: row[-1] if row[2] is None else json.loads(row[-1]) for row in rows
        }
        assert actual == expected

    @pytest.mark.parametrize("escaped", [True, False])
    def test_preserves_exact_text_of_names_fields_and_invalid_entries(
        self, spark, tmp_path, escaped
    ):
        documents = {
            "parties": {"1": {"Name": "Grün 😀", "Shortcut": 12.0, "Größe": 1}},
            "surveys": {"2": "[zurückgezogen]", "3": {"Results": {"1": "–"}}},
        }
        files = [
            make_landed_file(
                file_id, entity, json.dumps(document, ensure_ascii=escaped)
            )
            for file_id, (entity, document) in enumerate(documents.items())
        ]
        data_dir = write_tables(tmp_path, landing_files=files)
        assert collect_rows(load_dimensions(spark, data_dir))[0][2:4] == (
            "Grün 😀",
            "12.0",
        )
        assert "Größe" in {
            row[1] for row in collect_rows(landing_field_census(spark, data_dir))
        }
        quarantined_rows = collect_rows(quarantine_faulty_entries(spark, data_dir))
        assert {row[2]: json.loads(row[-1]) for row in quarantined_rows} == documents[
            "surveys"
        ]

    def test_rerun_with_empty_input_writes_header_only_tables(
        self, spark, small_dir, empty_dir, lake
    ):
        load_trusted_zone(spark, small_dir, lake.root)
        load_trusted_zone(spark, empty_dir, lake.root)
        for name, schema in TRUSTED_TABLES.items():
            contents = [
                path.read_text() for path in get_file_mtimes(f"{lake.trusted}/{name}")
            ]
            assert contents == [",".join(schema.names) + "\n"]

    def test_rejected_fetch_loads_no_rows_and_quarantines_invalid_entries(
        self, spark, tmp_path, lake
    ):
        valid_surveys = {"1": make_survey_entry({"1": 5, "2": 6})}
        files = [
            make_landed_file(
                10 * fetch_id + i,
                name,
                surveys if name == "surveys" else {},
                fetch=fetch_id,
            )
            for fetch_id, surveys in {
                1: valid_surveys,
                2: {**valid_surveys, "x": {}},
            }.items()
            for i, name in enumerate(TRUSTED_TABLES)
        ]
        superseded_file = make_landed_file(99, "parties", "cut off", hours=-1, fetch=1)
        data_dir = write_tables(
            tmp_path / "data", landing_files=[*files, superseded_file]
        )
        strict_load_gate(spark, data_dir, lake.root)
        results_df = spark.read.parquet(f"{lake.trusted}/accepted_results")
        assert sorted(collect_rows(results_df.select("fetch_id", "party_id"))) == [
            (1, 1),
            (1, 2),
        ]
        quarantined_rows = collect_rows(spark.read.parquet(lake.quarantine("fetches")))
        assert quarantined_rows == [(2, 25, "surveys", "x", "bad_id", "{}")]


def test_transform_quarantines_records_and_registers_all_tables(spark, tmp_path, lake):
    files = [(1, "methods", "method_id,method_name\n1,NA\n1,NA\nx,Web\n2,a,b\n")]
    transform_trusted_zone(
        spark, write_tables(tmp_path / "data", trusted_csv=files), lake.root
    )
    assert collect_rows(spark.sql("SELECT * FROM methods")) == [(1, "NA")]
    assert all(
        spark.table(name).schema == schema for name, schema in TRUSTED_TABLES.items()
    )
    assert_same_rows(
        collect_rows(spark.read.parquet(lake.quarantine("records"))),
        [(1, "methods", "bad_value", "x,Web"), (1, "methods", "wrong_width", "2,a,b")],
    )


class TestDailyRun:

    def test_failed_stage_stops_run_until_resumed(
        self, spark, responses, lake, monkeypatch
    ):
        def raise_disk_full(*_, **__):
            raise OSError("disk full")

        run = DailyRun(read_table(spark, responses, "api_snapshots"), lake)
        with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
            patch.setattr(daily, "load", raise_disk_full)
            run.run()
        assert read_journal_steps(spark, lake)[-2:] == ["load failed", "run failed"]
        assert not Path(lake.curated).exists()

        landing_mtimes = get_file_mtimes(lake.landing)
        run.run(resume=True)
        assert get_file_mtimes(lake.landing) == landing_mtimes
        assert_expected_report(read_report(spark, lake.warehouse))

        run.run(resume=True)
        assert get_file_mtimes(lake.landing).keys().isdisjoint(landing_mtimes)

    def test_strict_run_rejects_invalid_input_and_preserves_tables(
        self, spark, responses, lake
    ):
        valid_response = {**RESPONSE, "Surveys": {"1": make_survey_entry({"1": 5})}}
        invalid_df = read_table(spark, responses, "api_snapshots")
        valid_df = spark.createDataFrame(
            [(1, NOON, json.dumps(valid_response))], invalid_df.schema
        )
        DailyRun(valid_df, lake, strict=True).run()
        trusted_mtimes = get_file_mtimes(lake.trusted)

        with pytest.raises(InvalidInputError, match=": 2$"):
            DailyRun(invalid_df, lake, strict=True).run()
        assert trusted_mtimes and get_file_mtimes(lake.trusted) == trusted_mtimes
        assert spark.read.parquet(lake.quarantine("entries")).count() == 2

    def test_simulated_failure_recovery_reruns_only_transform(
        self, spark, responses, lake
    ):
        assert resume_stopped_refresh(spark, responses, lake.root).count() == 5
        assert read_journal_steps(spark, lake)[5:] == [
            "transform started",
            "transform failed",
            "run failed",
            "run started",
            "transform started",
            "transform finished",
            "run finished",
        ]
        assert_expected_report(read_report(spark, lake.warehouse))


class TestCommandLine:
    def test_daily_run_loads_saved_response_into_database(
        self, spark, tmp_path, lake, capsys
    ):
        (tmp_path / "in").mkdir()
        (tmp_path / "in" / "monday.json").write_text(json.dumps(RESPONSE))
        url = "jdbc:derby:memory:command_line;create=true"
        cli_args = [
            f"--files={tmp_path}/in",
            f"--lake={lake.root}",
            f"--jdbc-url={url}",
        ]
        cli.main(["daily", *cli_args], spark)
        assert_expected_report(spark.read.jdbc(url, f"election.{REPORT_TABLE}"))
        cli.main(["status", f"--lake={lake.root}"], spark)
        assert "finished" in capsys.readouterr().out

    def test_load_and_transform_from_plain_files(self, spark, tmp_path, lake):
        (tmp_path / "in").mkdir()
        for name, document in RESPONSE.items():
            (tmp_path / "in" / f"{name.lower()}.json").write_text(
                json.dumps(document, indent=4)
            )
        cli.main(["load", f"--files={tmp_path}/in", f"--lake={lake.root}"], spark)
        cli.main(["transform", f"--files={lake.trusted}", f"--lake={lake.root}"], spark)
        assert_expected_report(read_report(spark, lake.warehouse))

    def test_each_stage_reads_previous_stage_output(
        self, spark, responses, tmp_path, lake
    ):
        for stage in (["land", f"--data={responses}"], ["load"], ["transform"]):
            cli.main([*stage, f"--lake={lake.root}"], spark)
        assert_expected_report(read_report(spark, lake.warehouse))

        cli_args = [f"--lake={lake.root}", f"--save={tmp_path}/saved"]
        cli.main(["sql", f"SELECT * FROM {REPORT_VIEW}", *cli_args], spark.newSession())
        assert_expected_report(spark.read.parquet(f"{tmp_path}/saved"))

    def test_listing_and_saving_queries(self, spark, responses, tmp_path, lake, capsys):
        cli.main(["list"])
        assert "daily_refresh: Run land, load and transform" in capsys.readouterr().out
        cli_args = [
            f"--data={responses}",
            f"--lake={lake.root}",
            f"--save={tmp_path}/saved",
        ]
        cli.main(["query", "daily_refresh", *cli_args], spark)
        assert_expected_report(spark.read.parquet(f"{tmp_path}/saved"))
        assert get_file_mtimes(lake.curated)


class TestExactJson:
    """Test lossless JSON handling with synthetic documents."""

    NUMBERS = [
        "1.50",
        "1e2",
        "20250101.5",
        "1e400",
        "-0",
        f"0.{'123' * 20}",
        "9" * 1_200,
    ]
    # JSON injection payload: closes and reopens an array that the parser may wrap the text in.
    REOPENING = '{}],"items":['

    def test_landed_documents_preserve_numeric_literals_and_keys(self, spark, tmp_path):
        response_prefix = json.dumps(RESPONSE).removesuffix("}")
        nested_json = f'{{"a":[{",".join(self.NUMBERS)}],"b":"1.50, \\" 1.50]"}}'
        documents = [
            *self.NUMBERS,
            nested_json,
            f'{{"{"k" * 60_000}":1.50}}',
            '"{}"',
            "null",
        ]
        bodies = [
            f'{response_prefix}, "Database": {document}}}' for document in documents
        ]
        bodies.append(self.REOPENING + json.dumps(RESPONSE))
        snapshots = [
            (snapshot_id, NOON, body) for snapshot_id, body in enumerate(bodies)
        ]
        landed_df = land_api_snapshots(
            spark, write_tables(tmp_path, api_snapshots=snapshots)
        )
        actual = sorted(collect_rows(landed_df.filter("entity = 'database'")))
        assert [row[4] for row in actual] == documents
        assert [row[3] for row in actual[-4:]] == [2, 1, None, None]

    def test_numeric_names_are_loaded_verbatim(self, spark, tmp_path):
        names = [*self.NUMBERS, "[1.50]"]
        body = ", ".join(
            f'"{key}": {{"Name": {name}}}' for key, name in enumerate(names)
        )
        data_dir = write_tables(
            tmp_path, landing_files=[make_landed_file(1, "taskers", f"{{{body}}}")]
        )
        assert [
            row[2] for row in sorted(collect_rows(load_dimensions(spark, data_dir)))
        ] == names

    def test_ignores_oversized_extra_fields_and_rejects_malformed_json(
        self, spark, tmp_path
    ):
        extra_fields = f'"long": {"7" * 1_200}, "{"k" * 60_000}": 0.10'
        survey_prefix = json.dumps(make_survey_entry({"1": 30.5})).removesuffix("}")
        surveys = f'{{"5": {survey_prefix}, {extra_fields}}}, "6": {survey_prefix}, "Tasker_ID": 7.0}}}}'
        files = [
            make_landed_file(
                1, "taskers", f'{{"1": {{"Name": "Ä", {extra_fields}}}, "2": 1.50}}'
            ),
            make_landed_file(2, "surveys", surveys),
            make_landed_file(
                3, "taskers", self.REOPENING + '{"9":{"Name":"not json"}}'
            ),
            make_landed_file(4, "taskers", '{1.5: {"Name": "no key"}}'),
        ]
        data_dir = write_tables(tmp_path, landing_files=files)
        assert collect_rows(load_dimensions(spark, data_dir)) == [
            ("taskers", 1, "Ä", None, None, 1)
        ]
        loaded_df = load_survey_results(spark, data_dir).select(
            "survey_id", PERCENT_COL
        )
        assert collect_rows(loaded_df) == [(5, 30.5)]
        quarantined_rows = sorted(
            collect_rows(quarantine_faulty_entries(spark, data_dir))
        )
        assert [row[3] for row in quarantined_rows] == [
            "not_object",
            "bad_integer",
            *["unreadable"] * 2,
        ]
        assert (
            quarantined_rows[0][4] == "1.50"
            and '"Tasker_ID":7.0' in quarantined_rows[1][4]
        )


def test_retention_expires_only_old_files_without_current_entries(
    spark, tmp_path, lake
):
    files = [
        make_landed_file(1, "surveys", {"7": make_survey_entry({"1": 10})}, hours=-2),
        make_landed_file(2, "surveys", {"7": make_survey_entry({})}, hours=-1),
        make_landed_file(3, "surveys", {"7": 5}, hours=-0.001),
        make_landed_file(4, "database", None, hours=0),
        make_landed_file(5, "methods", {"1": {"Name": "Phone"}}, hours=30 * 24),
    ]
    retention_df = expire_landing_files(
        spark, write_tables(tmp_path, landing_files=files), lake.root
    )
    assert [row[3:] for row in sorted(collect_rows(retention_df))] == [
        (0, "expired", False),
        (1, "needed", True),
        (0, "expired", False),
        (0, "recent", True),
        (1, "recent", True),
    ]
    assert (
        expire_landing_files(spark, lake.folder("retained")).filter("retained").count()
        == 3
    )
    with pytest.raises(ValueError, match="own input"):
        expire_landing_files(spark, lake.folder("retained"), lake.root)
