"""Check that large-table code paths give the same results and that query plans do not regress."""

import re

import pytest
from pyspark.sql import DataFrame

from pollhouse.operators import ordered
from pollhouse.queries import QUERIES
from pollhouse.sources import mergeable
from pollhouse.statements import statement
from tests.support import (
    assert_same_rows,
    assert_same_table,
    collect_rows,
    run_sql,
    settings,
)


@pytest.fixture
def everything_is_large(spark, monkeypatch):
    """Disable auto-broadcast joins and force group slicing and file pruning in merges."""
    monkeypatch.setattr(ordered, "SLICE_ROWS", 2)
    monkeypatch.setattr(mergeable, "SMALL_FILE_BYTES", 0)
    large_table_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_table_settings):
        yield


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.usefixtures("everything_is_large")
@pytest.mark.parametrize(
    "name",
    [
        "change_since_previous_survey",
        "dimension_history",
        "institute_sampling_noise",
        "outlier_results",
        "results_with_names_as_landed",
        "stream_curate_segments",
        "stream_latest_results",
        "stream_polling_waves",
        "stream_upsert_surveys",
        "stream_weekly_trend",
        "survey_revision_log",
        "upsert_survey_results",
    ],
)
def test_exact_results_are_independent_of_table_size(spark, awkward_dir, name):
    assert_same_table(
        QUERIES[name](spark, awkward_dir), run_sql(awkward_dir, statement(name))
    )


def test_sample_is_independent_of_table_size(spark, awkward_dir, request):
    sample_query = QUERIES["sample_surveys_by_parliament"]
    expected = collect_rows(sample_query(spark, awkward_dir))
    request.getfixturevalue("everything_is_large")
    assert_same_rows(collect_rows(sample_query(spark, awkward_dir)), expected)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of):
    plan = plan_of(QUERIES["year_over_year_change"](spark, small_dir))
    assert "LessThanOrEqual(survey_result_by_percent,100.0)" in plan
    assert "IsNotNull(parliament_id)" in plan
    assert "tasker_id" not in plan


@pytest.mark.parametrize(
    "name", ["delivery_delay", "landing_field_census", "unresolved_faults"]
)
def test_body_is_parsed_once_for_types_and_once_for_raw_text(
    spark, small_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, small_dir))
    direct_parses = re.findall(r'concat\(\{"\w+":\[, body', plan)
    # One regexp_replace parse extracts raw text. The other is a fallback for rejected bodies only.
    assert (len(direct_parses), plan.count("regexp_replace(body")) == (1, 2)
    assert "Python" not in plan
