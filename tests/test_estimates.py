"""Check that estimates stay within their error bounds relative to exact values."""

import math
import random

import numpy as np
import pytest

from pollhouse.analytics import comparisons, estimates
from pollhouse.schemas import PERCENT_COL, PUBLISH_DATE_COL, RESULT_KEY
from pollhouse.sources.tables import read_table
from pollhouse.statements import statement
from tests.support import assert_same_rows, result, collect_rows, run_sql, write_tables


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def group_percents_by(
    data_dir: str, statement_name: str, *keys: str
) -> dict[tuple, np.ndarray]:
    sql = f"SELECT {', '.join(keys)}, list(pct) FROM ({statement(statement_name)}) GROUP BY ALL"
    return {row[:-1]: np.array(row[-1]) for row in collect_rows(run_sql(data_dir, sql))}


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_counts_sql = """
        SELECT 2 - bit_count(grouping(parliament_id, year)), parliament_id, year, count(*),
            count(DISTINCT survey_id), count(DISTINCT institute_id), count(DISTINCT tasker_id)
        FROM (SELECT *, year(survey_publish_date) AS year FROM surveys)
        WHERE parliament_id IS NOT NULL AND year IS NOT NULL
        GROUP BY ROLLUP (parliament_id, year)
    """
    expected = {
        row[:4]: row[4:] for row in collect_rows(run_sql(data_dir, exact_counts_sql))
    }
    actual = collect_rows(estimates.approx_distinct_coverage(spark, data_dir))
    assert len(actual) == len(expected)
    for row in actual:
        assert row[4:] == pytest.approx(expected[row[:4]], rel=0.03, abs=1)


def test_sketches_from_overlapping_loads_merge_without_double_counting(
    spark, awkward_dir
):
    surveys_df = read_table(spark, awkward_dir, "surveys")
    first_df, second_df = (
        surveys_df.filter(predicate)
        for predicate in ("survey_id < 400", "survey_id >= 300")
    )
    combined_df = estimates.build_coverage_sketches(first_df).union(
        estimates.build_coverage_sketches(second_df)
    )
    full_df = estimates.build_coverage_sketches(surveys_df)
    actual_df, expected_df = (
        estimates.estimate_coverage_totals(df).filter("depth = 0")
        for df in (combined_df, full_df)
    )
    assert actual_df.first().approx_surveys == pytest.approx(
        expected_df.first().approx_surveys, rel=0.02
    )


def test_all_null_id_column_has_zero_distinct_count(spark, tmp_path):
    data_dir = write_tables(tmp_path, surveys=[result(1, 1, 5.0, tasker_id=None)])
    counts = {
        row[3:]
        for row in collect_rows(estimates.approx_distinct_coverage(spark, data_dir))
    }
    assert counts == {(1, 1, 1, 0)}


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    groups = group_percents_by(data_dir, "valid_results", "parliament_id", "party_id")
    actual = collect_rows(estimates.approx_result_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(
        key for key in groups if key[0] is not None
    )
    for row in actual:
        values, count = groups[row[:2]], row[2]
        assert row[2:5] == (len(values), values.min(), values.max())
        assert sorted(row[5:]) == list(row[5:])
        for probability, estimate in zip(estimates.QUANTILES.values(), row[5:]):
            assert (values < estimate).sum() <= (probability + 0.01) * count + 1
            assert (values <= estimate).sum() >= (probability - 0.01) * count - 1


def test_samples_ten_percent_of_each_stratum_as_complete_surveys(spark, data_dir):
    strata_sql = (
        "SELECT survey_id, min(parliament_id) AS stratum FROM surveys GROUP BY ALL"
    )
    ids_sql = f"SELECT stratum, list(survey_id ORDER BY survey_id) FROM ({strata_sql}) GROUP BY ALL"
    sample = collect_rows(estimates.sample_surveys_by_parliament(spark, data_dir))
    sampled_ids = {row[0] for row in sample}

    lower_half_count = 0
    for stratum, survey_ids in collect_rows(run_sql(data_dir, ids_sql)):
        quota = math.ceil(len(survey_ids) / 10)
        assert len(sampled_ids & set(survey_ids)) == quota
        assert {row[5] for row in sample if row[4] == stratum} == {
            len(survey_ids) / quota
        }
        lower_half_count += len(sampled_ids & set(survey_ids[: len(survey_ids) // 2]))
    assert 0.35 < lower_half_count / len(sampled_ids) < 0.65

    all_rows_sql = f"SELECT DISTINCT {', '.join([*RESULT_KEY, PERCENT_COL, PUBLISH_DATE_COL])} FROM surveys"
    expected = [
        row
        for row in collect_rows(run_sql(data_dir, all_rows_sql))
        if row[0] in sampled_ids
    ]
    assert_same_rows([row[:4] for row in sample], expected)


def test_bootstrap_intervals_match_normal_approximation(spark, data_dir):
    groups = group_percents_by(
        data_dir, "dated_results", "parliament_id", "party_id", "publish_year"
    )
    actual = collect_rows(estimates.bootstrap_support_interval(spark, data_dir))
    assert sorted(row[:3] for row in actual) == sorted(
        k for k in groups if len(groups[k]) >= 10
    )
    within_tolerance = []
    for *key, count, mean, low, high in actual:
        values = groups[tuple(key)]
        assert (count, mean) == (len(values), pytest.approx(values.mean()))
        assert values.min() <= low <= high <= values.max()
        std_error = values.std(ddof=1) / math.sqrt(count)
        deviations = abs(low - mean + 1.96 * std_error), abs(
            high - mean - 1.96 * std_error
        )
        within_tolerance.append(max(deviations) <= 0.75 * std_error + 1e-9)
    assert np.mean(within_tolerance) >= 0.9


def test_high_cardinality_group_is_resampled_in_blocks(spark, tmp_path):
    rng = random.Random(9)
    values = np.array([rng.gauss(30, 3) for _ in range(20_000)])
    surveys = [result(i, 1, value) for i, value in enumerate(values)]
    interval_df = estimates.bootstrap_support_interval(
        spark, write_tables(tmp_path, surveys=surveys)
    )
    std_error = values.std(ddof=1) / math.sqrt(len(values))
    expected = values.mean() - 1.96 * std_error, values.mean() + 1.96 * std_error
    assert collect_rows(interval_df)[0][-2:] == pytest.approx(
        expected, abs=0.75 * std_error
    )


@pytest.mark.parametrize(
    "estimate", [estimates.stratified_sample, estimates.bootstrap_intervals]
)
def test_sampling_is_invariant_to_row_order_and_duplicates(
    spark, awkward_dir, estimate
):
    surveys_df = read_table(spark, awkward_dir, "surveys")
    shuffled_df = surveys_df.union(surveys_df).repartition(7)
    assert_same_rows(
        collect_rows(estimate(shuffled_df)), collect_rows(estimate(surveys_df))
    )


def test_sampling_noise_distinguishes_random_samples_from_smoothed_results(
    spark, tmp_path
):
    errors = np.random.default_rng(11).binomial(1_000, 0.3, 4_000) / 10 - 30
    damping = {0: 1.0, 1: 0.25}
    surveys = [
        result(i, 1, 30 + damping[i % 2] * error, size=1_000, institute_id=i % 2)
        for i, error in enumerate(errors)
    ]
    noise_df = comparisons.institute_sampling_noise(
        spark, write_tables(tmp_path, surveys=surveys)
    )
    sampled, smoothed = sorted(noise_df.collect())
    assert (sampled.noise_ratio, smoothed.noise_ratio) == pytest.approx(
        (1, 0.25), rel=0.08
    )
    assert sampled.surprising_share == pytest.approx(0.05, abs=0.02)
    assert smoothed.surprising_share == 0
