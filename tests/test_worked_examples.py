"""Test each analysis query on small edge-case inputs against hand-calculated results."""

from datetime import date, timedelta
from statistics import NormalDist

import pytest

from pollhouse.queries import QUERIES
from tests.support import (
    assert_same_rows,
    make_landed_file,
    result,
    collect_rows,
    write_tables,
)

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in (1, 2, 3, 4))


def day(offset: int) -> date:
    """Return the date `offset` days after Monday, 1 January 2024."""
    return JANUARY + timedelta(offset)


def make_survey_rows(
    survey: int, day_offset: int, percents: dict | float, **columns
) -> list[dict]:
    percents = percents if isinstance(percents, dict) else {1: percents}
    return [
        result(survey, *share, day(day_offset), **columns) for share in percents.items()
    ]


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(
        query: str, columns: str, expected: list[tuple], *polls: list[dict], **tables
    ):
        data_dir = write_tables(
            tmp_path, surveys=[row for rows in polls for row in rows], **tables
        )
        assert_same_rows(
            collect_rows(QUERIES[query](spark, data_dir).select(columns.split())),
            expected,
        )

    return assert_query_result


def test_monthly_trend_includes_month_end_and_ignores_duplicates(check):
    polls = (
        make_survey_rows(1, 0, 0) * 2,
        make_survey_rows(2, 30, 100),
        make_survey_rows(3, 31, 7),
        make_survey_rows(4, 31, 100.1),
    )
    expected = [(JANUARY, 2, 50.0), (FEBRUARY, 1, 7.0)]
    check(
        "monthly_party_trend",
        "publish_month survey_count mean_percent",
        expected,
        *polls,
    )


def test_latest_survey_breaks_date_ties_by_highest_id(check):
    polls = (
        make_survey_rows(9, 0, {1: 5, 2: 6}),
        make_survey_rows(2, 1, 7),
        make_survey_rows(3, 1, {1: None}),
    )
    check("latest_survey_per_institute", "survey_id party_id", [(3, 1)], *polls)


def test_changes_are_partitioned_by_institute_and_ordered_by_date_then_id(check):
    polls = (
        make_survey_rows(9, 0, 10),
        make_survey_rows(2, 400, 12.5),
        make_survey_rows(3, 400, 11),
        make_survey_rows(4, 1, 50, institute_id=2),
    )
    expected = [(9, None, None), (2, 400, 2.5), (3, 0, -1.5), (4, None, None)]
    check(
        "change_since_previous_survey",
        "survey_id days_since change_points",
        expected,
        *polls,
    )


def test_rollup_distinguishes_null_parliament_from_subtotal(check):
    expected = [(0, None, 1, 15.0), (1, None, 1, 15.0)]
    expected += [(2, 1, 1, 10.0), (2, 2, 1, 20.0), (3, 1, 1, 10.0), (3, 2, 1, 20.0)]
    rows = make_survey_rows(1, 0, {1: 10, 2: 20}, parliament_id=None)
    check(
        "drill_down_totals", "depth party_id survey_count mean_percent", expected, rows
    )


def test_weighted_support_uses_only_positive_sample_sizes(check):
    polls = (
        make_survey_rows(1, 0, 10, size=1),
        make_survey_rows(2, 90, 30, size=3),
        make_survey_rows(3, 5, 99, size=0),
        make_survey_rows(4, 91, 5),
    )
    expected = [(JANUARY, 25.0), (APRIL, 5.0)]
    check(
        "weighted_party_support", "publish_quarter weighted_percent", expected, *polls
    )


def test_rolling_average_looks_back_29_days_but_not_30(check):
    polls = (
        make_survey_rows(1, 0, 10),
        make_survey_rows(2, 29, 20),
        make_survey_rows(3, 30, 40),
    )
    expected = [(day(0), 10.0), (day(29), 15.0), (day(30), 30.0)]
    check("rolling_poll_average", "survey_publish_date mean_percent", expected, *polls)


def test_missing_weeks_are_forward_filled_and_interpolated(check):
    expected = [(day(0), 10.0, 10.0), (day(7), 10.0, 12.0), (day(14), 10.0, 14.0)]
    columns = "week_start carried_percent interpolated_percent"
    polls = make_survey_rows(1, 6, 10), make_survey_rows(2, 21, 16)
    check(
        "gap_filled_weekly_series", columns, [*expected, (day(21), 16.0, 16.0)], *polls
    )


def test_standings_look_back_89_days_but_not_90(check):
    polls = (
        make_survey_rows(1, 0, 90, institute_id=3),
        make_survey_rows(2, 1, 10, institute_id=2),
        make_survey_rows(3, 90, 77),
    )
    latest = make_survey_rows(4, 90, {1: 30, 2: 20, 3: 5})
    expected = [(1, 20.0, 1), (2, 20.0, 1), (3, 5.0, 3)]
    check("current_standings", "party_id mean_percent place", expected, *polls, latest)


def test_year_over_year_change_requires_same_month_in_previous_year(check):
    polls = (
        make_survey_rows(1, -365, 10),
        make_survey_rows(2, 30, 14),
        make_survey_rows(3, 31, 20),
    )
    expected = [(10.0, None), (14.0, 4.0), (20.0, None)]
    check("year_over_year_change", "mean_percent change_points", expected, *polls)


def test_cube_counts_distinct_surveys_per_grouping_set(check):
    expected = [
        (grouping_id, None if grouping_id & 2 else 1, 1, 2) for grouping_id in range(16)
    ]
    columns = "rolled_up method_id survey_count result_count"
    check(
        "polling_activity_cube",
        columns,
        expected,
        make_survey_rows(1, 0, {1: 5, 2: None}) * 2,
    )


def test_clear_lead_must_exceed_margin_of_error(check):
    shares = {0: 70, 2: 60, 3: 40}
    polls = (
        make_survey_rows(1, 0, shares, size=96),
        make_survey_rows(2, 0, shares, size=24),
        make_survey_rows(3, 0, 5),
    )
    tied = make_survey_rows(4, 0, {5: 9, 4: 9}, size=0)
    expected = [(2, 19.6, True), (2, 39.2, False), (4, None, None)]
    check(
        "survey_lead_and_margin",
        "leader_id margin_points clear_lead",
        expected,
        *polls,
        tied,
    )


def test_leadership_spell_continues_across_missing_weeks_and_ties(check):
    polls = (
        make_survey_rows(1, 0, {0: 50, 1: 9}),
        make_survey_rows(2, 27, {1: 9, 2: 9}),
        make_survey_rows(3, 28, {1: 9, 2: 10}),
    )
    expected = [(day(0), day(21), 1, 2), (day(28), day(28), 2, 1)]
    check(
        "leadership_spells",
        "first_week last_week party_id week_count",
        expected,
        *polls,
    )


def test_house_effect_is_relative_to_other_institutes_in_same_month(check):
    polls = (
        make_survey_rows(1, 0, 10),
        make_survey_rows(2, 1, 14),
        make_survey_rows(3, 30, 20, institute_id=2),
        make_survey_rows(4, 31, 99),
    )
    expected = [(1, -8.0, 8**0.5), (2, 8.0, None)]
    check(
        "institute_house_effects", "institute_id house_effect spread", expected, *polls
    )


def test_tasker_effect_is_relative_to_other_taskers_in_same_month(check):
    polls = (
        make_survey_rows(1, 0, 10),
        make_survey_rows(3, 30, 20, tasker_id=2),
        make_survey_rows(4, 31, 99),
    )
    check(
        "tasker_effects", "*", [(1, 1, 1, -10.0, None), (2, 1, 1, 10.0, None)], *polls
    )


def test_null_and_unknown_methods_are_grouped_together(check):
    polls = (
        make_survey_rows(1, 0, 10),
        make_survey_rows(2, 0, 20, method_id=None),
        make_survey_rows(3, 0, 30, method_id=9),
    )
    columns = "survey_count method_gap"
    methods = [(1, "Phone")]
    check("method_comparison_matrix", columns, [(3, 15.0)], *polls, methods=methods)


def test_national_baseline_is_valid_for_30_days_but_not_31(check):
    regional = [make_survey_rows(offset, offset, 25) for offset in (0, 1, 31, 32)]
    national = make_survey_rows(99, 1, 20, parliament_id=7)
    parliaments = [(7, None, "Union", None)]
    expected = [(0, None), (1, 5.0), (31, 5.0), (32, None)]
    columns = "survey_id gap_points"
    check(
        "regional_gap_to_national",
        columns,
        expected,
        *regional,
        national,
        parliaments=parliaments,
    )


def test_outlier_median_averages_middle_values_for_even_count(check):
    polls = [
        make_survey_rows(percent, 0, percent) for percent in (10, 11, 12, 15, 18, 40)
    ]
    undersized_group = [
        make_survey_rows(100 + percent, 91, percent) for percent in (10, 11, 12, 90)
    ]
    expected = [(40, 13.5, 3.0, 0.6745 * 26.5 / 3)]
    columns = "survey_id median_percent median_deviation score"
    check("outlier_results", columns, expected, *polls, *undersized_group)


def test_correlation_requires_three_surveys_and_nonzero_variance(check):
    polls = [
        make_survey_rows(n, 0, {1: n, 2: percent, 3: 5})
        for n, percent in ((1, 1), (2, 3), (3, 2))
    ]
    expected = [(1, 2, 0.5), (1, 3, None), (2, 3, None)]
    sparse_party_polls = make_survey_rows(1, 0, {4: 1}), make_survey_rows(2, 0, {4: 2})
    check(
        "party_correlations",
        "party_a party_b correlation",
        expected,
        *polls,
        *sparse_party_polls,
    )


def test_volatility_skips_months_with_zero_support(check):
    polls = (
        make_survey_rows(1, 0, {1: 20, 2: 20}),
        make_survey_rows(2, 31, 0),
        make_survey_rows(3, 60, {1: 10, 3: 30}),
    )
    expected = [(JANUARY, 2.0, None), (MARCH, 1.6, 75.0)]
    check(
        "monthly_volatility",
        "publish_month effective_parties volatility",
        expected,
        *polls,
    )


def test_momentum_requires_three_distinct_dates(check):
    polls = (
        make_survey_rows(1, 0, {1: 10, 2: 5}),
        make_survey_rows(2, 10, {1: 14, 2: 6}),
        make_survey_rows(3, 20, 12),
    )
    columns = "party_id points_per_30_days last_fitted_percent"
    check(
        "party_momentum",
        columns,
        [(1, 3.0, 13.0)],
        *polls,
        make_survey_rows(4, 10, {2: 7}),
    )


def test_fieldwork_period_includes_start_and_end_dates(check):
    polls = [
        make_survey_rows(end, end, 5, survey_start_date=day(1)) for end in (0, 1, 2)
    ]
    check(
        "surveys_in_field_per_day",
        "field_date survey_count",
        [(day(1), 2), (day(2), 1)],
        *polls,
    )


def test_top_taskers_break_ties_by_id_and_compute_share_over_all_surveys(check):
    polls = [
        make_survey_rows(survey_id, 0, 5, tasker_id=tasker_id)
        for survey_id, tasker_id in enumerate([9, 9, 4, 3, 2])
    ]
    expected = [(1, 9, 0.4), (2, 2, 0.2), (3, 3, 0.2)]
    check("top_taskers_per_institute", "place tasker_id survey_share", expected, *polls)


def test_seat_projection_includes_five_percent_and_breaks_ties_by_lowest_id(check):
    expected = [(1, 0), (2, 34), (3, 33), (4, 33)]
    check(
        "seat_projection",
        "party_id seats",
        expected,
        make_survey_rows(1, 0, {1: 4.9, 2: 5, 3: 5, 4: 5}),
    )


def test_coalitions_require_strict_majority_and_count_polls_with_too_many_parties(
    check,
):
    polls = make_survey_rows(1, 0, {1: 40, 2: 35, 10: 5, 4: 4.9}), make_survey_rows(
        2, 0, dict.fromkeys(range(1, 200), 9)
    )
    expected = [("1+2", 0.5), ("1+10", 0.5)]
    check("coalition_majorities", "coalition survey_share", expected, *polls)


def test_reference_audit_reports_orphaned_null_and_unused_keys(check):
    dimensions = {name: [(1, "One")] for name in ("institutes", "taskers")}
    dimensions |= {"parliaments": [(1, None, None, None)], "parties": [(5, None, None)]}
    expected = [(0, "orphan", 2), (5, "unused", 0), (None, "blank", 2)]
    rows = make_survey_rows(1, 0, {0: 5}, method_id=None) * 2
    check(
        "audit_references", "member_id finding row_count", expected, rows, **dimensions
    )


def test_plausibility_bounds_for_totals_and_sample_sizes_are_inclusive(check):
    total_cases = [
        make_survey_rows(n, 0, {1: 50, 2: percent})
        for n, percent in enumerate([46.9, 47, 53, 53.1])
    ]
    size_cases = [
        make_survey_rows(n, 0, 100, size=size)
        for n, size in enumerate([0, 1, 2**31 - 1, 2**31], 4)
    ]
    expected = [
        (0, "total_off"),
        (3, "total_off"),
        (4, "size_range"),
        (7, "size_range"),
    ]
    check(
        "audit_survey_plausibility",
        "survey_id rule",
        expected,
        *total_cases,
        *size_cases,
    )


def test_smoothing_weights_survey_higher_after_long_gap(check):
    polls = make_survey_rows(1, 0, 10, size=2_500), make_survey_rows(
        2, 100, 30, size=2_500
    )
    check(
        "smoothed_support",
        "smoothed_percent variance",
        [(10.0, 1.0), (25.0, 0.75)],
        *polls,
    )


def test_series_is_overdue_when_longest_gap_is_exceeded(check):
    day_offsets = {1: (0, 2, 4, 6, 16), 2: (1, 3, 5, 7, 17), 3: (0, 1, 2, 3), 4: (27,)}
    polls = [
        make_survey_rows(100 * institute_id + n, n, 5, institute_id=institute_id)
        for institute_id in day_offsets
        for n in day_offsets[institute_id]
    ]
    check(
        "overdue_polling_series",
        "institute_id usual_pause days_silent",
        [(1, 2.0, 11)],
        *polls,
    )


def test_fault_is_resolved_only_by_later_valid_entry(check):
    files = [
        make_landed_file(1, "methods", {"1": 5, "2": {"Name": "Phone"}}),
        make_landed_file(2, "methods", {"1": {"Name": "Web"}, "2": {}}),
    ]
    check(
        "unresolved_faults",
        "file_id reason",
        [(2, "missing_field")],
        landing_files=files,
    )


def test_cleaning_assigns_first_matching_verdict(check):
    duplicate_polls = make_survey_rows(5, 0, 97, size=None), make_survey_rows(
        6, 0, {1: 97, 2: None}, size=None, tasker_id=2
    )
    invalid_polls = make_survey_rows(1, 0, 96.9), make_survey_rows(2, 0, 96.9, size=0)
    expected = [(5, "kept", None), (6, "republished", 5), (6, "incomplete", None)]
    expected += [(1, "total_off", None), (2, "implausible", None)]
    check(
        "publish_cleaned_surveys",
        "survey_id verdict original_id",
        expected,
        *duplicate_polls,
        *invalid_polls,
    )


class TestElections:
    VOTES = [
        (1, day(30), 1, 10),
        (1, day(30), 2, 5),
        (1, day(30), 3, 4.9),
        (1, day(20), 1, None),
    ]

    def test_accuracy_ranks_last_survey_before_election_day(self, check):
        institute_polls = (
            make_survey_rows(1, 0, {2: 9}),
            make_survey_rows(2, 29, {1: 12, 9: 1}),
            make_survey_rows(3, 30, 10),
        )
        peer_polls = make_survey_rows(4, -400, 8, institute_id=2), make_survey_rows(
            5, 0, {9: 1}, institute_id=3
        )
        expected = [
            (2, 1, 2.0, 1),
            (2, 1, None, 1),
            (4, 430, -2.0, 1),
            (5, 30, None, None),
        ]
        columns = "survey_id days_before error_points place"
        polls = [*institute_polls, *peer_polls]
        check(
            "election_poll_accuracy",
            columns,
            expected,
            *polls,
            election_results=self.VOTES,
        )

    def test_polling_error_affects_weight_from_month_after_election(self, check):
        # A 24-point error gives a rating of (20 + 24) / 11 = 4, reducing the weight to a quarter.
        institute_polls = make_survey_rows(1, 0, 34), make_survey_rows(2, 31, 20)
        peer_polls = make_survey_rows(3, -1, 90, institute_id=2), make_survey_rows(
            4, 31, 10, institute_id=2
        )
        expected = [(0, 90.0), (0, 34.0), (1, 12.0)]
        columns = "rated_count weighted_percent"
        polls = [*institute_polls, *peer_polls]
        check(
            "track_record_poll_average",
            columns,
            expected,
            *polls,
            election_results=self.VOTES,
        )

    def test_swing_includes_surveys_from_election_day_onward(self, check):
        polls = make_survey_rows(1, 29, 50), make_survey_rows(
            2, 30, {0: 9, 2: 4.9, 3: 5, 4: 1}
        )
        expected = [
            (None, "unpolled"),
            (-0.1, "drops_out"),
            (0.1, "enters"),
            (None, "stays_out"),
        ]
        columns = "swing_points standing"
        check(
            "swing_since_last_election",
            columns,
            expected,
            *polls,
            election_results=self.VOTES,
        )

    def test_odds_follow_normal_distribution(self, spark, tmp_path):
        """The spread is the RMS of the 3- and 4-point errors. Party 4 cannot reach a majority."""
        votes = [(1, day(30), 1, 43.0), (1, day(30), 2, 41.0), (1, day(31), 3, 99.0)]
        surveys = make_survey_rows(1, 0, {1: 40, 2: 45, 3: 30, 4: 2, 5: 30})
        data_dir = write_tables(tmp_path, surveys=surveys * 2, election_results=votes)
        odds_df = QUERIES["election_outcome_odds"](spark, data_dir)
        odds = {row.party_id: row for row in odds_df.collect()}
        spread = 12.5**0.5
        assert odds[1].spread == pytest.approx(spread)
        assert odds[4].entry_chance == pytest.approx(
            NormalDist().cdf(-3 / spread), abs=0.03
        )
        assert odds[2].first_chance == pytest.approx(NormalDist().cdf(1), abs=0.03)
        assert odds[4].majority_chance == 0 and odds[2].majority_chance > 0.97
