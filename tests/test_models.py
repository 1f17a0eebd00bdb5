"""Test the models against closed-form solutions, synthetic ground truth and held-out data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pollhouse import scratch
from pollhouse.models import clusters, forecast, house_adjustment, methods, voter_flows
from pollhouse.operators import frames
from pollhouse.schemas import PERCENT_COL, PUBLISH_DATE_COL
from pollhouse.sources.tables import read_table
from pollhouse.statements import statement
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    result,
    collect_rows,
    run_sql,
    settings,
    write_tables,
)


def solve_dense_regression(data_dir: str) -> tuple[dict, dict]:
    """Return support levels and house effects by solving each party's dense normal equations."""
    query = (
        f"SELECT * FROM ({statement('dated_results')}) WHERE institute_id IS NOT NULL"
    )
    levels, house_effects = {}, {}
    for party, party_pdf in run_sql(data_dir, query).to_pandas().groupby("party_id"):
        level_codes, months = party_pdf.set_index(
            ["parliament_id", "publish_month"]
        ).index.factorize()
        institute_codes, institutes = pd.factorize(party_pdf["institute_id"])
        design = np.hstack(
            [np.eye(len(months))[level_codes], np.eye(len(institutes))[institute_codes]]
        )
        penalty = np.diag([0.0] * len(months) + [10.0] * len(institutes))
        coefs = np.linalg.solve(
            design.T @ design + penalty, design.T @ party_pdf["pct"].to_numpy()
        )
        levels |= {
            (parliament, party, month): value
            for (parliament, month), value in zip(months, coefs)
        }
        house_effects |= {
            (institute, party): value
            for institute, value in zip(institutes, coefs[len(months) :])
        }
    return levels, house_effects


class TestHouseAdjustment:
    @pytest.mark.parametrize("data", ["awkward_dir", "small_dir"])
    def test_levels_and_stored_house_effects_match_dense_regression(
        self, spark, request, data, tmp_path
    ):
        data_dir = request.getfixturevalue(data)
        levels, house_effects = solve_dense_regression(data_dir)
        trend = collect_rows(
            house_adjustment.house_adjusted_trend(spark, data_dir, str(tmp_path))
        )
        assert {row[:3]: row[-1] for row in trend} == pytest.approx(levels, abs=1e-5)
        stored = collect_rows(spark.read.parquet(f"{tmp_path}/models/leans"))
        assert {row[:2]: row[2] for row in stored} == pytest.approx(
            house_effects, abs=1e-5
        )

    def test_solver_handles_multiple_partitions_without_writing_iterations(
        self, spark, awkward_dir, tmp_path, monkeypatch
    ):
        cells_df = house_adjustment.aggregate_result_cells(
            read_table(spark, awkward_dir, "surveys")
        )
        monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            actual = collect_rows(house_adjustment.fit_house_effects(cells_df))
        assert len(get_file_mtimes(tmp_path, "_SUCCESS")) == 1
        _, house_effects = solve_dense_regression(awkward_dir)
        assert {row[:2]: row[2] for row in actual} == pytest.approx(
            house_effects, abs=1e-5
        )

    def test_splits_parties_into_batches_when_level_limit_is_exceeded(self, spark):
        parties = (-5, 0, 2**62 + 1)
        rows = [
            (1, party, date(2024, month, 1), institute, 1, 20.0 + month + 6 * institute)
            for party in parties
            for month in (1, 2)
            for institute in (-1, 1)
        ]
        cells_df = spark.createDataFrame(
            rows,
            "parliament_id long, party_id long, publish_month date, institute_id long, "
            "results long, total double",
        )
        # Two residuals of 6 with a ridge penalty of 10 give a house effect of 12 / 12.
        expected = {
            (institute, party): institute for party in parties for institute in (-1, 1)
        }
        actual = collect_rows(
            house_adjustment.fit_house_effects(cells_df, most_levels=4)
        )
        assert len(actual) == len(expected)
        assert {row[:2]: row[2] for row in actual} == pytest.approx(expected, abs=1e-5)
        with pytest.raises(ValueError, match="Party 0 has over 1 levels"):
            house_adjustment.fit_house_effects(
                cells_df.where("party_id = 0"), most_levels=1
            )


class TestForecast:
    @pytest.mark.parametrize("data", ["awkward_dir", "small_dir"])
    def test_predicts_all_held_out_results_with_history(self, spark, request, data):
        data_dir = request.getfixturevalue(data)
        expected_sql = f"""
            SELECT survey_id, party_id, pct, avg(pct) FILTER (day < '2024-07-01')
                OVER (PARTITION BY parliament_id, party_id) AS baseline
            FROM ({statement("dated_results")})
            QUALIFY day >= '2024-07-01' AND baseline IS NOT NULL
        """
        actual = collect_rows(forecast.forecast_survey_results(spark, data_dir))
        assert_same_rows(
            [row[:-1] for row in actual], collect_rows(run_sql(data_dir, expected_sql))
        )
        assert all(0 <= row[-1] <= 100 for row in actual)

    def test_model_beats_baseline_and_reports_mae(self, spark, medium_dir, tmp_path):
        predictions_pdf = forecast.forecast_survey_results(
            spark, medium_dir, str(tmp_path)
        ).toPandas()
        model_mae, baseline_mae = (
            (predictions_pdf[f"{name}_percent"] - predictions_pdf["actual_percent"])
            .abs()
            .mean()
            for name in ("predicted", "baseline")
        )
        assert model_mae <= 0.9 * baseline_mae
        metrics = spark.read.parquet(f"{tmp_path}/models/forecast_errors").first()
        assert tuple(metrics) == pytest.approx(
            (len(predictions_pdf), model_mae, baseline_mae)
        )

    def test_hot_key_splitting_preserves_predictions(
        self, spark, awkward_dir, monkeypatch
    ):
        surveys_df = read_table(spark, awkward_dir, "surveys")
        expected = collect_rows(forecast.forecast(surveys_df))
        monkeypatch.setattr(frames, "HOT_KEY_ROWS", 1)
        assert_same_rows(collect_rows(forecast.forecast(surveys_df)), expected)

    def test_no_leakage_from_same_day_or_future_results(self, spark, awkward_dir):
        surveys_df = read_table(spark, awkward_dir, "surveys")
        day = (
            surveys_df.where(F.col(PUBLISH_DATE_COL) >= "2024-07-20")
            .agg(F.min(PUBLISH_DATE_COL))
            .first()[0]
        )
        perturbed_percent = F.col(PERCENT_COL) / F.when(
            F.col(PUBLISH_DATE_COL) >= day, 2
        ).otherwise(1)
        perturbed_df = surveys_df.where(F.col(PERCENT_COL) <= 100).withColumn(
            PERCENT_COL, perturbed_percent
        )
        as_of_df = surveys_df.where(F.col(PUBLISH_DATE_COL) <= day)
        before_df, after_df = (
            forecast.forecast(df).join(as_of_df, ["survey_id", "party_id"], "left_semi")
            for df in (surveys_df, perturbed_df)
        )
        assert sorted(collect_rows(before_df)) != sorted(collect_rows(after_df))
        assert_same_rows(
            *(collect_rows(df.drop("actual_percent")) for df in (before_df, after_df))
        )


class TestMethodClassifier:
    def test_held_out_accuracy_beats_majority_class_baseline(
        self, spark, medium_dir, tmp_path
    ):
        predictions_pdf = methods.classify_survey_method(
            spark, medium_dir, str(tmp_path)
        ).toPandas()
        train_pdf, test_pdf = (
            predictions_pdf[predictions_pdf["data_split"] == split]
            for split in ("train", "test")
        )
        accuracy = (test_pdf["predicted_method_id"] == test_pdf["method_id"]).mean()
        baseline_accuracy = (
            test_pdf["method_id"] == train_pdf["method_id"].mode()[0]
        ).mean()
        assert accuracy >= baseline_accuracy + 0.3
        metrics = spark.read.parquet(f"{tmp_path}/models/method_accuracy").first()
        assert tuple(metrics) == pytest.approx(
            (len(test_pdf), accuracy, baseline_accuracy)
        )

    def test_predicts_a_training_label_for_every_survey(self, spark, awkward_dir):
        expected_sql = """
            SELECT survey_id, max(method_id), CASE WHEN max(method_id) IS NULL THEN 'unlabelled'
                WHEN max(survey_publish_date) >= '2024-07-01' THEN 'test' ELSE 'train' END
            FROM surveys GROUP BY survey_id
        """
        actual = collect_rows(methods.classify_survey_method(spark, awkward_dir))
        assert_same_rows(
            [row[:3] for row in actual],
            collect_rows(run_sql(awkward_dir, expected_sql)),
        )
        assert {row[3] for row in actual} <= {
            row[1] for row in actual if row[2] == "train"
        }

    def test_held_out_labels_do_not_affect_predictions(self, spark, small_dir):
        surveys_df = read_table(spark, small_dir, "surveys")
        label_offset = F.when(F.col(PUBLISH_DATE_COL) >= forecast.CUTOFF, 50).otherwise(
            0
        )
        relabelled_df = surveys_df.withColumn(
            "method_id", F.col("method_id") + label_offset
        )
        assert_same_rows(
            *(
                collect_rows(methods.classify_methods(df).drop("method_id"))
                for df in (surveys_df, relabelled_df)
            )
        )

    def test_predicts_null_without_training_data(self, spark, tmp_path):
        data_dir = write_tables(tmp_path, surveys=[result(1, 1, 5.0, date(2025, 1, 1))])
        assert collect_rows(methods.classify_survey_method(spark, data_dir)) == [
            (1, 1, "test", None)
        ]


class TestClusters:
    @pytest.mark.parametrize("data", ["small_dir", "medium_dir"])
    def test_clusters_have_low_inertia_and_match_stored_summary(
        self, spark, request, data, tmp_path
    ):
        data_dir = request.getfixturevalue(data)
        results_pdf = run_sql(data_dir, statement("valid_results")).to_pandas()
        counts = (
            results_pdf.groupby("party_id")
            .size()
            .sort_values(ascending=False, kind="stable")
        )
        top_parties = list(counts.index[:10])
        pivoted_pdf = results_pdf.pivot(
            index="survey_id", columns="party_id", values="pct"
        )[top_parties]
        profiles = pivoted_pdf.dropna(how="all").fillna(0)

        assignments = clusters.cluster_party_landscapes(spark, data_dir, str(tmp_path))
        assignments = assignments.toPandas().set_index("survey_id").sort_index()
        assert list(assignments.index) == list(profiles.index)
        centroids = profiles.groupby(assignments["cluster_id"]).mean()
        assert list(centroids.index) == list(range(8))
        distances = np.linalg.norm(
            profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        )
        assigned_distances = distances[
            np.arange(len(assignments)), assignments["cluster_id"]
        ]
        assert assignments["distance"].to_numpy() == pytest.approx(
            assigned_distances, abs=1e-6
        )
        assert np.mean(assigned_distances == distances.min(axis=1)) >= 0.95
        assert (assigned_distances**2).sum() <= 0.65 * (
            (profiles - profiles.mean()) ** 2
        ).to_numpy().sum()

        stored = sorted(
            collect_rows(spark.read.parquet(f"{tmp_path}/models/landscapes"))
        )
        assert [row[1] for row in stored] == list(
            assignments.groupby("cluster_id").size()
        )
        assert all(row[2] == top_parties for row in stored)
        assert np.array([row[3] for row in stored]) == pytest.approx(
            centroids.to_numpy()
        )

    def test_clustering_is_independent_of_partitioning(self, spark, awkward_dir):
        surveys_df = read_table(spark, awkward_dir, "surveys")
        first_df, second_df = (
            clusters.cluster_surveys(df)[0]
            for df in (surveys_df, surveys_df.repartition(5))
        )
        assert_same_rows(collect_rows(first_df), collect_rows(second_df))

    def test_raises_when_clustering_does_not_converge(
        self, spark, small_dir, monkeypatch
    ):
        monkeypatch.setattr(clusters, "_MOST_STEPS", 2)
        with pytest.raises(ArithmeticError, match="did not converge"):
            clusters.cluster_party_landscapes(spark, small_dir)

    def test_fewer_profiles_than_clusters(self, spark, tmp_path):
        surveys = [
            result(survey_id, 1, 10.0 * (survey_id % 2)) for survey_id in range(6)
        ]
        assignments_df = clusters.cluster_party_landscapes(
            spark, write_tables(tmp_path, surveys=surveys)
        )
        profile_clusters = {
            (survey % 2, cluster, distance)
            for survey, cluster, distance in collect_rows(assignments_df)
        }
        assert len(profile_clusters) == 2 and {
            distance for *_, distance in profile_clusters
        } == {0.0}


class TestVoterFlows:
    def test_recovers_known_transition_rate(self, spark, tmp_path):
        """Party 1 loses 10% of its support to party 2 each week, while party 3 stays constant."""
        surveys = [
            result(-week, party, percent, date(2024, 1, 1) + timedelta(weeks=week))
            for week in range(30)
            for party, percent in {
                1: 60 * 0.9**week,
                2: 70 - 60 * 0.9**week,
                3: 30.0,
            }.items()
        ]
        flows_df = voter_flows.voter_flow_estimates(
            spark, write_tables(tmp_path, surveys=surveys * 2)
        )
        flows = {
            (row.from_party_id, row.to_party_id): row for row in flows_df.collect()
        }
        assert flows[1, 2].survey_pairs == 29
        assert flows[1, 2].transition_share == pytest.approx(0.1, abs=0.01)
        assert flows[1, 2].net_points == pytest.approx(60 * (1 - 0.9**29) / 29, abs=0.1)
        assert min(flows[party, party].transition_share for party in (2, 3)) > 0.99

    def test_detects_flow_to_new_party(self, spark, tmp_path):
        """Party 9 takes 20 points from party 1 in the last 20 of 1,000 surveys."""
        before = {1: 60.0, 2: 40.0}
        after = {1: 40.0, 2: 40.0, 9: 20.0}
        surveys = [
            result(survey_id, party, percent)
            for survey_id in range(1_000)
            for party, percent in (before if survey_id < 980 else after).items()
        ]
        flows_df = voter_flows.voter_flow_estimates(
            spark, write_tables(tmp_path, surveys=surveys)
        )
        gains_df = flows_df.where("net_points > 0").select(
            "from_party_id", "to_party_id", "net_points"
        )
        assert collect_rows(gains_df) == [(1, 9, pytest.approx(20 / 999, rel=0.1))]

    def test_raises_when_flows_do_not_converge(self, spark, awkward_dir, monkeypatch):
        monkeypatch.setattr(voter_flows, "_MOST_STEPS", 1)
        with pytest.raises(Exception, match="did not converge"):
            voter_flows.voter_flow_estimates(spark, awkward_dir).collect()

    def test_estimates_are_robust_to_sampling_error(self, spark, tmp_path):
        """Party 1 loses 1% of its support to party 2 per survey, with a sample size of 1,000."""
        rng, surveys = np.random.default_rng(12), []
        for survey_id in range(300):
            remaining_share = 0.6 * 0.99**survey_id
            votes = rng.multinomial(
                1_000, [remaining_share, 0.7 - remaining_share, 0.2, 0.1]
            )
            surveys += [
                result(survey_id, party, count / 10)
                for party, count in enumerate(votes, 1)
            ]
        flows_df = voter_flows.voter_flow_estimates(
            spark, write_tables(tmp_path, surveys=surveys)
        )
        shares = {row[1:3]: row[4] for row in collect_rows(flows_df)}
        assert shares[1, 2] == pytest.approx(0.01, abs=0.003)
        assert min(shares[party, party] for party in (1, 2, 3, 4)) > 0.95

    @pytest.mark.parametrize("data", ["awkward_dir", "small_dir"])
    def test_flows_conserve_total_support(self, spark, request, data):
        flows_pdf = voter_flows.voter_flow_estimates(
            spark, request.getfixturevalue(data)
        ).toPandas()
        assert flows_pdf["transition_share"].between(0, 1).all()
        outgoing_shares = flows_pdf.groupby(["parliament_id", "from_party_id"])[
            "transition_share"
        ].sum()
        assert outgoing_shares.to_numpy() == pytest.approx(1, abs=1e-6)
        totals = flows_pdf.groupby("parliament_id")[["flow_points", "net_points"]].sum()
        assert totals["flow_points"].to_numpy() == pytest.approx(100, abs=1e-5)
        assert totals["net_points"].to_numpy() == pytest.approx(0, abs=1e-5)
