"""Outcome probabilities for each party if an election were held in a given month.

A party's vote share is modelled as its polling average plus an independent normal error, scaled to
the polling error at past elections. Probabilities are estimated by Monte Carlo simulation.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.analytics.elections import (
    PRIOR_MEAN_ERROR,
    compute_pre_election_errors,
    read_surveys_and_elections,
)
from pollhouse.analytics.estimates import SEED
from pollhouse.analytics.majorities import THRESHOLD
from pollhouse.analytics.results import (
    filter_named_parties,
    publish_month,
    summarize_series,
)
from pollhouse.operators.frames import repartition_for_compute

# Enough simulations to keep the standard error of each probability at or below 0.008.
NUM_SIMULATIONS = 4_096

_MAX_OUTCOMES_PER_BATCH = 1 << 20
_PROBABILITY_COLUMNS = ("entry_chance", "first_chance", "majority_chance")


def estimate_outcome_probabilities(
    surveys: DataFrame,
    election_results: DataFrame,
    threshold: float = THRESHOLD,
    seed: int = SEED,
) -> DataFrame:
    """Estimate entry, first-place and majority probabilities per parliament, month and party.

    A party has a majority if, alone or with one coalition partner, it wins over half the votes
    among the parties that reach the electoral threshold.
    """
    polling_error = F.col("miss")
    error_stddev = (
        compute_pre_election_errors(surveys, election_results)
        .agg(F.sqrt(F.avg(polling_error * polling_error)))
        .first()[0]
    )
    error_stddev = round(error_stddev or PRIOR_MEAN_ERROR, 12)
    group_keys = ["parliament_id", "publish_month"]
    means = summarize_series(filter_named_parties(surveys), publish_month()).select(
        *group_keys, "party_id", "mean_percent", F.lit(error_stddev).alias("spread")
    )

    def with_probabilities(parties: pa.Table) -> pa.Table:
        parties = parties.sort_by("party_id")
        probabilities = _simulate_probabilities(
            parties["mean_percent"].to_numpy(), error_stddev, threshold, seed
        )
        return pa.table(
            [*parties.columns, *probabilities],
            [*parties.column_names, *_PROBABILITY_COLUMNS],
        )

    schema = ", ".join(
        [
            means.schema.toNullable().toDDL(),
            *(f"{c} double" for c in _PROBABILITY_COLUMNS),
        ]
    )
    return (
        repartition_for_compute(means, *group_keys)
        .groupBy(*group_keys)
        .applyInArrow(with_probabilities, schema)
    )


def _simulate_probabilities(
    means: np.ndarray, error_stddev: float, threshold: float, seed: int
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    batch_size = max(1, _MAX_OUTCOMES_PER_BATCH // len(means))
    counts = np.zeros((len(_PROBABILITY_COLUMNS), len(means)))
    for offset in range(0, NUM_SIMULATIONS, batch_size):
        errors = rng.standard_normal(
            (len(means), min(batch_size, NUM_SIMULATIONS - offset)), np.float32
        )
        outcomes = means[:, None] + error_stddev * errors
        meets_threshold = outcomes >= threshold
        is_first = outcomes == outcomes.max(0)
        votes = outcomes * meets_threshold
        max_partner_votes = np.where(is_first, (votes * ~is_first).max(0), votes.max(0))
        has_majority = meets_threshold & (
            2 * (votes + max_partner_votes) > votes.sum(0)
        )
        counts += [meets_threshold.sum(1), is_first.sum(1), has_majority.sum(1)]
    return counts / NUM_SIMULATIONS


def election_outcome_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each party's monthly parliamentary entry, first-place and majority probabilities."""
    return estimate_outcome_probabilities(*read_surveys_and_elections(spark, data_dir))
