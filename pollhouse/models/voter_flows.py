"""Estimate voter flows between parties across consecutive surveys of a parliament.

Surveys report aggregate shares, not individual switches, so flows are inferred by ecological
regression. For each parliament, fit the transition matrix that best maps each survey's shares to
the next survey's, where row i holds the fraction of party i's support going to each party. Rows are
non-negative and sum to 1. Among similar fits, the one that moves the fewest voters is preferred.

Without correction, sampling error would look like half of all voters switching back and forth.
A change caused by noise is reversed by the next one, so reversals are used to estimate the noise
covariance, and that variation is attributed to retention. A flow is reported only if its evidence
also exceeds what the noise could produce by chance.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.analytics.results import filter_named_parties, valid_results
from pollhouse.functions.ballots import iter_ballot_matrices
from pollhouse.operators.frames import repartition_for_compute, all_not_null
from pollhouse.operators.ordered import ordered_groups
from pollhouse.schemas import OTHER_PARTIES_ID, PERCENT_COL, PUBLISH_DATE_COL
from pollhouse.scratch import materialize
from pollhouse.sources.tables import read_table

# Penalty per point of support moved, added to half the sum of squared errors. It is linear, so it
# favours direct flows over flows through a third party. The ridge term makes the solution unique.
TRANSITION_PENALTY = 1.0
_RIDGE_PENALTY = 1.0

# Number of standard errors subtracted from the evidence for each flow.
_STANDARD_ERRORS = 3

_MOST_STEPS = 500_000
_TOLERANCE = 1e-9

# Share vectors make rows wide, so use a smaller slice size than the default.
_SURVEYS_PER_SLICE = 4_000

_PARTY_PAIR_SCHEMA = "parliament_id bigint, from_party_id bigint, to_party_id bigint, survey_pairs bigint"
_SHARE_VECTOR_COLUMNS = ("before", "previous", "ballot")
_CROSS_PRODUCT_COLUMNS = ("alongside", "across", "reversals")


def compute_voter_flows(
    surveys: DataFrame, transition_penalty: float = TRANSITION_PENALTY
) -> DataFrame:
    """Estimate the voter flow for each parliament and ordered pair of parties.

    `transition_share` is the fraction of the source party's support that goes to the target party,
    and `flow_points` is the average flow between consecutive surveys in percentage points.
    `net_points` subtracts the reverse flow. `survey_pairs` is the number of consecutive survey
    pairs used. Party pairs with no flow in either direction are omitted.
    """
    share_vectors = materialize(_build_share_vectors(surveys))
    lagged_shares = (
        ordered_groups(
            share_vectors,
            ["parliament_id"],
            [PUBLISH_DATE_COL, "survey_id"],
            _SURVEYS_PER_SLICE,
        )
        .with_previous("previous", F.col("ballot"))
        .with_previous("before", F.col("previous"))
        .rows()
        .filter(all_not_null("previous"))
        .withColumn("before", F.coalesce("before", "previous"))
        .select("parliament_id", *_SHARE_VECTOR_COLUMNS)
    )
    products_schema = ", ".join(f"{name} double" for name in _CROSS_PRODUCT_COLUMNS)
    cross_products = (
        lagged_shares.mapInArrow(
            _sum_cross_products, f"{_PARTY_PAIR_SCHEMA}, {products_schema}"
        )
        .groupBy("parliament_id", "from_party_id", "to_party_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("survey_pairs", *_CROSS_PRODUCT_COLUMNS)
            )
        )
    )

    def estimate_group_flows(group: pa.Table) -> pa.Table:
        return _estimate_flows(group, transition_penalty)

    by_parliament = repartition_for_compute(cross_products, "parliament_id").groupBy(
        "parliament_id"
    )
    return by_parliament.applyInArrow(
        estimate_group_flows,
        f"{_PARTY_PAIR_SCHEMA}, transition_share double, flow_points double, net_points double",
    ).filter("transition_share > 0 OR net_points != 0")


def _build_share_vectors(surveys: DataFrame) -> DataFrame:
    """Build one share vector per survey, summing to 100, with any remainder under other parties."""
    named_shares = F.sort_array(
        F.collect_set(F.struct("party_id", F.col(PERCENT_COL).alias("value")))
    )
    named_total = F.aggregate(
        "named", F.lit(0.0), lambda acc, item: acc + item["value"]
    )
    total = F.greatest("listed", F.lit(100))
    other_share = F.struct(
        F.lit(OTHER_PARTIES_ID).cast("bigint").alias("party_id"),
        (total - F.col("listed")).alias("value"),
    )
    share_vector = F.transform(
        F.concat("named", F.array(other_share)),
        lambda item: item.withField("value", 100 * item["value"] / total),
    )
    return (
        valid_results(filter_named_parties(surveys), "parliament_id", PUBLISH_DATE_COL)
        .groupBy("parliament_id", PUBLISH_DATE_COL, "survey_id")
        .agg(named_shares.alias("named"))
        .withColumn("listed", named_total)
        .select(
            "parliament_id", PUBLISH_DATE_COL, "survey_id", share_vector.alias("ballot")
        )
    )


def _sum_cross_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum cross products of previous shares with themselves and current shares, and of changes."""
    for parliament_id, parties, matrices in iter_ballot_matrices(
        batches, _SHARE_VECTOR_COLUMNS
    ):
        lag2, lag1, current = map(np.nan_to_num, matrices)
        products = lag1.T @ lag1, lag1.T @ current, (lag2 - lag1).T @ (current - lag1)
        yield _matrices_to_record_batch(
            parliament_id,
            parties,
            len(lag1),
            dict(zip(_CROSS_PRODUCT_COLUMNS, products)),
        )


def _estimate_flows(cross_products: pa.Table, transition_penalty: float) -> pa.Table:
    parties, row_indices = np.unique(
        cross_products["from_party_id"].to_numpy(), return_inverse=True
    )
    col_indices = np.searchsorted(parties, cross_products["to_party_id"].to_numpy())
    matrices = np.zeros((len(_CROSS_PRODUCT_COLUMNS), len(parties), len(parties)))
    matrices[:, row_indices, col_indices] = [
        cross_products[name].to_numpy() for name in _CROSS_PRODUCT_COLUMNS
    ]
    gram, lagged_products, reversals = matrices

    # Every share vector includes the other-parties entry and sums to 100.
    num_pairs = cross_products["survey_pairs"].to_numpy().max()
    mean_support = gram.sum(axis=1, keepdims=True) / (100 * num_pairs)
    identity = np.eye(len(parties))
    noise_cov = _nearest_covariance(reversals)
    evidence = (
        lagged_products
        + noise_cov
        - _STANDARD_ERRORS * _transition_standard_errors(noise_cov, num_pairs)
    )
    transitions = _fit_transitions(
        gram + _RIDGE_PENALTY * identity,
        evidence + (_RIDGE_PENALTY + transition_penalty * mean_support) * identity,
    )
    flows = transitions * mean_support
    estimates = {
        "transition_share": transitions,
        "flow_points": flows,
        "net_points": flows - flows.T,
    }
    rounded = {name: matrix.round(9) + 0.0 for name, matrix in estimates.items()}
    return pa.table(
        _matrices_to_record_batch(
            cross_products["parliament_id"][0].as_py(), parties, num_pairs, rounded
        )
    )


def _nearest_covariance(matrix: np.ndarray) -> np.ndarray:
    """Return the symmetric part of a matrix with its negative eigenvalues clipped to zero."""
    eigenvalues, eigenvectors = np.linalg.eigh((matrix + matrix.T) / 2)
    return (eigenvectors * np.maximum(eigenvalues, 0)) @ eigenvectors.T


def _transition_standard_errors(noise_cov: np.ndarray, num_pairs: int) -> np.ndarray:
    """Derive standard errors of transition-versus-retention evidence from summed noise covariance."""
    variances = np.diag(noise_cov)
    diff_variances = np.maximum(variances[:, None] + variances - 2 * noise_cov, 0)
    return np.sqrt(variances[:, None] * diff_variances / num_pairs)


def _fit_transitions(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Fit a row-stochastic matrix by least squares, using accelerated projected gradient descent."""
    step_size = 1 / gram.sum(axis=1, keepdims=True)
    current = lookahead = np.eye(len(gram))
    momentum_steps = 0
    for _ in range(_MOST_STEPS):
        updated = _project_onto_simplex(
            lookahead - step_size * (gram @ lookahead - target)
        )
        if np.abs(updated - lookahead).max() < _TOLERANCE:
            return updated
        should_restart = (
            np.sum((lookahead - updated) * (updated - current) / step_size) > 0
        )
        momentum_steps = 0 if should_restart else momentum_steps + 1
        current, lookahead = updated, updated + momentum_steps / (
            momentum_steps + 3
        ) * (updated - current)
    raise ArithmeticError("The voter flows did not converge")


def _project_onto_simplex(matrix: np.ndarray) -> np.ndarray:
    """Project each row onto the probability simplex (non-negative vectors that sum to 1)."""
    cumulative_sums = np.cumsum(-np.sort(-matrix, axis=1), axis=1)
    threshold = ((cumulative_sums - 1) / np.arange(1, matrix.shape[1] + 1)).max(
        axis=1, keepdims=True
    )
    return np.maximum(matrix - threshold, 0)


def _matrices_to_record_batch(
    parliament_id: int,
    parties: np.ndarray,
    num_pairs: int,
    matrices: dict[str, np.ndarray],
) -> pa.RecordBatch:
    num_cells = len(parties) ** 2
    return pa.record_batch(
        {
            "parliament_id": np.full(num_cells, parliament_id),
            "from_party_id": np.repeat(parties, len(parties)),
            "to_party_id": np.tile(parties, len(parties)),
            "survey_pairs": np.full(num_cells, num_pairs),
            **{name: matrix.ravel() for name, matrix in matrices.items()},
        }
    )


def voter_flow_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how support moves from party to party between successive surveys of a parliament."""
    return compute_voter_flows(read_table(spark, data_dir, "surveys"))
