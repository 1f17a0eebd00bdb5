"""Joint estimation of monthly party support and polling house effects.

Each percentage is modelled as a support level (per parliament, party and month) plus a house effect
(per institute and party). The fit minimizes squared error with an L2 penalty on the house effects.
Given the levels, each house effect has a closed form in its institute's results. Substituting it
leaves a linear system in the levels alone, solved by the preconditioned conjugate gradient method.

The solver works on cells: the count and sum of an institute's results for one level. Cells are
grouped by institute and party once, and each iteration makes one pass over them. Only the level
vector is transferred between the driver and executors. Its length depends on the number of
parliaments, parties and months, not on the number of surveys.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.analytics.results import SERIES_KEYS, get_distinct_results, publish_month
from pollhouse.lake import Lake
from pollhouse.operators.frames import union_all
from pollhouse.schemas import PERCENT_COL, PUBLISH_DATE_COL
from pollhouse.scratch import materialize
from pollhouse.sources.tables import read_table, replace_table

PENALTY = 10.0

# Maximum absolute difference between any level or house effect and the exact solution.
TOLERANCE = 1e-5
# Caps the broadcast size. Allows for a century of 40 parliaments with 100 parties each.
MAX_LEVELS = 5_000_000
_MOST_STEPS = 10_000

_LEVEL_KEYS = [*SERIES_KEYS, "publish_month"]
_HOUSE_KEYS = ["institute_id", "party_id"]


def aggregate_result_cells(surveys: DataFrame) -> DataFrame:
    return (
        get_distinct_results(surveys, "parliament_id", "institute_id", PUBLISH_DATE_COL)
        .groupBy(*SERIES_KEYS, publish_month(), "institute_id")
        .agg(F.count("*").alias("results"), F.sum(PERCENT_COL).alias("total"))
    )


def fit_house_effects(
    cells: DataFrame, penalty: float = PENALTY, most_levels: int = MAX_LEVELS
) -> DataFrame:
    """Estimate the house effect (`lean`) per institute and party. `cells` is read repeatedly.

    Parties are independent, so if their combined level count exceeds `most_levels`, they are
    recursively split into two batches that are solved separately.
    """
    level_totals = cells.groupBy(*_LEVEL_KEYS).agg(
        F.sum("results").alias("n"), F.sum("total").alias("sum")
    )
    levels = level_totals.limit(most_levels + 1).toArrow()
    if levels.num_rows <= most_levels:
        return _fit_party_batch(
            cells, levels.sort_by([(k, "ascending") for k in _LEVEL_KEYS]), penalty
        )

    party_id = F.col("party_id")
    id_stats = F.min(party_id), F.percentile_approx(party_id, 0.5), F.max(party_id)
    min_id, median_id, max_id = level_totals.agg(*id_stats).first()
    if min_id == max_id:
        raise ValueError(
            f"Party {min_id} has over {most_levels} levels; look for stray ids"
        )
    is_lower_half = party_id <= max(min_id, min(median_id, max_id - 1))
    halves = cells.filter(is_lower_half), cells.filter(~is_lower_half)
    return union_all(
        materialize(fit_house_effects(half, penalty, most_levels)) for half in halves
    )


def compute_adjusted_levels(cells: DataFrame, house_effects: DataFrame) -> DataFrame:
    """Compute raw and house-effect-adjusted mean support per series and month."""
    result_count = F.sum("results")
    return (
        cells.join(house_effects, _HOUSE_KEYS)
        .groupBy(*_LEVEL_KEYS)
        .agg(
            result_count.alias("survey_count"),
            (F.sum("total") / result_count).alias("mean_percent"),
            (
                F.sum(F.col("total") - F.col("results") * F.col("lean")) / result_count
            ).alias("adjusted_percent"),
        )
    )


def _fit_party_batch(cells: DataFrame, levels: pa.Table, penalty: float) -> DataFrame:
    level_lookup = levels.select(_LEVEL_KEYS).append_column(
        "level", [np.arange(levels.num_rows)]
    )
    indexed_cells = cells.join(
        F.broadcast(cells.sparkSession.createDataFrame(level_lookup)), _LEVEL_KEYS
    )
    house_groups = materialize(
        indexed_cells.repartition(*_HOUSE_KEYS)
        .groupBy(*_HOUSE_KEYS)
        .agg(
            (F.sum("results") + penalty).cast("double").alias("weight"),
            F.sum("total").alias("total"),
            F.collect_list(F.struct("level", "results")).alias("cells"),
        )
    )

    counts = levels["n"].to_numpy()
    zeroed_groups = house_groups.withColumn("total", F.lit(0.0))

    def sum_by_level(df: DataFrame, *cols: Column | str) -> list[np.ndarray]:
        level_indices, *sums = (
            df.groupBy("level").agg(*map(F.sum, cols)).toArrow().columns
        )
        return [
            np.bincount(level_indices.to_numpy(), column.to_numpy(), len(counts))
            for column in sums
        ]

    def matvec(values: np.ndarray) -> np.ndarray:
        partial_sums = zeroed_groups.mapInArrow(
            partial(_sum_house_effects, values), "level bigint, leans double"
        )
        return counts * values + sum_by_level(partial_sums, "leans")[0]

    share = F.col("results") / F.col("weight")
    exploded_cells = house_groups.select("weight", "total", F.inline("cells"))
    row_sums, rhs_correction = sum_by_level(
        exploded_cells, share * penalty, share * F.col("total")
    )
    party_indices = np.unique(levels["party_id"].to_numpy(), return_inverse=True)[1]
    solution = _solve_conjugate_gradient(
        matvec,
        levels["sum"].to_numpy() - rhs_correction,
        row_sums,
        counts,
        party_indices,
    )

    def with_house_effects(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(_HOUSE_KEYS).append_column(
                "lean", pa.array(_estimate_house_effects(solution, batch))
            )

    return house_groups.mapInArrow(
        with_house_effects, "institute_id bigint, party_id bigint, lean double"
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    row_sums: np.ndarray,
    preconditioner: np.ndarray,
    party_indices: np.ndarray,
) -> np.ndarray:
    """Run preconditioned conjugate gradient for all parties at once, with per-party step sizes.

    The matrix is diagonally dominant, with each row's margin equal to its sum. The largest ratio of
    an absolute residual to its row sum therefore bounds the error of every value.
    """

    def ratio_by_party(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        numerator = np.bincount(party_indices, numerator)
        denominator = np.bincount(party_indices, denominator)
        return np.divide(
            numerator, denominator, out=np.zeros(len(numerator)), where=denominator > 0
        )[party_indices]

    values = ratio_by_party(rhs, row_sums)
    residual = rhs - values * row_sums
    direction = residual / preconditioner
    for _ in range(_MOST_STEPS):
        if (np.abs(residual) <= TOLERANCE * row_sums).all():
            return values
        product = matvec(direction)
        scaled_residual_sq = residual**2 / preconditioner
        step_size = ratio_by_party(scaled_residual_sq, direction * product)
        values = values + step_size * direction
        residual = residual - step_size * product
        direction = (
            residual / preconditioner
            + ratio_by_party(residual**2 / preconditioner, scaled_residual_sq)
            * direction
        )
    raise ArithmeticError("The levels did not converge")


def _flatten_cells(
    house_groups: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each cell's row index in the batch, level index and result count."""
    row_indices = np.repeat(
        np.arange(house_groups.num_rows),
        house_groups["cells"].value_lengths().to_numpy(),
    )
    return row_indices, *(
        column.to_numpy() for column in house_groups["cells"].flatten().flatten()
    )


def _estimate_house_effects(
    values: np.ndarray, house_groups: pa.RecordBatch
) -> np.ndarray:
    """Return the optimal house effects given the support levels in `values`."""
    row_indices, level_indices, counts = _flatten_cells(house_groups)
    residual_sums = house_groups["total"].to_numpy() - np.bincount(
        row_indices, counts * values[level_indices]
    )
    return residual_sums / house_groups["weight"].to_numpy()


def _sum_house_effects(
    values: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(len(values))
    for batch in batches:
        row_indices, level_indices, counts = _flatten_cells(batch)
        np.add.at(
            sums,
            level_indices,
            counts * _estimate_house_effects(values, batch)[row_indices],
        )
    nonzero_indices = np.flatnonzero(sums)
    yield pa.record_batch({"level": nonzero_indices, "leans": sums[nonzero_indices]})


def house_adjusted_trend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate monthly support adjusted for house effects, and write the house effects table."""
    cells = materialize(aggregate_result_cells(read_table(spark, data_dir, "surveys")))
    house_effects = replace_table(
        fit_house_effects(cells), Lake.at(spark, out_dir).folder("models/leans")
    )
    return compute_adjusted_levels(cells, house_effects)
