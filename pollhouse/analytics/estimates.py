"""Approximate analytics using sketches, sampling and bootstrapping, where estimates suffice."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.analytics.results import (
    SERIES_KEYS,
    get_distinct_results,
    publish_year,
    round_float_noise,
)
from pollhouse.lake import Lake
from pollhouse.operators.frames import (
    repartition_for_compute,
    distinct_semi_join,
    all_not_null,
)
from pollhouse.operators.ordered import ordered_groups
from pollhouse.schemas import PERCENT_COL, PUBLISH_DATE_COL, RESULT_KEY
from pollhouse.scratch import materialize
from pollhouse.sources.tables import read_table, replace_table

SEED = 20_250_220

# Sketches with 2^14 registers have a standard error of 0.8%.
SKETCH_BITS = 14
_SKETCH_COLUMNS = {
    "surveys": "survey_id",
    "institutes": "institute_id",
    "taskers": "tasker_id",
}

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# An approximate quantile's rank error is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 1_000

MIN_PAIR_SHARE = 0.005
RESAMPLES = 256
_VALUES_PER_BLOCK = 4_096


def build_coverage_sketches(surveys: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of each id column per parliament and year."""
    # A survey's rows are co-located, so pre-aggregating shrinks the input tenfold before sketching.
    per_survey = (
        surveys.filter(all_not_null("parliament_id", PUBLISH_DATE_COL))
        .groupBy("parliament_id", publish_year(), *_SKETCH_COLUMNS.values())
        .count()
    )
    return per_survey.groupBy("parliament_id", "publish_year").agg(
        F.sum("count").alias("row_count"),
        *(
            F.hll_sketch_agg(id_col, SKETCH_BITS).alias(name)
            for name, id_col in _SKETCH_COLUMNS.items()
        ),
    )


def estimate_coverage_totals(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts overall (depth 0), by parliament (1) and by parliament and year (2).

    Sketches from multiple loads can be unioned; ids that appear in several loads are counted once.
    """
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in _SKETCH_COLUMNS
    )
    totals = sketches.rollup("parliament_id", "publish_year").agg(
        (2 - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("row_count").alias("row_count"),
        *estimates,
    )
    return totals.select("depth", *totals.drop("depth").columns)


def estimate_result_quantiles(surveys: DataFrame) -> DataFrame:
    """Compute the exact minimum and maximum and five approximate quantiles for each series."""
    estimates = F.percentile_approx(
        PERCENT_COL, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        get_distinct_results(surveys, "parliament_id")
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("result_count"),
            F.min(PERCENT_COL).alias("min_percent"),
            F.max(PERCENT_COL).alias("max_percent"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def find_frequent_pairs(
    surveys: DataFrame, min_share: float = MIN_PAIR_SHARE
) -> DataFrame:
    """Find institute-tasker pairs that account for at least `min_share` of the rows with both ids.

    The counts are exact. Each task shuffles one partial count per pair, whereas a frequent-items
    sketch would require a single task to merge every task's sketch.
    """
    pair_keys = ["institute_id", "tasker_id"]
    valid_rows = surveys.filter(all_not_null(*pair_keys))
    return (
        valid_rows.groupBy(*pair_keys)
        .agg(F.count("*").alias("approx_rows"))
        .withColumn("total_rows", valid_rows.select(F.count("*")).scalar())
        .filter(F.col("approx_rows") / F.col("total_rows") >= min_share)
    )


def stratified_sample(
    surveys: DataFrame, one_in: int = 10, seed: int = SEED
) -> DataFrame:
    """Sample one in every `one_in` surveys per parliament, rounding the sample size up.

    Returns all distinct rows of the sampled surveys with their sample weight. The surveys with the
    lowest hashes are selected, so the sample does not depend on row order.
    """
    hashed_surveys = materialize(
        surveys.groupBy("survey_id")
        .agg(F.min("parliament_id").alias("stratum_id"))
        .withColumn("lot", F.xxhash64(F.lit(seed), "survey_id"))
    )
    sample_size = F.ceil(F.col("surveys") / one_in)
    sampled_surveys = materialize(
        ordered_groups(hashed_surveys, ["stratum_id"], ["lot", "survey_id"])
        .with_running_total("place", F.lit(1))
        .with_total("surveys", F.lit(1))
        .rows()
        .filter(F.col("place") <= sample_size)
        .select(
            "survey_id",
            "stratum_id",
            (F.col("surveys") / sample_size).alias("sample_weight"),
        )
    )
    results = surveys.select(*RESULT_KEY, PERCENT_COL, PUBLISH_DATE_COL)
    return distinct_semi_join(results, sampled_surveys, "survey_id").join(
        sampled_surveys, "survey_id"
    )


def bootstrap_intervals(
    surveys: DataFrame,
    resamples: int = RESAMPLES,
    fewest_results: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Compute the mean and its 95% percentile bootstrap confidence interval per series and year.

    Uses the Poisson bootstrap: each result gets a Poisson(1) weight in each resample, so blocks of
    a group can be resampled independently. A percent value that occurs n times needs only one
    Poisson(n) draw, so the cost scales with the number of distinct values rather than results.
    """
    group_keys = [*SERIES_KEYS, "publish_year"]
    value_counts = materialize(
        get_distinct_results(surveys, "parliament_id", PUBLISH_DATE_COL)
        .groupBy(*SERIES_KEYS, publish_year(), PERCENT_COL)
        .count()
    )
    blocks = (
        ordered_groups(value_counts, group_keys, [PERCENT_COL])
        .with_running_total("place", F.lit(1))
        .with_total("results", F.col("count"))
        .rows()
        .filter(F.col("results") >= fewest_results)
        .groupBy(
            *group_keys, F.floor(F.col("place") / _VALUES_PER_BLOCK).alias("block")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct(PERCENT_COL, "count"))).alias("counts")
        )
        .select(
            *group_keys,
            F.xxhash64(F.lit(seed), *group_keys, "block").alias("seed"),
            "counts",
        )
    )
    resampled_blocks = repartition_for_compute(blocks, "seed").mapInArrow(
        partial(_resample_blocks, resamples=resamples),
        f"{blocks.select(*group_keys).schema.toDDL()}, resample bigint, taken bigint, total double",
    )
    intervals = (
        resampled_blocks.groupBy(*group_keys, "resample")
        .agg(F.try_divide(F.sum("total"), F.sum("taken")).alias("mean"))
        .groupBy(*group_keys)
        .agg(F.percentile("mean", [0.025, 0.975]).alias("band"))
    )
    observed_stats = value_counts.groupBy(*group_keys).agg(
        F.sum("count").alias("survey_count"),
        (F.sum(F.col(PERCENT_COL) * F.col("count")) / F.sum("count")).alias(
            "mean_percent"
        ),
        F.min(PERCENT_COL).alias("least"),
        F.max(PERCENT_COL).alias("greatest"),
    )
    bounds = (
        F.least(
            F.greatest(round_float_noise(F.col("band")[i]), "least"), "greatest"
        ).alias(name)
        for i, name in enumerate(["low_percent", "high_percent"])
    )
    return observed_stats.join(intervals, group_keys).select(
        *group_keys, "survey_count", "mean_percent", *bounds
    )


def _resample_blocks(
    batches: Iterator[pa.RecordBatch], resamples: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sample_sizes = np.empty((batch.num_rows, resamples), np.int64)
        totals = np.empty((batch.num_rows, resamples))
        seeds = batch["seed"].to_numpy().view(np.uint64)
        for row, block in enumerate(batch["counts"]):
            percents, counts = (field.to_numpy() for field in block.values.flatten())
            draws = np.random.default_rng(seeds[row]).poisson(
                counts, (resamples, len(counts))
            )
            sample_sizes[row], totals[row] = draws.sum(axis=1), (draws * percents).sum(
                axis=1
            )
        row_indices, resample_ids = np.indices(sample_sizes.shape).reshape(2, -1)
        groups = batch.drop_columns(["seed", "counts"]).take(row_indices)
        yield pa.record_batch(
            [*groups.columns, resample_ids, sample_sizes.ravel(), totals.ravel()],
            [*groups.column_names, "resample", "taken", "total"],
        )


def approx_distinct_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct survey, institute and tasker counts from persisted HyperLogLog sketches."""
    sketches = build_coverage_sketches(read_table(spark, data_dir, "surveys"))
    folder = Lake.at(spark, out_dir).folder("summaries/coverage")
    return estimate_coverage_totals(replace_table(sketches, folder))


def approx_result_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each party's results per parliament, for box plots."""
    return estimate_result_quantiles(read_table(spark, data_dir, "surveys"))


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent institute-tasker pairs in the fact table."""
    return find_frequent_pairs(read_table(spark, data_dir, "surveys"))


def sample_surveys_by_parliament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 10% sample of each parliament's surveys, keeping each survey intact."""
    return stratified_sample(read_table(spark, data_dir, "surveys"))


def bootstrap_support_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each party's yearly mean."""
    return bootstrap_intervals(read_table(spark, data_dir, "surveys"))
