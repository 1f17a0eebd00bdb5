"""K-means clustering of surveys by their vote shares for the main parties."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.analytics.estimates import SEED
from pollhouse.analytics.results import round_float_noise, valid_results
from pollhouse.functions.bit_sets import bit_mask, block_index
from pollhouse.lake import Lake
from pollhouse.schemas import PERCENT_COL
from pollhouse.scratch import materialize
from pollhouse.sources.tables import read_table, replace_table

CLUSTERS = 8
MAIN_PARTIES = 10

# K-means converges once no centroid moves more than this many percentage points in an iteration.
_CONVERGENCE_TOLERANCE = 0.05
_MOST_STEPS = 1_000


def get_main_parties(surveys: DataFrame, count: int = MAIN_PARTIES) -> list[int]:
    """Return the ids of the `count` parties with the most results, breaking ties by lowest id."""
    survey_id = F.col("survey_id")
    top_parties = (
        valid_results(surveys)
        .groupBy("party_id", block_index(survey_id))
        .agg(F.bit_or(bit_mask(survey_id)).alias("surveys"))
        .groupBy("party_id")
        .agg(F.sum(F.bit_count("surveys")).alias("results"))
        .orderBy(F.desc("results"), "party_id")
        .limit(count)
    )
    return [row["party_id"] for row in top_parties.collect()]


def cluster_surveys(
    surveys: DataFrame, n_clusters: int = CLUSTERS, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Return each survey's cluster and centroid distance, and each cluster's size and centroid."""
    parties = get_main_parties(surveys)
    percents = (
        F.max(F.when(F.col("party_id") == party, F.col(PERCENT_COL)))
        for party in parties
    )
    profile = F.array(*(F.coalesce(percent, F.lit(0.0)) for percent in percents))
    profiles = materialize(
        valid_results(surveys)
        .filter(F.col("party_id").isin(parties))
        .groupBy("survey_id")
        .agg(profile.cast("array<double>").alias("profile"))
    )
    if parties:
        assignments = _assign_clusters(profiles, n_clusters, seed)
    else:
        assignments = profiles.withColumn("cluster_id", F.lit(0))

    means = F.array(*(F.avg(F.col("profile")[i]) for i in range(len(parties))))
    centroids = materialize(
        assignments.groupBy("cluster_id").agg(
            F.count("*").alias("survey_count"),
            F.lit(parties).cast("array<bigint>").alias("party_ids"),
            means.cast("array<double>").alias("mean_profile"),
        )
    )
    diffs = (
        F.col("profile")[i] - F.col("mean_profile")[i] for i in range(len(parties))
    )
    distance = F.sqrt(sum((diff * diff for diff in diffs), F.lit(0.0)))
    members = assignments.join(centroids, "cluster_id")
    return (
        members.select(
            "survey_id", "cluster_id", round_float_noise(distance).alias("distance")
        ),
        centroids,
    )


def _assign_clusters(profiles: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    points = profiles.withColumn("features", array_to_vector("profile"))
    # Initial centroids are sampled by row position, so reproducibility requires fixed partitioning
    # and sort order.
    n_partitions = int(profiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_points = points.repartition(n_partitions, "survey_id").sortWithinPartitions(
        "survey_id"
    )
    model = KMeans(
        k=n_clusters, seed=seed, tol=_CONVERGENCE_TOLERANCE, maxIter=_MOST_STEPS
    ).fit(sorted_points)
    if model.summary.numIter >= _MOST_STEPS:
        raise ArithmeticError("The clusters did not converge")
    return model.setPredictionCol("cluster_id").transform(points)


def cluster_party_landscapes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group surveys into eight clusters by party vote share and write the centroids."""
    members, centroids = cluster_surveys(read_table(spark, data_dir, "surveys"))
    replace_table(centroids, Lake.at(spark, out_dir).folder("models/landscapes"))
    return members
