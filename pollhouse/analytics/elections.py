"""Poll accuracy and post-election swings, measured against official election results."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollhouse.analytics.majorities import THRESHOLD
from pollhouse.analytics.results import (
    SERIES_KEYS,
    get_distinct_results,
    filter_named_parties,
    publish_month,
    round_float_noise,
    valid_results,
)
from pollhouse.functions.periods import month_start
from pollhouse.lake import Lake
from pollhouse.operators.frames import union_all
from pollhouse.schemas import PERCENT_COL, PUBLISH_DATE_COL
from pollhouse.scratch import materialize
from pollhouse.sources.tables import read_table, replace_table

ELECTION_KEYS = ["parliament_id", "election_date"]

# Surveys published up to this many days before an election are evaluated against its results.
PRE_ELECTION_DAYS = 30
# Prior for institute ratings: this many pseudo-observations, each with a typical absolute error.
PRIOR_WEIGHT = 10
PRIOR_MEAN_ERROR = 2.0


def clean_election_results(election_results: DataFrame) -> DataFrame:
    """Keep distinct rows with a percent in [0, 100]. Elections with no valid rows are dropped."""
    return materialize(
        election_results.filter(F.col("official_percent").between(0, 100)).distinct()
    )


def compute_pre_election_errors(
    surveys: DataFrame, election_results: DataFrame, *required_cols: str
) -> DataFrame:
    """Compute the signed error (`miss`) of named parties' results shortly before each election."""
    return (
        valid_results(
            filter_named_parties(surveys),
            "parliament_id",
            PUBLISH_DATE_COL,
            *required_cols,
        )
        .join(election_results, SERIES_KEYS)
        .filter(
            F.datediff("election_date", PUBLISH_DATE_COL).between(1, PRE_ELECTION_DAYS)
        )
        .distinct()
        .withColumn("miss", F.col(PERCENT_COL) - F.col("official_percent"))
    )


def compute_last_poll_errors(
    surveys: DataFrame, election_results: DataFrame
) -> DataFrame:
    """Compute the errors and accuracy rank of each institute's last survey before each election."""
    group_keys = [*ELECTION_KEYS, "institute_id"]
    results = valid_results(
        filter_named_parties(surveys), "parliament_id", "institute_id", PUBLISH_DATE_COL
    )
    pre_election = _add_election_dates(results, election_results).filter(
        F.col("next_election").isNotNull()
    )
    pre_election = pre_election.withColumnRenamed(
        "next_election", "election_date"
    ).drop("last_election")
    last_surveys = pre_election.groupBy(*group_keys).agg(
        F.max(F.struct(PUBLISH_DATE_COL, "survey_id")).alias("last")
    )
    last_surveys = materialize(last_surveys.select(*group_keys, "last.*"))
    errors = materialize(
        pre_election.join(last_surveys, last_surveys.columns, "left_semi")
        .distinct()
        .join(election_results, [*ELECTION_KEYS, "party_id"], "left")
        .select(
            *group_keys,
            "party_id",
            "survey_id",
            F.datediff("election_date", PUBLISH_DATE_COL).alias("days_before"),
            F.col(PERCENT_COL).alias("poll_percent"),
            "official_percent",
            round_float_noise(F.col(PERCENT_COL) - F.col("official_percent")).alias(
                "error_points"
            ),
        )
    )
    mean_abs_error = F.col("mean_abs_error")
    rank = F.rank().over(
        Window.partitionBy(*ELECTION_KEYS).orderBy(mean_abs_error.asc_nulls_last())
    )
    ranking = (
        errors.groupBy(*group_keys)
        .agg(round_float_noise(F.avg(F.abs("error_points"))).alias("mean_abs_error"))
        .withColumn("place", F.when(mean_abs_error.isNotNull(), rank))
    )
    return errors.join(ranking, group_keys)


def compute_monthly_institute_means(surveys: DataFrame) -> DataFrame:
    """Compute each institute's mean percent (`voice`) per series and month."""
    return (
        get_distinct_results(surveys, "parliament_id", "institute_id", PUBLISH_DATE_COL)
        .groupBy(*SERIES_KEYS, publish_month(), "institute_id")
        .agg(F.avg(PERCENT_COL).alias("voice"))
    )


def compute_institute_ratings(
    surveys: DataFrame, election_results: DataFrame, monthly_means: DataFrame
) -> DataFrame:
    """Compute each institute's smoothed mean absolute error to date (`rating`) per active month."""
    effective_month = F.add_months(month_start("election_date"), 1).alias(
        "publish_month"
    )
    errors = compute_pre_election_errors(surveys, election_results, "institute_id")
    events = union_all(
        [errors.select("institute_id", effective_month, "miss"), monthly_means]
    )
    monthly_stats = events.groupBy("institute_id", "publish_month").agg(
        F.count("voice").alias("voices"),
        F.count("miss").alias("misses"),
        F.zeroifnull(F.sum(F.abs("miss"))).alias("points"),
    )
    cumulative_window = Window.partitionBy("institute_id").orderBy("publish_month")
    error_count = F.sum("misses").over(cumulative_window)
    total_error = F.sum("points").over(cumulative_window)
    rating = (PRIOR_WEIGHT * PRIOR_MEAN_ERROR + total_error) / (
        PRIOR_WEIGHT + error_count
    )
    ratings = monthly_stats.withColumns(
        {"miss_count": error_count, "rating": rating}
    ).filter(F.col("voices") > 0)
    return ratings.select("institute_id", "publish_month", "miss_count", "rating")


def compute_swings(
    surveys: DataFrame, election_results: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Compare each party's monthly mean with its official result in the preceding election."""
    month_keys = [*ELECTION_KEYS, "publish_month"]
    results = get_distinct_results(
        filter_named_parties(surveys), "parliament_id", PUBLISH_DATE_COL
    )
    with_election = _add_election_dates(results, election_results).withColumnRenamed(
        "last_election", "election_date"
    )
    monthly_means = materialize(
        with_election.filter(F.col("election_date").isNotNull())
        .groupBy(*ELECTION_KEYS, publish_month(), "party_id")
        .agg(F.count("*").alias("survey_count"), F.avg(PERCENT_COL).alias("mean"))
    )
    baseline = (
        monthly_means.select(*month_keys)
        .distinct()
        .join(filter_named_parties(election_results), ELECTION_KEYS)
    )
    meets_threshold = round_float_noise("mean") >= threshold
    met_at_election = F.col("official_percent") >= threshold
    threshold_status = (
        F.when(F.isnull("mean"), "unpolled")
        .when(meets_threshold & met_at_election, "stays_in")
        .when(meets_threshold, "enters")
        .when(met_at_election, "drops_out")
        .otherwise("stays_out")
    )
    return monthly_means.join(baseline, [*month_keys, "party_id"], "full").select(
        *month_keys,
        "party_id",
        F.zeroifnull("survey_count").alias("survey_count"),
        round_float_noise("mean").alias("mean_percent"),
        "official_percent",
        round_float_noise(F.col("mean") - F.col("official_percent")).alias(
            "swing_points"
        ),
        threshold_status.alias("standing"),
    )


def _add_election_dates(results: DataFrame, election_results: DataFrame) -> DataFrame:
    """Add `last_election` (on or before the publish date) and `next_election` to each result.

    Either may be null. Results for parliaments with no elections are dropped.
    """
    election_date = F.col("election_date")
    date_window = Window.partitionBy("parliament_id").orderBy("day")
    # A null sentinel date marks the start of the term before the first election.
    term_starts = election_results.select(
        "parliament_id", F.explode(F.array(F.lit(None), election_date)).alias("day")
    )
    terms = term_starts.distinct().select(
        "parliament_id",
        F.col("day").alias("last_election"),
        F.lead("day").over(date_window).alias("next_election"),
    )
    on_or_after_start = F.isnull("last_election") | (
        F.col("last_election") <= F.col(PUBLISH_DATE_COL)
    )
    before_end = F.isnull("next_election") | (
        F.col(PUBLISH_DATE_COL) < F.col("next_election")
    )
    return results.join(materialize(terms), "parliament_id").filter(
        on_or_after_start & before_end
    )


def read_surveys_and_elections(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the surveys fact table and the cleaned election results."""
    election_results = clean_election_results(
        read_table(spark, data_dir, "election_results")
    )
    return read_table(spark, data_dir, "surveys"), election_results


def election_poll_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank institutes by the accuracy of their last survey before each election."""
    return compute_last_poll_errors(*read_surveys_and_elections(spark, data_dir))


def track_record_poll_average(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Weight the monthly poll average by each institute's accuracy in earlier elections."""
    surveys, election_results = read_surveys_and_elections(spark, data_dir)
    monthly_means = materialize(compute_monthly_institute_means(surveys))
    folder = Lake.at(spark, out_dir).folder("models/ratings")
    ratings = replace_table(
        compute_institute_ratings(surveys, election_results, monthly_means), folder
    )
    weight = 1 / (F.col("rating") * F.col("rating"))
    return (
        monthly_means.join(ratings, ["institute_id", "publish_month"])
        .groupBy(*SERIES_KEYS, "publish_month")
        .agg(
            F.count("*").alias("institute_count"),
            F.count_if(F.col("miss_count") > 0).alias("rated_count"),
            F.avg("voice").alias("mean_percent"),
            (F.sum(F.col("voice") * weight) / F.sum(weight)).alias("weighted_percent"),
        )
    )


def swing_since_last_election(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report swings since the last election and which parties would enter or leave parliament."""
    return compute_swings(*read_surveys_and_elections(spark, data_dir))
