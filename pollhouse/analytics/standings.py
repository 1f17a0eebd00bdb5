"""Party rankings: current standings, per-survey leads and lead streaks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollhouse.analytics.results import (
    SERIES_KEYS,
    Z_95,
    get_distinct_results,
    filter_named_parties,
    publish_week,
    summarize_series,
    round_float_noise,
    valid_results,
)
from pollhouse.operators.frames import all_not_null, get_latest_per_key
from pollhouse.schemas import PERCENT_COL, PUBLISH_DATE_COL, SAMPLE_SIZE_COL
from pollhouse.sources.tables import read_table

RECENT_DAYS = 90

_RECENCY_COLUMNS = [PUBLISH_DATE_COL, "survey_id"]


def get_latest_surveys(surveys: DataFrame, institutes: DataFrame) -> DataFrame:
    """Return the latest survey's rows per institute and parliament, without validating results."""
    group_keys = ["institute_id", "parliament_id"]
    columns = [
        *group_keys,
        "party_id",
        "survey_id",
        PUBLISH_DATE_COL,
        PERCENT_COL,
        SAMPLE_SIZE_COL,
    ]
    dated_surveys = surveys.filter(all_not_null(*group_keys, PUBLISH_DATE_COL)).select(
        *columns
    )
    recency_window = Window.partitionBy(*group_keys).orderBy(
        *map(F.desc, _RECENCY_COLUMNS)
    )
    return (
        get_latest_per_key(dated_surveys, [*group_keys, "party_id"], _RECENCY_COLUMNS)
        .withColumn("age", F.rank().over(recency_window))
        .filter(F.col("age") == 1)
        .join(institutes, "institute_id", "left")
        .select(*columns, "institute_name")
    )


def compute_standings(
    surveys: DataFrame, parties: DataFrame, lookback_days: int = RECENT_DAYS
) -> DataFrame:
    """Rank parties per parliament by the mean of each institute's latest result.

    Only results within `lookback_days` of the parliament's most recent result are included.
    """
    results = valid_results(surveys, "parliament_id", "institute_id", PUBLISH_DATE_COL)
    daily_totals = (
        get_latest_per_key(results, [*SERIES_KEYS, "institute_id"], _RECENCY_COLUMNS)
        .groupBy(*SERIES_KEYS, PUBLISH_DATE_COL)
        .agg(F.count("*").alias("voices"), F.sum(PERCENT_COL).alias("total"))
    )
    parliament_window = Window.partitionBy("parliament_id")
    standings = (
        daily_totals.withColumn(
            "as_of", F.max(PUBLISH_DATE_COL).over(parliament_window)
        )
        .filter(F.datediff("as_of", PUBLISH_DATE_COL) < lookback_days)
        .groupBy(*SERIES_KEYS, "as_of")
        .agg(
            F.sum("voices").alias("institute_count"),
            (F.sum("total") / F.sum("voices")).alias("mean_percent"),
        )
        .withColumn(
            "place",
            F.rank().over(
                parliament_window.orderBy(round_float_noise("mean_percent").desc())
            ),
        )
    )
    return standings.join(parties, "party_id", "left").select(
        *standings.columns, "party_shortcut"
    )


def compute_leads(surveys: DataFrame) -> DataFrame:
    """Return each survey's top two parties, the lead, and the lead's 95% margin of error."""
    rank_window = Window.partitionBy("survey_id").orderBy(
        F.desc(PERCENT_COL), "party_id"
    )
    is_leader = F.col("place") == 1
    is_runner_up = F.col("place") == 2
    top_two = (
        get_distinct_results(filter_named_parties(surveys), also=[SAMPLE_SIZE_COL])
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= 2)
        .groupBy("survey_id")
        .agg(
            F.max(F.when(is_leader, F.col("party_id"))).alias("leader_id"),
            F.max(F.when(is_runner_up, F.col("party_id"))).alias("runner_up_id"),
            F.max(
                F.when(is_leader & (F.col(SAMPLE_SIZE_COL) > 0), F.col(SAMPLE_SIZE_COL))
            ).alias("asked"),
            F.sum(PERCENT_COL).alias("together"),
            (F.max(PERCENT_COL) - F.min(PERCENT_COL)).alias("lead"),
        )
    )
    lead = F.col("lead")
    margin = Z_95 * F.sqrt((100 * F.col("together") - lead * lead) / F.col("asked"))
    return top_two.filter(all_not_null("runner_up_id")).select(
        "survey_id",
        "leader_id",
        "runner_up_id",
        round_float_noise(lead).alias("lead_points"),
        margin.alias("margin_points"),
        (round_float_noise(lead) > margin).alias("clear_lead"),
    )


def find_lead_streaks(surveys: DataFrame) -> DataFrame:
    """Find streaks of weeks in which the same party had the highest mean, per parliament."""
    sort_key = F.struct(-round_float_noise("mean_percent"), "party_id")
    leaders = (
        summarize_series(filter_named_parties(surveys), publish_week())
        .groupBy("parliament_id", "week_start")
        .agg(F.min_by("party_id", sort_key).alias("party_id"))
    )
    week_window = Window.partitionBy("parliament_id").orderBy("week_start")
    leader_changed = ~F.col("party_id").eqNullSafe(F.col("before"))
    return (
        leaders.withColumn("before", F.lag("party_id").over(week_window))
        .withColumn(
            "first_week",
            F.max(F.when(leader_changed, F.col("week_start"))).over(week_window),
        )
        .groupBy("parliament_id", "first_week")
        .agg(
            F.max("week_start").alias("last_week"),
            F.max("party_id").alias("party_id"),
            F.count("*").alias("week_count"),
            F.max(F.when(leader_changed, F.col("before"))).alias("previous_party_id"),
        )
    )


def latest_survey_per_institute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the results of each institute's most recent survey for each parliament."""
    surveys = read_table(spark, data_dir, "surveys")
    return get_latest_surveys(surveys, read_table(spark, data_dir, "institutes"))


def current_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the parties in each parliament by recent results, weighting institutes equally."""
    return compute_standings(
        read_table(spark, data_dir, "surveys"), read_table(spark, data_dir, "parties")
    )


def survey_lead_and_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each survey's leading party and whether its lead exceeds the margin of error."""
    return compute_leads(read_table(spark, data_dir, "surveys"))


def leadership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when the leading party changed in each parliament and how long each lead lasted."""
    return find_lead_streaks(read_table(spark, data_dir, "surveys"))
