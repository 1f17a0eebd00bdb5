"""Time series analyses of party support.

Results are aggregated to one row per day, week or month before window functions are applied, so
window partition size is bounded by the date range rather than the number of results in a series.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollhouse.analytics.results import (
    SERIES_KEYS,
    get_distinct_results,
    publish_month,
    publish_week,
    publish_year,
    summarize_series,
    round_float_noise,
    get_results_with_sample_size,
    valid_results,
    weighted_aggregates,
)
from pollhouse.functions.periods import date_range, quarter_start
from pollhouse.operators.coverage import build_coverage_blocks, with_coverage
from pollhouse.operators.ordered import ordered_groups
from pollhouse.operators.star import left_star_join
from pollhouse.schemas import PERCENT_COL, PUBLISH_DATE_COL, RESULT_KEY
from pollhouse.sources.tables import read_table

ROLLING_DAYS = 30


def compute_monthly_trend(
    surveys: DataFrame, parliaments: DataFrame, parties: DataFrame
) -> DataFrame:
    """Summarize results per series and month, and join the parliament and party abbreviations."""
    monthly_stats = summarize_series(surveys, publish_month())
    group_keys = [*SERIES_KEYS, "publish_month"]
    return left_star_join(
        monthly_stats, {"parliament_id": parliaments, "party_id": parties}
    ).select(
        *group_keys,
        "parliament_shortcut",
        "party_shortcut",
        *monthly_stats.drop(*group_keys).columns,
    )


def compute_quarterly_support(surveys: DataFrame) -> DataFrame:
    """Compute the sample-size-weighted and unweighted means per series and quarter."""
    return (
        get_results_with_sample_size(surveys)
        .distinct()
        .groupBy(*SERIES_KEYS, quarter_start(PUBLISH_DATE_COL).alias("publish_quarter"))
        .agg(*weighted_aggregates(), F.avg(PERCENT_COL).alias("mean_percent"))
    )


def compute_changes_since_previous(surveys: DataFrame) -> DataFrame:
    """Compare each result with the previous one for the same institute, party and parliament."""
    results = get_distinct_results(
        surveys, "parliament_id", "institute_id", PUBLISH_DATE_COL
    )
    results_with_previous = (
        ordered_groups(
            results, [*SERIES_KEYS, "institute_id"], [PUBLISH_DATE_COL, "survey_id"]
        )
        .with_previous("previous", F.struct("survey_id", PUBLISH_DATE_COL, PERCENT_COL))
        .rows()
    )
    previous = F.col("previous")
    return results_with_previous.select(
        *RESULT_KEY,
        "parliament_id",
        "institute_id",
        PUBLISH_DATE_COL,
        PERCENT_COL,
        previous["survey_id"].alias("previous_survey_id"),
        F.datediff(PUBLISH_DATE_COL, previous[PUBLISH_DATE_COL]).alias("days_since"),
        round_float_noise(F.col(PERCENT_COL) - previous[PERCENT_COL]).alias(
            "change_points"
        ),
    )


def compute_rolling_average(
    surveys: DataFrame, window_days: int = ROLLING_DAYS
) -> DataFrame:
    """Compute statistics over the trailing `window_days` for each series and day with a result."""
    day = F.col(PUBLISH_DATE_COL)
    # An institute is counted for `window_days` days, starting on each result's publish date.
    institute_intervals = valid_results(
        surveys, "parliament_id", "institute_id", PUBLISH_DATE_COL
    ).withColumns({"first_day": day, "last_day": F.date_add(day, window_days - 1)})
    institute_coverage = build_coverage_blocks(
        institute_intervals, SERIES_KEYS, "institute_id", "institute_count"
    )
    rolling_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy("day_number")
        .rangeBetween(1 - window_days, 0)
    )
    rolling_count = F.sum("survey_count").over(rolling_window)
    percent_stats = {
        "mean_percent": F.sum("total").over(rolling_window) / rolling_count,
        "min_percent": F.min("min_percent").over(rolling_window),
        "max_percent": F.max("max_percent").over(rolling_window),
    }
    daily_total = F.col("mean_percent") * F.col("survey_count")
    rolling_stats = (
        summarize_series(surveys, day)
        .withColumns({"day_number": F.unix_date(day), "total": daily_total})
        .withColumns({"survey_count": rolling_count, **percent_stats})
    )
    return with_coverage(rolling_stats, PUBLISH_DATE_COL, institute_coverage).select(
        *SERIES_KEYS,
        PUBLISH_DATE_COL,
        "survey_count",
        "institute_count",
        *percent_stats,
    )


def fill_weekly_gaps(surveys: DataFrame) -> DataFrame:
    """Fill missing weeks in each series with forward-filled and linearly interpolated means."""
    week_window = Window.partitionBy(*SERIES_KEYS).orderBy("week_start")
    observed = summarize_series(surveys, publish_week()).withColumns(
        {
            "next_week": F.coalesce(
                F.lead("week_start").over(week_window), F.date_add("week_start", 7)
            ),
            "next_mean": F.coalesce(
                F.lead("mean_percent").over(week_window), "mean_percent"
            ),
        }
    )
    week_range = date_range("week_start", F.date_sub("next_week", 7), step=7)
    mean = F.col("mean_percent")
    gap_fraction = F.datediff("week", "week_start") / F.datediff(
        "next_week", "week_start"
    )
    return observed.withColumn("week", F.explode(week_range)).select(
        *SERIES_KEYS,
        F.col("week").alias("week_start"),
        F.when(gap_fraction == 0, F.col("survey_count"))
        .otherwise(0)
        .alias("survey_count"),
        mean.alias("carried_percent"),
        (mean + (F.col("next_mean") - mean) * gap_fraction).alias(
            "interpolated_percent"
        ),
    )


def compute_year_over_year_changes(surveys: DataFrame) -> DataFrame:
    """Compare each series' monthly mean with its mean exactly twelve months earlier."""
    month = F.col("publish_month")
    prior_year_window = (
        Window.partitionBy(*SERIES_KEYS, F.month(month))
        .orderBy(F.year(month))
        .rangeBetween(-1, -1)
    )
    return (
        summarize_series(surveys, publish_month())
        .select(*SERIES_KEYS, month, "mean_percent")
        .withColumn("year_ago_percent", F.max("mean_percent").over(prior_year_window))
        .withColumn(
            "change_points",
            round_float_noise(F.col("mean_percent") - F.col("year_ago_percent")),
        )
    )


def fit_trend_lines(surveys: DataFrame) -> DataFrame:
    """Fit a least-squares line for each series and year with at least three distinct days."""
    day = F.dayofyear(PUBLISH_DATE_COL) - 1
    min_day, max_day = F.min(day), F.max(day)
    # Expanded form of sum((day - min_day) * (max_day - day)), which is positive only if some day
    # lies strictly between the two. Unlike a distinct count of days, it needs no extra shuffle.
    interior_day_score = (
        (min_day + max_day) * F.sum(day)
        - F.sum(day * day)
        - F.count("*") * min_day * max_day
    )
    fits = (
        get_distinct_results(surveys, "parliament_id", PUBLISH_DATE_COL)
        .groupBy(*SERIES_KEYS, publish_year())
        .agg(
            F.count("*").alias("survey_count"),
            (interior_day_score > 0).alias("has_third_day"),
            F.regr_slope(PERCENT_COL, day).alias("slope"),
            F.avg(PERCENT_COL).alias("mean"),
            (max_day - F.avg(day)).alias("days_after_middle"),
        )
    )
    slope = F.col("slope")
    return fits.filter("has_third_day").select(
        *SERIES_KEYS,
        "publish_year",
        "survey_count",
        round_float_noise(30 * slope).alias("points_per_30_days"),
        round_float_noise(F.col("mean") + slope * F.col("days_after_middle")).alias(
            "last_fitted_percent"
        ),
    )


def monthly_party_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each party's mean, minimum and maximum result per parliament and month."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("surveys", "parliaments", "parties")
    )
    return compute_monthly_trend(*tables)


def weighted_party_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly party support, weighting each survey by its sample size."""
    return compute_quarterly_support(read_table(spark, data_dir, "surveys"))


def change_since_previous_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show gains and losses against the same institute's previous survey."""
    return compute_changes_since_previous(read_table(spark, data_dir, "surveys"))


def rolling_poll_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each party's trailing 30-day poll average for every day with a result."""
    return compute_rolling_average(read_table(spark, data_dir, "surveys"))


def gap_filled_weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled weekly series per parliament and party for charting."""
    return fill_weekly_gaps(read_table(spark, data_dir, "surveys"))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each party's monthly support with the same month a year earlier."""
    return compute_year_over_year_changes(read_table(spark, data_dir, "surveys"))


def party_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend per party, parliament and year to show which parties are gaining."""
    return fit_trend_lines(read_table(spark, data_dir, "surveys"))
