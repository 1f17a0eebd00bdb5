"""Comparisons of results across institutes, methods and surveys, and against national polls."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollhouse.analytics.results import (
    SERIES_KEYS,
    Z_95,
    get_distinct_results,
    publish_month,
    publish_year,
    round_float_noise,
    valid_results,
)
from pollhouse.functions.periods import date_range, quarter_start
from pollhouse.operators.ordered import exact_medians, ordered_groups
from pollhouse.schemas import (
    NATIONAL_SHORTCUT,
    PERCENT_COL,
    PUBLISH_DATE_COL,
    RESULT_KEY,
    SAMPLE_SIZE_COL,
)
from pollhouse.scratch import materialize
from pollhouse.sources.tables import read_table

NATIONAL_LOOKBACK_DAYS = 30

# Within this many days, changes in true support are assumed small relative to sampling error.
MAX_GAP_DAYS = 14

# Scale factor and outlier threshold for the Iglewicz-Hoaglin modified z-score.
MODIFIED_Z_SCALE = 0.6745
OUTLIER_THRESHOLD = 3.5
MIN_GROUP_SIZE = 5
MIN_DEVIATION = 1e-6


def compute_house_effects(surveys: DataFrame, by: str = "institute_id") -> DataFrame:
    """Compute the mean and spread of deviations from other houses' results, per house and party.

    The `by` column identifies the polling house. All of a house's results in one series and month
    share the same peers, so they are pre-aggregated to that grain to avoid a row-level join.
    """
    month_keys = [*SERIES_KEYS, "publish_month"]
    house_stats = materialize(
        get_distinct_results(surveys, "parliament_id", by, PUBLISH_DATE_COL)
        .groupBy(*SERIES_KEYS, publish_month(), by)
        .agg(
            F.count("*").alias("results"),
            F.sum(PERCENT_COL).alias("total"),
            F.var_pop(PERCENT_COL).alias("variance"),
        )
    )
    monthly_totals = house_stats.groupBy(*month_keys).agg(
        F.sum("results").alias("all_results"), F.sum("total").alias("all_total")
    )
    result_count = F.col("results")
    total = F.col("total")
    peer_count = F.col("all_results") - result_count
    deviation = total / result_count - (F.col("all_total") - total) / peer_count

    # Each window partition has only one row per parliament and month.
    house_window = Window.partitionBy(by, "party_id")
    effect = F.sum(result_count * deviation).over(house_window) / F.sum(
        result_count
    ).over(house_window)
    sum_of_squares = result_count * (
        F.col("variance") + F.pow(deviation - F.col("effect"), 2)
    )
    return (
        house_stats.join(materialize(monthly_totals), month_keys)
        .filter(peer_count > 0)
        .withColumn("effect", effect)
        .groupBy(by, "party_id")
        .agg(
            F.sum(result_count).alias("result_count"),
            round_float_noise(F.max("effect")).alias("house_effect"),
            round_float_noise(
                F.sqrt(F.try_divide(F.sum(sum_of_squares), F.sum(result_count) - 1))
            ).alias("spread"),
        )
    )


def compute_sampling_noise(
    surveys: DataFrame, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Measure changes between each institute's consecutive results in units of sampling error.

    Results in a series are compared if they are at most `max_gap_days` days apart. Independent
    random samples give a `noise_ratio` near 1 and a `surprising_share` near 0.05. Much lower values
    suggest smoothing before publication; much higher values suggest that the effective sample size
    is smaller than the reported one.
    """
    results = get_distinct_results(
        surveys.filter(F.col(SAMPLE_SIZE_COL) > 0),
        "parliament_id",
        "institute_id",
        PUBLISH_DATE_COL,
        SAMPLE_SIZE_COL,
    )
    percent = F.col(PERCENT_COL)
    previous = F.col("previous")
    mean_percent = (percent + previous[PERCENT_COL]) / 2
    variance = (
        mean_percent
        * (100 - mean_percent)
        * (1 / F.col(SAMPLE_SIZE_COL) + 1 / previous[SAMPLE_SIZE_COL])
    )
    z_score = (percent - previous[PERCENT_COL]) / F.sqrt(variance)
    return (
        ordered_groups(
            results, [*SERIES_KEYS, "institute_id"], [PUBLISH_DATE_COL, "survey_id"]
        )
        .with_previous(
            "previous", F.struct(PUBLISH_DATE_COL, PERCENT_COL, SAMPLE_SIZE_COL)
        )
        .rows()
        .filter(
            (F.datediff(PUBLISH_DATE_COL, previous[PUBLISH_DATE_COL]) <= max_gap_days)
            & (variance > 0)
        )
        .groupBy("institute_id")
        .agg(
            F.count("*").alias("comparisons"),
            F.sqrt(F.avg(z_score * z_score)).alias("noise_ratio"),
            F.avg((F.abs(z_score) > Z_95).cast("int")).alias("surprising_share"),
        )
    )


def compare_methods(surveys: DataFrame, methods: DataFrame) -> DataFrame:
    """Return a map of method name to mean percent, and the largest gap, per series and year."""
    year_keys = [*SERIES_KEYS, "publish_year"]
    method_means = (
        get_distinct_results(
            surveys, "parliament_id", PUBLISH_DATE_COL, also=["method_id"]
        )
        .groupBy(*SERIES_KEYS, publish_year(), "method_id")
        .agg(F.count("*").alias("results"), F.sum(PERCENT_COL).alias("total"))
        .join(methods, "method_id", "left")
        .groupBy(*year_keys, F.coalesce("method_name", F.lit("unknown")).alias("label"))
        .agg(
            F.sum("results").alias("results"),
            (F.sum("total") / F.sum("results")).alias("mean"),
        )
    )
    mean_by_method = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("label", "mean")))
    )
    return method_means.groupBy(*year_keys).agg(
        F.sum("results").alias("survey_count"),
        mean_by_method.alias("mean_by_method"),
        round_float_noise(F.max("mean") - F.min("mean")).alias("method_gap"),
    )


def compute_regional_gaps(
    surveys: DataFrame,
    parliaments: DataFrame,
    lookback_days: int = NATIONAL_LOOKBACK_DAYS,
) -> DataFrame:
    """Compare regional results with the party's latest national daily mean within `lookback_days`.

    National means are first forward-filled into a lookup table with at most one row per party and
    day, which turns the as-of join into an equi-join.
    """
    national_parliament = parliaments.filter(
        F.col("parliament_shortcut") == NATIONAL_SHORTCUT
    )
    results = valid_results(surveys, "parliament_id", PUBLISH_DATE_COL)
    national, regional = (
        results.join(national_parliament, "parliament_id", how).distinct()
        for how in ("left_semi", "left_anti")
    )
    next_date = F.lead("national_date").over(
        Window.partitionBy("party_id").orderBy("national_date")
    )
    national_lookup = (
        national.groupBy("party_id", F.col(PUBLISH_DATE_COL).alias("national_date"))
        .agg(F.avg(PERCENT_COL).alias("national_percent"))
        .withColumn(
            "until",
            F.least(
                F.date_sub(next_date, 1), F.date_add("national_date", lookback_days)
            ),
        )
        .withColumn(PUBLISH_DATE_COL, F.explode(date_range("national_date", "until")))
        .drop("until")
    )
    return regional.join(
        materialize(national_lookup), ["party_id", PUBLISH_DATE_COL], "left"
    ).select(
        *RESULT_KEY,
        "parliament_id",
        PUBLISH_DATE_COL,
        "national_date",
        "national_percent",
        round_float_noise(F.col(PERCENT_COL) - F.col("national_percent")).alias(
            "gap_points"
        ),
    )


def find_outliers(surveys: DataFrame) -> DataFrame:
    """Find outliers within each series and quarter using the median absolute deviation (MAD).

    The median and MAD are both computed from a frequency table of percent values. Only the outlier
    values are joined back to the results.
    """
    group_keys = [*SERIES_KEYS, "quarter"]
    results = valid_results(surveys, "parliament_id", PUBLISH_DATE_COL).withColumn(
        "quarter", quarter_start(PUBLISH_DATE_COL)
    )
    value_counts = materialize(
        results.drop(PUBLISH_DATE_COL)
        .distinct()
        .groupBy(*group_keys, PERCENT_COL)
        .count()
    )
    medians = (
        exact_medians(value_counts, group_keys, PERCENT_COL)
        .filter(F.col("total") >= MIN_GROUP_SIZE)
        .select(*group_keys, F.col("median").alias("median_percent"))
    )
    counts_with_median = value_counts.join(materialize(medians), group_keys)

    deviation = F.col(PERCENT_COL) - F.col("median_percent")
    deviation_counts = counts_with_median.groupBy(
        *group_keys, F.abs(deviation).alias("distance")
    ).agg(F.sum("count").alias("count"))
    median_deviations = (
        exact_medians(deviation_counts, group_keys, "distance")
        .filter(F.col("median") >= MIN_DEVIATION)
        .select(*group_keys, F.col("median").alias("median_deviation"))
    )
    outliers = (
        counts_with_median.join(materialize(median_deviations), group_keys)
        .withColumn("score", MODIFIED_Z_SCALE * deviation / F.col("median_deviation"))
        .filter(F.abs("score") > OUTLIER_THRESHOLD)
    )
    output_cols = [
        *RESULT_KEY,
        "parliament_id",
        PERCENT_COL,
        "median_percent",
        "median_deviation",
        "score",
    ]
    return (
        results.join(materialize(outliers), [*group_keys, PERCENT_COL])
        .select(*output_cols)
        .distinct()
    )


def institute_house_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much higher or lower each institute polls a party than other institutes do."""
    return compute_house_effects(read_table(spark, data_dir, "surveys"))


def tasker_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much higher or lower a party polls in each tasker's surveys than in others'."""
    effects = compute_house_effects(
        read_table(spark, data_dir, "surveys"), by="tasker_id"
    )
    return effects.withColumnRenamed("house_effect", "tasker_effect")


def institute_sampling_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each institute's observed variation with that expected from its sample sizes."""
    return compute_sampling_noise(read_table(spark, data_dir, "surveys"))


def method_comparison_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each party's yearly mean across survey methods."""
    surveys = read_table(spark, data_dir, "surveys")
    return compare_methods(surveys, read_table(spark, data_dir, "methods"))


def regional_gap_to_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each regional result with the party's latest national mean as of its publish date."""
    surveys = read_table(spark, data_dir, "surveys")
    return compute_regional_gaps(surveys, read_table(spark, data_dir, "parliaments"))


def outlier_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results that are outliers among surveys of the same party, parliament and quarter."""
    return find_outliers(read_table(spark, data_dir, "surveys"))
