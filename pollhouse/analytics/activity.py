"""Polling activity metrics: drill-down aggregates and institute-tasker relationships."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollhouse.analytics.results import (
    SERIES_KEYS,
    get_distinct_results,
    publish_year,
    valid_results,
)
from pollhouse.functions.bit_sets import bit_mask, block_index
from pollhouse.operators.components import component_roots
from pollhouse.operators.coverage import build_coverage_blocks, date_at_offset
from pollhouse.operators.frames import all_not_null, left_join_null_safe, union_all
from pollhouse.operators.star import left_star_join
from pollhouse.schemas import (
    END_DATE_COL,
    PERCENT_COL,
    PUBLISH_DATE_COL,
    START_DATE_COL,
)
from pollhouse.scratch import materialize
from pollhouse.sources.tables import read_table

TOP_TASKERS = 3

# Minimum number of distinct publish dates needed to establish an institute's publishing cadence.
MIN_PUBLISH_DAYS = 5


def rollup_activity(surveys: DataFrame) -> DataFrame:
    """Roll up totals overall (depth 0), by parliament (1), series (2), and series and year (3)."""
    rollup_cols = [*SERIES_KEYS, "publish_year"]
    depth = len(rollup_cols) - F.bit_count(F.grouping_id())
    totals = (
        get_distinct_results(surveys, also=["parliament_id", PUBLISH_DATE_COL])
        .groupBy(*SERIES_KEYS, publish_year())
        .agg(F.count("*").alias("results"), F.sum(PERCENT_COL).alias("total"))
        .rollup(*rollup_cols)
        .agg(
            depth.alias("depth"),
            F.sum("results").alias("result_count"),
            (F.sum("total") / F.sum("results")).alias("mean_percent"),
        )
    )
    # A party has one result per survey, so only the top two levels need a distinct count.
    top_level_counts = (
        valid_results(surveys, also=["parliament_id"])
        .rollup("parliament_id")
        .agg(
            (1 - F.grouping_id()).alias("depth"),
            F.count_distinct("survey_id").alias("surveys"),
        )
    )
    return left_join_null_safe(
        totals, top_level_counts, ["depth", "parliament_id"]
    ).select(
        "depth",
        *rollup_cols,
        "result_count",
        F.coalesce("surveys", "result_count").alias("survey_count"),
        "mean_percent",
    )


def activity_cube(surveys: DataFrame) -> DataFrame:
    """Count surveys and results in a cube over parliament, institute, method and year.

    Results are pre-aggregated by survey before the first shuffle. Surveys that reduce to a single
    row are counted directly; only those with multiple rows need the cube's distinct count.
    """
    dimensions = ["parliament_id", "institute_id", "method_id", "publish_year"]
    party_id = F.col("party_id")
    measures = F.sum("results").alias("results"), F.max("published").alias("published")
    has_multiple_rows = F.count("*").over(Window.partitionBy("survey_id")) > 1
    per_survey = (
        surveys.groupBy(
            "survey_id", *dimensions[:-1], publish_year(), block_index(party_id)
        )
        .agg(
            F.bit_count(F.bit_or(bit_mask(party_id))).alias("results"),
            F.max(PUBLISH_DATE_COL).alias("published"),
        )
        .repartition("survey_id")
        .groupBy("survey_id", *dimensions)
        .agg(*measures)
        .withColumn("spread_id", F.when(has_multiple_rows, F.col("survey_id")))
    )
    cube = per_survey.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        (F.count_if(F.isnull("spread_id")) + F.count_distinct("spread_id")).alias(
            "survey_count"
        ),
        F.sum("results").alias("result_count"),
        F.max("published").alias("last_publish_date"),
    )
    return cube.select("rolled_up", *cube.drop("rolled_up").columns)


def count_daily_fieldwork(surveys: DataFrame) -> DataFrame:
    """Count distinct surveys and institutes with active fieldwork per parliament and day."""
    valid_surveys = surveys.filter(
        all_not_null("parliament_id") & (F.col(START_DATE_COL) <= F.col(END_DATE_COL))
    )
    fieldwork = valid_surveys.withColumnsRenamed(
        {START_DATE_COL: "first_day", END_DATE_COL: "last_day"}
    )
    survey_blocks = build_coverage_blocks(
        fieldwork, ["parliament_id"], "survey_id", "surveys"
    )
    institute_blocks = build_coverage_blocks(
        fieldwork, ["parliament_id"], "institute_id", "institutes"
    )
    return (
        survey_blocks.join(institute_blocks, ["parliament_id", "block"], "left")
        .select("*", F.posexplode("surveys").alias("place", "survey_count"))
        .filter(F.col("survey_count") > 0)
        .select(
            "parliament_id",
            date_at_offset(F.col("place")).alias("field_date"),
            "survey_count",
            F.zeroifnull(F.get("institutes", "place")).alias("institute_count"),
        )
    )


def find_overdue_institutes(surveys: DataFrame) -> DataFrame:
    """Find institutes whose current publication gap for a parliament exceeds all previous gaps.

    The current gap is measured up to the table's latest publish date, so reruns are deterministic.
    """
    group_keys = ["institute_id", "parliament_id"]
    publish_dates = surveys.filter(all_not_null(*group_keys, PUBLISH_DATE_COL)).select(
        *group_keys, PUBLISH_DATE_COL
    )
    previous_date = F.lag(PUBLISH_DATE_COL).over(
        Window.partitionBy(*group_keys).orderBy(PUBLISH_DATE_COL)
    )
    as_of_date = publish_dates.select(F.max(PUBLISH_DATE_COL)).scalar()
    return (
        publish_dates.distinct()
        .withColumn("pause", F.datediff(PUBLISH_DATE_COL, previous_date))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("publish_days"),
            F.max(PUBLISH_DATE_COL).alias("last_publish_date"),
            F.median("pause").alias("usual_pause"),
            F.max("pause").alias("longest_pause"),
        )
        .withColumn("days_silent", F.datediff(as_of_date, "last_publish_date"))
        .filter(F.col("publish_days") >= MIN_PUBLISH_DAYS)
        .filter(F.col("days_silent") > F.col("longest_pause"))
    )


def rank_top_taskers(
    surveys: DataFrame,
    institutes: DataFrame,
    taskers: DataFrame,
    top_n: int = TOP_TASKERS,
) -> DataFrame:
    """Return each institute's top taskers by survey count, with their share of its surveys."""
    pair_counts = materialize(
        surveys.filter(all_not_null("institute_id", "tasker_id"))
        .groupBy("institute_id", "tasker_id")
        .agg(F.count_distinct("survey_id").alias("survey_count"))
    )
    totals = pair_counts.groupBy("institute_id").agg(
        F.sum("survey_count").alias("total")
    )
    # Spark also applies the rank limit before the shuffle, which limits skew from large institutes.
    rank_window = Window.partitionBy("institute_id").orderBy(
        F.desc("survey_count"), "tasker_id"
    )
    top_taskers = (
        pair_counts.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(totals, "institute_id")
    )
    return left_star_join(
        top_taskers, {"institute_id": institutes, "tasker_id": taskers}
    ).select(
        "institute_id",
        "place",
        "tasker_id",
        "survey_count",
        (F.col("survey_count") / F.col("total")).alias("survey_share"),
        "institute_name",
        "tasker_name",
    )


def find_connected_components(surveys: DataFrame) -> DataFrame:
    """Label each linked institute and tasker with the smallest institute id in its component."""
    edge_cols = ["institute_id", "tasker_id"]
    edges = materialize(
        surveys.filter(all_not_null(*edge_cols)).select(*edge_cols).distinct()
    )
    # Link each tasker's institutes to the one with the smallest id to get an institute-only graph.
    tasker_nodes = materialize(
        edges.groupBy("tasker_id").agg(F.min("institute_id").alias("node"))
    )
    roots = component_roots(
        edges.join(tasker_nodes, "tasker_id").select("institute_id", "node")
    )

    institute_nodes = edges.select(
        "institute_id", F.col("institute_id").alias("node")
    ).distinct()
    member_nodes = union_all(
        nodes.toDF("member_id", "node").withColumn("entity", F.lit(entity))
        for entity, nodes in {
            "institutes": institute_nodes,
            "taskers": tasker_nodes,
        }.items()
    )
    members = member_nodes.join(roots, "node", "left").select(
        "entity", "member_id", F.coalesce("root", "node").alias("network_id")
    )
    component_sizes = members.groupBy("network_id").agg(
        F.count_if(F.col("entity") == "institutes").alias("institute_count"),
        F.count_if(F.col("entity") == "taskers").alias("tasker_count"),
    )
    return members.join(materialize(component_sizes), "network_id").select(
        *members.columns, "institute_count", "tasker_count"
    )


def drill_down_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill down from all results to parliament, party and year, with subtotals at each level."""
    return rollup_activity(read_table(spark, data_dir, "surveys"))


def polling_activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count surveys for every combination of parliament, institute, method and year."""
    return activity_cube(read_table(spark, data_dir, "surveys"))


def surveys_in_field_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the surveys and institutes in the field for each parliament and day."""
    return count_daily_fieldwork(read_table(spark, data_dir, "surveys"))


def overdue_polling_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring polls that are overdue, which may indicate missing source data."""
    return find_overdue_institutes(read_table(spark, data_dir, "surveys"))


def top_taskers_per_institute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each institute's top three taskers (clients) and their share of its surveys."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("surveys", "institutes", "taskers")
    )
    return rank_top_taskers(*tables)


def commissioning_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the networks of institutes and taskers connected by commissioned surveys."""
    return find_connected_components(read_table(spark, data_dir, "surveys"))
