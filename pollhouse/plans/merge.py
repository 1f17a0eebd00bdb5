"""Incremental loads: merge newly landed documents into the stored tables.

A survey's latest valid entry replaces the whole survey. Parties it no longer lists are deleted,
and an entry without results withdraws the survey. Dimension members are never deleted.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.lake import Lake
from pollhouse.operators.frames import (
    repartition_by_survey,
    prefilter_by_keys,
    union_all,
)
from pollhouse.plans.curated import read_names, segment_records
from pollhouse.plans.entries import (
    validate_entries,
    to_dimension_rows,
    to_member_rows,
    get_latest_members,
    get_latest_surveys,
    read_landed_files,
    to_result_rows,
)
from pollhouse.schemas import (
    DIMENSIONS,
    LANDING_FILES_SCHEMA,
    MEMBER_ATTRIBUTES,
    PERCENT_COL,
    RESULT_KEY,
    SURVEY_HEADER_COLUMNS,
    SURVEYS_SCHEMA,
    Dimension,
    build_schema,
)
from pollhouse.scratch import materialize
from pollhouse.session import run_concurrently
from pollhouse.sources.mergeable import MergeableTable, cluster_by_id_range
from pollhouse.sources.segments import write_segments
from pollhouse.sources.tables import read_table


def open_fact_table(spark: SparkSession, folder: str) -> MergeableTable:
    """Open the fact table for merging; `file_id` identifies each row's source file."""
    schema = build_schema(*SURVEYS_SCHEMA, LANDING_FILES_SCHEMA["file_id"])
    return MergeableTable(spark, folder, schema, cluster_by_id_range("survey_id"))


def open_dimension_table(
    spark: SparkSession, folder: str, dimension: Dimension
) -> MergeableTable:
    return MergeableTable(
        spark, folder, dimension.schema, cluster_by_id_range(dimension.key)
    )


def merge_surveys(table: MergeableTable, landed: DataFrame) -> None:
    """Replace all stored rows of each landed survey with that survey's result rows."""
    table.merge(
        landed,
        ["survey_id"],
        lambda existing: _upsert_landed_results(existing, landed, "file_id"),
    )


def merge_members(
    table: MergeableTable, dimension: Dimension, landed: DataFrame
) -> DataFrame:
    """Upsert landed members into one dimension and return all members with their merge action."""
    join_keys = ["entity", "member_id"]
    attrs = F.struct(*MEMBER_ATTRIBUTES)
    before_merge = to_member_rows(table.read(), dimension).select(
        *join_keys, attrs.alias("before")
    )
    table.upsert(to_dimension_rows(landed, dimension), [dimension.key])
    action = (
        F.when(F.col("file_id").isNull(), "untouched")
        .when(F.col("before").isNull(), "inserted")
        .when(F.col("before") == attrs, "unchanged")
        .otherwise("updated")
    )
    return (
        to_member_rows(table.read(), dimension)
        .join(before_merge, join_keys, "left")
        .join(landed.select(*join_keys, "file_id"), join_keys, "left")
        .select(*join_keys, *MEMBER_ATTRIBUTES, action.alias("action"))
    )


def reconcile(surveys: DataFrame, landed: DataFrame) -> DataFrame:
    """Compare each landed survey with the fact table by party; return match counts and a status."""
    old, new = F.col("old"), F.col("new")
    existing = repartition_by_survey(surveys).distinct()
    existing = existing.select(
        *RESULT_KEY, F.struct(PERCENT_COL, *SURVEY_HEADER_COLUMNS).alias("old")
    )
    # Shuffle each entry as a single row, then look up each existing row's party in its results.
    percent = F.try_element_at(F.map_from_entries("results"), "party_id")
    joined = landed.join(existing.hint("merge"), "survey_id", "left").withColumn(
        "new",
        F.when(
            percent.isNotNull(),
            F.struct(percent.alias(PERCENT_COL), *SURVEY_HEADER_COLUMNS),
        ),
    )
    per_party = joined.groupBy(*RESULT_KEY).agg(
        F.max(F.array_size("results")).alias("landed"),
        F.count_if(old.isNotNull() & new.isNull()).alias("only_trusted"),
        F.count_if(new != old).alias("differing"),
        F.count_if(new == old).alias("matching"),
    )
    shared_party_count = F.count_if(F.col("differing") + F.col("matching") > 0)
    counts = per_party.groupBy("survey_id").agg(
        (F.zeroifnull(F.max("landed")) - shared_party_count).alias("only_landed"),
        *(
            F.sum(name).alias(name)
            for name in ("only_trusted", "differing", "matching")
        ),
    )
    only_landed = F.col("only_landed")
    only_trusted = F.col("only_trusted")
    shared_row_count = F.col("differing") + F.col("matching")
    status = (
        F.when(shared_row_count + only_landed + only_trusted == 0, "empty")
        .when(shared_row_count + only_trusted == 0, "new")
        .when(shared_row_count + only_landed == 0, "withdrawn")
        .when(F.col("differing") + only_landed + only_trusted == 0, "same")
        .otherwise("changed")
    )
    return counts.withColumn("status", status)


def compute_segment_changes(
    results: DataFrame, landed: DataFrame, parliaments: DataFrame
) -> DataFrame:
    """Count, per parliament, the rows `landed` adds to or removes from deduplicated `results`."""
    signed_rows = union_all(
        [
            to_result_rows(landed).withColumn("sign", F.lit(1)),
            results.join(landed, "survey_id", "left_semi").withColumn(
                "sign", F.lit(-1)
            ),
        ]
    )
    deltas = signed_rows.groupBy(*SURVEYS_SCHEMA.names).agg(F.sum("sign").alias("sign"))
    changes = deltas.groupBy("parliament_id").agg(
        F.count_if(F.col("sign") > 0).alias("rows_added"),
        F.count_if(F.col("sign") < 0).alias("rows_removed"),
    )
    row_counts = results.groupBy("parliament_id").agg(F.count("*").alias("rows_before"))
    added = F.col("rows_added")
    removed = F.col("rows_removed")
    return (
        parliaments.select("parliament_id")
        .join(row_counts, "parliament_id", "left")
        .join(changes, "parliament_id", "left")
        .fillna(0)
        .select(
            "parliament_id",
            "rows_before",
            (F.col("rows_before") + added - removed).alias("rows_after"),
            added,
            removed,
            (added + removed > 0).alias("rewritten"),
        )
    )


def refresh_segments(
    results: DataFrame,
    landed: DataFrame,
    parliaments: DataFrame,
    parties: DataFrame,
    curated_folder: str,
) -> DataFrame:
    """Rewrite the segments `landed` changes in a curated zone built from deduplicated `results`."""
    changes = materialize(compute_segment_changes(results, landed, parliaments))
    changed_parliaments = parliaments.join(
        changes.filter("rewritten"), "parliament_id", "left_semi"
    )
    merged = _upsert_landed_results(
        prefilter_by_keys(results, changed_parliaments, "parliament_id"), landed
    )
    write_segments(
        segment_records(merged, changed_parliaments, parties),
        curated_folder,
        keep_other_segments=True,
    )
    return changes


def upsert_survey_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the fact table, merge the landed surveys into it, and return the merged table."""
    table = open_fact_table(spark, Lake.at(spark, out_dir).folder("merged/surveys"))
    initial_results = read_table(spark, data_dir, "surveys").withColumn(
        "file_id", F.lit(None).cast("bigint")
    )
    _, landed = run_concurrently(
        spark,
        [
            lambda: table.overwrite_distinct(initial_results, RESULT_KEY),
            lambda: _read_landed_surveys(spark, data_dir),
        ],
    )
    merge_surveys(table, landed)
    return table.read()


def upsert_dimensions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the five dimensions, upsert landed members, and return each member's merge action."""
    lake = Lake.at(spark, out_dir)
    landed = materialize(
        get_latest_members(
            validate_entries(read_landed_files(spark, data_dir, DIMENSIONS))
        )
    )

    def write_and_merge(dimension: Dimension) -> DataFrame:
        table = open_dimension_table(
            spark, lake.folder(f"merged/{dimension.name}"), dimension
        )
        table.overwrite(read_table(spark, data_dir, dimension.name))
        return merge_members(table, dimension, landed)

    merges = [partial(write_and_merge, dimension) for dimension in DIMENSIONS.values()]
    return union_all(run_concurrently(spark, merges))


def reconcile_landing_with_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each landed survey with its existing fact table rows before a merge."""
    return reconcile(
        read_table(spark, data_dir, "surveys"), _read_landed_surveys(spark, data_dir)
    )


def refresh_changed_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Curate the fact table, then rewrite only the segments that the landed surveys change."""
    curated_folder = Lake.at(spark, out_dir).curated
    name_lookups = read_names(spark, data_dir)
    deduplicated = repartition_by_survey(
        read_table(spark, data_dir, "surveys")
    ).distinct()
    # Sort by parliament before materializing, so a segment rewrite can skip other segments' rows.
    sorted_results = deduplicated.sortWithinPartitions("parliament_id", *RESULT_KEY)
    results, landed = run_concurrently(
        spark,
        [
            lambda: materialize(sorted_results),
            lambda: _read_landed_surveys(spark, data_dir),
        ],
    )
    write_segments(segment_records(results, *name_lookups), curated_folder)
    return refresh_segments(results, landed, *name_lookups, curated_folder)


def _read_landed_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        get_latest_surveys(
            validate_entries(read_landed_files(spark, data_dir, ["surveys"]))
        )
    )


def _upsert_landed_results(
    results: DataFrame, landed: DataFrame, *extra_cols: str
) -> DataFrame:
    unmatched = results.join(landed, "survey_id", "left_anti")
    return unmatched.unionByName(to_result_rows(landed, after=extra_cols))
