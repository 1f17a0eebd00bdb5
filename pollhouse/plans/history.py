"""Delivery history: record versions, change feeds and point-in-time state.

A survey or a party can be redelivered in every fetch, so its history is unbounded. These jobs
therefore sort it with `ordered_groups`, or first aggregate it to one row per day.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollhouse.functions.periods import date_range, utc_day
from pollhouse.lake import Lake
from pollhouse.operators.frames import union_all
from pollhouse.operators.ordered import ordered_groups
from pollhouse.plans.entries import (
    validate_entries,
    get_latest_surveys,
    read_landed_files,
    to_result_rows,
    get_valid_members,
    get_valid_surveys,
)
from pollhouse.schemas import (
    DELIVERY_ORDER,
    DIMENSIONS,
    MEMBER_ATTRIBUTES,
    PERCENT_COL,
    RESULT_KEY,
    SURVEY_HEADER_COLUMNS,
)
from pollhouse.scratch import materialize
from pollhouse.sources.tables import replace_table

_MEMBER_KEY = ["entity", "member_id"]
_LABEL_DIMENSIONS = ("parties", "parliaments", "institutes")


def compute_result_changes(deliveries: DataFrame) -> DataFrame:
    """Return the result rows inserted, updated or deleted by each survey delivery."""
    content = F.struct(
        F.struct(*SURVEY_HEADER_COLUMNS).alias("header"),
        F.sort_array("results").alias("results"),
    )
    versions = deliveries.select("survey_id", *DELIVERY_ORDER, content.alias("new"))
    changed = (
        ordered_groups(versions, ["survey_id"], DELIVERY_ORDER)
        .with_previous("old", F.col("new"))
        .rows()
        .filter(~F.col("new").eqNullSafe(F.col("old")))
    )
    old_results = F.coalesce("old.results", F.slice("new.results", 1, 0))
    paired_results = F.map_zip_with(
        F.map_from_entries(old_results),
        F.map_from_entries("new.results"),
        lambda party_id, old, new: F.struct(
            party_id.alias("party_id"),
            old.alias("old_percent"),
            new.alias("new_percent"),
        ),
    )
    by_party = changed.withColumn(
        "new_header", F.col("new.header") != F.col("old.header")
    ).select(
        "survey_id",
        *DELIVERY_ORDER,
        "new_header",
        F.inline(F.map_values(paired_results)),
    )
    old = F.col("old_percent")
    new = F.col("new_percent")
    change_type = (
        F.when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(F.col("new_header") | (old != new), "update")
    )
    return by_party.filter(change_type.isNotNull()).select(
        "survey_id",
        "file_id",
        "party_id",
        "landed_at",
        change_type.alias("change_type"),
        old,
        new,
    )


def build_member_versions(deliveries: DataFrame) -> DataFrame:
    """Build SCD Type 2 rows, collapsing a member's consecutive deliveries with equal attributes."""
    attrs = F.struct(*MEMBER_ATTRIBUTES)
    is_new_version = ~attrs.eqNullSafe(F.col("previous"))
    versioned_deliveries = (
        ordered_groups(deliveries, _MEMBER_KEY, DELIVERY_ORDER)
        .with_previous("previous", attrs)
        .with_running_total("version", is_new_version.cast("int"))
        .rows()
    )
    versions = materialize(
        versioned_deliveries.groupBy(
            *_MEMBER_KEY,
            F.col("version").cast("int").alias("version"),
            *MEMBER_ATTRIBUTES,
        ).agg(F.min("landed_at").alias("valid_from"), F.count("*").alias("deliveries"))
    )
    end_times = versions.select(
        *_MEMBER_KEY,
        (F.col("version") - 1).alias("version"),
        F.col("valid_from").alias("valid_to"),
    )
    return versions.join(end_times, [*_MEMBER_KEY, "version"], "left").select(
        *_MEMBER_KEY,
        "version",
        *MEMBER_ATTRIBUTES,
        "valid_from",
        "valid_to",
        "deliveries",
    )


def lookup_names_as_of(lookup_keys: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the as-of `name` per distinct `entity`, `member_id` and `landed_at` in `lookup_keys`.

    Lookups and deliveries are sorted into one timeline per member, so the cost is linear regardless
    of how often a name changes.
    """
    # The struct keeps a delivered null name from being skipped like a row without a delivery.
    delivered = F.struct("file_id", "name")
    timeline = materialize(
        union_all(
            [
                lookup_keys.distinct().withColumn("asked", F.lit(True)),
                deliveries.select(
                    *_MEMBER_KEY, "landed_at", delivered.alias("delivered")
                ),
            ]
        )
        .groupBy(*_MEMBER_KEY, "landed_at")
        .agg(F.max("asked").alias("asked"), F.max("delivered").alias("delivered"))
    )
    return (
        ordered_groups(timeline, _MEMBER_KEY, ["landed_at"])
        .with_previous("earlier", F.col("delivered"))
        .rows()
        .filter("asked")
        .select(
            *_MEMBER_KEY,
            "landed_at",
            F.coalesce("delivered", "earlier")["name"].alias("name"),
        )
    )


def label_results_as_of_landing(entries: DataFrame) -> DataFrame:
    """Join the latest results to their party, parliament and institute names as of landing time."""
    results = to_result_rows(
        materialize(get_latest_surveys(entries)), after=["landed_at"]
    )
    id_cols = [
        F.col(DIMENSIONS[entity].key).alias(entity) for entity in _LABEL_DIMENSIONS
    ]
    lookup_keys = results.unpivot("landed_at", id_cols, "entity", "member_id")
    names = materialize(lookup_names_as_of(lookup_keys, get_valid_members(entries)))

    labelled = results
    for entity in _LABEL_DIMENSIONS:
        dimension = DIMENSIONS[entity]
        lookup = names.filter(F.col("entity") == entity).select(
            F.col("member_id").alias(dimension.key),
            "landed_at",
            F.col("name").alias(dimension.column("name")),
        )
        labelled = labelled.join(lookup, [dimension.key, "landed_at"], "left")
    return labelled.select(
        *RESULT_KEY,
        "parliament_id",
        "institute_id",
        PERCENT_COL,
        "landed_at",
        *(DIMENSIONS[entity].column("name") for entity in _LABEL_DIMENSIONS),
    )


def compute_daily_totals(files: DataFrame) -> DataFrame:
    """Compute end-of-day fact table totals for each day from the first survey file to the last.

    Each survey contributes a delta on the days it was delivered, so all days are computed in one
    pass instead of one load per day.
    """
    run_date = utc_day("landed_at").alias("run_date")
    survey_window = Window.partitionBy("survey_id").orderBy("run_date")
    row_count = F.col("rows")
    prev_count = F.coalesce("before", F.lit(0))
    deltas = (
        get_valid_surveys(validate_entries(files))
        .groupBy("survey_id", run_date)
        .agg(F.max_by(F.size("results"), F.struct(*DELIVERY_ORDER)).alias("rows"))
        .withColumn("before", F.lag("rows").over(survey_window))
        .select(
            "run_date",
            F.col("before").isNull().cast("int").alias("new_surveys"),
            ((row_count > 0).cast("int") - (prev_count > 0).cast("int")).alias(
                "survey_count"
            ),
            (row_count - prev_count).alias("row_count"),
        )
    )
    events = union_all([deltas, files.select(run_date, F.lit(1).alias("file_count"))])
    daily_cols = ["file_count", "new_surveys"]
    cumulative_cols = ["survey_count", "row_count"]
    daily_sums = events.groupBy("run_date").agg(
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in [*daily_cols, *cumulative_cols]
        )
    )

    # This unpartitioned window holds at most one row per calendar day.
    date_window = Window.orderBy("run_date")
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("run_date").over(date_window), 1), "run_date"
    )
    totals = daily_sums.withColumns(
        {
            "until": fill_end_date,
            **{name: F.sum(name).over(date_window) for name in cumulative_cols},
        }
    )
    return totals.withColumn("day", F.explode(date_range("run_date", "until"))).select(
        F.col("day").alias("run_date"),
        *(
            F.when(F.col("day") == F.col("run_date"), F.col(name))
            .otherwise(0)
            .alias(name)
            for name in daily_cols
        ),
        *cumulative_cols,
    )


def flatten_every_delivery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the result rows of every delivered survey version, partitioned by landing date."""
    deliveries = get_valid_surveys(
        validate_entries(read_landed_files(spark, data_dir, ["surveys"]))
    )
    dated_deliveries = deliveries.withColumn("landed_date", utc_day("landed_at"))
    results = to_result_rows(
        dated_deliveries.hint("rebalance", "landed_date"),
        before=["file_id", "landed_at", "landed_date"],
    )
    folder = Lake.at(spark, out_dir).folder("history/survey_results")
    return replace_table(results, folder, partition_by="landed_date")


def survey_revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce a change feed of results across deliveries, showing corrections and withdrawals."""
    entries = validate_entries(read_landed_files(spark, data_dir, ["surveys"]))
    return compute_result_changes(materialize(get_valid_surveys(entries)))


def dimension_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the name history of all dimension members, with each version's validity period."""
    entries = validate_entries(read_landed_files(spark, data_dir, DIMENSIONS))
    versions = build_member_versions(materialize(get_valid_members(entries)))
    return replace_table(versions, Lake.at(spark, out_dir).folder("history/members"))


def results_with_names_as_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each result with the names that were current when it was delivered."""
    entries = validate_entries(
        read_landed_files(spark, data_dir, ["surveys", *_LABEL_DIMENSIONS])
    )
    return label_results_as_of_landing(materialize(entries.drop("raw")))


def catch_up_daily_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the run log for missed daily runs with the fact table's end-of-day totals."""
    daily_totals = compute_daily_totals(read_landed_files(spark, data_dir, ["surveys"]))
    return replace_table(
        daily_totals, Lake.at(spark, out_dir).folder("history/run_log")
    )
