"""Streaming versions of the landing and load jobs, plus a landing zone completeness monitor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType, StructType

from pollhouse.functions.json_values import parse_json_object
from pollhouse.lake import Lake
from pollhouse.operators.frames import get_latest_per_key
from pollhouse.plans.entries import (
    validate_entries,
    get_quarantine_rows,
    to_result_rows,
    get_valid_surveys,
)
from pollhouse.plans.landing import as_landed_files, land
from pollhouse.schemas import (
    API_SNAPSHOTS_SCHEMA,
    DELIVERY_ORDER,
    ENTITIES,
    LANDING_FILES_SCHEMA,
    PERCENT_COL,
    SURVEY_HEADER_COLUMNS,
    SURVEYS_SCHEMA,
    build_schema,
)
from pollhouse.scratch import materialize
from pollhouse.session import run_concurrently
from pollhouse.sources import storage
from pollhouse.sources.mergeable import MergeableTable, cluster_by_id_range
from pollhouse.sources.tables import replace_table
from pollhouse.streaming.job import StreamJob


class LandAndFlatten(StreamJob):
    """Lands each complete API response and appends its result rows.

    Each batch writes to its own partition in every output. A retried batch overwrites that
    partition, so writes are idempotent.
    """

    name = "land_and_flatten"
    reads = "api_snapshots"

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        storage.make_folder(self.spark, self.lake.folder("results"))
        return self.each_batch(stream_df, self._append)

    def result(self) -> DataFrame:
        schema = build_schema(
            API_SNAPSHOTS_SCHEMA["snapshot_id"],
            API_SNAPSHOTS_SCHEMA["fetched_at"],
            *SURVEYS_SCHEMA,
        )
        return (
            self.spark.read.schema(schema)
            .parquet(self.lake.folder("results"))
            .drop("batch")
        )

    def _append(self, snapshots_df: DataFrame, batch_id: int) -> None:
        lake, partition = self.lake, f"batch={batch_id}"
        landed_df = land(
            snapshots_df,
            f"{lake.landing}/{partition}",
            lake.quarantine(f"snapshots/{partition}"),
        )
        files_df = as_landed_files(landed_df).filter(F.col("entity") == "surveys")
        entries_df = materialize(validate_entries(files_df), self.spark)
        results_df = to_result_rows(
            get_valid_surveys(entries_df), before=["file_id", "landed_at"]
        )
        results_df = results_df.withColumnsRenamed(
            {"file_id": "snapshot_id", "landed_at": "fetched_at"}
        )
        run_concurrently(
            self.spark,
            [
                lambda: replace_table(results_df, lake.folder(f"results/{partition}")),
                lambda: replace_table(
                    get_quarantine_rows(entries_df),
                    lake.quarantine(f"entries/{partition}"),
                ),
            ],
        )


class UpsertSurveys(StreamJob):
    """Maintains the latest valid entry for each survey.

    The table has one row per survey, with nested results and source file metadata. A withdrawn
    survey keeps its row as a tombstone, so an older, late-arriving file cannot restore it.
    """

    name = "upsert_surveys"
    reads = "landing_files"

    @property
    def table(self) -> MergeableTable:
        schema = build_schema(
            *(SURVEYS_SCHEMA[name] for name in ("survey_id", *SURVEY_HEADER_COLUMNS)),
            *(LANDING_FILES_SCHEMA[name] for name in DELIVERY_ORDER),
            results=ArrayType(
                build_schema(SURVEYS_SCHEMA["party_id"], SURVEYS_SCHEMA[PERCENT_COL])
            ),
        )
        return self.stored_table(schema, cluster_by_id_range("survey_id"))

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        entries_df = validate_entries(stream_df.filter(F.col("entity") == "surveys"))
        return self.each_batch(entries_df, self._merge)

    def result(self) -> DataFrame:
        return to_result_rows(self.table.read(), after=["file_id", "landed_at"])

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        entries_df = materialize(batch_df, self.spark)
        incoming_df = get_valid_surveys(entries_df)

        def get_latest_surveys(existing_df: DataFrame) -> DataFrame:
            return get_latest_per_key(
                existing_df.unionByName(incoming_df), ["survey_id"], DELIVERY_ORDER
            )

        quarantine_path = self.lake.quarantine(f"entries/batch={batch_id}")
        run_concurrently(
            self.spark,
            [
                lambda: self.table.merge(
                    incoming_df, ["survey_id"], get_latest_surveys
                ),
                lambda: replace_table(get_quarantine_rows(entries_df), quarantine_path),
            ],
        )


class FetchCompleteness(StreamJob):
    """Tracks the status of each fetch: `incomplete`, then `on_time` or `late` once complete."""

    name = "fetch_completeness"
    reads = "landing_files"

    ON_TIME_SECONDS = 3_600

    @property
    def table(self) -> MergeableTable:
        schema = StructType.fromDDL(
            "fetch_id bigint, file_count bigint, first_landed_at timestamp, "
            "missing_entities string, completed_at timestamp, status string"
        )
        return self.stored_table(schema, cluster_by_id_range("fetch_id"))

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        is_valid_json = parse_json_object(F.col("body"), "string").isNotNull()
        first_arrival_times = (
            F.min(F.when(F.col("arrived") == entity, F.col("landed_at"))).alias(entity)
            for entity in ENTITIES
        )
        fetches_df = (
            stream_df.withColumn("arrived", F.when(is_valid_json, F.col("entity")))
            .groupBy("fetch_id")
            .agg(
                F.count("*").alias("file_count"),
                F.min("landed_at").alias("first_landed_at"),
                *first_arrival_times,
            )
        )
        missing_entities = F.concat_ws(
            ",", *(F.when(F.isnull(name), name) for name in sorted(ENTITIES))
        )
        completed_at = F.when(missing_entities == "", F.greatest(*ENTITIES))
        elapsed_micros = F.unix_micros(completed_at) - F.unix_micros("first_landed_at")
        status = (
            F.when(missing_entities != "", "incomplete")
            .when(elapsed_micros <= self.ON_TIME_SECONDS * 1_000_000, "on_time")
            .otherwise("late")
        )
        statuses_df = fetches_df.withColumns(
            {
                "missing_entities": missing_entities,
                "completed_at": completed_at,
                "status": status,
            }
        )
        return self.each_batch(statuses_df.drop(*ENTITIES), self._store)

    def result(self) -> DataFrame:
        return self.table.read()

    def _store(self, changes_df: DataFrame, _: int) -> None:
        self.table.upsert(materialize(changes_df, self.spark), ["fetch_id"])


def stream_land_and_flatten(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten API responses into typed result rows as they arrive, with exactly-once semantics."""
    return LandAndFlatten(spark, Lake.at(spark, out_dir)).replay(data_dir)


def stream_upsert_surveys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert a stream of landed files into the fact table, including corrections and late files."""
    return UpsertSurveys(spark, Lake.at(spark, out_dir)).replay(data_dir)


def stream_fetch_completeness(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor the landing zone and report when all seven documents of a fetch have arrived."""
    return FetchCompleteness(spark, Lake.at(spark, out_dir)).replay(data_dir)
