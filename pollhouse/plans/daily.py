"""The daily run: land, load and transform in one application.

Each stage reads what the one before has stored and replaces its own output whole. So a stage can
be repeated safely, and a stopped run can go on with the first stage that did not finish.
"""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.analytics.results import SERIES_KEYS, publish_month, valid_results
from pollhouse.analytics.trends import monthly_party_trend
from pollhouse.lake import Lake
from pollhouse.plans.curated import segment_records
from pollhouse.plans.exports import export_arrays
from pollhouse.plans.journal import RUN_STEP, Journal
from pollhouse.plans.landing import land, read_landing
from pollhouse.plans.load import load, read_trusted
from pollhouse.plans.report import read_report
from pollhouse.plans.transform import transform_loaded
from pollhouse.schemas import (
    ENTITIES,
    PUBLISH_DATE_COL,
    SURVEYS_SCHEMA,
    get_tables_for_entities,
)
from pollhouse.scratch import scratch_scope
from pollhouse.sources.database import Database
from pollhouse.sources.json_arrays import read_json_arrays
from pollhouse.sources.segments import read_segments, write_segments
from pollhouse.sources.tables import read_repartitioned

ANALYSED_ENTITIES = ("parliaments", "parties", "surveys")


@dataclass(frozen=True)
class DailyRun:
    """A single refresh of a lake, limited to the given `entities`.

    If `strict` is set, an invalid entry fails the run before any table is overwritten. If `arrays`
    is set, a final stage exports one JSON array file per parliament.
    """

    snapshots: DataFrame
    lake: Lake
    database: Database | None = None
    strict: bool = False
    entities: Sequence[str] = ENTITIES
    arrays: bool = False

    @property
    def spark(self) -> SparkSession:
        return self.snapshots.sparkSession

    def run(self, resume: bool = False) -> None:
        """Run the stages in order. A failure is recorded in the journal and aborts the run.

        With `resume`, continue the last run if it did not finish, skipping its completed stages.
        """
        journal = Journal(self.spark, self.lake.journal, resume)
        stages = {"land": self.land, "load": self.load, "transform": self.transform}
        if self.arrays:
            stages["export"] = self.export
        with journal.step(RUN_STEP):
            for name, stage in stages.items():
                if name not in journal.finished_steps:
                    with journal.step(name), scratch_scope(self.spark):
                        stage()

    def land(self) -> None:
        land(
            self.snapshots,
            self.lake.landing,
            self.lake.quarantine("snapshots"),
            self.entities,
        )

    def load(self) -> None:
        load(
            read_landing(self.spark, self.lake),
            self.lake,
            get_tables_for_entities(self.entities),
            self.strict,
        )

    def transform(self) -> None:
        transform_loaded(
            self.spark, self.lake, self.database, get_tables_for_entities(self.entities)
        )

    def export(self) -> None:
        tables = read_trusted(
            self.spark, self.lake, get_tables_for_entities(self.entities)
        )
        export_arrays(
            tables["surveys"],
            tables["parliaments"],
            tables["parties"],
            self.lake.arrays,
        )


class SimulatedFailure(Exception):
    """Raised to fail a run deliberately when testing recovery."""


class _FailingRun(DailyRun):
    """A run that fails in its transform stage after writing only one segment."""

    def transform(self) -> None:
        tables = read_trusted(self.spark, self.lake)
        first_parliament = tables["parliaments"].orderBy("parliament_id").limit(1)
        records = segment_records(
            tables["surveys"], first_parliament, tables["parties"]
        )
        write_segments(records, self.lake.curated)
        raise SimulatedFailure("stopped with the curated zone unfinished")


def daily_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run land, load and transform on the fetched responses and return the published report."""
    lake = Lake.at(spark, out_dir)
    DailyRun(read_repartitioned(spark, data_dir, "api_snapshots"), lake).run()
    return read_report(spark, lake.warehouse)


def resume_stopped_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate a failure midway through a daily run, resume it, and return the curated zone."""
    lake = Lake.at(spark, out_dir)
    snapshots = read_repartitioned(spark, data_dir, "api_snapshots")
    with suppress(SimulatedFailure):
        _FailingRun(snapshots, lake).run()
    DailyRun(snapshots, lake).run(resume=True)
    return read_segments(spark, lake.curated)


def refresh_lake_for_analysts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    entities: Sequence[str] = ANALYSED_ENTITIES,
) -> DataFrame:
    """Refresh the tables, report and JSON array exports in one run, and return the monthly trend."""
    if not set(ANALYSED_ENTITIES) <= set(get_tables_for_entities(entities)):
        raise ValueError(f"The trend needs the entities {', '.join(ANALYSED_ENTITIES)}")
    lake = Lake.at(spark, out_dir)
    snapshots = read_repartitioned(spark, data_dir, "api_snapshots")
    DailyRun(snapshots, lake, entities=entities, arrays=True).run()
    exported_counts = (
        valid_results(
            read_json_arrays(spark, lake.arrays, SURVEYS_SCHEMA),
            "parliament_id",
            PUBLISH_DATE_COL,
        )
        .groupBy(*SERIES_KEYS, publish_month())
        .agg(F.count("*").alias("exported_count"))
    )
    trend = monthly_party_trend(spark, lake.root)
    return trend.join(exported_counts, [*SERIES_KEYS, "publish_month"], "left").fillna(
        {"exported_count": 0}
    )
