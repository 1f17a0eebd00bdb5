"""Streaming job that writes the curated zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pollhouse.lake import Lake
from pollhouse.plans.curated import named_results, read_names
from pollhouse.session import use_concurrent_writers, run_concurrently
from pollhouse.sources import storage
from pollhouse.sources.segments import (
    OPEN_TEXT_FILES,
    PART_OPTIONS,
    SEGMENT,
    read_segments,
    with_segment,
)
from pollhouse.streaming.job import StreamJob
from pollhouse.streaming.repeats import SeenResults


class CurateSegments(StreamJob):
    """Enriches each new result with names and appends it to its parliament's segment.

    Each segment is partitioned by batch id, so a retried batch overwrites its own partition.
    """

    name = "curate_segments"
    reads = "surveys"

    def __init__(
        self,
        spark: SparkSession,
        lake: Lake,
        parliaments: DataFrame,
        parties: DataFrame,
    ):
        super().__init__(spark, lake)
        self._names = parliaments, parties

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        storage.make_folder(self.spark, self.lake.curated)
        return self.each_batch(stream_df, self._take_in)

    def result(self) -> DataFrame:
        return read_segments(self.spark, self.lake.curated).drop("batch")

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        seen = SeenResults(self.spark, self.lake.folder("seen"))
        new_df = seen.first_arrivals(batch_df, batch_id)
        run_concurrently(
            self.spark,
            [lambda: seen.note(new_df, batch_id), lambda: self._add(new_df, batch_id)],
        )

    def _add(self, results_df: DataFrame, batch_id: int) -> None:
        output_df = with_segment(named_results(results_df, *self._names))
        writer = output_df.withColumn("batch", F.lit(batch_id)).write.partitionBy(
            SEGMENT, "batch"
        )
        writer = writer.options(partitionOverwriteMode="dynamic", **PART_OPTIONS)
        with use_concurrent_writers(self.spark, OPEN_TEXT_FILES):
            writer.json(self.lake.curated, mode="overwrite")


def stream_curate_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate and enrich incoming results, then append them to their parliament's segment."""
    job = CurateSegments(spark, Lake.at(spark, out_dir), *read_names(spark, data_dir))
    return job.replay(data_dir)
