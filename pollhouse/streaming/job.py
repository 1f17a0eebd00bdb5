"""Base class for streaming jobs, covering the file source, checkpointing and run modes."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from pollhouse.lake import Lake
from pollhouse.schemas import INPUT_TABLES
from pollhouse.scratch import scratch_scope
from pollhouse.session import default_settings, use_concurrent_writers, use_small_splits
from pollhouse.sources import storage
from pollhouse.sources.mergeable import MergeableTable
from pollhouse.sources.plain_files import read_plain_files
from pollhouse.sources.tables import read_repartitioned

REPLAY_DELIVERIES = 3

_INBOX_OPTIONS = {
    "recursiveFileLookup": True,
    "maxBytesPerTrigger": 64 * 2**30,
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    "maxFileAge": "36500d",
}

# State is never evicted, so keep it on disk in RocksDB and checkpoint only the changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a mounted file system, the default checkpoint file manager spawns several processes per file.
_MOUNTED_FOLDER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


class StreamJob(ABC):
    """A job that streams the table named by `reads` from an input directory of Parquet files.

    All of its data, including its checkpoint, is stored in the lake under `streams/<name>`.
    """

    name: ClassVar[str]
    reads: ClassVar[str]

    def __init__(self, spark: SparkSession, lake: Lake):
        self.spark = spark
        self.lake = Lake(lake.folder(f"streams/{self.name}"))

    @abstractmethod
    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the writer that processes the input stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def start(
        self, input_dir: str, interval: str | None = None, plain_files: bool = False
    ) -> StreamingQuery:
        """Resume from the checkpoint, triggering every `interval` or until all input is processed.

        With `plain_files`, `input_dir` contains raw JSON documents instead of Parquet files.
        """
        reader = self.spark.readStream.options(**_INBOX_OPTIONS)
        if plain_files:
            stream_df = read_plain_files(reader, input_dir, self.reads)
        else:
            stream_df = reader.schema(INPUT_TABLES[self.reads]).parquet(input_dir)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint_dir = storage.qualify_path(self.spark, self.lake.folder("progress"))
        writer = self.sink(stream_df).option("checkpointLocation", checkpoint_dir)
        checkpoint_settings = (
            _MOUNTED_FOLDER_SETTINGS if checkpoint_dir.startswith("file:") else {}
        )
        with default_settings(self.spark, _STATE_SETTINGS | checkpoint_settings):
            return writer.trigger(**trigger).start()

    def catch_up(self, input_dir: str) -> None:
        """Process all files that have arrived since the last run, then stop."""
        with use_small_splits(self.spark):
            self.start(input_dir).awaitTermination()

    def replay(self, data_dir: str, deliveries: int = REPLAY_DELIVERIES) -> DataFrame:
        """Backfill the job's tables by replaying a stored input table, and return the result.

        Rows reach the input directory in several deliveries, in no particular order. The job stops
        after each delivery and restarts from its checkpoint. The input is staged only once: later
        calls resume with any deliveries that the first call left unprocessed.
        """
        pending_dir = self.lake.folder("waiting")
        input_dir = self.lake.folder("inbox")
        if not storage.exists(self.spark, pending_dir):
            staging_dir = storage.new_owned_folder_path(self.lake.folder("drafts"))
            delivery_id = F.pmod(F.hash(F.monotonically_increasing_id()), deliveries)
            source_df = read_repartitioned(self.spark, data_dir, self.reads)
            with use_concurrent_writers(self.spark, deliveries + 1):
                source_df.withColumn("delivery", delivery_id).write.partitionBy(
                    "delivery"
                ).parquet(staging_dir)
            storage.move(self.spark, staging_dir, pending_dir)
        storage.make_folder(self.spark, input_dir)
        for name in storage.list_names(self.spark, pending_dir) or [None]:
            if name:
                storage.move(self.spark, f"{pending_dir}/{name}", f"{input_dir}/{name}")
            self.catch_up(input_dir)
        return self.result()

    def stored_table(self, schema: StructType, clustering: Column) -> MergeableTable:
        """Return the job's output table."""
        return MergeableTable(self.spark, self.lake.folder("table"), schema, clustering)

    def each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Build a foreachBatch sink. Batches can be retried, so `process_batch` must be idempotent."""

        def process_in_scope(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                process_batch(batch_df, batch_id)

        return stream_df.writeStream.outputMode("update").foreachBatch(process_in_scope)
