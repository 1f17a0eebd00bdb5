"""Materialize intermediate tables on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from pollhouse.session import is_local
from pollhouse.sources import storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pollhouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder, deleted when the enclosing `scratch_scope` or application exits."""
    scope_dir = _scope.get()
    folder = (
        f"{scope_dir or shared_folder(spark).rstrip('/')}/pollhouse-{uuid.uuid4().hex}"
    )
    filesystem, path = storage.resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    if not scope_dir:
        filesystem.deleteOnExit(path)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created within the block when it exits."""
    folder = create_scratch_folder(spark)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        _give_up(spark, folder)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to a scratch table and read it back with `spark` or the DataFrame's session.

    Besides truncating lineage, this helps when an aggregate is joined back to its source. Spark
    knows the actual size of a written table, so it broadcasts it only if it is under the broadcast
    threshold. Otherwise, both sides are shuffled and adaptive query execution splits the skewed
    partitions, which it cannot do when one side of the join is still an aggregation.
    """
    spark = spark or rows.sparkSession
    return _store(rows, spark, create_scratch_folder(spark))


class IterationTables:
    """Checkpoint tables for a loop in which each iteration depends only on the previous result."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = None

    def advance(self, step: Callable[..., DataFrame], *args) -> DataFrame:
        """Materialize the result of `step`, then delete its scratch tables and the prior result."""
        previous_folder, self._folder = self._folder, create_scratch_folder(self._spark)
        with scratch_scope(self._spark):
            result_df = _store(step(*args), self._spark, self._folder)
        if previous_folder:
            _give_up(self._spark, previous_folder)
        return result_df


def _store(rows: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def _give_up(spark: SparkSession, folder: str) -> None:
    """Delete a folder created by `create_scratch_folder`."""
    filesystem, path = storage.resolve_hadoop_path(spark, folder)
    filesystem.delete(path, True)
    filesystem.cancelDeleteOnExit(path)
