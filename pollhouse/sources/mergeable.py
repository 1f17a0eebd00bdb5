"""A copy-on-write Parquet table with atomic merges that rewrite only the affected files.

A merge finds the files containing any of its keys, writes their merged rows to a new folder, and
then commits a manifest of the live files. Readers use the latest manifest, so an interrupted merge
leaves either the old table or the new one, never a mix. The manifest also records each file's
min and max clustering value, so files outside the requested range are skipped.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Sequence
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pollhouse.operators.frames import create_empty_df, estimate_num_partitions
from pollhouse.sources import storage

# Every merge compacts files below this size without scanning for keys, so they do not accumulate.
SMALL_FILE_BYTES = 2 * 2**20
# In-flight readers can keep using a version until this many newer versions have been written.
KEPT_VERSIONS = 10

# Skip file pruning when the changes span more clusters than this.
_MAX_CLUSTERS = 100_000

# Maps a path relative to the table folder to [size, min cluster, max cluster], or [size] if small.
FileStats = dict[str, list[int]]


def cluster_by_id_range(column: Column | str, bits: int = 12) -> Column:
    """Cluster by ranges of 2^`bits` ids, so that changes to recent ids touch few files."""
    return F.shiftright(column, bits)


class MergeableTable:
    """A single-writer table clustered by `clustering`, an integer derived from its keys."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, clustering: Column
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._clustering = F.coalesce(clustering, F.lit(0))
        self._manifests = storage.RecordLog(spark, f"{folder}/manifests")

    def read(self) -> DataFrame:
        """Read the current snapshot. Later merges do not change the returned rows."""
        return self._read(self._live_files(len(self._manifests)))

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read all rows from the files that may contain any of the clusters in `df`."""
        live_files = self._live_files(len(self._manifests))
        return self._read(
            self._files_in_range(df, live_files) | _find_small_files(live_files)
        )

    def overwrite(self, df: DataFrame) -> None:
        self._commit(len(self._manifests), self._write(self._laid_out(df)))

    def overwrite_distinct(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Overwrite with distinct rows sorted by `keys`. One shuffle clusters and deduplicates."""
        version = len(self._manifests)
        sort_columns = ["_cluster", *keys]
        df = df.select(self._clustering.alias("_cluster"), *self.schema.names)
        distinct_df = df.repartitionByRange(
            estimate_num_partitions(df), *sort_columns
        ).distinct()
        self._commit(
            version,
            self._write(
                distinct_df.sortWithinPartitions(*sort_columns).drop("_cluster")
            ),
        )

    def merge(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Replace the rows in the affected files with the result of calling `combine` on them.

        `combine` receives every row whose keys occur in `changes_df`, plus unrelated rows from the
        rewritten files, which it must pass through. Without `keys`, its input matches `read_near`.
        """
        version = len(self._manifests)
        live_files = self._live_files(version)
        touched_files = self._files_in_range(changes_df, live_files)
        if touched_files and keys:
            touched_files = self._files_holding(
                changes_df.select(*keys).distinct(), touched_files
            )
        touched_files |= _find_small_files(live_files)
        new_files = self._write(self._laid_out(combine(self._read(touched_files))))
        self._commit(
            version,
            {file: live_files[file] for file in live_files.keys() - touched_files}
            | new_files,
        )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `df` into the table, matching on `keys`. `df` is evaluated more than once."""

        def apply_upsert(existing_df: DataFrame) -> DataFrame:
            return existing_df.join(df, list(keys), "left_anti").unionByName(df)

        self.merge(df, keys, apply_upsert)

    def superseded_files(self) -> list[str]:
        """List the files referenced only by earlier versions.

        A merge deletes files written by the current application once no retained version references
        them. Files from earlier runs must be cleaned up by a retention job.
        """
        version = len(self._manifests)
        previous_files = {
            file for number in range(version) for file in self._live_files(number)
        }
        unused_paths = (
            f"{self.folder}/{file}"
            for file in previous_files - self._live_files(version).keys()
        )
        return sorted(file for file in unused_paths if storage.exists(self.spark, file))

    def _live_files(self, version: int) -> FileStats:
        manifest_files = (
            self._manifests.read(version - 1)["files"] if version > 0 else {}
        )
        # Legacy manifests store only file sizes. The next merge reclusters those files.
        return {
            file: [stats] if isinstance(stats, int) else stats
            for file, stats in manifest_files.items()
        }

    def _files_in_range(self, df: DataFrame, files: FileStats) -> set[str]:
        """Return the large files whose min/max range may include a cluster in `df`."""
        cluster_ranges = {
            file: files[file][1:] for file in files.keys() - _find_small_files(files)
        }
        if not cluster_ranges:
            return set()
        cluster_rows = df.select(self._clustering).distinct().take(_MAX_CLUSTERS + 1)
        if len(cluster_rows) > _MAX_CLUSTERS:
            return set(cluster_ranges)
        clusters = sorted(cluster for (cluster,) in cluster_rows)
        return {
            file
            for file, (min_cluster, max_cluster) in cluster_ranges.items()
            if bisect_left(clusters, min_cluster) < bisect_right(clusters, max_cluster)
        }

    def _files_holding(self, keys_df: DataFrame, files: set[str]) -> set[str]:
        """Find files with matching keys. Scans only key columns; collects at most one row each."""
        file_keys_df = (
            self._read(files).select(*keys_df.columns, "_metadata.file_name").distinct()
        )
        matched_df = (
            file_keys_df.join(keys_df, keys_df.columns, "left_semi")
            .select("file_name")
            .distinct()
        )
        matched_names = {name for (name,) in matched_df.collect()}
        return {file for file in files if basename(file) in matched_names}

    def _read(self, files: Iterable[str]) -> DataFrame:
        paths = [f"{self.folder}/{file}" for file in sorted(files)]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        df = df.select(*self.schema.names)
        # Range partitioning packs small clusters into few files; the hash splits up large ones.
        return df.repartitionByRange(self._clustering, F.hash(*df.columns))

    def _laid_out_once_each(self, df: DataFrame) -> DataFrame:
        df = df.select(self._clustering.alias("_cluster"), *self.schema.names)
        distinct_df = df.repartitionByRange(
            estimate_num_partitions(df), *df.columns
        ).distinct()
        return distinct_df.sortWithinPartitions(*df.columns).drop("_cluster")

    def _write(self, df: DataFrame) -> FileStats:
        output_dir = storage.new_owned_folder_path(f"{self.folder}/data")
        df.write.parquet(output_dir)
        sizes = storage.get_file_sizes(self.spark, output_dir)
        paths_by_name = {name: f"data/{basename(output_dir)}/{name}" for name in sizes}
        files = {paths_by_name[name]: [size] for name, size in sizes.items()}
        if large_files := [
            paths_by_name[name]
            for name, size in sizes.items()
            if size >= SMALL_FILE_BYTES
        ]:
            by_file = self._read(large_files).groupBy("_metadata.file_name")
            bounds_df = by_file.agg(
                F.array(F.min(self._clustering), F.max(self._clustering))
            )
            files |= {
                paths_by_name[name]: [sizes[name], *bounds]
                for name, bounds in bounds_df.collect()
            }
        return files

    def _commit(self, version: int, files: FileStats) -> None:
        self._manifests.write(version, {"files": files})
        expired_version = version + 1 - KEPT_VERSIONS
        for file in (
            self._live_files(expired_version).keys()
            - self._live_files(expired_version + 1).keys()
        ):
            storage.delete_owned_path(self.spark, f"{self.folder}/{file}")


def _find_small_files(files: FileStats) -> set[str]:
    return {
        file
        for file, (size, *bounds) in files.items()
        if size < SMALL_FILE_BYTES or not bounds
    }
