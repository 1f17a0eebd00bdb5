"""Helpers for directory listings and small metadata files on any file system Spark can access."""

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from posixpath import dirname
from typing import Any
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession

# Maps Hadoop S3A settings to the equivalent Arrow options.
_S3_OPTIONS = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
}

_own_folders: set[str] = set()


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and fully qualified path for `location`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` as an absolute path that includes its scheme."""
    return resolve_hadoop_path(spark, location)[1].toString()


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise if `source` and `target` are the same path, so a job cannot overwrite its input."""
    if qualify_path(spark, source) == qualify_path(spark, target):
        raise ValueError(
            f"{target} is the job's own input; choose another place for its output"
        )


def new_owned_folder_path(parent: str) -> str:
    """Return a unique folder path and register it as deletable by `delete_owned_path`."""
    folder = f"{parent}/{uuid.uuid4().hex}"
    _own_folders.add(folder)
    return folder


def delete_owned_path(spark: SparkSession, location: str) -> None:
    """Delete a folder from `new_owned_folder_path`, or a file in one. Ignore other runs' paths."""
    if location in _own_folders or dirname(location) in _own_folders:
        filesystem, path = resolve_hadoop_path(spark, location)
        filesystem.delete(path, True)


def make_folder(spark: SparkSession, folder: str) -> None:
    filesystem, path = resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)


def get_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size of each non-hidden entry by name, or an empty dict if `folder` is missing."""
    filesystem, path = resolve_hadoop_path(spark, folder)
    if not filesystem.exists(path):
        return {}
    sizes = {
        status.getPath().getName(): status.getLen()
        for status in filesystem.listStatus(path)
    }
    return {
        name: size for name, size in sizes.items() if not name.startswith(("_", "."))
    }


def list_names(spark: SparkSession, folder: str) -> list[str]:
    return sorted(get_file_sizes(spark, folder))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if `target` already exists."""
    filesystem, source_path = resolve_hadoop_path(spark, source)
    target_path = resolve_hadoop_path(spark, target)[1]
    if filesystem.exists(target_path):
        raise FileExistsError(target)
    if not filesystem.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}")


@dataclass(frozen=True)
class TaskLocation:
    """A qualified URI and the Spark connection settings a Python task needs to access it."""

    uri: str
    s3_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, spark: SparkSession, location: str) -> "TaskLocation":
        if not location.startswith("s3a:"):
            location = qualify_path(spark, location)
        if not location.startswith("s3a:"):
            return cls(location)
        hadoop_conf = spark._jsc.hadoopConfiguration()
        bucket = urlsplit(location).netloc

        def get_s3_setting(name: str) -> str:
            # Unlike a plain lookup, getPassword also checks Hadoop's credential providers.
            bucket_value = hadoop_conf.getPassword(f"fs.s3a.bucket.{bucket}.{name}")
            return "".join(
                bucket_value or hadoop_conf.getPassword(f"fs.s3a.{name}") or ""
            )

        options = {
            arrow_key: value
            for name, arrow_key in _S3_OPTIONS.items()
            if (value := get_s3_setting(name))
        }
        scheme = (
            "http" if get_s3_setting("connection.ssl.enabled") == "false" else "https"
        )
        return cls(location, {**options, "scheme": scheme})

    def open(self) -> tuple[fs.FileSystem, str]:
        """Return the Arrow file system and path for this location."""
        if self.uri.startswith("file:"):
            return fs.LocalFileSystem(), self.uri.removeprefix("file:")
        if self.uri.startswith("s3a:"):
            return fs.S3FileSystem(**self.s3_options), self.uri.removeprefix("s3a://")
        return fs.FileSystem.from_uri(self.uri)


class RecordLog:
    """A single-writer, append-only log of small JSON records, each in its own numbered file.

    Each record is written to a hidden temp file and then renamed, so it appears atomically.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def __len__(self) -> int:
        names = list_names(self._spark, self._folder)
        return int(names[-1].removesuffix(".json")) + 1 if names else 0

    def read(self, number: int) -> dict[str, Any]:
        filesystem, path = resolve_hadoop_path(self._spark, self._file(number))
        stream = filesystem.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write(self, number: int, record: dict[str, Any]) -> None:
        """Append `record` at `number`, the next sequence number. Fails if it is already taken."""
        temp_path = f"{self._folder}/_{uuid.uuid4().hex}"
        filesystem, path = resolve_hadoop_path(self._spark, temp_path)
        stream = filesystem.create(path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        move(self._spark, temp_path, self._file(number))

    def _file(self, number: int) -> str:
        return f"{self._folder}/{number:012d}.json"
