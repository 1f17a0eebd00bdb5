"""Read folders of raw JSON and CSV files as the jobs' input tables.

- `api_snapshots`: one .json file per saved response from the poll source.
- `landing_files`: files named `<entity>.json`. Files in the same folder belong to one fetch.
- `trusted_csv`: files named `<table>.csv`, or located in a folder named `<table>`.

A file's id is the hash of its path, and its arrival time is its modification time.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from pollhouse.schemas import INPUT_TABLES, TRUSTED_TABLES

_EXTENSIONS = {"api_snapshots": "json", "landing_files": "json", "trusted_csv": "csv"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_plain_files(
    reader: DataFrameReader | DataStreamReader, folder: str, table: str
) -> DataFrame:
    """Read files under `folder` as rows of `table`, using `spark.read` or `spark.readStream`."""
    if table not in _EXTENSIONS:
        raise ValueError(
            f"Only {', '.join(_EXTENSIONS)} can be read from plain files, not {table}"
        )
    files_df = reader.load(
        folder,
        format="binaryFile",
        schema=_BINARY_FILE_SCHEMA,
        pathGlobFilter=f"*.{_EXTENSIONS[table]}",
        recursiveFileLookup=True,
    )
    columns = _build_file_columns()
    return files_df.select(
        *(columns[name].alias(name) for name in INPUT_TABLES[table].names)
    )


def _build_file_columns() -> dict[str, Column]:
    stem = F.regexp_extract("path", r"([^/]*)\.[^./]*$", 1)
    parent = F.element_at(F.split("path", "/"), -2)
    return {
        **dict.fromkeys(["snapshot_id", "file_id", "csv_id"], F.xxhash64("path")),
        **dict.fromkeys(["fetched_at", "landed_at"], F.col("modificationTime")),
        "fetch_id": F.xxhash64(F.regexp_replace("path", "[^/]*$", "")),
        "entity": stem,
        "table_name": F.when(stem.isin(*TRUSTED_TABLES), stem).otherwise(parent),
        "body": F.col("content").cast("string"),
    }
