"""Test helpers for building input tables and comparing results."""

import json
import math
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from pollhouse.schemas import (
    INPUT_TABLES,
    PERCENT_COL,
    PUBLISH_DATE_COL,
    SAMPLE_SIZE_COL,
)

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)


def write_tables(folder: Path, **tables: list) -> str:
    """Write each input table as Parquet from tuple or dict rows. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        rows = tables.get(name, [])
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def result(survey, party, percent, day=date(2024, 1, 10), size=1000, **columns) -> dict:
    """Build a survey fact row, using defaults for unspecified columns."""
    return {
        "survey_id": survey,
        "party_id": party,
        "institute_id": 1,
        "parliament_id": 1,
        "method_id": 1,
        "tasker_id": 1,
        PERCENT_COL: percent,
        PUBLISH_DATE_COL: day,
        "survey_start_date": day,
        "survey_end_date": day,
        SAMPLE_SIZE_COL: size,
        **columns,
    }


def make_survey_entry(results, **overrides) -> dict:
    """Build a survey entry in the raw source format."""
    return {
        "Date": "2025-01-03",
        "Survey_Period": {"Date_Start": "2025-01-01", "Date_End": "2025-01-02"},
        "Surveyed_Persons": "1001",
        "Parliament_ID": "1",
        "Institute_ID": "1",
        "Tasker_ID": "7",
        "Method_ID": "4",
        "Results": results,
        **overrides,
    }


def make_landed_file(
    file_id: int, entity: str, document, hours: float = 0, fetch: int = 1
) -> tuple:
    body = json.dumps(document) if isinstance(document, dict) else document
    return file_id, fetch, entity, NOON + timedelta(hours=hours), body


def run_sql(data_dir: str, sql: str, tables: Iterable[str] = INPUT_TABLES) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in tables:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(connection.sql(sql))


def collect_rows(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates and allowing a float tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def reference_connected_components(edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its component using label propagation."""
    labels = {node: node for edge in edges for node in edge}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def get_file_mtimes(folder: Path | str, pattern: str = "part-*") -> dict[Path, int]:
    """Map each matching file to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob(pattern)}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_key(row: tuple) -> tuple:
    exact_key = [
        (value is None, str(value))
        for value in row
        if not isinstance(value, float | list)
    ]
    return exact_key, [value for value in row if isinstance(value, float)]


def _is_close(one, other) -> bool:
    if isinstance(one, list) and isinstance(other, list):
        return _is_close(tuple(sorted(one)), tuple(sorted(other)))
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=2e-9)
    return one == other
