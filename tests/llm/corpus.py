"""Helpers for building small synthetic corpora."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size score terms label block anchor fingerprint component_id shard slot copies target weight "
    "row n col count rank key root layout turns formatted _slice _key task row_key first"
).split()


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_cols = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMNS
        if name not in arrow_schema.names
    }
    return spark.createDataFrame(arrow_table).withColumns(extra_cols)


def make_documents(spark: SparkSession, rows) -> DataFrame:
    return table(spark, list(rows), "doc_id bigint, text string")


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "aeioubdklmnrst"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )
