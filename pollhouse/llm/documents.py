"""Corpus table readers and shared helpers for document operators."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollhouse.scratch import materialize
from pollhouse.sources import storage

# Join key that links a decision back to its source row.
ROW_KEY_COLUMNS = ["doc_id", "row_key"]

_MIN_PARTITION_BYTES = 1 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, partitioned for compute-heavy processing.

    A single small file usually has one row group and would run as one task, so it is repartitioned.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    files = docs.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    if len(files) != 1 or docs.rdd.getNumPartitions() > parallelism:
        return docs
    total_bytes = sum(
        storage.get_file_sizes(spark, f"{data_dir}/documents.parquet").values()
    )
    n_partitions = min(parallelism, total_bytes // _MIN_PARTITION_BYTES)
    return docs.repartition(n_partitions, "doc_id") if n_partitions > 1 else docs


def select_with_id(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `doc_id` and the given columns, dropping rows with a null id."""
    doc_id = F.col("doc_id").cast("bigint")
    return docs.filter(doc_id.isNotNull()).select(doc_id.alias("doc_id"), *columns)


def sanitized_text() -> Column:
    """Return `text` with invalid UTF-8 replaced, treating null as empty."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary").alias("text")


def word_count() -> Column:
    """Count the words in `text`, splitting on ASCII whitespace."""
    return F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("bigint")


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose `doc_id` is null or appears in `rejected`, preserving all columns."""
    rejected_ids = materialize(rejected.select("doc_id").distinct())
    valid_docs = docs.filter(docs["doc_id"].isNotNull())
    return valid_docs.join(
        rejected_ids, valid_docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


def row_key(*extra_columns: str) -> Column:
    """Hash `text` and any `extra_columns` to distinguish rows that share an id."""
    return F.xxhash64("text", F.isnull("text"), *extra_columns).alias("row_key")


def join_source_rows(decisions: DataFrame, docs: DataFrame, key: Column) -> DataFrame:
    """Join `decisions` to `docs` on `doc_id` and `row_key`, adding the source row as struct `row`.

    Duplicate keys keep the row whose non-text columns sort first. Each task emits only one row per
    key, and the join reuses that shuffle, so the texts are shuffled only once.
    """
    sort_key = F.col("row").dropFields("text").cast("string")
    row_number = F.row_number().over(
        Window.partitionBy(*ROW_KEY_COLUMNS).orderBy(sort_key)
    )
    rows = select_with_id(docs, key, F.struct("*").alias("row"))
    return (
        rows.withColumn("n", row_number)
        .filter("n = 1")
        .drop("n")
        .join(decisions, ROW_KEY_COLUMNS)
    )
