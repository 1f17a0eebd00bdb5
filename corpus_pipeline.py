"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the
`labels` and `benchmark` tables. All stages except the last preserve the input columns, regardless
of name, including their null values. Every stage drops rows with a null id, processes texts of any
length without truncation, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from pollhouse.llm.decontamination import drop_contaminated
from pollhouse.llm.documents import read_corpus_table, read_documents
from pollhouse.llm.mixing import apply_mix
from pollhouse.llm.packing import pack_documents
from pollhouse.llm.queries import plan_standard_mix
from pollhouse.llm.simhash import drop_near_duplicates
from pollhouse.llm.tokenizer import Tokenizer
from pollhouse.llm.toxicity import drop_toxic
from pollhouse.scratch import IterationTables


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled examples are toxic.

    Null and empty texts score the same as any text without suspect words, so they are normally
    kept. Rows with the same id are kept or dropped together. Null labels are ignored; if there are
    no labels, all documents are kept.
    """
    return drop_toxic(docs, read_corpus_table(spark, data_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one per cluster of near-duplicates.

    Null and empty texts form a single cluster. The row with the smallest id is kept, with ties
    broken by the lowest text hash. Exact duplicate rows are kept once, and a shared id does not
    merge clusters.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or edited.

    Null and empty texts are kept, and null and empty benchmark items never match. Rows with the
    same id are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Copies keep their original id.

    A null source is treated as its own source. Null and empty texts have zero weight but are
    sampled like the rest of their source. Ties in size are broken by id, each duplicate row is
    sampled, and rows with the same id keep their own text and source.
    """
    return apply_mix(docs, plan_standard_mix(docs))


def pack_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize documents and pack the token ids into sequences.

    Null and empty texts are skipped, and overlong texts are split without losing tokens. Each
    duplicate row is packed, and chunks of equal length keep their input order.
    """
    return pack_documents(docs, Tokenizer())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each output to shared storage for the next stage."""
    docs = read_documents(spark, sf_dir)
    tables = IterationTables(spark)
    for _, stage in STAGES:
        docs = tables.advance(stage, spark, docs, sf_dir)
    return docs
