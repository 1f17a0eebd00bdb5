"""Predefined corpus jobs. Each takes a SparkSession and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.llm import toxicity
from pollhouse.llm.decontamination import find_contamination
from pollhouse.llm.documents import read_corpus_table, read_documents, text_bytes
from pollhouse.llm.language import identify_languages
from pollhouse.llm.mixing import assign_cyclic_weights, plan_mix
from pollhouse.llm.packing import pack_documents
from pollhouse.llm.repeats import deduplicate_substrings
from pollhouse.llm.search import find_top_inner_products
from pollhouse.llm.sharding import assign_shards
from pollhouse.llm.simhash import cluster_near_duplicates
from pollhouse.llm.tokenizer import Tokenizer


def build_packed_sequences(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Tokenize all documents and pack them into sequences of 2,048 token ids."""
    return pack_documents(read_documents(spark, data_dir), Tokenizer(ranks_file))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by quantized inner product."""

    def quantize(component: Column) -> Column:
        scaled = 256 * component.cast("double")
        return F.when(F.abs(scaled) < 2.0**53, F.floor(scaled)).otherwise(scaled)

    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )
    nearest = find_top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)
    return nearest.withColumn("score", F.col("score").try_cast("bigint"))


def compute_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each document is sampled into the standard mix."""
    return plan_standard_mix(read_corpus_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with cyclic source weights (5, 2, 1), a 150% word budget and at most 2 epochs."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), volume=1.5, max_epochs=2
    )


def compute_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity, holding out a quarter of the labels for evaluation."""
    is_held_out = _in_fold(2, of=4)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return toxicity.score_toxicity(
        read_documents(spark, data_dir), train_labels
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "terms",
        "evidence",
    )


def assign_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to 40 shards balanced by byte size, co-locating identical texts."""
    checksum = F.crc32(text_bytes()).alias("text_crc32")
    docs = read_corpus_table(spark, data_dir, "documents")
    return assign_shards(docs, shards=40, keep=[checksum]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the benchmark items that occur in documents, verbatim or edited."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark)


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents, holding out a fifth of the labels for evaluation."""
    is_held_out = _in_fold(0, of=5)
    train_label = F.when(~is_held_out, F.col("lang"))
    predictions = identify_languages(read_documents(spark, data_dir), train_label)
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively, linking SimHash fingerprints within Hamming distance 3."""
    docs = read_documents(spark, data_dir)
    clusters = cluster_near_duplicates(docs, shingle_words=3, max_distance=3)
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def summarize_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100 bytes or more and summarize the result per document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return deduplicate_substrings(docs, min_length=100).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
