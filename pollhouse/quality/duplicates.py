"""Duplicate detection for surveys with multiple ids and client names with multiple spellings.

Both checks group by a fingerprint or blocking key instead of comparing all pairs, so their cost
stays linear regardless of how many duplicates a survey or name has.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollhouse.operators.components import component_roots
from pollhouse.operators.frames import repartition_by_survey, all_not_null
from pollhouse.schemas import (
    END_DATE_COL,
    PERCENT_COL,
    RESULT_KEY,
    SAMPLE_SIZE_COL,
    START_DATE_COL,
)
from pollhouse.scratch import materialize
from pollhouse.sources.tables import read_table

# In shorter names, a one-character difference is more likely a different name than a typo.
MIN_FUZZY_MATCH_LENGTH = 8


def find_republished(surveys: DataFrame) -> DataFrame:
    """Run `find_identical_surveys` on the rows that have no nulls in the required columns."""
    required_cols = (
        "institute_id",
        "parliament_id",
        START_DATE_COL,
        END_DATE_COL,
        PERCENT_COL,
    )
    return find_identical_surveys(
        repartition_by_survey(surveys.where(all_not_null(*required_cols)))
    )


def find_identical_surveys(surveys: DataFrame) -> DataFrame:
    """Find surveys with identical content and map each to the smallest id in its group.

    Surveys are compared by a 128-bit fingerprint, the XOR of their distinct rows' hashes.
    """
    content_cols = [
        "institute_id",
        "parliament_id",
        START_DATE_COL,
        END_DATE_COL,
        SAMPLE_SIZE_COL,
        "party_id",
        PERCENT_COL,
    ]
    hash_inputs = [*content_cols, *map(F.isnull, content_cols)]
    hashes = {half: F.xxhash64(F.lit(half), *hash_inputs) for half in ("high", "low")}
    fingerprints = materialize(
        surveys.withColumns(hashes)
        .select(*RESULT_KEY, *hashes)
        .distinct()
        .groupBy("survey_id")
        .agg(
            F.count("*").alias("party_count"),
            *(F.bit_xor(half).alias(half) for half in hashes)
        )
    )
    fingerprint_cols = ["party_count", *hashes]
    duplicate_groups = (
        fingerprints.groupBy(*fingerprint_cols)
        .agg(F.min("survey_id").alias("original_id"), F.count("*").alias("group_size"))
        .where(F.col("group_size") > 1)
    )
    return fingerprints.join(materialize(duplicate_groups), fingerprint_cols).select(
        "survey_id", "original_id", "group_size", "party_count"
    )


def normalize_name(name: Column) -> Column:
    """Normalize a name to lowercase Unicode NFC with single spaces. Blank names become null."""

    @F.pandas_udf("string")
    def to_lowercase_nfc(names: pd.Series) -> pd.Series:
        return names.astype("object").str.normalize("NFC").str.lower()

    single_spaced = F.regexp_replace(to_lowercase_nfc(name), r"[ \t\r\n]+", " ")
    return F.nullif(F.trim(single_spaced), F.lit(""))


def build_fuzzy_match_edges(names: DataFrame) -> DataFrame:
    """Build edges that connect all distinct names (`name_id`, `name`) at edit distance 1.

    Two names are within one edit if and only if they share a pattern "head?tail", where the
    wildcard matches zero or one character. Each name is linked to its pattern's smallest id. Heads
    and tails are cumulative hashes, so generating a name's patterns is linear in its length.
    """
    # Append a space to generate the pattern with a trailing wildcard.
    chars = names.withColumn("length", F.length("name")).select(
        "name_id",
        "length",
        F.posexplode(F.split(F.concat("name", F.lit(" ")), "")).alias("at", "letter"),
    )
    head_char_hash = F.xxhash64("at", "letter")
    tail_char_hash = F.xxhash64(F.col("length") - F.col("at"), "letter")
    cumulative_window = Window.partitionBy("name_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    hashed_df = chars.withColumns(
        {
            "head": F.bit_xor(head_char_hash)
            .over(cumulative_window.orderBy("at"))
            .bitwiseXOR(head_char_hash),
            "from_here": F.bit_xor(tail_char_hash).over(
                cumulative_window.orderBy(F.desc("at"))
            ),
        }
    )
    next_tail_hash = F.when(
        F.col("at") < F.col("length"), F.col("from_here").bitwiseXOR(tail_char_hash)
    )
    tail_hashes = F.explode(F.array("from_here", next_tail_hash)).alias("tail")
    patterns = materialize(
        hashed_df.select("name_id", "head", tail_hashes).where(all_not_null("tail"))
    )

    shared_patterns = (
        patterns.groupBy("head", "tail")
        .agg(F.min("name_id").alias("first_id"), F.count("*").alias("names"))
        .where(F.col("names") > 1)
    )
    candidate_edges = (
        patterns.join(materialize(shared_patterns), ["head", "tail"])
        .select("name_id", "first_id")
        .where(F.col("name_id") != F.col("first_id"))
        .distinct()
    )
    # Verify candidates against the actual names to rule out hash collisions.
    name_pairs = candidate_edges.join(names, "name_id").join(
        names.toDF("first_id", "first_name"), "first_id"
    )
    return name_pairs.where(F.levenshtein("name", "first_name", 1) == 1).select(
        *candidate_edges.columns
    )


def cluster_taskers(taskers: DataFrame) -> DataFrame:
    """Cluster taskers whose normalized names are equal or transitively linked by fuzzy matches."""
    normalized_df = materialize(
        taskers.select("tasker_id", normalize_name(F.col("tasker_name")).alias("name"))
    )
    distinct_names = materialize(
        normalized_df.where(all_not_null("name"))
        .groupBy("name")
        .agg(F.min("tasker_id").alias("name_id"), F.count("*").alias("taskers"))
    )
    fuzzy_candidates = distinct_names.where(
        F.length("name") >= MIN_FUZZY_MATCH_LENGTH
    ).select("name_id", "name")
    roots = component_roots(
        build_fuzzy_match_edges(fuzzy_candidates)
    ).withColumnRenamed("node", "name_id")
    name_groups = distinct_names.join(roots, "name_id", "left").withColumn(
        "group_id", F.coalesce("root", "name_id")
    )
    group_sizes = materialize(
        name_groups.groupBy("group_id").agg(F.sum("taskers").alias("group_size"))
    )
    return normalized_df.join(
        name_groups.join(group_sizes, "group_id"), "name", "left"
    ).select(
        "tasker_id",
        F.col("name").alias("normal_name"),
        F.coalesce("group_id", "tasker_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def find_republished_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polls published under multiple survey ids, to avoid double counting in averages."""
    return find_republished(read_table(spark, data_dir, "surveys"))


def match_tasker_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the clients that are listed under several ids with slightly different spellings."""
    return cluster_taskers(read_table(spark, data_dir, "taskers"))
