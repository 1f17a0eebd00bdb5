"""Near-duplicate detection with SimHash and pigeonhole blocking.

When split into blocks of bits, fingerprints within Hamming distance `d` differ in at most `d`
blocks. They therefore share a bucket keyed by some combination of the other blocks (Manku, Jain and
Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007). A bucket too large for pairwise
comparison is split the same way, using the bits not yet in its key. No matching pair is missed.
"""

import json
import re
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.llm.arrays import lengths_to_offsets, rebatch_by_text_size, flatten_lists
from pollhouse.llm.documents import (
    ROW_KEY_COLUMNS,
    select_with_id,
    row_key,
    text_bytes,
    join_source_rows,
)
from pollhouse.operators.components import collapse_links, component_roots
from pollhouse.operators.frames import union_all
from pollhouse.scratch import materialize

HASH_SEED = 42
MAX_BUCKET_SIZE = 2_048

# At distance 3, keys use 3 of 6 blocks (32 bits), so unrelated fingerprints rarely collide.
_KEY_BLOCKS = 3
_MAX_IN_MEMORY_EDGES = 500_000
# Matches up to 256 KiB of text, extended to the end of the last word.
_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id` (its cluster's min id).

    Documents are linked if their fingerprints differ in at most `max_distance` bits. Null texts and
    texts without words have fingerprint 0 and are linked like any others. Duplicate rows are all
    returned, in the same cluster. Fingerprints are deduplicated before comparison.
    """
    fingerprinted, roots = _compute_fingerprints_and_roots(
        docs, shingle_words, max_distance, bucket_limit
    )
    clustered = materialize(_with_root(fingerprinted.drop("row_key"), roots))
    component_ids = materialize(
        clustered.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    return clustered.join(component_ids, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Keep only the row with the smallest id in each cluster, with all its columns.

    Ties within a cluster go to the lowest text hash. Rows in different clusters are handled
    independently, even if they share an id.
    """
    fingerprinted, roots = _compute_fingerprints_and_roots(
        docs, shingle_words, max_distance, bucket_limit
    )
    min_keys = fingerprinted.groupBy("fingerprint").agg(
        F.min(F.struct(*ROW_KEY_COLUMNS)).alias("first")
    )
    canonical_keys = (
        _with_root(min_keys, roots).groupBy("root").agg(F.min("first").alias("first"))
    )
    return join_source_rows(canonical_keys.select("first.*"), docs, row_key()).select(
        "row.*"
    )


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a text's SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with too few words is
    treated as a single shingle.
    """
    bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in _CHUNK_PATTERN.finditer(text):
        words = (
            words[max(0, len(words) - shingle_words + 1) :] + chunk[0].lower().split()
        )
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
        bit_counts += (
            np.unpackbits(np.frombuffer(hashes, np.uint8))
            .reshape(-1, 64)
            .sum(0, np.int32)
        )
        n_shingles += len(hashes) // 8
    if words and not n_shingles:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles).tobytes())


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges (`node`, `root`) with the same connected components as all matching pairs."""
    members = materialize(fingerprints.distinct()).withColumn(
        "mask", F.lit(0).cast("bigint")
    )
    oversized_masks, key_blocks = [0], _KEY_BLOCKS
    final_candidates = []
    while oversized_masks:
        bucketed = _refine_buckets(members, oversized_masks, max_distance, key_blocks)
        bucket_sizes = materialize(
            bucketed.groupBy("mask", "key").count().filter("count > 1")
        )
        candidates = bucketed.join(bucket_sizes, ["mask", "key"])
        is_oversized = (F.col("count") > bucket_limit) & (
            64 - F.bit_count("mask") > max_distance
        )
        oversized = bucket_sizes.filter(is_oversized).select("mask").distinct()
        oversized_masks = [row.mask for row in oversized.collect()]
        key_blocks = 1
        if oversized_masks:
            candidates = materialize(candidates)
        final_candidates.append(candidates.filter(~is_oversized))
        members = candidates.filter(is_oversized)
    buckets = (
        union_all(final_candidates)
        .groupBy("mask", "key")
        .agg(F.collect_set("fingerprint"))
    )

    def find_spanning_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return collapse_links(
            _verify_pairs(batches, max_distance), _MAX_IN_MEMORY_EDGES
        )

    return buckets.drop("mask", "key").mapInArrow(
        find_spanning_edges, "node bigint, root bigint"
    )


def _compute_fingerprints_and_roots(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_limit: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `fingerprint`, and the component `root` of each non-root fingerprint."""
    if shingle_words < 1 or not 0 <= max_distance <= 64 - _KEY_BLOCKS:
        raise ValueError(
            "shingle_words must be positive, and max_distance from 0 to 61"
        )
    fingerprinted = materialize(
        select_with_id(docs, row_key(), text_bytes()).mapInArrow(
            partial(_fingerprint_batches, shingle_words),
            "doc_id bigint, row_key bigint, fingerprint bigint",
        )
    )
    edges = find_near_duplicate_edges(
        fingerprinted.select("fingerprint"), max_distance, bucket_limit
    )
    return fingerprinted, component_roots(edges).withColumnRenamed(
        "node", "fingerprint"
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots, "fingerprint", "left")
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _refine_buckets(
    members: DataFrame, masks: list[int], max_distance: int, key_blocks: int
) -> DataFrame:
    """Assign members to sub-buckets by adding `key_blocks` blocks of unused bits to their masks."""
    n_blocks = max_distance + key_blocks
    refined_masks = {}
    for mask in masks:
        unused_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
        block_masks = [sum(unused_bits[block::n_blocks]) for block in range(n_blocks)]
        added_bits = np.array(
            [sum(combo) for combo in combinations(block_masks, key_blocks)], np.uint64
        )
        refined_masks[mask] = (mask | added_bits.view(np.int64)).tolist()
    mask_lookup = F.from_json(
        F.lit(json.dumps(refined_masks)), "map<string, array<bigint>>"
    )
    masked = members.withColumn(
        "mask", F.explode(mask_lookup[F.col("mask").cast("string")])
    )
    return masked.selectExpr("fingerprint", "mask", "fingerprint & mask AS key")


def _verify_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield each bucket's fingerprint pairs within `max_distance`, vectorized across buckets."""
    for batch in batches:
        fingerprints, bucket_sizes = flatten_lists(batch[0])
        bucket_ends = np.repeat(lengths_to_offsets(bucket_sizes)[1:], bucket_sizes)
        left_idx = np.arange(len(fingerprints))
        for offset in range(1, bucket_sizes.max(initial=0)):
            left_idx = left_idx[left_idx + offset < bucket_ends[left_idx]]
            left = fingerprints[left_idx]
            right = fingerprints[left_idx + offset]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            yield pa.record_batch({"node": left[is_match], "root": right[is_match]})


def _fingerprint_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        fingerprints = [
            fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        signed = np.array(fingerprints, np.uint64).view(np.int64)
        yield batch.drop_columns("text").append_column("fingerprint", pa.array(signed))
