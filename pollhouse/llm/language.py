"""Language identification with error-correcting output codes.

Each language has a codeword. For each bit, a naive Bayes classifier on hashed byte n-grams
separates the languages that have the bit set from those that don't. A text is assigned the language
whose codeword minimizes the logistic loss, with each bit weighted by its accuracy for that language
(Escalera, Pujol and Radeva, "Loss-Weighted Decoding for Error-Correcting Output Coding", 2008).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollhouse.llm.arrays import (
    build_list_array,
    normalize_texts,
    concat_ranges,
    rebatch_by_text_size,
    flatten_lists,
)
from pollhouse.llm.documents import select_with_id, sanitized_text
from pollhouse.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 512
AMBIGUITY_GAP = 0.5

_NGRAM_ORDERS = (1, 2, 3, 4)
_BUCKET_BITS = 17
# Sentinel bucket for n-grams that would run past the end of their text.
_NULL_BUCKET = 1 << _BUCKET_BITS
_STRETCH_BYTES = 1 << 17
# Weights are quantized to multiples of this so that their sums don't depend on batching.
_WEIGHT_UNIT = 1 / 256
# A margin is the mean weight of a text's n-grams, smoothed with this many zero-weight n-grams.
_SMOOTHING_NGRAMS = 20
# Margins are scaled so that a typical training text has these log-odds.
_TYPICAL_LOG_ODDS = 5.0


def identify_languages(
    docs: DataFrame, label: Column | str = "lang", ambiguity_gap: float = AMBIGUITY_GAP
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, its probability `score`, `runner_up` and `ambiguous` per row.

    Trains on all rows with a non-null `label`; predictions use only the text. A prediction is
    ambiguous if the runner-up's loss is less than `ambiguity_gap` higher, as happens with
    mixed-language or very short texts. Ties go to the language that sorts first.

    Texts that are null or have no letters are excluded from training and returned as `und`,
    ambiguous, with score 0. The same applies to all texts if no row is labelled. Duplicate rows are
    kept in both training and output. To bound the model size, more than `MAX_LANGUAGES` distinct
    labels raise a `ValueError`.
    """
    label = F.col(label) if isinstance(label, str) else label
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    texts = select_with_id(
        docs,
        sanitized_text(),
        has_letter.alias("has_letter"),
        F.when(has_letter, label.cast("string")).alias("label"),
    )
    profiles = materialize(_build_ngram_profiles(texts))
    languages = sorted(
        row.label for row in profiles.select("label").take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")

    codewords = build_codewords(max(1, len(languages)))
    weights = _fit_bit_classifiers(
        profiles, dict(zip(languages, codewords)), codewords.shape[1]
    )
    margins = materialize(
        texts.mapInArrow(
            partial(_compute_margins, weights),
            "doc_id bigint, has_letter boolean, label string, margins array<int>",
        )
    )
    decoder = _fit_decoder(margins, languages, codewords, ambiguity_gap)
    return margins.drop("label").mapInArrow(
        decoder.decode_batches,
        "doc_id bigint, lang_pred string, score double, runner_up string, ambiguous boolean",
    )


def build_codewords(n_languages: int) -> np.ndarray:
    """Build a -1/+1 row per language: an exhaustive code up to 6, else a well-separated random one."""
    if n_languages <= 6:
        splits = np.arange(1, max(2, 2 ** (n_languages - 1)))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    balanced = np.tile(
        np.resize([1, -1], n_languages), (math.ceil(10 * math.log2(n_languages)), 1)
    ).T

    def max_similarity(codewords: np.ndarray) -> int:
        return (codewords @ codewords.T)[np.triu_indices(n_languages, 1)].max()

    return min((rng.permuted(balanced, axis=0) for _ in range(100)), key=max_similarity)


@dataclass(frozen=True)
class Decoder:
    """Loss-weighted decoder from per-bit margins to languages.

    `scales` converts the margins to log-odds. Each row of `bit_weights` sums to 1.
    """

    languages: list[str]
    code: np.ndarray
    scales: np.ndarray
    bit_weights: np.ndarray
    ambiguity_gap: float

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Compute the weighted logistic loss of each text against each codeword."""
        losses = np.zeros((len(margins), len(self.code)))
        bits = zip((margins * self.scales).T, self.code.T, self.bit_weights.T)
        for log_odds, targets, weights in bits:
            pos_loss = np.logaddexp(0, -log_odds)
            neg_loss = np.logaddexp(0, log_odds)
            losses += weights * np.where(
                targets > 0, pos_loss[:, None], neg_loss[:, None]
            )
        return losses

    def decode_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        # A null sentinel with infinite loss is the runner-up when there is only one language.
        labels = pa.array([*(self.languages or [UNDETERMINED]), None], pa.string())
        for batch in batches:
            losses = self.losses(
                flatten_lists(batch["margins"])[0].reshape(-1, len(self.scales))
            )
            losses = np.column_stack([losses, np.full(len(losses), np.inf)])
            top_two = np.argsort(losses, axis=1, kind="stable")[:, :2]
            best_loss, second_loss = np.take_along_axis(losses, top_two, 1).T
            # Codewords differ in about half their bits, so a gap in loss is half the log-odds.
            score = 1 / np.exp(2 * (best_loss[:, None] - losses)).sum(1)
            can_predict = batch["has_letter"].to_numpy(zero_copy_only=False) & bool(
                self.languages
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": pc.if_else(
                        can_predict, labels.take(top_two[:, 0]), UNDETERMINED
                    ),
                    "score": score * can_predict,
                    "runner_up": labels.take(
                        pa.array(top_two[:, 1], mask=~can_predict)
                    ),
                    "ambiguous": ~can_predict
                    | (second_loss - best_loss < self.ambiguity_gap),
                }
            )


def _build_ngram_profiles(texts: DataFrame) -> DataFrame:
    """Aggregate the n-gram hash `buckets` and their `counts` for each `label`."""
    labelled = texts.filter("label IS NOT NULL").select("label", "text")
    counts = labelled.mapInArrow(
        _count_ngrams, "label string, bucket bigint, count bigint"
    )
    totals = counts.groupBy("label", "bucket").agg(F.sum("count").alias("count"))
    ngrams = totals.groupBy("label").agg(
        F.collect_list(F.struct("bucket", "count")).alias("grams")
    )
    return ngrams.selectExpr(
        "label", "grams.bucket AS buckets", "grams.count AS counts"
    )


def _fit_bit_classifiers(
    profiles: DataFrame, codeword_by_label: dict, n_bits: int
) -> np.ndarray:
    """Compute the log-likelihood ratio per bit and bucket, weighting all languages equally."""
    likelihoods = np.zeros((2, n_bits, _NULL_BUCKET), np.float32)
    language_counts = np.zeros((2, n_bits, 1), np.float32)
    smoothing = 1 / _NULL_BUCKET / 16
    for label, buckets, counts in profiles.orderBy("label").toLocalIterator():
        buckets = np.array(buckets)
        frequencies = np.array(counts) / sum(counts)
        for bit, bit_value in enumerate((codeword_by_label[label] > 0).astype(int)):
            likelihoods[bit_value, bit, buckets] += frequencies
            language_counts[bit_value, bit] += 1
    likelihoods /= np.maximum(language_counts, 1)
    likelihoods += smoothing
    weights = np.round(np.log(likelihoods[1] / likelihoods[0]) / _WEIGHT_UNIT).astype(
        np.int16
    )
    return np.pad(weights, [(0, 0), (0, 1)])


def _fit_decoder(
    margins: DataFrame,
    languages: list[str],
    codewords: np.ndarray,
    ambiguity_gap: float,
) -> Decoder:
    """Fit a decoder from each bit's mean absolute margin and accuracy on all training texts."""
    bits = margins.filter("label IS NOT NULL").select("label", F.posexplode("margins"))
    margin = F.col("col")
    bit_stats = bits.groupBy("label", "pos").agg(
        F.count("*"), F.sum(F.sign(margin)), F.sum(F.abs(margin))
    )
    accuracy = np.ones(codewords.shape)
    mean_abs = np.ones(codewords.shape)
    for label, bit, n_texts, sign_sum, abs_sum in bit_stats.collect():
        row = languages.index(label)
        n_correct = (n_texts + codewords[row, bit] * sign_sum) / 2
        accuracy[row, bit], mean_abs[row, bit] = (n_correct + 1) / (n_texts + 2), max(
            1, abs_sum / n_texts
        )
    bit_weights = accuracy / accuracy.sum(1, keepdims=True)
    return Decoder(
        languages,
        codewords,
        _TYPICAL_LOG_ODDS / mean_abs.mean(0),
        bit_weights,
        ambiguity_gap,
    )


def _iter_ngram_chunks(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
    """Yield each chunk's n-gram buckets (one row per order), slice of texts and text offsets."""
    normalized = normalize_texts(texts)
    padded = np.append(normalized.data, np.zeros(3, np.uint8))
    four_grams = np.ndarray(len(normalized.data), "<u4", padded, strides=1)
    for start in range(0, len(four_grams), _STRETCH_BYTES):
        chunk = four_grams[start : start + _STRETCH_BYTES].copy()
        first, last = normalized.owners(np.array([start, start + len(chunk) - 1]))
        bounds = normalized.bounds[first : last + 2] - start
        buckets = np.empty((len(_NGRAM_ORDERS), len(chunk)), np.int64)
        for row, order in zip(buckets, _NGRAM_ORDERS):
            ngrams = chunk & np.uint32((1 << 8 * order) - 1)
            row[:] = ngrams * np.uint32(0x9E3779B1) >> np.uint32(32 - _BUCKET_BITS)
            tail_starts, ends = (
                np.clip(bounds[1:] - shift, 0, len(row)) for shift in (order - 1, 0)
            )
            row[concat_ranges(tail_starts, ends - tail_starts)] = _NULL_BUCKET
        yield buckets, slice(first, last + 1), np.maximum(bounds[:-1], 0)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in batch["label"].unique():
            counts = np.zeros(_NULL_BUCKET + 1, np.int64)
            for sub_batch in rebatch_by_text_size(
                [batch.filter(pc.equal(batch["label"], label))]
            ):
                for buckets, _, _ in _iter_ngram_chunks(sub_batch["text"]):
                    counts += np.bincount(buckets.ravel(), minlength=len(counts))
            nonzero = np.flatnonzero(counts[:_NULL_BUCKET])
            labels = pa.repeat(label, len(nonzero))
            yield pa.record_batch(
                {"label": labels, "bucket": nonzero, "count": counts[nonzero]}
            )


def _compute_margins(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        totals = np.zeros((batch.num_rows, len(weights)), np.int64)
        ngram_counts = np.full((batch.num_rows, 1), _SMOOTHING_NGRAMS)
        for buckets, rows, starts in _iter_ngram_chunks(batch["text"]):
            ngram_counts[rows, 0] += len(buckets) * np.diff(
                starts, append=buckets.shape[1]
            )
            for bit, bit_weights in enumerate(weights):
                byte_weights = bit_weights.take(buckets).sum(0, np.int16)
                totals[rows, bit] += np.add.reduceat(
                    byte_weights, starts, dtype=np.int64
                )
        margins = np.round(totals / ngram_counts / _WEIGHT_UNIT).astype(np.int32)
        margin_lists = build_list_array(
            margins.ravel(), np.full(batch.num_rows, len(weights))
        )
        yield batch.drop_columns("text").append_column("margins", margin_lists)
