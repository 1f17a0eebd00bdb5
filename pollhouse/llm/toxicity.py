"""Toxicity scoring with k-nearest neighbours (k-NN) on TF-IDF cosine similarity.

A few abusive words make a long text toxic, but barely affect a similarity over all its words. The
vocabulary is therefore limited to words and stems that the labels associate with toxicity. An extra
catch-all term counts all words, so a long text with one incidental match is far from a heavily
abusive one. Neighbour votes are weighted by inverse distance, and calibrated to probabilities by
isotonic regression on the labelled examples' leave-one-out votes.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.llm.arrays import (
    lengths_to_offsets,
    build_list_array,
    parent_indices,
    run_start_mask,
    flatten_lists,
)
from pollhouse.llm.block_max import BlockMaxIndex, SparseVectors
from pollhouse.llm.documents import select_with_id, sanitized_text, exclude_documents
from pollhouse.llm.suspect_terms import choose_terms, count_terms
from pollhouse.scratch import materialize

THRESHOLD = 0.3
MAX_EXAMPLES = 40_000
MAX_TERMS = 4_096
NEIGHBOURS = 7

# Added to each cosine distance so that an identical vector doesn't get all of the vote weight.
_MIN_DISTANCE = 0.1

_SCORES_SCHEMA = (
    "doc_id bigint, score double, terms array<string>, "
    "evidence array<struct<example_id: bigint, similarity: double, toxic_share: double>>"
)


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    n_neighbours: int = NEIGHBOURS,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> DataFrame:
    """Return each row's `doc_id`, 0-1 `score`, matched `terms` and nearest examples (`evidence`).

    `labels` covers a subset of the documents (`doc_id`, `toxic` 0 or 1). To bound its size, the
    model is trained on a hash sample of at most `max_examples` of them and uses at most `max_terms`
    terms. Document frequencies are computed over all of `docs`. A score depends only on the text.

    A text with no matched terms, including an empty or null one, gets the toxic rate of the
    examples with no matched terms. If no examples are toxic, all scores are 0. Null labels are
    ignored, conflicting labels resolve to toxic, and examples are deduplicated. Examples with
    identical vectors act as one neighbour that votes with their `toxic_share`. Duplicate input rows
    are preserved and get the same score.
    """
    texts = select_with_id(docs, sanitized_text())
    examples = materialize(_sample_examples(texts, labels, max_examples))
    terms = choose_terms(examples, max_terms)

    def to_term_counts(df: DataFrame) -> DataFrame:
        schema = (
            f"{df.drop('text').schema.toDDL()}, terms array<int>, counts array<int>"
        )
        return df.mapInArrow(partial(count_terms, terms), schema)

    corpus = materialize(to_term_counts(texts))
    profiles = _build_term_profiles(to_term_counts(examples))
    max_term_count = flatten_lists(profiles["counts"])[0].max(initial=1)
    weighting = _TfidfWeighting(terms, _compute_idf(corpus, len(terms)), max_term_count)
    return corpus.mapInArrow(
        _fit(profiles, weighting, n_neighbours).score_batches, _SCORES_SCHEMA
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop all rows of any `doc_id` with a text scoring at least `threshold`; keep all columns."""
    return exclude_documents(
        docs, score_toxicity(docs, labels).filter(F.col("score") >= threshold)
    )


def fit_isotonic(
    votes: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit an isotonic regression with the pool adjacent violators algorithm (PAVA).

    Return two rows: each block's mean vote and its positive rate, which is non-decreasing.
    """
    votes, vote_indices = np.unique(votes, return_inverse=True)
    counts = np.bincount(vote_indices, counts)
    positives = np.bincount(vote_indices, positives)
    blocks = []
    for block in np.column_stack([votes * counts, positives, counts])[counts > 0]:
        while blocks and blocks[-1][1] / blocks[-1][2] > block[1] / block[2]:
            block = block + blocks.pop()
        blocks.append(block)
    return np.array([block[:2] / block[2] for block in blocks] or [[0.0, 0.0]]).T


@dataclass(frozen=True)
class _TfidfWeighting:
    """TF-IDF weights. The last entry of `inverse_frequencies` is for the catch-all term.

    Term frequencies are capped at the length of the longest example, so padding a text beyond that
    can't dilute its toxic terms any further.
    """

    terms: pa.Array
    inverse_frequencies: np.ndarray
    saturation: int

    def vectors(self, term_counts: pa.Table | pa.RecordBatch) -> SparseVectors:
        """Return L2-normalized TF-IDF vectors with log-scaled term frequencies."""
        terms, lengths = flatten_lists(term_counts["terms"])
        counts = np.minimum(flatten_lists(term_counts["counts"])[0], self.saturation)
        weights = (1 + np.log(counts)) * self.inverse_frequencies[terms]
        row_indices = parent_indices(lengths)
        weights /= np.sqrt(np.bincount(row_indices, weights**2))[row_indices]
        return SparseVectors(
            terms.astype(np.int64), weights, lengths_to_offsets(lengths)
        )


@dataclass(frozen=True)
class _KnnModel:
    """A k-NN toxicity classifier.

    `example_ids` and `toxic_shares` end with a sentinel entry for missing neighbours (index -1).
    """

    weighting: _TfidfWeighting
    index: BlockMaxIndex
    example_ids: np.ndarray
    toxic_shares: np.ndarray
    neighbours: int
    calibration: np.ndarray | None = None

    def score_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        terms = self.weighting.terms.to_pylist()
        display_terms = pa.array(
            [t[1:] if t.startswith(" ") else f"{t}*" for t in terms], pa.string()
        )
        for batch in batches:
            vectors = self.weighting.vectors(batch)
            similarities, nearest = self.index.nearest(vectors, self.neighbours)
            shares = self.toxic_shares[nearest]
            found = nearest >= 0
            evidence = pa.StructArray.from_arrays(
                [
                    self.example_ids[nearest[found]],
                    similarities[found].clip(0, 1),
                    shares[found],
                ],
                ["example_id", "similarity", "toxic_share"],
            )
            matched_terms = display_terms.take(
                vectors.terms[vectors.terms < len(display_terms)]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": np.interp(
                        _compute_votes(similarities, shares), *self.calibration
                    ),
                    "terms": build_list_array(
                        matched_terms, np.maximum(vectors.lengths() - 1, 0)
                    ),
                    "evidence": build_list_array(evidence, found.sum(1)),
                }
            )


def _compute_votes(similarities: np.ndarray, toxic_shares: np.ndarray) -> np.ndarray:
    """Return the distance-weighted share of toxic neighbours.

    Adding 1 to the denominator shrinks the vote towards zero when all neighbours are distant.
    """
    weights = similarities**2 / (1 - similarities + _MIN_DISTANCE)
    return (weights * toxic_shares).sum(1) / (weights.sum(1) + 1)


def _build_term_profiles(example_term_counts: DataFrame) -> pa.Table:
    """Group examples by term-count vector, counting all (`cases`) and `toxic` examples in each."""
    profiles = example_term_counts.groupBy("terms", "counts").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("cases"),
        F.sum("toxic").alias("toxic"),
    )
    return profiles.withColumn("key", F.xxhash64("terms", "counts")).toArrow()


def _fit(
    profiles: pa.Table, weighting: _TfidfWeighting, n_neighbours: int
) -> _KnnModel:
    vectors = weighting.vectors(profiles)
    row_indices = parent_indices(vectors.lengths())
    by_weight = np.lexsort(
        [-vectors.weights, vectors.terms == len(weighting.terms), row_indices]
    )
    top_terms = np.full(len(vectors), -1)
    top_terms[np.unique(row_indices)] = vectors.terms[
        by_weight[run_start_mask(row_indices)]
    ]
    order = np.lexsort([profiles["key"].to_numpy(), vectors.lengths(), top_terms])

    vectors = vectors.take(order)
    ids, counts, n_toxic = (
        profiles[name].to_numpy()[order] for name in ("doc_id", "cases", "toxic")
    )
    index = BlockMaxIndex(vectors, len(weighting.inverse_frequencies))
    model = _KnnModel(
        weighting,
        index,
        np.append(ids, 0),
        np.append(n_toxic / counts, 0),
        n_neighbours,
    )

    # Compute leave-one-out votes by holding out one toxic or one non-toxic example per vector.
    similarities, nearest = index.nearest(vectors, n_neighbours + 1)
    is_self = nearest == np.arange(len(vectors))[:, None]
    is_excluded = is_self & (counts == 1)[:, None]
    is_excluded[:, -1] |= ~is_excluded.any(1)
    similarities[is_excluded] = 0
    votes = []
    for label in (1, 0):
        loo_share = ((n_toxic - label) / np.maximum(counts - 1, 1))[:, None]
        votes.append(
            _compute_votes(
                similarities, np.where(is_self, loo_share, model.toxic_shares[nearest])
            )
        )
    positives = np.append(n_toxic, 0 * n_toxic)
    counts = np.append(n_toxic, counts - n_toxic)
    return replace(
        model, calibration=fit_isotonic(np.concatenate(votes), positives, counts)
    )


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample the `max_examples` labelled ids with the lowest hashes and deduplicate their texts."""
    labelled = select_with_id(
        labels, (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    )
    labelled = labelled.filter("toxic IS NOT NULL").join(texts, "doc_id", "left_semi")
    labelled = materialize(
        labelled.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    # Pre-filter by hash to avoid sorting every row. Oversampling makes a shortfall very unlikely.
    uniform_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    fraction = (1.1 * max_examples + 1_000) / max(1, labelled.count())
    sample = (
        labelled.filter(uniform_hash <= fraction)
        .orderBy(uniform_hash, "doc_id")
        .limit(max_examples)
    )
    return (
        texts.join(F.broadcast(sample), "doc_id")
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )


def _compute_idf(corpus: DataFrame, n_terms: int) -> np.ndarray:
    """Compute smoothed IDF over the corpus, counting the final catch-all term in every document."""
    doc_frequencies = np.zeros(n_terms + 1)
    terms = corpus.select(
        F.explode(F.array_union("terms", F.lit([n_terms]))).alias("term")
    )
    for term, count in terms.groupBy("term").count().collect():
        doc_frequencies[term] = count
    return 1 + np.log((1 + doc_frequencies[-1]) / (1 + doc_frequencies))
