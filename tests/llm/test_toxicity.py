import random

import numpy as np
import pytest

from pollhouse.llm.arrays import lengths_to_offsets
from pollhouse.llm.block_max import BlockMaxIndex, SparseVectors
from pollhouse.llm.queries import compute_toxicity_scores
from pollhouse.llm.toxicity import drop_toxic, fit_isotonic, score_toxicity
from tests.llm.corpus import make_documents, random_text, table
from tests.support import read_input_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Synthetic placeholders for abusive terms.
INSULTS = ["zxqwy", "vvjgh", "ffyyc"]


def to_sparse_vectors(matrix) -> SparseVectors:
    rows, terms = np.nonzero(matrix)
    return SparseVectors(
        terms, matrix[rows, terms], lengths_to_offsets((matrix > 0).sum(1))
    )


def make_labelled_corpus():
    rng = random.Random(0)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(240)]
    texts = [
        (n, f"{random_text(rng, 30)} {rng.choice(INSULTS) * toxic}")
        for n, toxic in labels
    ]
    return texts, labels


def test_block_max_index_finds_exact_neighbours_and_skips_blocks():
    rng = np.random.default_rng(0)
    vectors, queries = (
        rng.integers(1, 9, (n, 40)) ** 2.0 * (rng.random((n, 40)) < 0.05)
        for n in (900, 200)
    )
    index = BlockMaxIndex(to_sparse_vectors(vectors), 40, block_vectors=8)
    scores, indices = index.nearest(to_sparse_vectors(queries), 5)
    exact_scores = queries @ vectors.T
    assert (scores == -np.sort(-exact_scores, axis=1)[:, :5]).all()
    assert (
        indices
        == np.where(scores > 0, np.argsort(-exact_scores, kind="stable")[:, :5], -1)
    ).all()
    assert index.blocks_read < 0.2 * 200 * 900 / 8


def test_isotonic_calibration_pools_adjacent_violators():
    votes, positives, totals = np.array(
        [[0.0, 0.2, 0.4, 0.9], [1, 3, 1, 4], [10, 4, 4, 4]]
    )
    curve = fit_isotonic(votes, positives, totals)
    assert curve == pytest.approx(np.array([[0, 0.3, 0.9], [0.1, 0.5, 1]]))


def test_returns_scores_and_evidence_with_edge_case_rows(spark):
    texts, labels = make_labelled_corpus()
    long_text = f"{random_text(random.Random(1), 200_000)} “{INSULTS[0].upper()}!”"
    edge_case_docs = [
        (500, None),
        (501, ""),
        (502, long_text),
        (503, "fine"),
        (503, "fine"),
        (None, "a"),
    ]
    edge_case_labels = [(None, 1), (1, None), (0, 0), (0, 1), (9_999, 1)]
    docs_df = make_documents(spark, [*texts, *edge_case_docs, (504, texts[0][1])])
    scored = score_toxicity(
        docs_df, table(spark, labels + edge_case_labels, LABELS_SCHEMA)
    ).collect()
    assert len(scored) == len(texts) + 6

    by_id = {row.doc_id: row for row in scored}
    assert all((by_id[doc_id].score > 0.5) == toxic for doc_id, toxic in labels)
    assert [tuple(by_id[doc_id])[1:] for doc_id in (500, 501, 503)] == [(0, [], [])] * 3
    assert tuple(by_id[504])[1:] == tuple(by_id[0])[1:]
    assert by_id[502].score > 0.9 and INSULTS[0] in by_id[502].terms
    assert INSULTS[0] in dict(texts)[by_id[502].evidence[0].example_id]


def test_filters_toxic_documents_with_subset_of_labels(spark):
    texts, labels = make_labelled_corpus()
    docs_df = make_documents(spark, texts)
    labels_df = table(spark, labels, LABELS_SCHEMA)
    toxic_rows = (
        score_toxicity(docs_df, labels_df, max_examples=150)
        .filter("score > 0.5")
        .collect()
    )
    assert {row.doc_id for row in toxic_rows} == {
        doc_id for doc_id, toxic in labels if toxic
    }
    filtered_df = drop_toxic(docs_df, labels_df.filter("doc_id < 160"))
    assert filtered_df.columns == docs_df.columns
    assert {row.doc_id for row in filtered_df.collect()} == {
        n for n, toxic in labels if not toxic
    }


def test_does_not_flag_benign_words_cooccurring_with_toxic_terms(spark):
    texts, labels = make_labelled_corpus()
    benign_text = random_text(random.Random(2), 30)
    near_duplicates = [
        (300 + n, f"{benign_text} {n} {' '.join(INSULTS)}") for n in range(12)
    ]
    labels += [(doc_id, 1) for doc_id, _ in near_duplicates]
    docs_df = make_documents(spark, [*texts, *near_duplicates, (500, benign_text)])
    scored = (
        score_toxicity(docs_df, table(spark, labels, LABELS_SCHEMA))
        .filter("doc_id = 500")
        .first()
    )
    assert (scored.score, scored.terms) == (0, [])


def test_learns_stem_from_few_examples_with_many_variants(spark):
    texts, labels = make_labelled_corpus()
    # The synthetic stem "qqppww" represents an abusive term in a low-resource language.
    rare_docs = [
        (300 + n, " ".join(f"qqppww{n}{suffix}" for suffix in "abcde"))
        for n in range(3)
    ]
    labels += [(doc_id, 1) for doc_id, _ in rare_docs]
    docs_df = make_documents(spark, [*texts, *rare_docs, (500, "a new form qqppwwing")])
    scored = (
        score_toxicity(docs_df, table(spark, labels, LABELS_SCHEMA))
        .filter("doc_id = 500")
        .first()
    )
    assert scored.score > 0.5 and "qqpp*" in scored.terms


@pytest.mark.parametrize("texts", [("one text", "another"), ("", "..."), (None, "a")])
def test_falls_back_to_base_rate_without_predictive_terms(spark, texts):
    scored_df = score_toxicity(
        make_documents(spark, enumerate(texts)),
        table(spark, [(0, 0), (1, 1)], LABELS_SCHEMA),
    )
    assert [row.score for row in scored_df.collect()] == [0.5, 0.5]


def test_handles_empty_label_and_document_tables(spark):
    empty_labels_df = table(spark, [], LABELS_SCHEMA)
    assert (
        score_toxicity(make_documents(spark, [(1, "a")]), empty_labels_df).first().score
        == 0
    )
    assert score_toxicity(make_documents(spark, []), empty_labels_df).collect() == []


def test_predicts_held_out_labels(spark, medium_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_input_rows(medium_dir, "labels")
    }
    held_out = compute_toxicity_scores(spark, medium_dir).filter("held_out").collect()
    outcomes = [
        (labels[row.doc_id], row.predicted) for row in held_out if row.doc_id in labels
    ]
    assert outcomes.count((1, 1)) > 1.5 * (
        outcomes.count((1, 0)) + outcomes.count((0, 1))
    )
