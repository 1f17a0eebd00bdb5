import random

import numpy as np
import pytest

from pollhouse.llm.language import Decoder, build_codewords, identify_languages
from pollhouse.llm.queries import predict_document_languages
from tests.llm.corpus import random_text, table
from tests.support import read_input_rows

DOCS_SCHEMA = "doc_id bigint, text string, lang string"
ALPHABETS = [
    "abcde",
    "cdefg",
    "ghijk",
    "klmno",
    "абвгд",
    "αβγδε",
    "pqrst",
    "tuvwx",
    "日本語文字",
]


@pytest.mark.parametrize("languages", [2, 4, 6, 7, 100])
def test_codewords_meet_minimum_hamming_distance(languages):
    codewords = build_codewords(languages)
    distances = (codewords[:, None] != codewords).sum(2)[np.triu_indices(languages, 1)]
    assert distances.min() >= codewords.shape[1] / 4
    assert (np.abs(codewords.sum(0)) < languages).all()


def test_decoder_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codewords = build_codewords(4)
    uniform_weights = np.full((4, 7), 1 / 7)
    flipped = codewords[2] * (1 - 2 * np.eye(7))
    assert (
        Decoder([], codewords, np.ones(7), uniform_weights, 0).losses(flipped).argmin(1)
        == 2
    ).all()

    differing_bits = np.flatnonzero(codewords[0] != codewords[1])[:3]
    margins = codewords[:1].copy()
    weights = uniform_weights.copy()
    margins[0, differing_bits] *= -1
    weights[0] = np.where(np.isin(np.arange(7), differing_bits), 0, 1 / 4)
    assert (
        Decoder([], codewords, np.ones(7), uniform_weights, 0).losses(margins).argmin()
        == 1
    )
    assert Decoder([], codewords, np.ones(7), weights, 0).losses(margins).argmin() == 0


def test_identifies_many_languages_and_handles_edge_cases(spark):
    rng = random.Random(0)
    labeled = [
        (-1, random_text(rng, 80, alphabet), alphabet)
        for alphabet in ALPHABETS
        for _ in range(5)
    ]
    unlabeled = [
        (doc_id, random_text(rng, 20, alphabet), None)
        for doc_id, alphabet in enumerate(ALPHABETS)
    ]
    balanced_mix = f"{random_text(rng, 300, 'abcde')} {random_text(rng, 300, 'pqrst')}"
    skewed_mix = (
        f"{random_text(rng, 20_000, 'abcde')} {random_text(rng, 200_000, 'klmno')}"
    )
    edge_cases = [(20, None, "x"), (21, "", None), (22, "12 €!", "y")]
    edge_cases += [(23, balanced_mix, None), (24, skewed_mix, None)]
    rows = [
        *labeled,
        *unlabeled,
        *edge_cases,
        (25, unlabeled[0][1], None),
        (None, "abc", "z"),
    ]
    predicted = identify_languages(table(spark, rows, DOCS_SCHEMA)).collect()
    assert len(predicted) == len(rows) - 1

    by_id = {row.doc_id: row for row in predicted}
    assert [by_id[doc_id].lang_pred for doc_id, _, _ in unlabeled] == ALPHABETS
    assert not any(by_id[doc_id].ambiguous for doc_id, _, _ in unlabeled)
    assert {tuple(by_id[doc_id])[1:] for doc_id in (20, 21, 22)} == {
        ("und", 0, None, True)
    }
    assert by_id[23].ambiguous and {by_id[23].lang_pred, by_id[23].runner_up} == {
        "abcde",
        "pqrst",
    }
    assert by_id[24].lang_pred == "klmno"
    assert tuple(by_id[25])[1:] == tuple(by_id[0])[1:]


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], []),
        ([(1, "abc", None)], [("und", 0)]),
        ([(1, "abc", "only")], [("only", 1)]),
    ],
)
def test_handles_fewer_than_two_languages(spark, rows, expected):
    predicted = identify_languages(table(spark, rows, DOCS_SCHEMA)).collect()
    assert [(row.lang_pred, row.score) for row in predicted] == expected


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    languages = {
        row["doc_id"]: row["lang"] for row in read_input_rows(medium_dir, "documents")
    }
    held_out = (
        predict_document_languages(spark, medium_dir).filter("held_out").collect()
    )
    assert np.mean([row.lang_pred == languages[row.doc_id] for row in held_out]) > 0.98
