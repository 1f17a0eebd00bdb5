import random
import re
import unicodedata
from collections import Counter
from itertools import combinations

import pytest

from pollhouse.quality.duplicates import find_republished_surveys, match_tasker_names
from tests.support import (
    assert_same_rows,
    read_input_rows,
    result,
    collect_rows,
    reference_connected_components,
    write_tables,
)


def is_one_edit_apart(left: str, right: str) -> bool:
    first_mismatch = next(
        (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]), None
    )
    if first_mismatch is None:
        return abs(len(left) - len(right)) == 1
    left, right = left[first_mismatch:], right[first_mismatch:]
    return left[1:] in (right, right[1:]) or left == right[1:]


def cluster_taskers_brute_force(taskers: list[dict]) -> list[tuple]:
    names = {}
    for tasker in taskers:
        normalized = unicodedata.normalize("NFC", tasker["tasker_name"] or "").lower()
        names[tasker["tasker_id"]] = (
            re.sub(r"[ \t\r\n]+", " ", normalized).strip(" ") or None
        )
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(names.items(), 2)
        if left and right
        if left == right
        or (min(len(left), len(right)) >= 8 and is_one_edit_apart(left, right))
    ]
    clusters = {
        tasker_id: tasker_id for tasker_id in names
    } | reference_connected_components(edges)
    sizes = Counter(clusters.values())
    return [
        (tasker_id, name, clusters[tasker_id], sizes[clusters[tasker_id]])
        for tasker_id, name in names.items()
    ]


@pytest.fixture(scope="module")
def typos_dir(tmp_path_factory) -> str:
    rng = random.Random(8)
    long_name = "".join(rng.choices("abc", k=30_000))
    names = [
        *("".join(rng.choices("ab😀", k=rng.randint(7, 10))) for _ in range(700)),
        *("x" * length for length in range(5, 40)),
        *[
            "Café  Herald",
            " café\therald\n",
            "CAFÉ HERALD",
            "Cafe Herald",
            "Café Hearld",
        ],
        *[
            long_name,
            long_name[1:],
            f"{long_name[:9_000]}z{long_name[9_001:]}",
            f"zz{long_name}",
            None,
            None,
            "",
            " ",
        ],
    ]
    rng.shuffle(names)
    return write_tables(
        tmp_path_factory.mktemp("typos"), taskers=list(enumerate(names, -5))
    )


@pytest.mark.parametrize("data", ["typos_dir", "awkward_dir", "medium_dir"])
def test_tasker_clusters_match_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = cluster_taskers_brute_force(read_input_rows(data_dir, "taskers"))
    assert_same_rows(collect_rows(match_tasker_names(spark, data_dir)), expected)


def test_flags_only_surveys_with_identical_content_as_republished(spark, tmp_path):
    def make_survey_rows(survey, percents, **columns):
        return [
            result(survey, party, percent, **columns)
            for party, percent in percents.items()
        ]

    surveys = [
        *make_survey_rows(1, {1: 30.0, 2: 0.0}, size=None) * 2,
        *make_survey_rows(2, {1: 30.0, 2: -0.0, 3: None}, size=None, tasker_id=9),
        *make_survey_rows(3, {1: 30.0}, size=None),
        *make_survey_rows(4, {1: 0.0, 2: 30.0}, size=None),
        *make_survey_rows(5, {1: 30.0, 2: 0.0}, size=0),
    ]
    republished_df = find_republished_surveys(
        spark, write_tables(tmp_path, surveys=surveys)
    )
    assert sorted(collect_rows(republished_df)) == [(1, 1, 2, 2), (2, 1, 2, 2)]
