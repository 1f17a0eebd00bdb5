import csv
import io
import json
import random
from datetime import UTC, date, datetime, time

import pytest
from pyspark.sql import functions as F

from pollhouse.functions.csv_text import csv_fields, split_csv_records
from pollhouse.functions.json_values import allow_duplicate_keys, parse_json_object
from pollhouse.functions.periods import utc_day
from pollhouse.functions.typed_text import as_date, as_id, as_integer, as_number
from tests.json_rules import read_object


def apply(spark, column_fn, values, data_type="string") -> list:
    df = spark.createDataFrame(list(enumerate(values)), f"at int, value {data_type}")
    return [
        row[1] for row in sorted(df.select("at", column_fn(F.col("value"))).collect())
    ]


@pytest.mark.parametrize(
    ("convert", "accepted", "refused"),
    [
        (
            as_id,
            {"0": 0, "9" * 18: 10**18 - 1},
            ["00", "07", "-1", " 1", "1\n", "9" * 19, "٣", ""],
        ),
        (
            as_integer,
            {" -007 ": -7, "0": 0},
            ["1.002", "1_002", "12.0", "1e2", "+1", "\t1", "-"],
        ),
        (
            as_number,
            {"15": 15.0, " -2.5 ": -2.5, "1e2": 100.0, "1.5E-1": 0.15},
            ["12,5", "NaN", "Infinity", "1e999", "5d", "0x10", ".", "1e", "5\n"],
        ),
        (
            as_date,
            {"2024-02-29": date(2024, 2, 29), "1582-10-10": date(1582, 10, 10)},
            [
                "2023-02-29",
                "2024-1-1",
                "2024-01",
                "2024-01-01 ",
                "2024-01-01T00",
                "0000-01-01",
            ],
        ),
    ],
)
def test_conversions_are_strict(spark, convert, accepted, refused):
    expected = [*accepted.values(), *[None] * len(refused), None]
    assert apply(spark, convert, [*accepted, *refused, None]) == expected


def test_parse_json_object_matches_strict_parser(spark):
    allow_duplicate_keys(spark)
    valid_json = '{"1": {"a": [1, 2.5, {"b": null}], "a": "x\\"}"}, "2": true, "1": {"c": {}}, "": -3}'
    rng = random.Random(5)
    # Synthetic fuzz inputs: truncated and randomly mutated copies of the valid document.
    texts = [valid_json[:end] for end in range(len(valid_json) + 1)]
    for _ in range(4_000):
        offset = rng.randrange(len(valid_json) + 1)
        inserted = rng.choice([*"{}[],:\"'0 \n\\", "", "NaN", "},{", "]}", "/**/"])
        texts.append(
            valid_json[:offset] + inserted + valid_json[offset + rng.randrange(3) :]
        )

    actual = apply(spark, lambda text: F.to_json(parse_json_object(text)), texts)

    def require_unique_keys(pairs):
        assert len(dict(pairs)) == len(pairs)
        return dict(pairs)

    parsed = [
        text and json.loads(text, object_pairs_hook=require_unique_keys)
        for text in actual
    ]
    assert parsed == [read_object(text) for text in texts]
    parseable = apply(
        spark, lambda text: parse_json_object(text, "string").isNotNull(), texts
    )
    assert parseable == [value is not None for value in parsed]


def test_csv_parsing_round_trips_stdlib_writer_output(spark):
    rng = random.Random(6)
    records = [
        ["".join(rng.choices('a ",\n\\é', k=rng.randrange(6))) for _ in range(3)]
        for _ in range(500)
    ]
    records.append(['"' * 100_000, "a,\n" * 100_000, ""])
    body = io.StringIO()
    csv.writer(body, lineterminator="\n").writerows([["x", "y", "z"], *records])

    def parse_csv(text):
        return F.transform(split_csv_records(text), csv_fields)

    assert apply(spark, parse_csv, [body.getvalue(), "x,y", "", None]) == [
        records,
        [],
        [],
        None,
    ]


def test_utc_day_ignores_session_time_zone(spark):
    days = [date(2025, 3, 1), date(1969, 12, 31)]
    timestamps = [datetime.combine(day, time.max, UTC) for day in days]
    assert apply(spark, utc_day, timestamps, "timestamp") == days
