"""Small input tables that cover a wide range of edge cases.

All data is synthetic, and the JSON and CSV payloads are corrupted on purpose. Ids and timestamps
are drawn from small pools, so that ties, redeliveries and conflicts are common.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta

from pollhouse.schemas import DIMENSIONS, ENTITIES, TRUSTED_TABLES

NAMES = [
    None,
    "",
    " ",
    "NA",
    "null",
    "unknown",
    "Union",
    "union",
    "Union ",
    "North",
    "NORTH",
    "Süd/Ost: Haus",
    "Süd/Ost: Haus",
    '"',
    '""',
    '"Old" Town, Upper',
    "ends in \\",
    'slash \\" quote',
    "two\nlines",
    "\n",
    "cr\rinside",
    "crlf\r\ninside",
    "\ttabbed ",
    "#hash",
    "_hidden",
    "Ζέτα 議会 😀",
    '{"Name": 1}',
    "long " * 8_000,
]

_BAD_KEYS = ["07", "-1", "n5", "", " 3", "3\n", "1" * 19, "٣"]
_NOT_OBJECTS = [
    "5",
    "[1]",
    "null",
    "true",
    '"withheld"',
    '"{}"',
    '"{\\"Name\\": \\"x\\"}"',
    "[{}]",
]
_BAD_INTEGERS = [
    "12.0",
    "1e2",
    '"1_002"',
    '"1.002"',
    '""',
    "null",
    "true",
    "[1]",
    "1" * 19,
    '"+1"',
]
_BAD_NUMBERS = [
    json.dumps(value)
    for value in ("12,5", "NaN", "Infinity", "1e999", "5d", "0x10", None, [1], "5\n")
]
_BAD_DATES = [
    json.dumps(value)
    for value in (
        "2025-02-30",
        "2025-1-3",
        "2025-01",
        " 2025-01-03",
        "0000-01-01",
        20250103,
    )
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    generator = _EdgeCaseGenerator(seed)
    return {
        **{name: generator.members(name) for name in DIMENSIONS},
        "surveys": generator.results(),
        "api_snapshots": generator.snapshots(),
        "landing_files": generator.landing_files(),
        "trusted_csv": generator.csv_files(),
        "election_results": generator.election_results(),
    }


class _EdgeCaseGenerator(random.Random):
    def sometimes(self, edge_cases, default, probability=0.04):
        return self.choice(edge_cases) if self.random() < probability else default

    def members(self, dimension: str) -> list[tuple]:
        width = len(DIMENSIONS[dimension].texts)
        rows = [
            (i, text, *self.choices(NAMES[:-1], k=width - 1))
            for i, text in enumerate(NAMES)
        ]
        if dimension == "parliaments":
            rows[0], rows[2] = (0, "North", "Union", None), (2, "North", "Union", "")
            rows[1], rows[20] = (1, "a/b", "N", "x"), (20, None, "Union", "unused")
        return rows

    def results(self) -> list[tuple]:
        rows = []
        for survey_id in [*range(700), -5, 2**62]:
            header = self.header()
            party_ids = self.sample([0, 1, 2, 3, 4, 5, 10, 99, -3], self.randint(1, 7))
            for party_id in party_ids:
                percent = self.sometimes(
                    [None, -1.0, 0.0, -0.0, 5.0, 100.0, 100.5, 1e300, 1 / 3, 77.0],
                    self.choice(
                        [
                            self.randint(2, 60) / 2,
                            10.0,
                            25.0,
                            self.randint(40, 400) / 10,
                        ]
                    ),
                    0.1,
                )
                row_header = self.sometimes([self.header()], header, 0.03)
                rows.append(
                    (
                        survey_id,
                        party_id,
                        *row_header[:4],
                        percent if party_id != 10 else 7.1,
                        *row_header[4:],
                    )
                )
        republished = [(row[0] + 1000, *row[1:]) for row in rows[:150]]
        many_party_rows = [
            (5000, 200 + i, 1, 1, 1, 1, 5.0, *header[4:]) for i in range(70)
        ]
        pre_gregorian_row = (5001, 1, 1, 7, 1, 1, 0.0, *[date(1500, 3, 1)] * 3, 5)
        return [
            *rows,
            *republished,
            *many_party_rows,
            pre_gregorian_row,
            *self.sample(rows, 300),
            *[rows[40]] * 50,
        ]

    def election_results(self) -> list[tuple]:
        edge_cases = [None, -1.0, 5.0, 100.5]
        rows = [
            (
                parliament_id,
                day,
                party_id,
                self.sometimes(edge_cases, self.randint(0, 300) / 10, 0.3),
            )
            for parliament_id in (0, 1, 2, 50, 99)
            for day in {
                date(2023, 9, 1) + timedelta(self.randrange(400)) for _ in range(6)
            }
            for party_id in self.sample([0, 1, 2, 3, 4, 10, 77], self.randint(1, 7))
        ]
        return [*rows, *self.sample(rows, 20), (3, date(2024, 5, 5), 1, None)]

    def header(self) -> tuple:
        publish_date = date(2023, 6, 1) + timedelta(int(self.triangular(0, 500, 420)))
        end_date = publish_date - timedelta(self.randint(-1, 4))
        start_date = end_date - timedelta(self.sometimes([-2, 400], self.randint(0, 9)))
        values = (
            self.choice([0, 0, 0, 1, 2, 3, 99]),
            self.choice([0, 0, 1, 1, 1, 2, 3, 99]),
            self.choice([0, 1, 5, 6, 99]),
            self.choice([0, 1, 2, 3, 4, 99]),
            publish_date,
            start_date,
            end_date,
            self.sometimes(
                [0, -5, 2**31 - 1, 2**31, 10**15], self.randint(500, 3000), 0.1
            ),
        )
        return tuple(self.sometimes([None], value) for value in values)

    def instant(self) -> datetime:
        days = self.choice([0, 0, 1, 2, 6, 7])
        seconds = self.choice([0, 3600, 3601, 86_399])
        return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(days, seconds)

    def json_object(self, pairs: list[tuple[str, str]], drop_rate: float = 0.02) -> str:
        pairs = [pair for pair in pairs if self.random() >= drop_rate]
        if pairs and self.random() < 0.15:
            pairs.insert(0, (self.choice(pairs)[0], self.choice(_NOT_OBJECTS)))
        separator = self.choice([",", ",\n  "])
        return (
            "{"
            + separator.join(f"{json.dumps(key)}: {value}" for key, value in pairs)
            + "}"
        )

    def document(self, entity: str) -> str:
        keys = [str(self.randrange(40 if entity == "surveys" else 7)) for _ in range(8)]
        entries = [
            (
                self.sometimes(_BAD_KEYS, key),
                self.sometimes(_NOT_OBJECTS, self.entry(entity)),
            )
            for key in keys[: self.randint(0, 8)]
        ]
        return self.sometimes(_NOT_OBJECTS, self.json_object(entries), 0.03)

    def entry(self, entity: str) -> str:
        if entity != "surveys":
            texts = [
                json.dumps(self.sometimes(NAMES[:-1], "Same", 0.3)) for _ in range(3)
            ]
            texts[0] = self.sometimes(["5", "true", "[1,2]", "1.5"], texts[0])
            return self.json_object(
                [*zip(["Name", "Shortcut", "Election"], texts), ("name", "{}")]
            )

        def make_integer(value: int) -> str:
            valid = self.choice(["{}", '"{}"', '" 0{} "']).format(value)
            return self.sometimes(_BAD_INTEGERS, valid, 0.02)

        def make_date() -> str:
            edge_cases = [*_BAD_DATES, *["null", '"2025-03-05"'] * 6]
            return self.sometimes(edge_cases, '"2025-02-24"', 0.12)

        def make_percent() -> str:
            valid = self.choice(["15", '"15.0"', "1.5e1", '" -2.25 "'])
            return self.sometimes(_BAD_NUMBERS, valid, 0.02)

        party_ids = self.sample("012349", self.randint(0, 4))
        percents = [
            (self.sometimes(_BAD_KEYS, key, 0.01), make_percent()) for key in party_ids
        ]
        results = self.json_object(percents)
        period = self.json_object(
            [("Date_Start", make_date()), ("Date_End", make_date())]
        )
        return self.json_object(
            [
                ("Date", make_date()),
                ("Survey_Period", self.sometimes(_NOT_OBJECTS, period, 0.02)),
                (
                    "Surveyed_Persons",
                    make_integer(self.sometimes([0, 2**31], 1000, 0.1)),
                ),
                ("Parliament_ID", make_integer(self.sometimes([0, 2, 99], 1, 0.4))),
                ("Institute_ID", make_integer(self.sometimes([2, 99], 1, 0.2))),
                ("Tasker_ID", make_integer(1)),
                ("Method_ID", make_integer(1)),
                ("Results", self.sometimes(_NOT_OBJECTS, results)),
                ("date", self.choice(_NOT_OBJECTS)),
            ]
        )

    def damaged(self, text: str) -> str | None:
        malformed = [
            None,
            "",
            "<html>busy</html>",
            text[:-1],
            text[: len(text) // 2],
            f"{text} x",
            text + text,
            f"{text},{text}",
            f"[{text}]",
            f"{text[:-1]},}}",
            f'{text[:-1]},"x": NaN}}',
            f"{text}]}}",
            "{'1': {}}",
        ]
        return self.sometimes(malformed, self.sometimes([f" \n{text}\t"], text), 0.12)

    def snapshots(self) -> list[tuple]:
        def make_response() -> str | None:
            documents = [(name.capitalize(), self.document(name)) for name in ENTITIES]
            return self.damaged(self.json_object([*documents, ("surveys", "{}")]))

        bodies = [make_response() for _ in range(50)]
        return [
            (i, self.instant(), body) for i, body in enumerate([*bodies, *bodies[:3]])
        ]

    def landing_files(self) -> list[tuple]:
        entities = self.choices(
            [*ENTITIES, *["surveys"] * 4, "Surveys", "notices"], k=400
        )
        files = [
            (self.randrange(20), name, self.damaged(self.document(name)))
            for name in entities
        ]
        files += [*files[:30], (50, "database", "{}")]
        rows = [
            (fetch_id, name, self.instant(), body) for fetch_id, name, body in files
        ]
        start = datetime(2025, 3, 2, tzinfo=UTC)
        for fetch_id in range(60, 70):
            rows += [(fetch_id, name, start, "{}") for name in ENTITIES[:-1]]
            arrival_time = start + timedelta(seconds=3600, microseconds=fetch_id - 64)
            document = f'{{"{fetch_id * 100}": {self.entry("surveys")}}}'
            rows.append((fetch_id, "surveys", arrival_time, document))
        return [(i, *row) for i, row in enumerate(rows)]

    def csv_files(self) -> list[tuple]:
        tables = [*TRUSTED_TABLES, *TRUSTED_TABLES, *["surveys"] * 8]
        files = [(name, self.csv_body(name)) for name in tables]
        files += [
            ("surveys", None),
            ("surveys", ""),
            ("surveys", "a,b"),
            ("Parties", "a\n1,b,c"),
        ]
        return [(i, *file) for i, file in enumerate(files)]

    def csv_body(self, table: str) -> str:
        pools_by_type = {
            "bigint": (
                list("01238"),
                ["", " 7 ", "-1", "NA", "1.0", "3000000000", " "],
            ),
            "double": (["4.5", "15"], ["", "NaN", "1e2", "12,5", "1e999", ".5"]),
            "date": (["2025-01-03"], ["", "2025-02-30", "soon", "2025-1-3"]),
            "string": ([name or "" for name in NAMES[:-1]], [""]),
        }
        schema = TRUSTED_TABLES[table]
        records = []
        for _ in range(self.randint(4, 12)):
            pools = (pools_by_type[field.dataType.simpleString()] for field in schema)
            fields = [
                self.sometimes(edge_cases, self.choice(valid), 0.08)
                for valid, edge_cases in pools
            ]
            fields = self.sometimes([fields[:-1], [*fields, ""]], fields, 0.1)
            records.append(",".join(map(self.csv_field, fields)))
        lines = [",".join(schema.names), *records, "", records[0]]
        return "\n".join(lines) + self.choice(["", "\n"])

    def csv_field(self, text: str) -> str:
        needs_quotes = any(char in text for char in '",\n') or self.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text
