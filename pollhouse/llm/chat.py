"""Normalize chat records in different layouts to canonical turns and render them as training text.

Each record is fingerprinted by hashing its nested field paths, and the fingerprint selects the
`Layout` used to extract its turns. Normalization and rendering use only row-level Spark expressions.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from pollhouse.functions.binding import let
from pollhouse.operators.frames import evaluate_once

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


@dataclass(frozen=True)
class Turn:
    """A turn built by joining the fields at `paths` (e.g. `a.b`) with blank lines.

    An `optional` turn is omitted when its text is empty.
    """

    role: str
    paths: tuple[str, ...]
    optional: bool = False

    def read(self, record: Column) -> Column:
        text = F.concat_ws(
            "\n\n",
            *(_null_if_empty(_get_nested_field(record, path)) for path in self.paths),
        )
        turns = F.array(_make_turn(F.lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class TurnList:
    """One turn per object in the array at `path`. Roles not in `role_names` are left unchanged."""

    path: str
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, str]:
        return f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"

    def read(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            role = raw_role = _get_nested_field(message, self.role)
            for alias, canonical in self.role_names.items():
                role = F.when(raw_role == alias, canonical).otherwise(role)
            return _make_turn(role, _get_nested_field(message, self.text))

        return F.transform(_get_nested_field(record, self.path), to_turn)


@dataclass(frozen=True)
class Layout:
    """A chat record schema that requires every path in `parts` except those in `optional`."""

    name: str
    parts: tuple[Turn | TurnList, ...]
    optional: tuple[str, ...] = ()

    @property
    def paths(self) -> set[str]:
        return {path for part in self.parts for path in part.paths}

    def shapes(self) -> Iterable[frozenset[str]]:
        for count in range(len(self.optional) + 1):
            for present in combinations(self.optional, count):
                yield frozenset(self.paths - set(self.optional) | set(present))

    def read(self, record: Column) -> Column:
        parsed = F.from_json(
            record, _schema_from_paths([path.split(".") for path in sorted(self.paths)])
        )
        return let(
            parsed, lambda fields: F.concat(*(part.read(fields) for part in self.parts))
        )


_SYSTEM_TURN = Turn("system", ("system",), optional=True)
_ROLE_ALIASES = {"human": "user", "gpt": "assistant"}


def _make_prompt_response_layout(
    prompt_paths: tuple[str, ...], response_path: str
) -> Layout:
    parts = (
        _SYSTEM_TURN,
        Turn("user", prompt_paths),
        Turn("assistant", (response_path,)),
    )
    return Layout(
        f"{prompt_paths[0]}_{response_path}", parts, ("system", *prompt_paths[1:])
    )


LAYOUTS = (
    Layout(
        "messages",
        (_SYSTEM_TURN, TurnList("messages", "role", "content")),
        ("system", "prompt"),
    ),
    Layout(
        "from_value",
        (_SYSTEM_TURN, TurnList("conversations", "from", "value", _ROLE_ALIASES)),
        ("system",),
    ),
    _make_prompt_response_layout(("prompt",), "completion"),
    _make_prompt_response_layout(("prompt",), "response"),
    _make_prompt_response_layout(("instruction", "input"), "output"),
    _make_prompt_response_layout(("instruction", "context"), "response"),
    _make_prompt_response_layout(("question", "context"), "answer"),
)


def records_from_turns(turns_df: DataFrame) -> DataFrame:
    """Aggregate (`conv_id`, `turn`, `role`, `text`) rows into a `messages` array per conversation.

    Messages are ordered by turn (nulls last), then by role and text. Duplicate rows are kept, and
    rows with a null id are dropped. Each conversation must fit in one row, as must its rendered text.
    """
    turn = F.col("turn")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(turn.isNull(), turn, "role", "text"))
    )
    messages = F.transform(
        sorted_turns,
        lambda row: F.struct(row["role"].alias("role"), row["text"].alias("content")),
    )
    return (
        turns_df.filter("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(messages.alias("messages"))
    )


def normalize_turns(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return each row's `conv_id`, schema `fingerprint`, `layout` and `turns` (`role`, `text`).

    The `record` column is a JSON string or a struct. Fields not referenced by any layout are
    excluded from the fingerprint, so metadata does not affect matching. A null role or text becomes
    an empty string. Records that are null, are not JSON objects, or match no layout get a null
    layout and turns; an empty message list matches no layout. Rows are processed independently, so
    null and duplicate ids pass through.
    """
    layout_by_shape = {}
    for layout in layouts:
        for shape in layout.shapes():
            if layout_by_shape.setdefault(shape, layout.name) != layout.name:
                raise ValueError(
                    f"{layout_by_shape[shape]} and {layout.name} both fit {sorted(shape)}"
                )
    known_paths = sorted(set(chain.from_iterable(layout_by_shape)))
    layout_by_fingerprint = F.map_from_arrays(
        F.array(
            *(F.xxhash64(F.lit("\n".join(sorted(shape)))) for shape in layout_by_shape)
        ),
        F.lit(list(layout_by_shape.values())),
    )

    record = F.col("record")
    if not isinstance(records_df.schema["record"].dataType, StringType):
        record = F.to_json(record, {"ignoreNullFields": "false"})
    paths = extract_field_paths(
        F.col("record"), depth=max(path.count(".") for path in known_paths) + 1
    )
    fingerprint = F.xxhash64(
        F.array_join(F.array_intersect(F.lit(known_paths), paths), "\n")
    )
    json_df = records_df.select("conv_id", record.alias("record"))
    fingerprinted_df = evaluate_once(json_df, fingerprint=fingerprint)

    turns = F.lit(None)
    for layout in layouts:
        is_selected = F.col("layout") == layout.name
        turns = F.when(is_selected, layout.read(F.col("record"))).otherwise(turns)
    with_layout_df = fingerprinted_df.withColumn(
        "layout", F.try_element_at(layout_by_fingerprint, "fingerprint")
    )
    return evaluate_once(with_layout_df, turns=turns).drop("record")


def extract_field_paths(record: Column, depth: int) -> Column:
    """Return a JSON object's distinct field paths (e.g. `a.b`, `c[].d`); empty for non-objects."""

    def expand_entry(key: Column, value: Column) -> Column:
        def prefix_paths(separator: str, child_paths: Column) -> Column:
            return F.transform(
                child_paths, lambda path: F.concat(key, F.lit(separator), path)
            )

        items = F.from_json(value, "array<string>")
        item_paths = F.flatten(
            F.transform(items, lambda item: extract_field_paths(item, depth - 1))
        )
        nested_paths = F.when(
            value.startswith("{"),
            prefix_paths(".", extract_field_paths(value, depth - 1)),
        ).when(value.startswith("["), prefix_paths("[].", F.array_distinct(item_paths)))
        return F.concat(F.array(key), F.coalesce(nested_paths, F.array()))

    if depth == 1:
        return F.coalesce(F.array_distinct(F.json_object_keys(record)), F.array())
    entries = F.map_entries(F.from_json(record, "map<string, string>"))
    paths = F.flatten(
        F.transform(entries, lambda entry: expand_entry(entry["key"], entry["value"]))
    )
    return F.coalesce(F.array_distinct(paths), F.array())


def render_chats(chats_df: DataFrame, target_role: str = "assistant") -> DataFrame:
    """Replace `turns` with the `formatted` text and its `loss_mask`; null turns produce nulls.

    The mask has one span for the text of each `target_role` turn: zero-based `start` and `length`
    in code points, and `byte_start` and `byte_length` in UTF-8 bytes. To prevent special token
    injection, `<|` in text is escaped by inserting a backslash, and roles are URL-encoded.
    """

    def escape_turn(turn: Column) -> Column:
        return F.struct(
            F.concat(F.lit(TURN_START), F.url_encode(turn["role"]), F.lit("\n")).alias(
                "header"
            ),
            F.regexp_replace(turn["text"], r"<(\\*+)\|", r"<\\$1|").alias("body"),
            (turn["role"] == target_role).alias("learned"),
        )

    def compute_body_spans(parts: Column, length_fn) -> Column:
        def get_turn_length(part: Column) -> Column:
            return length_fn(part["header"]) + length_fn(part["body"]) + len(TURN_END)

        def make_span(part: Column, end: Column) -> Column:
            length = length_fn(part["body"])
            return F.when(
                part["learned"], F.array(end - len(TURN_END) - length, length)
            )

        end_offsets = _prefix_sums(F.transform(parts, get_turn_length))
        return F.array_compact(F.zip_with(parts, end_offsets, make_span))

    def render(parts: Column) -> Column:
        texts = F.transform(
            parts, lambda p: F.concat(p["header"], p["body"], F.lit(TURN_END))
        )
        mask = F.zip_with(
            compute_body_spans(parts, F.length),
            compute_body_spans(parts, F.octet_length),
            lambda char_span, byte_span: F.struct(
                char_span[0].alias("start"),
                char_span[1].alias("length"),
                byte_span[0].alias("byte_start"),
                byte_span[1].alias("byte_length"),
            ),
        )
        return F.struct(
            F.array_join(texts, "").alias("formatted"), mask.alias("loss_mask")
        )

    rendered_columns = F.inline(
        F.transform(F.array(F.transform("turns", escape_turn)), render)
    )
    return (
        chats_df.drop("formatted", "loss_mask")
        .select("*", rendered_columns)
        .drop("turns")
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted chat text back into its original turns."""

    def parse_turn(segment: Column) -> Column:
        header = F.substring_index(segment, "\n", 1)
        role = F.url_decode(F.substr(header, F.lit(len(TURN_START) + 1)))
        return _make_turn(role, _unescape(F.substr(segment, F.length(header) + 2)))

    segments = F.split(formatted, rf"\Q{TURN_END}\E")
    return F.transform(F.filter(segments, lambda segment: segment != ""), parse_turn)


def extract_masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """Return the unescaped text covered by each loss mask span."""

    def extract_span(text_bytes: Column, span: Column) -> Column:
        span_bytes = F.substr(text_bytes, span["byte_start"] + 1, span["byte_length"])
        return _unescape(span_bytes.cast("string"))

    return let(
        formatted.cast("binary"),
        lambda text_bytes: F.transform(
            loss_mask, lambda span: extract_span(text_bytes, span)
        ),
    )


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by recursive doubling; appending one at a time would be quadratic."""

    def add_shifted(totals: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return F.transform(
            totals, lambda n, i: n + F.nvl(F.get(totals, i - offset), F.lit(0))
        )

    def scan(totals: Column) -> Column:
        steps = F.sequence(F.lit(0), F.floor(F.log2(F.size(totals) + 1)))
        return F.aggregate(steps, totals, add_shifted)

    return let(values, scan)


def _make_turn(role: Column, text: Column) -> Column:
    role = F.coalesce(role, F.lit(""))
    text = F.coalesce(text, F.lit(""))
    return F.struct(role.alias("role"), text.alias("text"))


def _null_if_empty(text: Column) -> Column:
    return F.when(text != "", text)


def _get_nested_field(value: Column, path: str) -> Column:
    for name in path.split("."):
        value = value[name]
    return value


def _schema_from_paths(paths: list[list[str]]) -> DataType:
    """Build a schema with a string field at each path, given as a list of field names."""
    if not any(paths):
        return StringType()
    struct = StructType()
    for name in dict.fromkeys(path[0] for path in paths):
        child_type = _schema_from_paths([path[1:] for path in paths if path[0] == name])
        struct.add(
            name.removesuffix("[]"),
            ArrayType(child_type) if name.endswith("[]") else child_type,
        )
    return struct
