"""Strict parsing of JSON objects with dynamic keys, such as `{id: {field: value}}`.

Values are stored as variants, which preserve their JSON type. One malformed entry therefore does
not invalidate its document, and missing fields can be distinguished from nulls. However, Spark
decodes variant strings with the JVM's default charset, so non-ASCII values are parsed as strings.

Spark's parser reformats decimals by round-tripping them through a double, and rejects very long
numbers and keys. These tokens are escaped with a sentinel before parsing and restored afterwards.
"""

import secrets
from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from pollhouse.functions.binding import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}

# Randomly generated per process to avoid collisions with input data. Never appears in output.
_SENTINEL = f"m{secrets.token_hex(8)}"
_LONG_KEY = f"{_SENTINEL}overlong key"
_ITS_VALUE = f"{_SENTINEL}its value"

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_MAX_KEY_LENGTH = 50_000
_SHORT_STRING_PATTERN = (
    rf'"[^"\\]{{0,{_MAX_KEY_LENGTH}}}+"|"(?:[^"\\]|\\.){{0,{_MAX_KEY_LENGTH}}}+"'
)
_SMALL_INTEGER_PATTERN = r"(?!-0)-?\d{1,18}+(?![\d.eE])"
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"
# Each match is anchored to the end of the previous one, so none can start inside a string.
_NEXT_LOSSY_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|{_STRING_PATTERN}|{_SMALL_INTEGER_PATTERN})*+)({_NUMBER_PATTERN})(?=\s*+[,\]}}])'
_NEXT_LONG_KEY_PATTERN = rf'\G((?:[^"]++|{_SHORT_STRING_PATTERN}|{_STRING_PATTERN}(?!\s*+:))*+)({_STRING_PATTERN})'


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in variants, keeping the last value. Spark rejects them by default.

    This is only available as a session setting and is read at execution time, so it is not reset.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_object(text: Column, value_type: str = "variant") -> Column:
    """Parse a JSON object into a map. Return null unless the text is exactly one valid object.

    Duplicate keys keep their last value. When `value_type` is "string", non-string values are
    returned as JSON text with their original number formatting. A top-level key that is too long
    for Spark becomes the value of a member named `overlong key`.
    """
    parsed = F.map_filter(
        _parse_json(_escape_json(text), value_type), lambda key, _: key != _ITS_VALUE
    )
    members = F.transform_keys(parsed, lambda key, _: strip_sentinel(key))
    if value_type == "variant":
        # Variants only need escaping when Spark rejects the original text.
        return F.coalesce(_parse_json(text, value_type), members)
    return F.transform_values(members, lambda _, value: _unescape_json(value))


def extract_text_fields(text: Column, *names: str) -> Column:
    """Extract fields of a well-formed JSON object as strings, formatted as in `parse_json_object`."""
    parsed = F.from_json(
        _escape_json(text), ", ".join(f"{name} string" for name in names)
    )
    return let(
        parsed,
        lambda fields: F.struct(*(_unescape_json(fields[n]).alias(n) for n in names)),
    )


def extract_variant_fields(
    value: Column, *names: str, **nested: Iterable[str]
) -> Column:
    """Extract the named fields as a struct of variants, or null if `value` is not an object.

    A missing field is SQL null, while a field holding JSON null is a variant null. Each keyword
    argument maps the name of a nested object to the fields to extract from it.
    """

    def build_variant_fields(field_names: Iterable[str]) -> list[StructField]:
        return [StructField(name, VariantType()) for name in field_names]

    nested_fields = [
        StructField(name, StructType(build_variant_fields(subfields)))
        for name, subfields in nested.items()
    ]
    return value.try_cast(StructType([*build_variant_fields(names), *nested_fields]))


def is_object(value: Column) -> Column:
    return value.try_cast("struct<any: boolean>").isNotNull()


def may_contain_non_ascii(text: Column) -> Column:
    """Check whether JSON text may contain non-ASCII characters, which variants can corrupt."""
    return (F.octet_length(text) != F.length(text)) | text.contains("\\u")


def to_json_text(value: Column, text: Column) -> Column:
    """Serialize a member as JSON, using its parsed `text` if present and its variant otherwise."""
    is_string = F.when(~is_object(value), json_type(value) == "string")
    quoted = F.btrim(F.to_json(F.array(text)), F.lit("[]"))
    serialized = let(F.to_json(value), _unescape_json)
    return F.when(text.isNull(), serialized).when(is_string, quoted).otherwise(text)


def variant_to_text(value: Column) -> Column:
    """Convert a variant to text: ASCII strings as is, JSON null as null, other types as JSON."""
    return strip_sentinel(value.try_cast("string"))


def strip_sentinel(text: Column) -> Column:
    """Remove the sentinel from text, such as a number that was escaped for parsing."""
    return F.replace(text, F.lit(_SENTINEL))


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, object or array."""
    spark_type = F.lower(F.substring_index(F.schema_of_variant(value), "<", 1))
    is_escaped = value.try_cast("string").startswith(_SENTINEL)
    return let(
        spark_type,
        lambda type_name: F.when((type_name == "string") & is_escaped, "number")
        .when(type_name.isin("string", "boolean", "object", "array"), type_name)
        .when(type_name == "void", "null")
        .when(type_name.isNotNull(), "number"),
    )


def _parse_json(text: Column, value_type: str) -> Column:
    # Spark's parser ignores trailing content after the first value. To detect it, parse the text as
    # the first element of an array whose key and second element use the unforgeable sentinel.
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":0}}]}}')
    )
    schema = f"{_SENTINEL} array<map<string,{value_type}>>, damaged string"

    def extract_payload(envelope: Column) -> Column:
        items = envelope[_SENTINEL]
        is_intact = (F.size(items) == 2) & F.array_contains(
            F.map_keys(F.get(items, 1)), _SENTINEL
        )
        return F.when(
            envelope["damaged"].isNull() & is_intact, _deduplicate_keys(F.get(items, 0))
        )

    return let(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), extract_payload)


def _escape_json(text: Column) -> Column:
    """Encode numbers Spark may alter as sentinel-prefixed strings, and overlong keys as values."""

    def escape_long_keys(text: Column) -> Column:
        escaped = F.regexp_replace(
            text, _NEXT_LONG_KEY_PATTERN, f'$1"{_LONG_KEY}":$2,"{_ITS_VALUE}"'
        )
        return F.when(F.octet_length(text) > _MAX_KEY_LENGTH, escaped).otherwise(text)

    return let(
        F.regexp_replace(text, _NEXT_LOSSY_NUMBER_PATTERN, f'$1"{_SENTINEL}$2"'),
        escape_long_keys,
    )


def _unescape_json(text: Column) -> Column:
    """Restore the long keys and numbers escaped by `_escape_json`."""
    keys_restored = F.regexp_replace(
        text, f'"{_LONG_KEY}":({_STRING_PATTERN}),"{_ITS_VALUE}"', "$1"
    )
    numbers_restored = F.regexp_replace(
        keys_restored, f'"{_SENTINEL}({_NUMBER_PATTERN})"', "$1"
    )
    return F.when(text.contains(_SENTINEL), strip_sentinel(numbers_restored)).otherwise(
        text
    )


def _deduplicate_keys(members: Column) -> Column:
    keys = F.map_keys(members)
    values = F.map_values(members)
    count = F.size(members)
    sorted_keys = F.sort_array(
        F.transform(
            keys, lambda key, index: F.struct(key.alias("key"), index.alias("at"))
        )
    )
    last_entries = F.zip_with(
        sorted_keys,
        F.slice(sorted_keys, 2, count),
        lambda entry, next_entry: F.when(
            ~entry["key"].eqNullSafe(next_entry["key"]),
            F.struct(entry["key"], F.get(values, entry["at"])),
        ),
    )
    has_duplicates = F.size(F.array_distinct(keys)) < count
    return F.when(
        has_duplicates, F.map_from_entries(F.array_compact(last_entries))
    ).otherwise(members)
