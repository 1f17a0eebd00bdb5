"""Parse landed documents into validated, typed entries. Every job on landed data starts here.

A document is a JSON object `{id: {field: value}}`, and an entry is one of its key-value pairs. An
invalid entry is tagged with the first of these reasons that applies:

- `bad_id`: the key is not a valid id.
- `not_object`: the value is not a JSON object.
- `bad_results`: a survey's `Results` is present but is not an object mapping party ids to numbers.
- `missing_field`: a required field is absent.
- `bad_integer`, `bad_date`: a survey field cannot be parsed as that type. Dates may be JSON null.

A survey whose `Results` is absent or empty has been withdrawn. It is valid regardless of its other
fields.
"""

from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.functions.binding import let
from pollhouse.functions.json_values import (
    allow_duplicate_keys,
    may_contain_non_ascii,
    to_json_text,
    extract_variant_fields,
    parse_json_object,
    extract_text_fields,
    variant_to_text,
    strip_sentinel,
)
from pollhouse.functions.typed_text import as_date, as_id, as_integer, as_number
from pollhouse.operators.frames import any_of, evaluate_once, get_latest_per_key, spread
from pollhouse.schemas import (
    DELIVERY_ORDER,
    DIMENSIONS,
    END_DATE_COL,
    MEMBER_ATTRIBUTES,
    PERCENT_COL,
    PUBLISH_DATE_COL,
    SAMPLE_SIZE_COL,
    START_DATE_COL,
    SURVEY_HEADER_COLUMNS,
    SURVEYS_SCHEMA,
    TRUSTED_TABLES,
    Dimension,
)
from pollhouse.sources.tables import read_table

UNREADABLE = "unreadable"

# Maps each fact column to its source JSON field. The fieldwork dates are nested in `Survey_Period`.
_INTEGER_FIELDS = {
    "institute_id": "Institute_ID",
    "parliament_id": "Parliament_ID",
    "method_id": "Method_ID",
    "tasker_id": "Tasker_ID",
    SAMPLE_SIZE_COL: "Surveyed_Persons",
}
_PERIOD_FIELDS = {START_DATE_COL: "Date_Start", END_DATE_COL: "Date_End"}


def read_landed_files(
    spark: SparkSession, data_dir: str, entities: Iterable[str] = TRUSTED_TABLES
) -> DataFrame:
    """Read the landed files for the given entities."""
    files = read_table(spark, data_dir, "landing_files")
    return spread(files.filter(F.col("entity").isin(*entities)))


def parse_raw_entries(files: DataFrame) -> DataFrame:
    """Return one row per entry: the file columns, `position`, `entry_key` and the variant `value`.

    The value is also provided as `text`, except in ASCII-only survey files. A file without entries
    yields one row with null entry columns. `body` is replaced by `readable` and, where that is
    false, `unreadable_body`.
    """
    allow_duplicate_keys(files.sparkSession)
    body = F.col("body")
    readable = F.col("members").isNotNull()
    members, entries = _parse_members_and_entries()
    documents = files.withColumn("members", members).select(
        *files.drop("body").columns,
        readable.alias("readable"),
        F.when(~readable, body).alias("unreadable_body"),
        entries.alias("entries"),
    )
    file_cols = documents.drop("entries").columns
    return documents.select(
        *file_cols, F.posexplode_outer("entries").alias("position", "entry")
    ).select(*file_cols, "position", "entry.*")


def validate_entries(files: DataFrame) -> DataFrame:
    """Validate and cast the entries of `surveys` and dimension files in a single pass.

    The rows match those of `parse_raw_entries`. Invalid entries and unreadable files have a
    `reason` and the offending text in `raw`. Valid entries have a `member_id`, plus the member's
    attributes for a dimension, or the header columns and `results` (an array of party ids and
    percentages) for a survey.
    """
    entries = evaluate_once(
        parse_raw_entries(files),
        member_id=as_id(F.col("entry_key")),
        member=_parse_member(),
        survey=_parse_survey(),
    )
    reason = (
        F.when(~F.col("readable"), UNREADABLE)
        .when(F.isnull("position"), None)
        .when(F.isnull("member_id"), "bad_id")
        .when(F.isnull("member") & F.isnull("survey"), "not_object")
        .otherwise(F.coalesce("member.fault", "survey.fault"))
    )
    return entries.select(
        *files.drop("body").columns,
        "position",
        "entry_key",
        reason.alias("reason"),
        F.when(reason.isNotNull(), _offending_text()).alias("raw"),
        "member_id",
        "member.values.*",
        "survey.values.*",
    )


def is_valid() -> Column:
    return F.col("reason").isNull() & F.col("member_id").isNotNull()


def is_invalid() -> Column:
    return F.col("reason").isNotNull() & F.col("position").isNotNull()


def is_first_of_file() -> Column:
    """Flag exactly one row per file, so that files can be counted without a distinct."""
    return F.coalesce("position", F.lit(0)) == 0


def get_quarantine_rows(entries: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one quarantine row per unreadable file and per invalid entry."""
    invalid_rows = entries.filter(F.col("reason").isNotNull())
    return invalid_rows.select(
        *extra_cols, "file_id", "entity", "entry_key", "reason", "raw"
    )


def get_valid_surveys(entries: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each valid survey delivery: `survey_id`, delivery columns, header and `results`."""
    return entries.filter(is_valid() & (F.col("entity") == "surveys")).select(
        F.col("member_id").alias("survey_id"),
        *DELIVERY_ORDER,
        *extra_cols,
        *SURVEY_HEADER_COLUMNS,
        "results",
    )


def get_valid_members(entries: DataFrame) -> DataFrame:
    """Return each valid member delivery: `entity`, `member_id`, delivery columns and attributes."""
    members = entries.filter(is_valid() & F.col("entity").isin(*DIMENSIONS))
    return members.select("entity", "member_id", *DELIVERY_ORDER, *MEMBER_ATTRIBUTES)


def get_latest_surveys(entries: DataFrame) -> DataFrame:
    return get_latest_per_key(get_valid_surveys(entries), ["survey_id"], DELIVERY_ORDER)


def get_latest_members(entries: DataFrame) -> DataFrame:
    return get_latest_per_key(
        get_valid_members(entries), ["entity", "member_id"], DELIVERY_ORDER
    )


def to_result_rows(
    surveys: DataFrame, before: Sequence[str] = (), after: Sequence[str] = ()
) -> DataFrame:
    """Explode survey entries into fact rows, with extra columns `before` or `after` the others."""
    exploded = surveys.select(*surveys.drop("results").columns, F.inline("results"))
    return exploded.select(*before, *SURVEYS_SCHEMA.names, *after)


def to_dimension_rows(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Select one dimension's members and rename the columns to match its table."""
    return members.filter(F.col("entity") == dimension.name).select(
        F.col("member_id").alias(dimension.key),
        *(F.col(attr).alias(dimension.column(attr)) for attr in dimension.texts),
    )


def to_member_rows(table: DataFrame, dimension: Dimension) -> DataFrame:
    """Convert a dimension table to the shared member schema; the inverse of `to_dimension_rows`."""
    null_string = F.lit(None).cast("string")
    return table.select(
        F.lit(dimension.name).alias("entity"),
        F.col(dimension.key).alias("member_id"),
        *(
            (
                F.col(dimension.column(attr))
                if attr in dimension.texts
                else null_string
            ).alias(attr)
            for attr in MEMBER_ATTRIBUTES
        ),
    )


@cache
def _parse_members_and_entries() -> tuple[Column, Column]:
    """Parse `body` into a typed `members` map and an array of its entries with their text."""
    body = F.col("body")
    needs_texts = (F.col("entity") != "surveys") | may_contain_non_ascii(body)
    texts = F.when(
        needs_texts, F.map_values(parse_json_object(body, "string"))
    ).otherwise(F.array())
    entries = F.zip_with(
        F.map_entries("members"),
        texts,
        lambda member, text: F.struct(
            member["key"].alias("entry_key"),
            member["value"].alias("value"),
            text.alias("text"),
        ),
    )
    return parse_json_object(body), entries


@cache
def _offending_text() -> Column:
    return F.coalesce(to_json_text(F.col("value"), F.col("text")), "unreadable_body")


@cache
def _parse_member() -> Column:
    """Parse a dimension entry into `values` and `fault`; null for other entries and non-objects."""

    def has_attr(attr: str) -> Column:
        return F.col("entity").isin(
            [name for name in DIMENSIONS if attr in DIMENSIONS[name].texts]
        )

    def select_attrs(text_fields: Column) -> Column:
        return F.struct(
            *(
                F.when(has_attr(attr), text_fields[attr.capitalize()]).alias(attr)
                for attr in MEMBER_ATTRIBUTES
            )
        )

    def parse_fields(fields: Column) -> Column:
        values = let(
            extract_text_fields(F.col("text"), *map(str.capitalize, MEMBER_ATTRIBUTES)),
            select_attrs,
        )
        has_missing_attr = any_of(
            fields[attr.capitalize()].isNull() & has_attr(attr)
            for attr in MEMBER_ATTRIBUTES
        )
        return _build_parse_result(
            fields, values, F.when(has_missing_attr, "missing_field")
        )

    fields = extract_variant_fields(
        F.col("value"), *map(str.capitalize, MEMBER_ATTRIBUTES)
    )
    return F.when(F.col("entity") != "surveys", let(fields, parse_fields))


@cache
def _parse_survey() -> Column:
    """Parse a survey entry into `values` and `fault`; null for other entries and non-objects."""

    def parse_fields(fields: Column) -> Column:
        return let(
            _parse_survey_values(fields),
            lambda values: _build_parse_result(
                fields, values, _get_survey_error(fields, values)
            ),
        )

    fields = extract_variant_fields(
        F.col("value"),
        "Results",
        "Date",
        *_INTEGER_FIELDS.values(),
        Survey_Period=_PERIOD_FIELDS.values(),
    )
    return F.when(F.col("entity") == "surveys", let(fields, parse_fields))


def _build_parse_result(fields: Column, values: Column, error: Column) -> Column:
    return F.when(
        fields.isNotNull(), F.struct(values.alias("values"), error.alias("fault"))
    )


def _get_date_fields(fields: Column) -> dict[str, Column]:
    period = {
        column: fields["Survey_Period"][name] for column, name in _PERIOD_FIELDS.items()
    }
    return {PUBLISH_DATE_COL: fields["Date"], **period}


def _parse_survey_values(fields: Column) -> Column:
    integers = (
        _parse_json_integer(fields[name]).alias(column)
        for column, name in _INTEGER_FIELDS.items()
    )
    dates = (
        let(variant_to_text(field), as_date).alias(column)
        for column, field in _get_date_fields(fields).items()
    )
    percents = F.coalesce(fields["Results"], F.parse_json(F.lit("{}")))
    results = F.transform(
        F.map_entries(percents.try_cast("map<string,string>")),
        lambda result: F.struct(
            as_id(result["key"]).alias("party_id"),
            let(strip_sentinel(result["value"]), as_number).alias(PERCENT_COL),
        ),
    )
    return F.struct(*integers, *dates, results.alias("results"))


def _parse_json_integer(value: Column) -> Column:
    # The number 12.0 is rendered as "12", so only its type distinguishes it from an integer.
    may_be_integer = F.schema_of_variant(value).isin("BIGINT", "STRING")
    return F.when(may_be_integer, let(variant_to_text(value), as_integer))


def _get_survey_error(fields: Column, values: Column) -> Column:
    results = values["results"]
    dates = _get_date_fields(fields)
    required_fields = [
        *(fields[name] for name in _INTEGER_FIELDS.values()),
        *dates.values(),
    ]
    has_bad_result = F.exists(
        results,
        lambda result: result["party_id"].isNull() | result[PERCENT_COL].isNull(),
    )
    has_bad_date = any_of(
        values[column].isNull() & ~F.is_variant_null(field)
        for column, field in dates.items()
    )
    return (
        F.when(F.size(results) == 0, None)
        .when(results.isNull() | has_bad_result, "bad_results")
        .when(any_of(field.isNull() for field in required_fields), "missing_field")
        .when(
            any_of(values[column].isNull() for column in _INTEGER_FIELDS), "bad_integer"
        )
        .when(has_bad_date, "bad_date")
    )
