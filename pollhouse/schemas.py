"""Explicit schemas for every table. The library never uses schema inference."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PERCENT_COL = "survey_result_by_percent"
PUBLISH_DATE_COL = "survey_publish_date"
START_DATE_COL = "survey_start_date"
END_DATE_COL = "survey_end_date"
SAMPLE_SIZE_COL = "total_surveyees"

# Natural key of the fact table. Rows with the same key are duplicates.
RESULT_KEY = ["survey_id", "party_id"]

# Sort key that orders deliveries from oldest to newest.
DELIVERY_ORDER = ["landed_at", "file_id"]

# The party id under which a survey reports all remaining parties together.
OTHER_PARTIES_ID = 0

NATIONAL_SHORTCUT = "Union"

# Possible string attributes of a dimension member. The source JSON capitalizes these field names.
MEMBER_ATTRIBUTES = ("name", "shortcut", "election")


def build_schema(*fields: StructField, **column_types: DataType) -> StructType:
    """Build a schema from `fields`, followed by one nullable column per keyword argument."""
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in column_types.items())]
    )


@dataclass(frozen=True)
class Dimension:
    """A dimension table with an id and string attributes, each prefixed with the member type."""

    name: str
    member: str
    texts: tuple[str, ...]

    @property
    def key(self) -> str:
        return self.column("id")

    def column(self, attribute: str) -> str:
        return f"{self.member}_{attribute}"

    @property
    def schema(self) -> StructType:
        attribute_types = {
            self.column(attribute): StringType() for attribute in self.texts
        }
        return build_schema(StructField(self.key, LongType()), **attribute_types)


DIMENSIONS = {
    dimension.name: dimension
    for dimension in (
        Dimension("parliaments", "parliament", ("name", "shortcut", "election")),
        Dimension("institutes", "institute", ("name",)),
        Dimension("taskers", "tasker", ("name",)),
        Dimension("methods", "method", ("name",)),
        Dimension("parties", "party", ("name", "shortcut")),
    )
}

SURVEYS_SCHEMA = build_schema(
    survey_id=LongType(),
    party_id=LongType(),
    institute_id=LongType(),
    parliament_id=LongType(),
    method_id=LongType(),
    tasker_id=LongType(),
    survey_result_by_percent=DoubleType(),
    survey_publish_date=DateType(),
    survey_start_date=DateType(),
    survey_end_date=DateType(),
    total_surveyees=LongType(),
)

# Survey-level columns, repeated on every fact row of a survey.
SURVEY_HEADER_COLUMNS = [
    name for name in SURVEYS_SCHEMA.names if name not in (*RESULT_KEY, PERCENT_COL)
]

TRUSTED_TABLES = {
    **{name: dimension.schema for name, dimension in DIMENSIONS.items()},
    "surveys": SURVEYS_SCHEMA,
}

# All source entities. "database" is delivery metadata and is only stored in the landing zone.
ENTITIES = ("database", *TRUSTED_TABLES)


def get_tables_for_entities(entities: Iterable[str]) -> list[str]:
    """Return the trusted table names that match `entities`, ignoring case."""
    entity_names = {entity.lower() for entity in entities}
    return [name for name in TRUSTED_TABLES if name in entity_names]


API_SNAPSHOTS_SCHEMA = build_schema(
    snapshot_id=LongType(), fetched_at=TimestampType(), body=StringType()
)

LANDING_FILES_SCHEMA = build_schema(
    file_id=LongType(),
    fetch_id=LongType(),
    entity=StringType(),
    landed_at=TimestampType(),
    body=StringType(),
)

TRUSTED_CSV_SCHEMA = build_schema(
    csv_id=LongType(), table_name=StringType(), body=StringType()
)

ENRICHED_SCHEMA = build_schema(
    SURVEYS_SCHEMA["party_id"],
    SURVEYS_SCHEMA["parliament_id"],
    *(
        field
        for field in SURVEYS_SCHEMA
        if field.name not in ("party_id", "parliament_id")
    ),
    *TRUSTED_TABLES["parliaments"].fields[1:],
    *TRUSTED_TABLES["parties"].fields[1:],
)

REPORT_SCHEMA = build_schema(
    *(
        SURVEYS_SCHEMA[name]
        for name in (PERCENT_COL, PUBLISH_DATE_COL, START_DATE_COL, END_DATE_COL)
    ),
    total_surveyees=IntegerType(),
    party_name=StringType(),
    party_shortcut=StringType(),
    parliament_shortcut=StringType(),
)

ELECTION_RESULTS_SCHEMA = build_schema(
    parliament_id=LongType(),
    election_date=DateType(),
    party_id=LongType(),
    official_percent=DoubleType(),
)

INPUT_TABLES = {
    **TRUSTED_TABLES,
    "api_snapshots": API_SNAPSHOTS_SCHEMA,
    "landing_files": LANDING_FILES_SCHEMA,
    "trusted_csv": TRUSTED_CSV_SCHEMA,
    "election_results": ELECTION_RESULTS_SCHEMA,
}
