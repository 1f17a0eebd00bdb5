"""Parse CSV text stored in a column, where Spark's file reader cannot be used.

Commas separate fields and line feeds separate records, except inside double quotes. The patterns
use possessive quantifiers, so they take linear time and constant stack for any field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_RECORD_PATTERN = r'(?:[^"\n]++|"[^"]*+"?)++'
_FIELD_PATTERN = r'((?:[^",]++|"[^"]*+")*+),'


def split_csv_records(content: Column) -> Column:
    """Split CSV content into records, skipping the header and empty lines."""
    records = F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 0)
    return F.filter(records, lambda _, index: index > 0)


def csv_fields(record: Column) -> Column:
    """Split a CSV record into fields and unquote them."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G{_FIELD_PATTERN}"), 1
    )
    unquoted_fields = F.transform(raw_fields, _unquote)
    return F.when(record.contains('"'), unquoted_fields).otherwise(F.split(record, ","))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )
