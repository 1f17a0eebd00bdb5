"""Tables stored as folders of standard CSV files: UTF-8, a header row, quotes escaped by doubling.

Nulls and empty strings are both written as empty fields and read back as null. All other strings
round-trip exactly, including leading and trailing whitespace and values such as NA.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable on read, so cap the number of records per file.
_RECORDS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite `folder` with `df` as CSV and return the stored table."""
    writer = df.write.mode("overwrite").options(**_CSV_OPTIONS)
    writer.options(emptyValue="", maxRecordsPerFile=_RECORDS_PER_FILE).csv(folder)
    return read_csv(df.sparkSession, folder, df.schema)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a table written by `write_csv`. A malformed record fails the job."""
    has_string_columns = any(field.dataType == StringType() for field in schema)
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.options(multiLine=has_string_columns, mode="FAILFAST").csv(folder)
