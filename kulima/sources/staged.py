"""Delimited-text handoff between the cleaning and the delivery steps.

Cleaned answers are staged as CSV with a header and read back with an
explicit schema.  The options make the round trip exact: values are quoted
when they need it and quotes are doubled (RFC 4180), white space is kept,
records may span lines, an empty string is written as "" and NULL as nothing,
so phone
numbers keep leading zeros and '+', and free text keeps commas, quotes, new
lines and Unicode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
    # Timestamps keep their microseconds and zone; dates stay ISO.
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}

# On reading, an unquoted empty field is NULL and a quoted one ("") the empty
# string.  The parser reports an unquoted empty field as its null marker, so
# the marker is a NUL character, which survey text does not contain.
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "emptyValue": "", "nullValue": "\u0000"}


def write_staged(df: DataFrame, path: str) -> None:
    """Write `df` as staged delimited text files into the folder `path`."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_staged(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read staged text back with `schema`; nothing is inferred."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
