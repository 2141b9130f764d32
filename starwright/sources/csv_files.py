"""Lossless CSV I/O that preserves whitespace, quotes and line breaks, and distinguishes nulls from empty strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Nulls are written as empty fields and empty strings as "". The reader conflates the two unless nullValue
# is overridden, so it is set to Unicode noncharacters, which do not occur in real text.
_UNUSED_NULL_MARKER = chr(0xFDD0) * 4


def write_csv(df: DataFrame, path: str) -> None:
    """Write RFC 4180 CSV files with a header to a new directory."""
    df.write.options(**_CSV_OPTIONS, **_PRESERVE_WHITESPACE_OPTIONS).csv(path)


def read_text_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read every field as a string; fail if a header or record does not match the declared ``columns``."""
    strict_options = {
        "multiLine": "true",
        "mode": "FAILFAST",
        "enforceSchema": "false",
        "nullValue": _UNUSED_NULL_MARKER,
    }
    schema = ", ".join(f"`{name}` string" for name in columns)
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **_PRESERVE_WHITESPACE_OPTIONS, **strict_options)
        .csv(path)
    )
