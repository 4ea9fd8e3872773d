"""Column expressions for single CSV lines (comma-delimited, with quotes escaped by doubling)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailflow.schemas import TEXT, schema

CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Some point-of-sale systems write a BOM before the header.
BYTE_ORDER_MARK = "\ufeff"
_FIELD_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'


def has_content(line: Column) -> Column:
    """Check that the line is not null, empty or only spaces."""
    return line.isNotNull() & (F.ltrim(line) != "")


def is_header(line: Column, column_names: Sequence[str]) -> Column:
    """Check whether the line is exactly these column names in order, with an optional BOM."""
    return line.isin(",".join(column_names), BYTE_ORDER_MARK + ",".join(column_names))


def parse_header(line: Column) -> Column:
    """Split a header line into column names, stripping any leading BOM."""
    return F.split(F.regexp_replace(line, rf"\A{BYTE_ORDER_MARK}", ""), ",")


def parse_record(line: Column, column_names: Sequence[str]) -> Column:
    """Parse a line into a struct of raw strings. Empty fields become null."""
    return F.from_csv(
        line, schema(**dict.fromkeys(column_names, TEXT)).toDDL(), CSV_OPTIONS
    )


def split_fields(line: Column) -> Column:
    """Split a line with any number of fields, preserving their quotes."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA)
    )
    return F.when(line.contains('"'), raw_fields).otherwise(F.split(line, ","))


def field_count(line: Column) -> Column:
    """Count the fields in a line, including a trailing empty field."""
    comma_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    return F.when(line.contains('"'), F.size(split_fields(line))).otherwise(
        comma_count + 1
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field from `split_fields`. Empty fields become null."""
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(
        F.when(field.rlike(r'(?s)\A".*"\z'), unescaped).otherwise(field), F.lit("")
    )
