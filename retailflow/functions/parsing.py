"""Parse point-of-sale export strings into typed values. Invalid input yields null, never an error.

Spark's casts are too permissive for this data (`1e3`, `2024-3`, full-width digits), so each cast
is guarded by a regex. Leading and trailing whitespace is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from retailflow.schemas import DATE, INT, LONG, PRICE

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
BLANK_PATTERN = r"\A\s*+\z"
INTEGER_PATTERN = r"\A\s*+[+-]?[0-9]++\s*+\z"
DECIMAL_PATTERN = r"\A\s*+[+-]?[0-9]++(?:\.[0-9]++)?\s*+\z"
DATE_ONLY_PATTERN = rf"\A\s*+{_DATE_PATTERN}\s*+\z"
DATE_OPTIONAL_TIME_PATTERN = rf"\A\s*+{_DATE_PATTERN}(?:[ T]|\s*+\z)"


def _read(text: Column, pattern: str, data_type: DataType) -> Column:
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def is_missing(text: Column) -> Column:
    """Check whether the value is null, empty or only whitespace."""
    return text.isNull() | text.rlike(BLANK_PATTERN)


def read_long(text: Column) -> Column:
    """Parse a 64-bit integer."""
    return _read(text, INTEGER_PATTERN, LONG)


def read_int(text: Column) -> Column:
    """Parse a 32-bit integer."""
    return _read(text, INTEGER_PATTERN, INT)


def read_price(text: Column) -> Column:
    """Parse a price with `.` as the decimal separator, rounding half away from zero to cents."""
    return _read(text, DECIMAL_PATTERN, PRICE)


def read_date(text: Column, allow_time: bool = True) -> Column:
    """Parse a valid yyyy-MM-dd date. With `allow_time`, anything after a space or T is ignored."""
    return _read(
        text, DATE_OPTIONAL_TIME_PATTERN if allow_time else DATE_ONLY_PATTERN, DATE
    )
