"""Column expressions shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Longer sequences are split into multiple words so that text without spaces can still be matched.
_WORD_PATTERN = r"[\p{L}\p{N}]{1,24}"


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def extract_words(text: Column) -> Column:
    """Extract lowercase alphanumeric words from the text."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once regardless of how `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as top-level columns."""
    temp_name = f"result_{uuid.uuid4().hex}"
    staged_df = df.withColumn(temp_name, struct_col)
    fields = staged_df.schema[temp_name].dataType.names
    return staged_df.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)
