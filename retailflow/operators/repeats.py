"""Detect already stored lines by comparing dictionary-encoded values instead of full strings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.operators.joins import max_broadcast_rows
from retailflow.operators.ordering import with_row_number
from retailflow.operators.sieve import BitmapFilter, build_sale_filter
from retailflow.runtime import run_concurrently

_DICTIONARY_COLUMNS = {
    "_labels": ["product_name", "category"],
    "_origin": [
        "currency",
        "city",
        "country",
        "ingested_at",
        "source_file",
        "store_id",
    ],
}
# A dictionary entry with up to _TEXT_BYTES of text is no larger than _ENTRY_WIDTH numeric values.
_TEXT_BYTES, _ENTRY_WIDTH = 400, 32
# Lossless: quantity needs 32 bits and a price in cents at most 35. They determine line_amount.
_PACKED_EXPRESSIONS = (
    "shiftleft(_labels, 32) + quantity",
    "shiftleft(_origin, 35) + bigint(unit_price * 100)",
)


def build_changed_key_filter(
    lines: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> BitmapFilter:
    """Build a filter of incoming keys, except stored keys whose rows on both sides are all equal.

    The comparison is exact because strings are dictionary-encoded rather than hashed. A row with
    a null, or with a string too rare or too long for the dictionary, counts as a change.
    """
    dictionary_builders = [
        partial(_build_encoding_dictionary, lines, code) for code in _DICTIONARY_COLUMNS
    ]
    dictionaries = run_concurrently(lines.sparkSession, *dictionary_builders)
    value_exprs = (
        _PACKED_EXPRESSIONS
        if "sale_date" in keys
        else (*_PACKED_EXPRESSIONS, "sale_date")
    )
    value_columns = [f"_value{index}" for index in range(len(value_exprs))]

    def encode_rows(df: DataFrame, side_flag: int) -> DataFrame:
        for columns, dictionary in zip(_DICTIONARY_COLUMNS.values(), dictionaries):
            df = df.join(dictionary.hint("broadcast"), columns, "left")
        return df.selectExpr(*keys, str(side_flag), *value_exprs).toDF(
            *keys, "_side", *value_columns
        )

    incoming_flag = 1
    stored_flag = 2
    unencoded_flag = 4
    is_encoded = " AND ".join(f"{name} IS NOT NULL" for name in value_columns)
    compared = (
        encode_rows(lines, incoming_flag)
        .union(encode_rows(stored, stored_flag))
        .groupBy(*keys)
        .agg(
            F.expr(f"bit_or(_side | if({is_encoded}, 0, {unencoded_flag})) AS seen"),
            F.expr(
                " AND ".join(f"min({name}) <=> max({name})" for name in value_columns)
            ).alias("equal"),
        )
    )
    is_unchanged = f"seen = {incoming_flag | stored_flag} AND equal"
    return build_sale_filter(
        compared.where(f"(seen & {incoming_flag}) != 0 AND NOT ({is_unchanged})")
    )


def _build_encoding_dictionary(lines: DataFrame, code: str) -> DataFrame:
    """Assign IDs to the most frequent values of the `code` columns, up to the broadcast limit."""
    columns = _DICTIONARY_COLUMNS[code]
    value_counts = lines.groupBy(*columns).count().dropna()
    eligible_values = value_counts.where(
        F.octet_length(F.concat_ws("", *columns)) <= _TEXT_BYTES
    )
    dictionary = with_row_number(
        eligible_values, [F.desc("count"), *columns], code
    ).drop("count")
    return dictionary.where(
        F.col(code) <= max_broadcast_rows(lines.sparkSession, _ENTRY_WIDTH)
    )
