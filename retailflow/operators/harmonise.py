"""Normalisation of store-specific raw tables into typed sale lines with a common schema."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.functions import notation, parsing
from retailflow.functions.money import line_amount
from retailflow.schemas import RECORD
from retailflow.settings import Store

Feeds = Mapping[Store, DataFrame]


def union_feeds(feeds: Feeds) -> DataFrame:
    """Union the unparsed feeds under common column names, adding each store's metadata."""
    return reduce(
        DataFrame.unionByName, (_standardise(*feed) for feed in feeds.items())
    )


def _standardise(store: Store, feed: DataFrame) -> DataFrame:
    store_metadata = {
        "store_id": store.store_id,
        "store_name": store.name,
        "city": store.city,
        "country": store.country,
        "currency": store.currency,
        "needs_translation": store.dialect.needs_translation,
    }
    lineage = ("ingested_at", "source_file")
    renamed = feed.select(*store.dialect.columns, *lineage).toDF(
        *RECORD.names, *lineage
    )
    return renamed.withColumns(
        {name: F.lit(value) for name, value in store_metadata.items()}
    )


def _parse_fields() -> dict[str, Column]:
    return {
        "sale_date": parsing.read_date(F.col("sale_date")),
        "unit_price": parsing.read_price(F.col("unit_price")),
        "quantity": parsing.read_int(F.col("quantity")),
    }


def with_notation_repaired(
    store: Store, feed: DataFrame, is_eligible: Column
) -> DataFrame:
    """Convert raw values to standard notation if they parse only in the store's local notation.

    Only rows matching `is_eligible` are changed, and each field is repaired independently.
    """
    return feed.withColumns(
        {
            name: F.coalesce(F.when(is_eligible, repaired), name)
            for name, repaired in _build_repair_expressions(store).items()
        }
    )


def is_repairable(store: Store) -> Column:
    """Return whether `with_notation_repaired` can repair at least one field of a raw row."""
    return F.coalesce(*_build_repair_expressions(store).values()).isNotNull()


def _build_repair_expressions(store: Store) -> dict[str, Column]:
    """Map the date, price and quantity columns to their repaired text, or null if not repaired."""
    _, date_column, _, _, price_column, quantity_column = store.dialect.columns
    converters = {
        date_column: (parsing.read_date, notation.standard_date),
        price_column: (parsing.read_price, notation.standard_price),
        quantity_column: (parsing.read_int, notation.standard_quantity),
    }
    repairs = {}
    for name, (parse, standardise) in converters.items():
        text = standardise(F.col(name), store.notation)
        repairs[name] = F.when(
            parse(F.col(name)).isNull() & parse(text).isNotNull(), text
        )
    return repairs


def harmonise(raw: DataFrame) -> DataFrame:
    """Parse the output of `union_feeds` and add line_amount. Unparseable values become null."""
    return raw.withColumns(_parse_fields()).withColumn("line_amount", line_amount())


def split_valid_invalid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the input into parsed valid rows and unparsed invalid rows with a `reasons` column.

    A row is invalid if its sale ID, date, price or quantity is missing or cannot be parsed.
    """
    fields = _parse_fields()
    # Use explode to parse only once; a projection would be re-evaluated for each filter on it.
    parsed_struct = F.struct(*(value.alias(name) for name, value in fields.items()))
    parsed_rows = raw.withColumn("_typed", F.explode(F.array(parsed_struct)))
    typed_columns = {name: F.col("_typed")[name] for name in fields}
    errors = [F.when(F.isnull("sale_id"), "sale_id:missing")]
    for name, value in typed_columns.items():
        is_missing = parsing.is_missing(F.col(name))
        reason = F.when(is_missing, f"{name}:missing").otherwise(f"{name}:unreadable")
        errors.append(F.when(value.isNull(), reason))
    is_valid = F.coalesce(*errors).isNull()
    valid_rows = (
        parsed_rows.where(is_valid)
        .withColumns(typed_columns)
        .withColumn("line_amount", line_amount())
    )
    invalid_rows = parsed_rows.where(~is_valid).withColumn(
        "reasons", F.concat_ws(",", *errors)
    )
    return valid_rows.drop("_typed"), invalid_rows.drop("_typed")
