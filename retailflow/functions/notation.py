"""Normalise values from a store's locale format. Non-matching text is left unchanged."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailflow.settings import LocaleFormat


def standard_date(text: Column, notation: LocaleFormat) -> Column:
    """Normalise a locale-formatted date to yyyy-MM-dd, preserving any trailing text."""
    date_pattern = re.sub(
        "yyyy|MM|dd",
        lambda match: f"(?<{match[0]}>[0-9]{{{len(match[0])}}})",
        re.escape(notation.date_format),
    )
    return F.regexp_replace(text, rf"\A\s*+{date_pattern}", "${yyyy}-${MM}-${dd}")


def standard_price(text: Column, notation: LocaleFormat) -> Column:
    """Strip a price's prefix and suffix and normalise its decimal separator to a point."""
    prefix, separator, suffix = map(
        re.escape, (notation.price_prefix, notation.decimal_mark, notation.price_suffix)
    )
    number = F.regexp_extract(
        text, rf"\A\s*+{prefix}([+-]?\d++(?:{separator}\d++)?){suffix}\s*+\z", 1
    )
    normalised = F.replace(number, F.lit(notation.decimal_mark), F.lit("."))
    return F.when(number != "", normalised).otherwise(text)


def standard_quantity(text: Column, notation: LocaleFormat) -> Column:
    """Convert a quantity's locale-specific digits to ASCII."""
    return F.translate(text, notation.quantity_digits, string.digits)
