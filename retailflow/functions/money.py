"""Monetary amounts and currency conversion using exact decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailflow.schemas import EURO_TOTAL, EUROS, RATE
from retailflow.settings import Rates


def line_amount() -> Column:
    """Compute unit price times quantity in the store's currency. Negative for returned items."""
    return F.col("unit_price") * F.col("quantity")


def get_euro_rate(rates: Rates) -> Column:
    """Return the configured exchange rate for the row's currency, or null if there is none.

    Rates are inlined as literals to avoid a join.
    """
    currency = F.col("currency")
    rate_exprs = [F.when(currency == code, F.lit(rate)) for code, rate in rates.items()]
    return F.coalesce(*rate_exprs, F.lit(None)).cast(RATE)


def convert_to_euros(amount: Column, rate: Column) -> Column:
    """Convert to euros, rounding the exact product half away from zero to cents.

    Returns null on overflow.
    """
    return (amount * rate).try_cast(EUROS)


def sum_euros(amount: Column | str) -> Column:
    """Sum euro amounts, returning null if there are no non-null values."""
    return F.sum(amount).cast(EURO_TOTAL)


def zero_if_null(total: Column) -> Column:
    """Replace a null euro total with zero."""
    return F.coalesce(total, F.lit(0)).cast(EURO_TOTAL)
