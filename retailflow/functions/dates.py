"""Column expressions for calendar months, by which sales are partitioned and reported."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_month(date_col: Column | str = "sale_date") -> Column:
    """Format a date as yyyy-MM. Null dates return null."""
    return F.date_format(date_col, "yyyy-MM").alias("year_month")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index that is continuous across year boundaries."""
    return F.year(date_col) * 12 + F.month(date_col) - 1
