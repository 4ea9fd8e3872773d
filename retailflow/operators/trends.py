"""Revenue over time and across dimensions.

Everything here aggregates first, so windows run over days or months and never over sales.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.dates import month_index, year_month
from retailflow.functions.money import sum_euros, zero_if_null
from retailflow.operators.kpis import revenue_by, totals_by
from retailflow.schemas import EURO_TOTAL


def revenue_cube(fact: DataFrame) -> DataFrame:
    """Aggregate a cube over country, category and month; total_level is the grouping ID.

    Sales are pre-aggregated per product, so only those totals expand into the eight grouping sets.
    """
    dimensions = ("country", "category", "year_month")
    measures = {
        "line_count": F.sum("line_count"),
        "product_count": F.count_distinct("product_name"),
        "total_quantity": F.sum("total_quantity"),
        "revenue_eur": sum_euros("revenue_eur"),
    }
    level = F.grouping_id().cast("int").alias("total_level")
    return (
        totals_by(fact, *dimensions, "product_name")
        .cube(*dimensions)
        .agg(level, *[measure.alias(name) for name, measure in measures.items()])
        .select("total_level", *dimensions, *measures)
    )


def monthly_growth(fact: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year growth and year-to-date revenue per store."""
    dated_sales = fact.where("sale_date IS NOT NULL").withColumn(
        "month", F.trunc("sale_date", "month")
    )
    month_window = Window.partitionBy("store_name").orderBy(month_index("month"))
    ytd_window = Window.partitionBy("store_name", F.year("month")).orderBy("month")

    def growth_rate(months_back: int) -> Column:
        base = F.max("revenue_eur").over(
            month_window.rangeBetween(-months_back, -months_back)
        )
        return F.try_divide(
            (F.col("revenue_eur") - base).cast("double"), base.cast("double")
        )

    return revenue_by(dated_sales, "store_name", "month").select(
        "store_name",
        year_month("month"),
        "revenue_eur",
        growth_rate(1).alias("month_growth"),
        growth_rate(12).alias("year_growth"),
        F.sum("revenue_eur")
        .over(ytd_window)
        .cast(EURO_TOTAL)
        .alias("year_to_date_eur"),
    )


def fill_calendar(daily_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the days that are missing between a group's sale_dates, with zero for each measure."""
    next_date = F.lead("sale_date").over(Window.partitionBy(*keys).orderBy("sale_date"))
    measures = [
        name for name in daily_totals.columns if name not in (*keys, "sale_date")
    ]
    return (
        daily_totals.withColumn(
            "until", F.coalesce(F.date_sub(next_date, 1), "sale_date")
        )
        .withColumn("ahead", F.expr("explode(sequence(0, datediff(until, sale_date)))"))
        .selectExpr(
            *keys,
            "date_add(sale_date, ahead) AS sale_date",
            *[f"if(ahead = 0, coalesce({name}, 0), 0) AS {name}" for name in measures],
        )
    )


def daily_trend(fact: DataFrame) -> DataFrame:
    """Return each store's gap-filled daily revenue, with trailing 7-day and 28-day sums."""
    daily_totals = totals_by(
        fact.where("sale_date IS NOT NULL"), "store_name", "sale_date"
    )
    day_window = Window.partitionBy("store_name").orderBy("sale_date")
    trailing_sums = {
        f"revenue_{days}d_eur": F.sum("revenue_eur").over(
            day_window.rowsBetween(1 - days, 0)
        )
        for days in (7, 28)
    }
    filled = fill_calendar(daily_totals.drop("total_quantity"), ["store_name"])
    return filled.withColumns(
        {name: zero_if_null(total) for name, total in trailing_sums.items()}
    )


def price_volume_bridge(fact: DataFrame) -> DataFrame:
    """Split each store's yearly change in revenue into volume, price, new and lost products.

    Each product-year is used twice: as the current year (r1, q1) and the next year's base (r0, q0).
    """
    valid_sales = fact.where("quantity > 0").dropna(
        subset=["product_name", "sale_date", "amount_eur"]
    )
    product_key = ("store_name", "product_name")
    year_pairs = (
        totals_by(
            valid_sales.withColumn("year", F.year("sale_date")), *product_key, "year"
        )
        .withColumn("ahead", F.explode(F.lit([0, 1])))
        .groupBy(*product_key, F.expr("year + ahead AS sale_year"))
        .agg(
            F.expr("max(revenue_eur) FILTER (WHERE ahead = 0) AS r1"),
            F.expr("max(total_quantity) FILTER (WHERE ahead = 0) AS q1"),
            F.expr("max(revenue_eur) FILTER (WHERE ahead = 1) AS r0"),
            F.expr("max(total_quantity) FILTER (WHERE ahead = 1) AS q0"),
        )
    )
    return (
        year_pairs.groupBy("store_name", "sale_year")
        .agg(
            (F.sum("r1") - F.sum("r0")).cast(EURO_TOTAL).alias("change_eur"),
            F.expr("coalesce(sum((q1 - q0) * double(r0) / q0), 0) AS volume_eur"),
            F.expr(
                "coalesce(sum((double(r1) / q1 - double(r0) / q0) * q1), 0) AS price_eur"
            ),
            zero_if_null(F.expr("sum(r1) FILTER (WHERE q0 IS NULL)")).alias("new_eur"),
            zero_if_null(F.expr("sum(r0) FILTER (WHERE q1 IS NULL)")).alias("lost_eur"),
        )
        .where("change_eur IS NOT NULL")
    )
