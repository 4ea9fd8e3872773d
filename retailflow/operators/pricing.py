"""Product analytics: ABC classification, cross-store price comparison and price elasticity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.operators.kpis import revenue_by, totals_by
from retailflow.operators.ordering import compute_median_prices, with_running_sum

MIN_PRICE_VARIATION = 1e-6


def assign_abc_classes(
    fact: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify products with positive revenue by the revenue share of higher-ranked products."""
    product_revenue = revenue_by(fact.where("product_name IS NOT NULL"), "product_name")
    order_by = [F.desc("revenue_eur"), "product_name"]
    total = F.col("grand_total")
    scaled_preceding_revenue = F.expr(
        "cast(running_sum - revenue_eur AS decimal(32,2)) * 100"
    )
    abc_class = F.when(scaled_preceding_revenue < total * a_percent, "A").when(
        scaled_preceding_revenue < total * b_percent, "B"
    )
    return with_running_sum(
        product_revenue.where("revenue_eur > 0"), "revenue_eur", order_by
    ).select(
        "product_name",
        "revenue_eur",
        F.expr(
            "try_divide(double(running_sum), double(grand_total)) AS cumulative_share"
        ),
        abc_class.otherwise("C").alias("abc_class"),
    )


def pivot_prices_by_store(fact: DataFrame, store_ids: Sequence[str]) -> DataFrame:
    """Pivot yearly average euro prices by store, for products sold in at least two stores."""
    valid_sales = (
        fact.where(F.col("store_id").isin(list(store_ids)))
        .where("quantity > 0 AND amount_eur > 0")
        .dropna(subset=["product_name", "sale_date"])
        .withColumn("sale_year", F.year("sale_date"))
    )
    price_columns = {store_id: f"{store_id}_eur" for store_id in store_ids}
    prices = F.array_compact(F.array(*price_columns.values()))
    return (
        totals_by(valid_sales, "product_name", "sale_year", "store_id")
        .groupBy("product_name", "sale_year")
        .pivot("store_id", list(store_ids))
        .agg(F.expr("max(double(revenue_eur) / total_quantity)"))
        .withColumnsRenamed(price_columns)
        .where(F.size(prices) >= 2)
        .withColumn("price_ratio", F.array_max(prices) / F.array_min(prices))
    )


def estimate_price_elasticity(sales: DataFrame, min_lines: int = 3) -> DataFrame:
    """Estimate elasticity per category by regressing log monthly units on log median price.

    Each series (a product in a store) has its own fixed effect, so baseline differences between
    products do not affect the slope.
    """
    series_keys = ["product_name", "category", "store_name", "currency"]
    valid_sales = (
        sales.where("unit_price > 0 AND quantity > 0")
        .dropna(subset=[*series_keys, "sale_date"])
        .withColumn("month", F.trunc("sale_date", "month"))
    )
    price_variation = F.sum("sxx")
    slope = F.when(
        price_variation >= MIN_PRICE_VARIATION, F.sum("sxy") / price_variation
    )
    return (
        compute_median_prices(valid_sales, [*series_keys, "month"])
        .where(F.col("line_count") >= min_lines)
        .withColumns({"x": F.ln("median_price"), "y": F.ln("total_quantity")})
        .groupBy(*series_keys)
        .agg(
            F.count("*").alias("months"),
            F.regr_sxx("y", "x").alias("sxx"),
            F.regr_sxy("y", "x").alias("sxy"),
        )
        .where("months > 1")
        .groupBy("category")
        .agg(
            F.count("*").alias("series_count"),
            F.sum("months").alias("observation_count"),
            slope.alias("elasticity"),
        )
    )
