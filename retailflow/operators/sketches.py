"""Single-pass approximate aggregations that shuffle fixed-size sketches instead of raw values."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.schemas import EUROS

# 2^14 registers give a standard error of 0.8%.
HLL_BITS = 14
# A quantile's rank error is at most the number of values divided by this.
QUANTILE_ACCURACY = 5000
QUANTILES = {"p50_eur": 0.5, "p90_eur": 0.9, "p99_eur": 0.99}
# With this many counters, a count is off by at most 0.035% of the store's lines.
TRACKED_PRODUCTS = 10_000
RELATIVE_COUNT_ERROR = 3.5 / TRACKED_PRODUCTS
_MANTISSA = 2**52


def distinct_counts(sales: DataFrame) -> DataFrame:
    """Estimate distinct sale IDs and products per store by month, by year and for all time.

    Sketches are built per month only; longer periods are unions of them.
    """

    def build_sketch(name: str) -> Column:
        return F.hll_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), HLL_BITS
        ).alias(name)

    def estimate_distinct(name: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(name))

    periods = "explode(array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all'))"
    return (
        sales.groupBy("store_name", F.trunc("sale_date", "month").alias("month"))
        .agg(
            F.count("*").alias("lines"),
            build_sketch("sale_id"),
            build_sketch("product_name"),
        )
        .withColumn("period_name", F.expr(periods))
        .where("period_name IS NOT NULL")
        .groupBy("store_name", "period_name")
        .agg(
            F.sum("lines").alias("line_count"),
            estimate_distinct("sale_id").alias("sale_count"),
            estimate_distinct("product_name").alias("product_count"),
        )
    )


def amount_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile sale amounts in euros per store and month."""
    amount = _encode_amount(F.col("amount_eur"))
    quantiles = F.percentile_approx(amount, list(QUANTILES.values()), QUANTILE_ACCURACY)
    quantile_columns = [
        _decode_amount(F.col("quantiles")[i]).alias(name)
        for i, name in enumerate(QUANTILES)
    ]
    return (
        fact.groupBy("store_name", "year_month")
        .agg(F.count("amount_eur").alias("line_count"), quantiles.alias("quantiles"))
        .where("line_count > 0")
        .select("store_name", "year_month", "line_count", *quantile_columns)
    )


def _encode_amount(amount: Column) -> Column:
    """Encode an amount as an order-preserving double that, unlike a cast, keeps all 18 digits.

    The quantile sketch holds only doubles. Bits that overflow the mantissa go into the exponent.
    """
    cents = (amount * 100).cast("bigint")
    return (_MANTISSA + F.pmod(cents, F.lit(_MANTISSA))) * F.pow(
        4, F.shiftright(cents, 52)
    )


def _decode_amount(encoded: Column) -> Column:
    high_bits = F.floor(F.log(4.0, encoded / _MANTISSA) + 0.25)
    cents = (high_bits - 1) * _MANTISSA + (encoded / F.pow(4, high_bits)).cast("bigint")
    return (cents * Decimal("0.01")).cast(EUROS)


def frequent_products(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all products with at least `min_share` of a store's lines, and maybe some just below."""
    threshold = min_share - RELATIVE_COUNT_ERROR
    if threshold < RELATIVE_COUNT_ERROR:
        raise ValueError(
            f"a share below {2 * RELATIVE_COUNT_ERROR} is within the sketch's error"
        )
    max_items = int(1 / (threshold - RELATIVE_COUNT_ERROR / 2))
    top_k = F.expr(
        f"approx_top_k(product_name, {max_items}, {TRACKED_PRODUCTS}) AS top"
    )
    return (
        sales.where("product_name IS NOT NULL")
        .groupBy("store_name")
        .agg(F.count("*").alias("store_lines"), top_k)
        .select("store_name", "store_lines", F.inline("top"))
        .where(F.col("count") >= F.col("store_lines") * threshold)
        .selectExpr(
            "store_name",
            "item AS product_name",
            "store_lines",
            "count AS estimated_lines",
        )
    )
