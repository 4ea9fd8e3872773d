"""Euro conversion and sales KPIs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.dates import year_month
from retailflow.functions.money import (
    get_euro_rate,
    sum_euros,
    convert_to_euros,
    zero_if_null,
)
from retailflow.operators.joins import null_safe_equal
from retailflow.operators.ordering import with_row_number
from retailflow.settings import Rates

AGGREGATE_COLUMNS = (
    "line_count",
    "quantity_sum",
    "quantity_count",
    "revenue_sum",
    "revenue_count",
)


def to_fact(sales: DataFrame, rates: Rates) -> DataFrame:
    """Add rate_eur, amount_eur and year_month. Sales with no exchange rate are kept."""
    fact = sales.withColumn("rate_eur", get_euro_rate(rates)).withColumn(
        "amount_eur", convert_to_euros(F.col("line_amount"), F.col("rate_eur"))
    )
    return fact if "year_month" in sales.columns else fact.select("*", year_month())


def revenue_by(fact: DataFrame, *keys: str) -> DataFrame:
    """Return revenue_eur per group, or null if no sale in the group has a euro amount."""
    return fact.groupBy(*keys).agg(sum_euros("amount_eur").alias("revenue_eur"))


def totals_by(fact: DataFrame, *keys: str) -> DataFrame:
    """Return line_count, total_quantity and revenue_eur per group."""
    return fact.groupBy(*keys).agg(
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("total_quantity"),
        sum_euros("amount_eur").alias("revenue_eur"),
    )


def rank_products(totals: DataFrame, measure: str) -> DataFrame:
    """Assign rank_no to all products by `measure` descending, nulls last, breaking ties by name."""
    order_by = [F.desc_nulls_last(measure), F.asc_nulls_last("product_name")]
    return with_row_number(totals.select("product_name", measure), order_by, "rank_no")


def get_top_products(
    totals: DataFrame, size: int, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `size` products per group, ranked separately by revenue and by quantity.

    Each task keeps only its local top rows before the shuffle.
    """
    scores = F.expr("explode(map('revenue', revenue_eur, 'quantity', total_quantity))")
    rank_window = Window.partitionBy(*partition_by, "ranked_by").orderBy(
        F.desc("score"), "product_name"
    )
    return (
        totals.select("*", scores.alias("ranked_by", "score"))
        .where("score IS NOT NULL AND product_name IS NOT NULL")
        .withColumn("rank_no", F.row_number().over(rank_window))
        .where(F.col("rank_no") <= size)
        .select(
            *partition_by,
            "ranked_by",
            "rank_no",
            "product_name",
            "revenue_eur",
            "total_quantity",
        )
    )


def compute_partial_aggregates(fact: DataFrame, *keys: str) -> DataFrame:
    """Compute additive partial aggregates per group for incremental updates.

    If `fact` is a change feed, preimages and deletes are subtracted. Each sum carries a count of
    non-null values to distinguish an empty sum (null) from one that cancels out (zero).
    """
    is_change_feed = "change_type" in fact.columns
    is_retraction = (
        "change_type IN ('update_preimage', 'delete')" if is_change_feed else "false"
    )
    terms = (
        "1",
        "bigint(quantity)",
        "int(quantity IS NOT NULL)",
        "amount_eur",
        "int(amount_eur IS NOT NULL)",
    )
    sums = [
        f"sum(if({is_retraction}, -{term}, {term})) AS {name}"
        for term, name in zip(terms, AGGREGATE_COLUMNS)
    ]
    return fact.groupBy(*keys).agg(*map(F.expr, sums))


def merge_partial_aggregates(partials: DataFrame, *keys: str) -> DataFrame:
    """Merge partial aggregates into one row per group, dropping groups with a zero line count."""
    sums = [
        F.sum(name).cast(partials.schema[name].dataType).alias(name)
        for name in AGGREGATE_COLUMNS
    ]
    return partials.groupBy(*keys).agg(*sums).where("line_count != 0")


def finalise_aggregates(partials: DataFrame) -> DataFrame:
    """Convert partial aggregates to the totals that `totals_by` would return."""
    return partials.where("line_count > 0").selectExpr(
        *[name for name in partials.columns if name not in AGGREGATE_COLUMNS],
        "line_count",
        "if(quantity_count > 0, quantity_sum, NULL) AS total_quantity",
        "if(revenue_count > 0, revenue_sum, NULL) AS revenue_eur",
    )


def summarise_change_feed(fact_changes: DataFrame, *keys: str) -> DataFrame:
    """Return insert and update counts per group, with the net euro amount of each."""
    is_insert = F.col("change_type") == "insert"
    sign = F.when(F.col("change_type") == "update_preimage", -1).otherwise(1)
    return fact_changes.groupBy(*keys).agg(
        F.count_if(is_insert).alias("inserted_rows"),
        F.count_if(F.col("change_type") == "update_postimage").alias("updated_rows"),
        zero_if_null(F.sum(F.when(is_insert, F.col("amount_eur")))).alias(
            "inserted_eur"
        ),
        zero_if_null(F.sum(F.when(~is_insert, sign * F.col("amount_eur")))).alias(
            "corrected_eur"
        ),
    )


def summarise_unconverted_sales(fact: DataFrame, rates: Rates) -> DataFrame:
    """Return line counts and local amounts excluded from euro revenue due to a missing rate."""
    return (
        fact.where(~F.col("currency").isin(list(rates)))
        .groupBy("currency", "store_name", "year_month")
        .agg(
            F.count("*").alias("line_count"), F.sum("line_amount").alias("local_amount")
        )
    )


def compare_totals(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join two `totals_by` results over the same lines and compute the revenue difference."""
    old_revenue = F.col("before.revenue_eur")
    new_revenue = F.col("after.revenue_eur")
    joined = before.alias("before").join(
        after.alias("after"), null_safe_equal("before", "after", keys)
    )
    return joined.select(
        *[f"after.{key}" for key in keys],
        "after.line_count",
        old_revenue.alias("old_eur"),
        new_revenue.alias("new_eur"),
        zero_if_null(zero_if_null(new_revenue) - zero_if_null(old_revenue)).alias(
            "difference_eur"
        ),
    )
