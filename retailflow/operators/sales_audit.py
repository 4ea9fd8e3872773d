"""Audit checks on unified sales: inactive periods, sale ID gaps, price outliers and sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.operators.joins import null_safe_equal, materialise_lookup
from retailflow.operators.ordering import compute_median_prices, find_sequence_gaps

SAMPLE_BUCKETS = 1024


def find_inactive_periods(sales: DataFrame) -> DataFrame:
    """Return the date gaps between a store's active days. The window runs over one row per day."""
    next_date = F.lead("sale_date").over(
        Window.partitionBy("store_id").orderBy("sale_date")
    )
    return (
        sales.select("store_id", "sale_date")
        .distinct()
        .withColumn("following", next_date)
        .where("datediff(following, sale_date) > 1")
        .selectExpr(
            "store_id",
            "date_add(sale_date, 1) AS gap_start",
            "date_sub(following, 1) AS gap_end",
            "datediff(following, sale_date) - 1 AS day_count",
        )
    )


def find_sale_id_gaps(sales: DataFrame) -> DataFrame:
    """Return the ranges of missing sale IDs for each store."""
    gap_size = F.try_add(F.try_subtract("gap_end", "gap_start"), F.lit(1))
    return find_sequence_gaps(sales, "store_name", "sale_id").withColumn(
        "missing_count", gap_size
    )


def find_price_outliers(
    sales: DataFrame, factor: int = 10, min_lines: int = 5
) -> DataFrame:
    """Return sales priced at least `factor` times above or below the product's median price."""
    product_key = ["product_name", "currency"]
    priced_sales = sales.where("product_name IS NOT NULL AND unit_price > 0")
    medians = (
        compute_median_prices(priced_sales, product_key)
        .where(F.col("line_count") >= min_lines)
        .selectExpr(*product_key, "median_price AS usual_price")
    )
    price = F.col("unit_price")
    median_price = F.col("usual_price")
    direction = F.when(price >= median_price * factor, "high").when(
        price * factor <= median_price, "low"
    )
    return (
        priced_sales.join(materialise_lookup(medians), product_key)
        .select("store_name", "sale_id", "sale_date", *product_key, price, median_price)
        .withColumn("direction", direction)
        .where("direction IS NOT NULL")
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample `size` rows uniformly from each stratum, adding stratum_rows and weight.

    Randomness comes from hashes of the values, so neither row order nor partitioning affects the
    sample. Rows are counted per hash bucket, draws are allocated to buckets by these counts,
    and only the rows of selected buckets are shuffled for sampling within each bucket.
    """
    bucket_key = [*strata, "bucket"]
    bucketed = df.withColumn(
        "bucket", F.pmod(F.xxhash64(*df.columns), F.lit(SAMPLE_BUCKETS))
    )
    bucket_counts = (
        bucketed.groupBy(*bucket_key)
        .count()
        .withColumn("stratum_rows", F.sum("count").over(Window.partitionBy(*strata)))
    )
    quotas = (
        _sample_without_replacement(bucket_counts, bucket_key, strata, size, seed)
        .groupBy(*bucket_key, "stratum_rows")
        .agg(F.count("*").alias("quota"))
    )
    candidates = (
        bucketed.alias("row")
        .join(
            materialise_lookup(quotas).alias("drawn"),
            null_safe_equal("row", "drawn", bucket_key),
        )
        .groupBy(*[f"row.{name}" for name in bucketed.columns], "stratum_rows", "quota")
        .count()
    )
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(size))
    other_columns = [name for name in df.columns if name not in strata]
    return (
        _sample_without_replacement(candidates, df.columns, bucket_key, size, seed)
        .where("draw_no <= quota")
        .select(*strata, "stratum_rows", weight.alias("weight"), *other_columns)
    )


def _sample_without_replacement(
    item_counts: DataFrame,
    id_columns: Sequence[str],
    group_columns: Sequence[str],
    size: int,
    seed: int,
) -> DataFrame:
    """Sample `size` items per group without replacement; each row represents `count` items.

    Every item gets an exponential arrival time and the earliest are selected. The k-th smallest
    of n such times exceeds the previous one by a new variate divided by n - k + 1. One variate per
    row therefore identifies the candidate rows, and at most `size` are generated for each of them.
    """

    def interarrival_time(draw_index: Column) -> Column:
        bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "ticket", draw_index.cast("bigint")), 12
        )
        return -F.log((bits + 0.5) / 2.0**52) / (F.col("count") - draw_index)

    def select_earliest(df: DataFrame, arrival_time: Column) -> DataFrame:
        draw_no = F.row_number().over(
            Window.partitionBy(*group_columns).orderBy("arrival")
        )
        ranked = df.withColumn("arrival", arrival_time).withColumn("draw_no", draw_no)
        return ranked.where(F.col("draw_no") <= size)

    hashed = item_counts.withColumn(
        "ticket", F.xxhash64(*id_columns, *map(F.isnull, id_columns))
    )
    draw_index = F.explode(F.sequence(F.lit(0), F.least("count", F.lit(size)) - 1))
    items = select_earliest(hashed, interarrival_time(F.lit(0))).withColumn(
        "taken", draw_index
    )
    candidate_window = Window.partitionBy(*group_columns, "draw_no").orderBy("taken")
    return select_earliest(
        items, F.sum(interarrival_time(F.col("taken"))).over(candidate_window)
    )
