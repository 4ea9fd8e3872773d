"""Anomaly detection on each store's daily revenue and line count.

Sales are aggregated by day first, so every window is bounded by the number of calendar days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.operators.trends import fill_calendar

# Converts median absolute deviation (MAD) to standard deviation for normally distributed data.
MAD_TO_SIGMA = 1.4826
MIN_DAILY_SPREAD = 0.02


def detect_anomalous_days(sales: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return days when a store's revenue is at least `threshold` robust deviations from baseline.

    Revenue is in the store's local currency, so stores without a euro exchange rate are covered.
    The line count is modelled in the same way and distinguishes the causes: `no_sales` and
    `few_sales` suggest a closure or a missing file, `many_sales` a traffic spike or a duplicate
    file, and `odd_amounts` incorrect prices or returns on a day of normal traffic.
    """
    store_keys = ["store_name", "currency"]
    daily_sales = (
        sales.where("sale_date IS NOT NULL")
        .groupBy(*store_keys, "sale_date")
        .agg(F.count("*").alias("line_count"), F.sum("line_amount").alias("revenue"))
    )
    scored = fill_calendar(daily_sales, store_keys)
    for metric in ("line_count", "revenue"):
        scored = _with_baseline(scored, store_keys, metric)
    line_count_score = F.col("line_count_score")
    revenue_score = F.col("revenue_score")
    # Treat zero-sales days as Poisson counts to avoid flagging low-volume stores.
    zero_is_anomalous = F.col("expected_line_count") >= threshold**2 / 2
    anomaly_type = (
        F.when(F.col("line_count") == 0, F.when(zero_is_anomalous, "no_sales"))
        .when(line_count_score <= -threshold, "few_sales")
        .when(line_count_score >= threshold, "many_sales")
        .when(F.abs(revenue_score) >= threshold, "odd_amounts")
    )
    return scored.select(
        "store_name",
        "sale_date",
        anomaly_type.alias("finding"),
        "currency",
        "revenue",
        F.round("expected_revenue", 2).alias("expected_revenue"),
        F.round(revenue_score, 2).alias("revenue_score"),
        "line_count",
        F.round("expected_line_count", 1).alias("expected_line_count"),
        F.round(line_count_score, 2).alias("line_count_score"),
    ).where("finding IS NOT NULL")


def _with_baseline(
    daily_sales: DataFrame, store_keys: list[str], metric: str
) -> DataFrame:
    """Add the expected value and robust z-score of a daily metric.

    The baseline is the rolling median of open days within two weeks either side, multiplied by a
    day-of-week factor. Residuals use a square-root transform to stabilise the variance of counts.
    """
    store_window = Window.partitionBy(*store_keys)
    rolling_window = store_window.orderBy("sale_date").rowsBetween(-14, 14)
    weekday_window = Window.partitionBy(*store_keys, F.dayofweek("sale_date"))
    value = F.col(metric).cast("double")
    is_open = F.col("line_count") > 0
    expected = F.col(f"expected_{metric}")
    weekday_factor = F.median(F.when(is_open, F.try_divide(value, "level"))).over(
        weekday_window
    )
    spread = MAD_TO_SIGMA * F.median(F.when(is_open, F.abs("miss"))).over(store_window)
    min_spread = MIN_DAILY_SPREAD / 2 * F.sqrt(F.abs(expected))
    return (
        daily_sales.withColumn(
            "near",
            F.sort_array(F.collect_list(F.when(is_open, value)).over(rolling_window)),
        )
        .withColumn("level", F.expr("get(near, int(size(near) / 2))"))
        .withColumn(
            "level",
            F.last("level", ignorenulls=True).over(store_window.orderBy("sale_date")),
        )
        .withColumn(
            "usually_open", F.avg(is_open.cast("int")).over(weekday_window) >= 0.5
        )
        .withColumn(
            "factor", F.when(F.col("usually_open"), weekday_factor).otherwise(0.0)
        )
        .withColumn(f"expected_{metric}", F.col("level") * F.col("factor"))
        .withColumn("miss", _signed_sqrt(value) - _signed_sqrt(expected))
        .withColumn(
            f"{metric}_score", F.try_divide("miss", F.greatest(spread, min_spread))
        )
        .drop("near", "level", "usually_open", "factor", "miss")
    )


def _signed_sqrt(value: Column) -> Column:
    return F.signum(value) * F.sqrt(F.abs(value))
