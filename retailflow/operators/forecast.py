"""Seasonal demand forecasting per store and category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.dates import month_index, year_month
from retailflow.operators.joins import with_group_totals
from retailflow.runtime import durable

# The monthly unit volume at which a seasonal index gets the same weight as its prior. Store-level
# series use a stronger prior because seasonality rarely differs between stores.
CATEGORY_PRIOR_WEIGHT = 20.0
SERIES_PRIOR_WEIGHT = 500.0


def forecast_demand(sales: DataFrame, first_month: date, horizon: int = 3) -> DataFrame:
    """Forecast monthly units per store and category from the sales before `first_month`.

    The forecast is the trailing twelve-month mean multiplied by a seasonal index: the historical
    ratio of that calendar month to the twelve-month mean. A low-volume series' index is shrunk
    towards its category's index, which is in turn shrunk towards the global index. Sales from
    `first_month` onwards are used only as actual_quantity, for backtesting.
    """
    if not 1 <= horizon <= 12:
        raise ValueError("the horizon must be between one and twelve months")
    monthly_sales = (
        sales.where("quantity > 0 AND category IS NOT NULL AND sale_date IS NOT NULL")
        .withColumn(
            "offset", month_index("sale_date") - month_index(F.lit(first_month))
        )
        .groupBy("store_name", "category", "offset")
        .agg(F.sum("quantity").alias("units"))
    )
    seasonal_totals = durable(_compute_seasonal_totals(monthly_sales, horizon))
    for level, keys in (("all", ["ahead"]), ("category", ["category", "ahead"])):
        sums = [F.sum(name).alias(f"{level}_{name}") for name in ("seen", "usual")]
        seasonal_totals = with_group_totals(seasonal_totals, keys, *sums)
    seasonal_index = F.col("all_seen") / F.col("all_usual")
    seasonal_index = _shrink_to_prior(
        seasonal_index, "category_seen", "category_usual", CATEGORY_PRIOR_WEIGHT
    )
    seasonal_index = _shrink_to_prior(
        seasonal_index, "seen", "usual", SERIES_PRIOR_WEIGHT
    )
    return seasonal_totals.select(
        "store_name",
        "category",
        year_month(F.add_months(F.lit(first_month), "ahead")),
        "baseline_quantity",
        "actual_quantity",
        (F.col("baseline_quantity") * seasonal_index).alias("forecast_quantity"),
    )


def _compute_seasonal_totals(monthly_sales: DataFrame, horizon: int) -> DataFrame:
    """Compute the seasonal index inputs for each series and forecast month.

    `seen` is the units sold in that calendar month and `usual` is the monthly mean, both summed
    over years counted back from the cutoff. The latest year is always included; an earlier year
    is included only if the series had started by then.
    """
    start_offset = F.min("offset").over(Window.partitionBy("store_name", "category"))
    return (
        monthly_sales.withColumn("begun", start_offset)
        .withColumn(
            "counts", F.expr("offset BETWEEN least(begun div 12, -1) * 12 AND -1")
        )
        .withColumn("ahead", F.explode(F.lit(list(range(horizon)))))
        .groupBy("store_name", "category", "ahead")
        .agg(
            F.expr(
                "sum(units) FILTER (WHERE offset BETWEEN -12 AND -1) / 12 AS baseline_quantity"
            ),
            F.expr("sum(if(offset = ahead, units, 0)) AS actual_quantity"),
            F.expr("sum(if(counts AND pmod(offset, 12) = ahead, units, 0)) AS seen"),
            F.expr("sum(if(counts, units, 0)) / 12 AS usual"),
        )
        .where("baseline_quantity IS NOT NULL")
    )


def _shrink_to_prior(
    prior: Column, observed_column: str, expected_column: str, prior_weight: float
) -> Column:
    return (F.col(observed_column) + prior_weight * prior) / (
        F.col(expected_column) + prior_weight
    )
