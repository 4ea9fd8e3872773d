"""Point-in-time sales history, reconstructed from raw lines and their ingestion timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.money import sum_euros
from retailflow.operators.merge import (
    VALUE_COLUMNS,
    has_complete_key,
    get_latest_per_key,
)
from retailflow.runtime import durable
from retailflow.settings import SALE_KEY


def build_sale_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with each version of a sale and its validity period.

    Each sale is first deduplicated to one line per load, which bounds the window size.
    """
    history_window = Window.partitionBy(*SALE_KEY).orderBy("ingested_at")
    values = F.struct(*VALUE_COLUMNS)
    return (
        get_latest_per_key(lines, [*SALE_KEY, "ingested_at"])
        .withColumn("repeated", values.eqNullSafe(F.lag(values).over(history_window)))
        .where("NOT repeated")
        .select(
            "store_name",
            "sale_id",
            "sale_date",
            F.row_number().over(history_window).alias("version_no"),
            *VALUE_COLUMNS,
            F.col("ingested_at").alias("valid_from"),
            F.lead("ingested_at").over(history_window).alias("valid_to"),
        )
    )


def revenue_at_month_ends(priced_lines: DataFrame) -> DataFrame:
    """Return monthly revenue as of the end of each month in which data was loaded.

    To avoid replicating sales for every cutoff, each new version is treated as a delta from the
    previous one, and only the monthly sums of those deltas are carried forward.
    """
    cutoff = F.add_months(F.trunc(F.col("ingested_at").cast("date"), "month"), 1)
    lines = priced_lines.drop("product_name", "category").withColumn("as_of", cutoff)
    history_window = Window.partitionBy(*SALE_KEY).orderBy("as_of")
    versions = get_latest_per_key(lines, [*SALE_KEY, "as_of"]).select(
        "as_of",
        "year_month",
        "amount_eur",
        F.lag("amount_eur").over(history_window).alias("replaced_eur"),
        F.lag("as_of").over(history_window).alias("replaced_at"),
    )
    keyless_lines = lines.where(~has_complete_key()).select(
        "as_of", "year_month", "amount_eur"
    )
    monthly_deltas = durable(
        versions.unionByName(keyless_lines, allowMissingColumns=True)
        .groupBy("as_of", "year_month")
        .agg(
            F.expr("count(*) - count(replaced_at) AS lines"),
            F.expr("count(amount_eur) - count(replaced_eur) AS valued"),
            F.expr(
                "coalesce(sum(amount_eur), 0) - coalesce(sum(replaced_eur), 0) AS euros"
            ),
        )
    )
    cutoffs = sorted(
        day for (day,) in monthly_deltas.select("as_of").distinct().collect()
    )
    applicable_cutoffs = F.filter(
        F.lit(cutoffs).cast("array<date>"), lambda day: day >= F.col("as_of")
    )
    return (
        monthly_deltas.withColumn("as_of", F.explode(applicable_cutoffs))
        .groupBy("as_of", "year_month")
        .agg(
            F.sum("lines").alias("line_count"),
            F.when(F.sum("valued") > 0, sum_euros("euros")).alias("revenue_eur"),
        )
    )
