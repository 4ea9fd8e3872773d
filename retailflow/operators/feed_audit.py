"""Audits of the raw tables: load history, column profiles, key conflicts and late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailflow.functions.dates import month_index, year_month
from retailflow.functions.money import sum_euros, zero_if_null
from retailflow.operators.joins import materialise_lookup
from retailflow.operators.merge import (
    VALUE_COLUMNS,
    has_complete_key,
    get_latest_per_key,
)
from retailflow.schemas import RECORD
from retailflow.settings import SALE_KEY, UNDATED_SALE_KEY


def build_load_log(raw: DataFrame) -> DataFrame:
    """Return row, file and reloaded file counts for each store and load.

    The windows run over aggregated load counts rather than individual sales.
    """
    first_ingested_at = F.min("ingested_at").over(
        Window.partitionBy("store_id", "source_file")
    )
    load_window = Window.partitionBy("store_id").orderBy("ingested_at")
    return (
        raw.groupBy("store_id", "source_file", "ingested_at")
        .count()
        .withColumn("reloaded", F.col("ingested_at") > first_ingested_at)
        .groupBy("store_id", "ingested_at")
        .agg(
            F.sum("count").alias("inserted_rows"),
            F.count("*").alias("file_count"),
            F.count_if("reloaded").alias("reloaded_files"),
        )
        .select(
            "store_id",
            F.row_number().over(load_window).cast("bigint").alias("load_no"),
            "ingested_at",
            "inserted_rows",
            F.sum("inserted_rows").over(load_window).alias("total_rows"),
            "file_count",
            "reloaded_files",
        )
    )


def summarise_load_quality(translated: DataFrame) -> DataFrame:
    """Count late lines and lines missing a key, amount or translation, per store and load date.

    A line is late if its sale date is before the start of the month preceding its load.
    """
    late_cutoff = "add_months(trunc(load_date, 'month'), -1)"
    return (
        translated.withColumn("load_date", F.col("ingested_at").cast("date"))
        .groupBy("store_id", "load_date")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count_if(sale_id IS NULL OR sale_date IS NULL) AS keyless_lines"),
            F.expr("count_if(line_amount IS NULL) AS unvalued_lines"),
            F.expr("count_if(needs_translation AND NOT is_matched) AS unmatched_lines"),
            F.expr(f"count_if(sale_date < {late_cutoff}) AS late_lines"),
        )
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Profile each raw column per store: null count, distinct count, maximum length and mode."""
    stringified = raw.withColumn("sale_id", F.col("sale_id").cast("string"))
    return (
        stringified.unpivot("store_id", RECORD.names, "column_name", "value")
        .groupBy("store_id", "column_name", "value")
        .count()
        .groupBy("store_id", "column_name")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr("max(length(value)) AS max_length"),
            F.expr(
                "min(if(value IS NULL, NULL, struct(-count, value))).value AS top_value"
            ),
            F.expr("max(if(value IS NULL, 0, count)) AS top_count"),
        )
    )


def count_validation_errors(invalid_rows: DataFrame) -> DataFrame:
    """Return row count, file count and last occurrence per store, column and error type."""
    return (
        invalid_rows.withColumn("reason", F.explode(F.split("reasons", ",")))
        .groupBy(
            "store_id",
            F.substring_index("reason", ":", 1).alias("column_name"),
            F.substring_index("reason", ":", -1).alias("fault"),
        )
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("source_file").alias("file_count"),
            F.max("ingested_at").alias("last_seen"),
        )
    )


def find_key_conflicts(lines: DataFrame) -> DataFrame:
    """Return duplicate sale keys, distinguishing exact duplicates from conflicting values.

    Keys are counted first so that labels and file names are shuffled only for duplicate keys.
    """
    keyed_lines = lines.where(has_complete_key())
    duplicate_keys = (
        keyed_lines.groupBy(*SALE_KEY).count().where("count > 1").drop("count")
    )
    return (
        keyed_lines.join(
            materialise_lookup(duplicate_keys), list(SALE_KEY), "left_semi"
        )
        .groupBy("store_name", "sale_id", "sale_date")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct(F.struct(*VALUE_COLUMNS)).alias("variant_count"),
            F.count_distinct("source_file").alias("file_count"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


def find_redated_sale_ids(priced_lines: DataFrame) -> DataFrame:
    """Return sale IDs that a store reported under multiple dates, each counted as a separate sale.

    surplus_eur is the total for all dates except the most recently reported one. Each ID is first
    deduplicated to one line per date, so its window is bounded by the number of calendar days.
    """
    sale_id_window = Window.partitionBy(*UNDATED_SALE_KEY)
    latest_first = sale_id_window.orderBy(
        F.desc("ingested_at"), F.desc("source_file"), F.desc("sale_date")
    )
    return (
        get_latest_per_key(priced_lines.drop("product_name", "category"))
        .withColumn("place", F.row_number().over(latest_first))
        .withColumn("reported_date", F.first("sale_date").over(latest_first))
        .where("place > 1")
        .groupBy("store_name", "sale_id", "reported_date")
        .agg(
            (F.count("*") + 1).alias("date_count"),
            sum_euros("amount_eur").alias("surplus_eur"),
        )
    )


def compute_arrival_lags(lines: DataFrame) -> DataFrame:
    """Count sales by store, sale month and lag in months until first ingestion."""
    lag = month_index(F.col("arrived_at").cast("date")) - month_index("sale_date")
    month_window = Window.partitionBy("store_id", "year_month")
    cumulative_count = F.sum("sale_count").over(month_window.orderBy("lag_months"))
    return (
        lines.groupBy("store_id", "sale_id", "sale_date")
        .agg(F.min("ingested_at").alias("arrived_at"))
        .dropna(subset=["sale_id", "sale_date"])
        .groupBy("store_id", year_month(), lag.alias("lag_months"))
        .agg(F.count("*").alias("sale_count"))
        .withColumn(
            "arrived_share", cumulative_count / F.sum("sale_count").over(month_window)
        )
    )


def reconcile_layers(priced_lines: DataFrame) -> DataFrame:
    """Split raw row counts and euro totals into unified and superseded, per store and month.

    A single aggregation by key computes both sides. For a complete key only the latest line is
    kept, and tie-breaking on labels cannot change its amount. All lines with an incomplete key
    are kept.
    """
    latest_amount = "max(struct(ingested_at, source_file, quantity, unit_price, amount_eur)).amount_eur"
    sales = (
        priced_lines.groupBy("sale_id", "sale_date", "store_id")
        .agg(
            F.count("*").alias("lines"),
            F.count("amount_eur").alias("valued"),
            F.sum("amount_eur").alias("euros"),
            F.expr(latest_amount).alias("winner_eur"),
        )
        .withColumn("keyed", has_complete_key(["sale_id", "sale_date"]))
    )
    unified_rows = "sum(if(keyed, 1, lines))"
    raw_eur = zero_if_null(F.sum("euros"))
    unified_eur = zero_if_null(F.expr("sum(if(keyed, winner_eur, euros))"))
    return sales.groupBy("store_id", year_month()).agg(
        F.expr("sum(lines) AS raw_rows"),
        F.expr(f"{unified_rows} AS unified_rows"),
        F.expr(f"sum(lines) - {unified_rows} AS superseded_rows"),
        F.expr("sum(if(keyed, 0, lines)) AS keyless_rows"),
        F.expr(
            "sum(if(keyed, int(winner_eur IS NULL), lines - valued)) AS unvalued_rows"
        ),
        raw_eur.alias("raw_eur"),
        unified_eur.alias("unified_eur"),
        zero_if_null(raw_eur - unified_eur).alias("superseded_eur"),
    )


def check_columns(df: DataFrame, required_schema: StructType) -> DataFrame:
    """Return the type and null count of each required column. Raise if any is missing."""
    dtypes = dict(df.dtypes)
    missing = [name for name in required_schema.names if name not in dtypes]
    if missing:
        raise ValueError(f"required columns are missing: {', '.join(missing)}")
    stats_exprs = [
        f"struct('{name}' AS column_name, '{dtypes[name]}' AS data_type, "
        f"count(*) AS row_count, count(*) - count({name}) AS null_count)"
        for name in required_schema.names
    ]
    column_stats = df.selectExpr(f"array({', '.join(stats_exprs)}) AS findings")
    return column_stats.select(F.inline("findings"))
