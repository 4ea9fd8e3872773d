"""Ranks, running sums, medians and gaps that avoid sorting a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal, localcontext
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.runtime import durable

PRICE_BAND_WIDTH = 1000
_BLOCK_BITS = 16


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a global 1-based row number in the given order.

    Rows are range-partitioned, sorted and numbered within each partition. Only one summary row
    per partition is collected, to compute the offsets that make the numbers consecutive.
    """
    position_columns = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    partitioned = durable(df.orderBy(*order_by).withColumns(position_columns))
    offsets, next_row_number = {}, 1
    partition_stats = partitioned.groupBy("_range").agg(F.min("_place"), F.count("*"))
    for partition_id, first_row_id, row_count in sorted(partition_stats.collect()):
        offsets[partition_id] = next_row_number - first_row_id
        next_row_number += row_count
    row_number = F.col("_place") + _lookup_by_partition(offsets, "bigint")
    return partitioned.withColumn(output_column, row_number).drop(*position_columns)


def with_running_sum(
    df: DataFrame, amount_column: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `running_sum` of a non-null money column in the given order, and its `grand_total`."""
    partitioned = durable(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    partition_sums = dict(
        sorted(partitioned.groupBy("_range").agg(F.sum(amount_column)).collect())
    )
    with localcontext(prec=38):
        *prefix_sums, total = accumulate(
            partition_sums.values(), initial=Decimal("0.00")
        )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = _lookup_by_partition(
        dict(zip(partition_sums, prefix_sums)), "decimal(38,2)"
    )
    return partitioned.withColumns(
        {
            "running_sum": offset + F.sum(amount_column).over(running_window),
            "grand_total": F.lit(total),
        }
    ).drop("_range")


def _lookup_by_partition(values: Mapping[int, int | Decimal], data_type: str) -> Column:
    values_sql = ", ".join(
        str(values.get(index, 0)) for index in range(max(values, default=0) + 1)
    )
    return F.expr(f"cast(array({values_sql}) AS array<{data_type}>)[_range]")


def compute_median_prices(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute line_count, total_quantity and the exact lower median_price per non-null key.

    Price frequencies are counted first to locate the band containing the median. Only that band
    is sorted, so no task processes more than 100,000 rows of a group.
    """
    band_keys = [*keys, "band"]
    price_counts = durable(
        sales.groupBy(*keys, "unit_price")
        .agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"))
        .withColumn("band", F.expr(f"unit_price div {PRICE_BAND_WIDTH}"))
    )
    group_window = Window.partitionBy(*keys)
    median_bands = (
        price_counts.groupBy(*band_keys)
        .agg(F.sum("lines").alias("band_lines"), F.sum("units").alias("units"))
        .select(
            *band_keys,
            "band_lines",
            (
                F.sum("band_lines").over(group_window.orderBy("band"))
                - F.col("band_lines")
            ).alias("below"),
            F.sum("band_lines").over(group_window).alias("line_count"),
            F.sum("units").over(group_window).alias("total_quantity"),
        )
        .withColumn("place", F.expr("(line_count + 1) div 2 - below"))
        .where("place BETWEEN 1 AND band_lines")
    )
    running_count = F.sum("lines").over(
        Window.partitionBy(*band_keys).orderBy("unit_price")
    )
    return (
        price_counts.join(median_bands.hint("merge"), band_keys)
        .withColumn("reached", running_count)
        .where("place BETWEEN reached - lines + 1 AND reached")
        .select(
            *keys,
            "line_count",
            "total_quantity",
            F.col("unit_price").alias("median_price"),
        )
    )


def find_sequence_gaps(df: DataFrame, key: str, sequence_column: str) -> DataFrame:
    """Find the ranges (gap_start, gap_end) of integers missing from each key's sequence.

    Run boundaries are compared within blocks of 65,536 values. Each block is then reduced to one
    min-to-max span within a block 65,536 times wider, and this repeats until all 64 bits are
    covered.
    """
    spans = _find_run_boundaries(df, key, sequence_column)
    gaps = []
    for bits in range(_BLOCK_BITS, 65, _BLOCK_BITS):
        blocks = spans.withColumn(
            "block", F.shiftright("high", bits) if bits < 64 else F.lit(0)
        )
        previous_high = F.lag("high").over(
            Window.partitionBy(key, "block").orderBy("high")
        )
        gaps.append(blocks.select(key, previous_high.alias("before"), "low"))
        spans = blocks.groupBy(key, "block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    return (
        reduce(DataFrame.unionByName, gaps)
        .where("before + 1 < low")
        .selectExpr(key, "before + 1 AS gap_start", "low - 1 AS gap_end")
    )


def _find_run_boundaries(df: DataFrame, key: str, sequence_column: str) -> DataFrame:
    """Return the start and end values of consecutive runs as `high`, with starts also as `low`.

    Values are shuffled as 64-bit bitmap words, which makes dense sequences very cheap.
    """
    bitmap_words = (
        df.where(F.isnotnull(sequence_column))
        .groupBy(key, F.shiftright(sequence_column, 6).alias("word"))
        .agg(F.expr(f"bit_or(shiftleft(1L, int({sequence_column} & 63))) AS taken"))
    )
    return (
        bitmap_words.withColumn("firsts", F.expr("taken & ~shiftleft(taken, 1)"))
        .withColumn("ends", F.expr("firsts | taken & ~shiftrightunsigned(taken, 1)"))
        .withColumn("bit", F.expr("explode(sequence(0, 63))"))
        .where("getbit(ends, bit) = 1")
        .withColumn("high", F.expr("shiftleft(word, 6) + bit"))
        .selectExpr(key, "if(getbit(firsts, bit) = 1, high, NULL) AS low", "high")
    )
