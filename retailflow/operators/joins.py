"""Join helpers for skewed join keys.

Adaptive query execution (AQE) splits a skewed partition across tasks, but only if both sides of
the join read directly from a shuffle. A side that was just aggregated by the join key does not,
so the hot key would stay in one task. These helpers add a separate shuffle for that side.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from retailflow.runtime import durable

BROADCAST_LIMIT_SETTING = "spark.retailflow.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_BYTES_PER_VALUE = 16


def materialise_lookup(df: DataFrame) -> DataFrame:
    """Materialise the smaller side of a join and add a join hint based on its size."""
    return with_join_hint(durable(df))


def with_join_hint(materialised_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialised DataFrame fits within the broadcast limit.

    Otherwise hint a sort-merge join, in which AQE can split skewed partitions.
    """
    return materialised_df.hint(
        "broadcast" if is_broadcastable(materialised_df) else "merge"
    )


def is_broadcastable(materialised_df: DataFrame) -> bool:
    """Measure a materialised DataFrame and check it against the session's broadcast limit."""
    size_exprs = [
        f"coalesce(sum(octet_length(cast(`{field.name}` AS string))), 0)"
        for field in materialised_df.schema
        if isinstance(field.dataType, (StringType, BinaryType, ArrayType, StructType))
    ]
    row_count, text_bytes = materialised_df.selectExpr(
        "count(*)", " + ".join(size_exprs) or "0"
    ).collect()[0]
    return fits_broadcast(materialised_df, row_count, text_bytes)


def fits_broadcast(df: DataFrame, row_count: int, text_bytes: int = 0) -> bool:
    """Return whether `df` fits within the broadcast limit, given its row count and text size."""
    limit = _get_broadcast_limit(df.sparkSession)
    return row_count * len(df.columns) * _BYTES_PER_VALUE + text_bytes <= limit


def max_broadcast_rows(spark: SparkSession, width: int) -> int:
    """Return how many rows of `width` numeric columns fit within the broadcast limit."""
    return _get_broadcast_limit(spark) // (width * _BYTES_PER_VALUE)


def _get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def prepare_for_skew_join(df: DataFrame) -> DataFrame:
    """Rebalance an aggregated DataFrame for a shuffle join in which the other side is skewed."""
    return df.hint("rebalance")


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row without moving a group to one task, as a window would."""
    return df.join(
        prepare_for_skew_join(df.groupBy(*keys).agg(*aggregates)), list(keys)
    )


def null_safe_equal(left: str, right: str, columns: Sequence[str]) -> Column:
    """Build a null-safe equality condition on `columns` of two aliased DataFrames or structs."""
    return reduce(
        and_, (F.expr(f"{left}.{name} <=> {right}.{name}") for name in columns)
    )
