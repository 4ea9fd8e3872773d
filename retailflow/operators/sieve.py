"""Bitmap pre-filtering to find the few rows that may match a join, without a shuffle."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.operators.joins import max_broadcast_rows
from retailflow.runtime import durable


@dataclass(frozen=True)
class BitmapFilter:
    """A bitmap of IDs, each scoped to a group such as a store, always small enough to broadcast.

    There are no false negatives. False positives increase with the number of IDs, so an exact
    join must follow. Rows with the same group and ID, including nulls, always get the same result.
    """

    words: DataFrame
    word: Column
    bit: Column

    @classmethod
    def of(
        cls, df: DataFrame, group_column: str, id_column: str, *aggregates: Column
    ) -> BitmapFilter:
        """Build a filter from `df`, with 64 consecutive IDs per word and per-word `aggregates`."""
        num_words = max(1, max_broadcast_rows(df.sparkSession, width=2))
        word = F.expr(
            f"pmod(xxhash64({group_column}, shiftright(nvl({id_column}, 0), 6)), {num_words})"
        )
        bit = F.expr(f"shiftleft(1L, int(nvl({id_column}, 0) & 63))")
        words = df.groupBy(word.alias("_word")).agg(
            F.bit_or(bit).alias("_bits"), *aggregates
        )
        return cls(durable(words), word, bit)

    def where(self, condition: Column) -> BitmapFilter:
        """Return a filter restricted to the words whose aggregates meet `condition`."""
        return replace(self, words=self.words.where(condition))

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose IDs may be in the filter."""
        return self._joined(rows, "left_semi")

    def failing(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose IDs are definitely not in the filter."""
        return self._joined(rows, "left_anti")

    def _joined(self, rows: DataFrame, how: str) -> DataFrame:
        is_set = (F.col("_word") == self.word) & (
            F.col("_bits").bitwiseAND(self.bit) != 0
        )
        return rows.join(
            self.words.select("_word", "_bits").hint("broadcast"), is_set, how
        )


def build_sale_filter(sales: DataFrame, *aggregates: Column) -> BitmapFilter:
    """Build a bitmap filter on the (store_name, sale_id) keys of `sales`."""
    return BitmapFilter.of(sales, "store_name", "sale_id", *aggregates)
