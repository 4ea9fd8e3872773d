"""Audit checks on landed files beyond load-time validation: type drift and duplicate files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.functions import parsing
from retailflow.functions.csv_text import has_content
from retailflow.operators.joins import materialise_lookup, with_group_totals
from retailflow.operators.landing import FILE_KEY, has_csv_suffix
from retailflow.operators.ordering import with_row_number
from retailflow.runtime import durable
from retailflow.schemas import RECORD

TYPES = ("int", "bigint", "double", "date", "string")
FILE_LOCATION_KEY = ["store_id", "area", "file_name"]


def infer_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values and the most common type per file and field."""
    values = records.select(
        *FILE_KEY, F.posexplode(F.array(*RECORD.names)).alias("index", "value")
    )
    type_counts = (
        values.groupBy(
            *FILE_KEY, "index", _infer_narrowest_type(F.col("value")).alias("type")
        )
        .count()
        .groupBy(*FILE_KEY, "index")
        .agg(
            *[
                F.expr(f"sum(if(type = '{name}', count, 0)) AS {name}s")
                for name in TYPES
            ]
        )
        .withColumn("value_count", F.expr(" + ".join(f"{name}s" for name in TYPES)))
    )
    inferred_type = """
        CASE value_count
            WHEN 0 THEN 'string'
            WHEN ints THEN 'int'
            WHEN ints + bigints THEN 'bigint'
            WHEN ints + bigints + doubles THEN 'double'
            WHEN dates THEN 'date'
            ELSE 'string'
        END"""
    max_count = F.greatest(*[f"{name}s" for name in TYPES], F.lit(1))
    most_common_types = [F.when(F.col(f"{name}s") == max_count, name) for name in TYPES]
    return type_counts.select(
        *FILE_KEY,
        F.expr("index + 1 AS field_no"),
        "value_count",
        F.expr(inferred_type).alias("inferred_type"),
        F.coalesce(*most_common_types, F.lit("string")).alias("usual_type"),
    )


def _infer_narrowest_type(value: Column) -> Column:
    long_value = parsing.read_long(value)
    numeric_type = (
        F.when(long_value.between(-(2**31), 2**31 - 1), "int")
        .when(long_value.isNotNull(), "bigint")
        .otherwise("double")
    )
    return (
        F.when(value.rlike(parsing.DECIMAL_PATTERN), numeric_type)
        .when(parsing.read_date(value, allow_time=False).isNotNull(), "date")
        .when(~parsing.is_missing(value), "string")
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find CSV files whose non-blank lines match, in order, another file from the same store.

    An order-independent checksum rules out most files without shuffling their lines. Only the
    lines of the remaining candidates are sorted and hashed with their position.
    """
    non_blank_lines = lines.where(has_csv_suffix() & has_content(F.col("line_text")))
    checksums = non_blank_lines.groupBy(*FILE_LOCATION_KEY).agg(
        F.count("*").alias("line_count"),
        F.bit_xor(F.xxhash64("line_text")).alias("checksum"),
    )
    candidates = with_group_totals(
        checksums.where("line_count >= 2"),
        ["store_id", "line_count", "checksum"],
        F.count("*").alias("file_count"),
    ).where("file_count > 1")
    digests = _compute_content_digests(
        non_blank_lines.join(
            materialise_lookup(candidates.select(*FILE_LOCATION_KEY)),
            FILE_LOCATION_KEY,
            "left_semi",
        )
    )
    original_file = F.min(F.struct("area", "file_name")).alias("original")
    return (
        with_group_totals(
            durable(digests), ["store_id", "line_count", "digest"], original_file
        )
        .where("struct(area, file_name) != original")
        .selectExpr(
            *FILE_LOCATION_KEY,
            "original.area AS original_area",
            "original.file_name AS original_name",
            "line_count",
        )
    )


def _compute_content_digests(lines: DataFrame) -> DataFrame:
    """Compute a 240-bit digest per file by XORing the SHA-256 of each (position, line) pair."""
    numbered = with_row_number(lines, [*FILE_LOCATION_KEY, "line_no"], "number")
    file_offsets = numbered.groupBy(*FILE_LOCATION_KEY).agg(
        F.min("number").alias("start")
    )
    hex_chunks = [F.substring("hash", position, 15) for position in (1, 16, 31, 46)]
    digest_parts = [
        F.bit_xor(F.conv(chunk, 16, 10).cast("bigint")) for chunk in hex_chunks
    ]
    return (
        numbered.join(materialise_lookup(file_offsets), FILE_LOCATION_KEY)
        .withColumn(
            "hash", F.expr("sha2(concat_ws(':', number - start, line_text), 256)")
        )
        .groupBy(*FILE_LOCATION_KEY)
        .agg(F.count("*").alias("line_count"), F.array(*digest_parts).alias("digest"))
    )
