"""Exact edit-distance searches using equi-joins instead of comparing all pairs of names."""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.operators.joins import materialise_lookup
from retailflow.runtime import repartition_for_parallelism

MAX_SUGGESTION_DISTANCE = 2
_NUM_SEGMENTS = 5


def normalize_name(name: Column | str) -> Column:
    """Trim and lowercase a name for edit-distance comparison."""
    return F.lower(F.trim(name))


def find_one_edit_edges(spellings: DataFrame) -> DataFrame:
    """Return edges (a, b) between IDs of distinct (id, text) rows, connecting texts one edit apart.

    Two texts are one edit apart if and only if they share a single-wildcard pattern, made by
    replacing a character or inserting a wildcard. All texts of a pattern link to the one with the
    lowest ID rather than pairwise, and a pattern has at most one text per Unicode character.

    A pattern is identified by two 64-bit hashes. They are built chunk by chunk, so the text
    outside a chunk is hashed once for all its wildcard positions and long texts stay cheap.
    """
    chunks = (
        repartition_for_parallelism(spellings, "id")
        .selectExpr("id", "text", "explode(array(0, 1)) AS inserted")
        .selectExpr("*", "length(text) + inserted AS width")
        .where("width > 0")
        .selectExpr("*", "int(sqrt(width)) * 2 AS span")
        .selectExpr("*", "explode(sequence(0, width - 1, span)) AS start")
        .selectExpr("*", "least(span, width - start) AS blanks")
        .selectExpr(
            "*",
            "left(text, start) AS head",
            "right(text, width - start - blanks) AS tail",
        )
        .selectExpr(
            "id",
            "inserted",
            "blanks",
            "substr(text, start + 1, blanks - inserted) AS stretch",
            "xxhash64(width, head, tail) AS outside",
            "xxhash64(tail, head, width) AS outside_again",
        )
    )
    patterns = (
        chunks.selectExpr("*", "explode(sequence(0, blanks - 1)) AS at")
        .selectExpr(
            "*",
            "left(stretch, at) AS head",
            "substr(stretch, at + 2 - inserted) AS tail",
        )
        .selectExpr(
            "id",
            "xxhash64(outside, head, tail) AS pattern",
            "xxhash64(outside_again, tail, head) AS pattern_again",
        )
    )
    min_id = F.min("id").over(Window.partitionBy("pattern", "pattern_again"))
    return (
        patterns.select(min_id.alias("a"), F.col("id").alias("b"))
        .where("a != b")
        .distinct()
    )


def find_nearest_names(labels: DataFrame, reference_names: DataFrame) -> DataFrame:
    """Match each product_name in `labels` to the nearest reference name within two edits, if any.

    Each reference name is split into five segments, of which two edits change at most two. For
    every segment pair, it is indexed by a hash of the remaining text. A label probes the same pairs
    for every possible change in their lengths. Edit distance is computed only for hash matches.
    """
    segment_pairs = list(combinations(range(_NUM_SEGMENTS), 2))
    index = _with_remainder_hashes(
        reference_names, [(first, second, 0, 0) for first, second in segment_pairs]
    )
    index = index.selectExpr(
        "product_name AS suggested_name", "text AS meant", "remainder"
    )
    probes = [
        (*pair, *deltas)
        for pair in segment_pairs
        for deltas in _segment_length_deltas(*pair)
    ]
    distance = F.levenshtein("text", "meant", MAX_SUGGESTION_DISTANCE).alias(
        "edit_distance"
    )
    return (
        _with_remainder_hashes(
            repartition_for_parallelism(labels, "product_name"), probes
        )
        .join(materialise_lookup(index), "remainder")
        .select("product_name", "suggested_name", distance)
        .where("edit_distance >= 0")
        .groupBy("product_name")
        .agg(F.min(F.struct("edit_distance", "suggested_name")).alias("nearest"))
        .select("product_name", "nearest.suggested_name", "nearest.edit_distance")
    )


def _segment_length_deltas(first: int, second: int) -> list[tuple[int, int]]:
    """List the length deltas of two edited segments. Two edits in one count as an adjacent pair."""
    if second == first + 1:
        return [(0, delta) for delta in range(-2, 3)]
    return list(product((-1, 0, 1), repeat=2))


def _with_remainder_hashes(
    names: DataFrame, masks: list[tuple[int, int, int, int]]
) -> DataFrame:
    """For each mask, hash the text before, between and after its two masked segments."""

    def segment_offset(index: str) -> str:
        return f"int(({index}) * size div {_NUM_SEGMENTS})"

    prefix = f"left(text, {segment_offset('first')})"
    middle_length = f"{segment_offset('second')} - {segment_offset('first + 1')}"
    middle = f"substr(text, {segment_offset('first + 1')} + first_growth + 1, {middle_length})"
    suffix = f"right(text, size - {segment_offset('second + 1')})"
    mask_structs = ", ".join(f"struct{mask}" for mask in masks)
    return (
        names.select("product_name", normalize_name("product_name").alias("text"))
        .selectExpr(
            "*",
            f"inline(array({mask_structs})) AS (first, second, first_growth, second_growth)",
        )
        .selectExpr("*", "length(text) - first_growth - second_growth AS size")
        .withColumn(
            "remainder", F.expr(f"xxhash64(size, {prefix}, {middle}, {suffix})")
        )
        .select("product_name", "text", "remainder")
    )
