"""Entity resolution for products sold under different names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.functions.money import sum_euros
from retailflow.operators.catalogue import get_known_products, find_unknown_products
from retailflow.operators.components import connected_components
from retailflow.operators.joins import with_group_totals
from retailflow.operators.kpis import revenue_by
from retailflow.operators.spelling import (
    find_nearest_names,
    find_one_edit_edges,
    normalize_name,
)
from retailflow.runtime import durable


def suggest_names(catalogue: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each unknown product name with its closest catalogue match, or null if it has none."""
    unknown_products = durable(
        find_unknown_products(catalogue, lines).select("product_name", "line_count")
    )
    known_names = get_known_products(catalogue).select("product_name").distinct()
    return unknown_products.join(
        find_nearest_names(unknown_products, known_names), "product_name", "left"
    )


def group_aliases(translations: DataFrame, fact: DataFrame) -> DataFrame:
    """Group names linked transitively by translations and add each group's revenue."""
    edges = translations.selectExpr("product_name_en AS a", "product_name_fr AS b")
    components = connected_components(edges.where("a != '' AND b != ''").distinct())
    product_revenue = components.toDF("product_name", "component").join(
        revenue_by(fact, "product_name"), "product_name", "left"
    )
    alias_groups = with_group_totals(
        durable(product_revenue),
        ["component"],
        F.min("product_name").alias("family_name"),
        F.count("*").alias("family_size"),
        sum_euros("revenue_eur").alias("family_revenue_eur"),
    )
    return alias_groups.drop("component", "revenue_eur")


def group_spelling_variants(sales: DataFrame) -> DataFrame:
    """Group names linked transitively by single edits under their most frequent spelling."""
    name_counts = (
        sales.where("product_name IS NOT NULL").groupBy("product_name").count()
    )
    names = durable(name_counts.withColumn("text", normalize_name("product_name")))
    normalised_names = names.select("text").distinct()
    spellings = durable(
        normalised_names.withColumn("id", F.monotonically_increasing_id())
    )
    components = connected_components(find_one_edit_edges(spellings)).toDF(
        "id", "component"
    )
    groups = spellings.join(components, "id", "left").selectExpr(
        "text", "coalesce(component, id) AS component"
    )
    return with_group_totals(
        durable(names.join(groups, "text").drop("text")),
        ["component"],
        F.expr("min(struct(-count, product_name)).product_name AS usual_name"),
        F.count("*").alias("group_size"),
        F.sum("count").alias("group_lines"),
    ).selectExpr(
        "product_name", "count AS line_count", "usual_name", "group_size", "group_lines"
    )
