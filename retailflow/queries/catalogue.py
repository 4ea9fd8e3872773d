"""Queries for the translation catalogue and product name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailflow.operators import catalogue, categories, product_names
from retailflow.operators.merge import has_complete_key
from retailflow.plans import silver
from retailflow.plans.sandbox import Sandbox
from retailflow.queries import inputs
from retailflow.sources.catalogue import read_catalogue, write_catalogue
from retailflow.sources.export import ExportReader


def catalogue_load(spark: SparkSession, export_folder: str) -> DataFrame:
    """Load the catalogue CSV, deduplicated to one translation per English name and category."""
    sandbox = Sandbox(spark, export_folder)
    sandbox.put_catalogue()
    catalogue_df = read_catalogue(spark, sandbox.warehouse.settings.catalogue_path)
    return catalogue.deduplicate_translations(catalogue_df)


def catalogue_translate(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return each English feed line with its labels before and after translation."""
    lines = inputs.translated_lines(spark, export_folder).where("needs_translation")
    return lines.select(
        "store_id",
        "sale_id",
        "source_name",
        "source_category",
        *catalogue.LABEL_COLUMNS,
        "is_matched",
    )


def catalogue_conflicts(spark: SparkSession, export_folder: str) -> DataFrame:
    """Find duplicate catalogue keys and the join fan-out they would cause."""
    catalogue_df = ExportReader(spark, export_folder).catalogue()
    return catalogue.find_duplicate_keys(
        catalogue_df, inputs.raw_rows(spark, export_folder)
    )


def unmatched_catalogue(spark: SparkSession, export_folder: str) -> DataFrame:
    """List English labels that have no catalogue match, with the reason and line count."""
    catalogue_df = ExportReader(spark, export_folder).catalogue()
    return catalogue.find_unmatched_labels(
        catalogue_df, inputs.raw_rows(spark, export_folder)
    )


def catalogue_edition_changes(spark: SparkSession, export_folder: str) -> DataFrame:
    """List entries the revised catalogue adds, drops or retranslates, with affected line counts."""
    export = ExportReader(spark, export_folder)
    changes = catalogue.find_changed_pairs(
        export.catalogue(), export.revised_catalogue()
    )
    return catalogue.with_usage_counts(changes, inputs.raw_rows(spark, export_folder))


def catalogue_retranslate(spark: SparkSession, export_folder: str) -> DataFrame:
    """Apply the revised catalogue to the unified table and return the relabelled sales."""
    sandbox = Sandbox(spark, export_folder)
    feeds = sandbox.export.feeds()
    revised_path = f"{sandbox.root}/revised_catalogue.csv"
    sandbox.prepare(
        sandbox.put_catalogue,
        lambda: write_catalogue(sandbox.export.revised_catalogue(), revised_path),
    )
    silver.merge_feeds(sandbox.warehouse, feeds)
    previous_path = sandbox.warehouse.settings.catalogue_path
    merge_id = silver.relabel(
        sandbox.reconfigured(catalogue_path=revised_path), previous_path, feeds
    )
    return (
        sandbox.warehouse.sales.updates.read_partitions({merge_id})
        .where(has_complete_key())
        .selectExpr(
            "store_name",
            "sale_id",
            "sale_date",
            "previous.product_name AS old_name",
            "previous.category AS old_category",
            "product_name AS new_name",
            "category AS new_category",
        )
    )


def catalogue_match_suggestions(spark: SparkSession, export_folder: str) -> DataFrame:
    """Suggest a catalogue name within edit distance 2, if any, for each unknown product label."""
    catalogue_df = ExportReader(spark, export_folder).catalogue()
    return product_names.suggest_names(
        catalogue_df, inputs.raw_rows(spark, export_folder)
    )


def category_prediction(spark: SparkSession, export_folder: str) -> DataFrame:
    """Predict a category for each unknown product, using catalogue names as training data."""
    catalogue_df = ExportReader(spark, export_folder).catalogue()
    unknown = catalogue.find_unknown_products(
        catalogue_df, inputs.raw_rows(spark, export_folder)
    )
    return categories.predict_categories(
        catalogue.get_known_products(catalogue_df), unknown
    )


def product_alias_groups(spark: SparkSession, export_folder: str) -> DataFrame:
    """Group English, French and renamed aliases from both catalogues, with revenue per group."""
    export = ExportReader(spark, export_folder)
    entries = export.catalogue().unionByName(export.revised_catalogue())
    return product_names.group_aliases(
        entries, inputs.booked_fact(spark, export_folder)
    )


def product_spelling_groups(spark: SparkSession, export_folder: str) -> DataFrame:
    """Group misspelt product names under their most frequent spelling."""
    return product_names.group_spelling_variants(
        ExportReader(spark, export_folder).sales()
    )
