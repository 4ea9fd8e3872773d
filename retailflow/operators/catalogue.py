"""Catalogue-based translation of English labels, with coverage and data quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.operators.joins import materialise_lookup, prepare_for_skew_join
from retailflow.schemas import SALE, SOURCE_LABELS, TEXT

ENGLISH_KEY_COLUMNS = ["product_name_en", "category_en"]
LABEL_COLUMNS = ["product_name", "category"]


def _get_valid_entries(catalogue: DataFrame) -> DataFrame:
    blanks_as_null = [f"nullif({name}, '') AS {name}" for name in catalogue.columns]
    return catalogue.selectExpr(*blanks_as_null).dropna(subset=ENGLISH_KEY_COLUMNS)


def deduplicate_translations(catalogue: DataFrame) -> DataFrame:
    """Return one row per English name and category, so that joins cannot duplicate sales.

    Among duplicates, keep the first entry ordered by French name, then category, with nulls last.
    """
    best_translation = """
        min(struct(
            product_name_fr IS NULL AS no_name, product_name_fr,
            category_fr IS NULL AS no_category, category_fr
        )) AS best"""
    return (
        _get_valid_entries(catalogue)
        .groupBy(*ENGLISH_KEY_COLUMNS)
        .agg(F.expr(best_translation), F.count("*").alias("row_count"))
        .select(
            *ENGLISH_KEY_COLUMNS,
            "best.product_name_fr",
            "best.category_fr",
            "row_count",
        )
    )


def build_translation_lookup(catalogue: DataFrame) -> DataFrame:
    """Build the lookup table for `translate`: deduplicated, materialised and of known size."""
    return materialise_lookup(deduplicate_translations(catalogue).drop("row_count"))


def translate(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Translate labels to French where needed, keeping the original if there is no translation.

    Adds is_matched. Lines that need translation also retain their original labels in source_name
    and source_category.
    """
    join_condition = "needs_translation AND product_name = product_name_en AND category = category_en"
    other_columns = [name for name in lines.columns if name not in LABEL_COLUMNS]
    return lines.join(lookup, F.expr(join_condition), "left").selectExpr(
        *other_columns,
        "if(needs_translation, product_name, NULL) AS source_name",
        "if(needs_translation, category, NULL) AS source_category",
        "coalesce(product_name_fr, product_name) AS product_name",
        "coalesce(category_fr, category) AS category",
        "product_name_en IS NOT NULL AS is_matched",
    )


def with_null_source_labels(sales: DataFrame) -> DataFrame:
    """Add null source label columns so sales that bypass `translate` match the stored schema."""
    return sales.withColumns(dict.fromkeys(SOURCE_LABELS.names, F.lit(None).cast(TEXT)))


def retranslate(stored_sales: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return updates for stored rows whose source labels now have a different translation."""
    untranslated = (
        stored_sales.where("source_name IS NOT NULL AND source_category IS NOT NULL")
        .withColumns(
            {"previous": F.struct(*SALE.names), "needs_translation": F.lit(True)}
        )
        .drop(*LABEL_COLUMNS)
        .withColumnsRenamed(dict(zip(SOURCE_LABELS.names, LABEL_COLUMNS)))
    )
    is_unchanged = (
        "product_name <=> previous.product_name AND category <=> previous.category"
    )
    updates = translate(untranslated, lookup).where(f"NOT ({is_unchanged})")
    return updates.withColumn("removed", F.lit(False))


def find_changed_pairs(old_catalogue: DataFrame, new_catalogue: DataFrame) -> DataFrame:
    """Return the English label pairs added, dropped or retranslated between catalogue versions."""

    def prepare_version(catalogue: DataFrame, version: str) -> DataFrame:
        lookup = deduplicate_translations(catalogue)
        french_columns = [
            f"product_name_fr AS {version}_name",
            f"category_fr AS {version}_category",
        ]
        return lookup.selectExpr(
            *ENGLISH_KEY_COLUMNS, *french_columns, f"true AS in_{version}"
        )

    change_type = """
        CASE
            WHEN in_old IS NULL THEN 'added'
            WHEN in_new IS NULL THEN 'dropped'
            WHEN NOT (old_name <=> new_name AND old_category <=> new_category) THEN 'retranslated'
        END AS change"""
    return (
        prepare_version(old_catalogue, "old")
        .join(prepare_version(new_catalogue, "new"), ENGLISH_KEY_COLUMNS, "full")
        .selectExpr(
            *ENGLISH_KEY_COLUMNS,
            change_type,
            "old_name",
            "old_category",
            "new_name",
            "new_category",
        )
        .where("change IS NOT NULL")
    )


def with_usage_counts(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Add feed_lines, the number of lines that use each English label pair."""
    usage_counts = lines.where("needs_translation").groupBy(*LABEL_COLUMNS).count()
    joined = pairs.join(
        usage_counts.toDF(*ENGLISH_KEY_COLUMNS, "feed_lines"),
        ENGLISH_KEY_COLUMNS,
        "left",
    )
    return joined.fillna(0, ["feed_lines"])


def find_duplicate_keys(catalogue: DataFrame, lines: DataFrame) -> DataFrame:
    """Return duplicate catalogue keys and the number of extra lines a naive join would produce."""
    duplicate_keys = (
        _get_valid_entries(catalogue)
        .groupBy(*ENGLISH_KEY_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct("product_name_fr", "category_fr")).alias(
                "translation_count"
            ),
        )
        .where("row_count > 1")
    )
    extra_lines = F.col("feed_lines") * (F.col("row_count") - 1)
    return with_usage_counts(duplicate_keys, lines).withColumn(
        "extra_lines", extra_lines
    )


def find_unmatched_labels(catalogue: DataFrame, lines: DataFrame) -> DataFrame:
    """Return unmatched label pairs with the reason, line count and first ingestion time."""
    known_products = get_known_products(catalogue)
    known_names = (
        known_products.select("product_name")
        .distinct()
        .withColumn("name_is_known", F.lit(True))
    )
    reason = """
        CASE
            WHEN product_name IS NULL OR category IS NULL THEN 'null_label'
            WHEN name_is_known THEN 'other_category'
            ELSE 'unknown_name'
        END AS reason"""
    return (
        lines.where("needs_translation")
        .groupBy(*LABEL_COLUMNS)
        .agg(F.count("*").alias("line_count"), F.min("ingested_at").alias("first_seen"))
        .join(known_products, LABEL_COLUMNS, "left_anti")
        .join(prepare_for_skew_join(known_names), "product_name", "left")
        .selectExpr(*LABEL_COLUMNS, reason, "line_count", "first_seen")
    )


def get_known_products(catalogue: DataFrame) -> DataFrame:
    """Return the catalogue's distinct English label pairs as product_name and category."""
    return (
        _get_valid_entries(catalogue)
        .select(*ENGLISH_KEY_COLUMNS)
        .toDF(*LABEL_COLUMNS)
        .distinct()
    )


def find_unknown_products(catalogue: DataFrame, lines: DataFrame) -> DataFrame:
    """Return English product names not in the catalogue, with line_count and stated_category.

    stated_category is the most frequent non-null category for that name in the sale lines.
    """
    most_frequent_category = (
        "min(if(category IS NULL, NULL, struct(-count AS rarity, category))).category"
    )
    return (
        lines.where("needs_translation AND product_name IS NOT NULL")
        .groupBy(*LABEL_COLUMNS)
        .count()
        .groupBy("product_name")
        .agg(
            F.sum("count").alias("line_count"),
            F.expr(most_frequent_category).alias("stated_category"),
        )
        .join(get_known_products(catalogue), "product_name", "left_anti")
    )
