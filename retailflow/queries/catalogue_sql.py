"""DuckDB reference queries for the exact results of `catalogue`.

The edit-distance queries are omitted because DuckDB measures edit distance in bytes.
"""

from retailflow.queries.inputs_sql import (
    LAYER_CTES,
    lookup_sql,
    deduplicate_sales_sql,
    clean_catalogue_sql,
    translated,
)

CATALOGUE_LOOKUP = f"{LAYER_CTES} SELECT * FROM lookup"

TRANSLATED_LABELS = f"""{LAYER_CTES}
SELECT store_id, sale_id, product_name AS source_name, category AS source_category,
    coalesce(product_name_fr, product_name) AS product_name,
    coalesce(category_fr, category) AS category, row_count IS NOT NULL AS is_matched
FROM english LEFT JOIN lookup ON product_name = product_name_en AND category = category_en"""

DUPLICATE_KEYS = f"""{LAYER_CTES},
repeated AS (
    SELECT product_name_en, category_en, count(*) AS row_count,
        count(DISTINCT (product_name_fr, category_fr)) AS translation_count
    FROM {clean_catalogue_sql("product_catalogue")}
    WHERE product_name_en IS NOT NULL AND category_en IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1)
SELECT repeated.*, count(store_id) AS feed_lines, count(store_id) * (row_count - 1) AS extra_lines
FROM repeated LEFT JOIN english ON product_name = product_name_en AND category = category_en
GROUP BY product_name_en, category_en, row_count, translation_count"""

UNMATCHED_LABELS = f"""{LAYER_CTES}
SELECT product_name, category,
    CASE WHEN product_name IS NULL OR category IS NULL THEN 'null_label'
        WHEN product_name IN (SELECT product_name_en FROM lookup) THEN 'other_category'
        ELSE 'unknown_name' END AS reason,
    count(*) AS line_count, min(ingested_at) AS first_seen
FROM english ANTI JOIN lookup ON product_name = product_name_en AND category = category_en
GROUP BY product_name, category"""

EDITION_CHANGES = f"""{LAYER_CTES},
compared AS (
    SELECT product_name_en, category_en,
        CASE WHEN lookup.row_count IS NULL THEN 'added'
            WHEN revised.row_count IS NULL THEN 'dropped'
            ELSE 'retranslated' END AS change,
        lookup.product_name_fr AS old_name, lookup.category_fr AS old_category,
        revised.product_name_fr AS new_name, revised.category_fr AS new_category
    FROM lookup FULL JOIN {lookup_sql("catalogue_revision")} AS revised
        USING (product_name_en, category_en))
SELECT compared.*, count(store_id) AS feed_lines
FROM compared LEFT JOIN english ON product_name = product_name_en AND category = category_en
WHERE change != 'retranslated'
    OR old_name IS DISTINCT FROM new_name OR old_category IS DISTINCT FROM new_category
GROUP BY ALL"""

RELABELLED_SALES = f"""{LAYER_CTES},
revised AS {deduplicate_sales_sql(translated("typed", "catalogue_revision"))}
SELECT store_name, sale_id, sale_date,
    unified.product_name AS old_name, unified.category AS old_category,
    revised.product_name AS new_name, revised.category AS new_category
FROM unified JOIN revised USING (store_name, sale_id, sale_date)
WHERE old_name IS DISTINCT FROM new_name OR old_category IS DISTINCT FROM new_category"""

ALIAS_FAMILIES = f"""{LAYER_CTES},
entries AS (
    SELECT * FROM {clean_catalogue_sql("product_catalogue")} UNION SELECT * FROM {clean_catalogue_sql("catalogue_revision")}),
links AS (
    SELECT unnest([product_name_en, product_name_fr]) AS one,
        unnest([product_name_fr, product_name_en]) AS other
    FROM entries WHERE product_name_en IS NOT NULL AND product_name_fr IS NOT NULL),
relatives AS (
    SELECT one, other FROM links
    UNION
    SELECT relatives.one, links.other FROM relatives JOIN links ON relatives.other = links.one),
revenues AS (SELECT product_name AS other, sum(amount_eur) AS revenue FROM fact GROUP BY ALL)
SELECT one AS product_name, min(other) AS family_name, count(*) AS family_size,
    sum(revenue)::DECIMAL(28, 2) AS family_revenue_eur
FROM relatives LEFT JOIN revenues USING (other) GROUP BY one"""
