"""DuckDB SQL equivalents of the queries in `unified`."""

from retailflow.queries.inputs_sql import (
    LAYER_CTES,
    merged,
    deduplicate_sales_sql,
    translated,
    typed,
)

UNIFIED_SALES = f"{LAYER_CTES} SELECT * FROM unified"

MERGED_SALES = f"{LAYER_CTES} SELECT * FROM merged"

MERGED_WITHOUT_KNOWN_KEYLESS = f"""{LAYER_CTES},
unknown AS (
    SELECT * FROM unified AS line
    ANTI JOIN (SELECT * FROM booked WHERE sale_id IS NULL OR sale_date IS NULL) AS held
        ON line.store_name = held.store_name
        AND line.sale_id IS NOT DISTINCT FROM held.sale_id
        AND line.sale_date IS NOT DISTINCT FROM held.sale_date
        AND line.product_name IS NOT DISTINCT FROM held.product_name
        AND line.category IS NOT DISTINCT FROM held.category
        AND line.unit_price IS NOT DISTINCT FROM held.unit_price
        AND line.quantity IS NOT DISTINCT FROM held.quantity)
SELECT * FROM {merged("unknown")}"""

MERGED_BY_SALE_ID = f"""{LAYER_CTES},
latest AS {deduplicate_sales_sql("unified", "store_name, sale_id")}
SELECT * FROM {merged("latest", "store_name, sale_id")}"""

_WHITESPACE = r"[ \t\n\r\f\x0B]*"
REPAIRED_SALES = rf"""{LAYER_CTES},
repaired AS (
    SELECT * REPLACE (
        CASE store_id
            WHEN 'new_york'
                THEN regexp_replace(sale_date, '^{_WHITESPACE}(\d\d)/(\d\d)/(\d\d\d\d)', '\3-\1-\2')
            WHEN 'paris'
                THEN regexp_replace(sale_date, '^{_WHITESPACE}(\d\d)/(\d\d)/(\d\d\d\d)', '\3-\2-\1')
            ELSE regexp_replace(sale_date, '^{_WHITESPACE}(\d\d\d\d)年(\d\d)月(\d\d)日', '\1-\2-\3')
        END AS sale_date,
        CASE store_id
            WHEN 'new_york' THEN regexp_replace(unit_price, '^{_WHITESPACE}\$([-+0-9])', '\1')
            WHEN 'paris' THEN replace(unit_price, ',', '.')
            ELSE regexp_replace(unit_price, '([0-9])円{_WHITESPACE}$', '\1')
        END AS unit_price,
        if(store_id = 'tokyo', translate(quantity, '０１２３４５６７８９', '0123456789'), quantity)
            AS quantity)
    FROM raw)
SELECT * FROM {deduplicate_sales_sql(translated(typed("repaired")))}"""

MERGE_CHANGES = f"""{LAYER_CTES},
incoming AS (SELECT * EXCLUDE (ingested_at, source_file) FROM unified),
held AS (SELECT * EXCLUDE (ingested_at, source_file) FROM booked),
images AS (
    SELECT held AS preimage, incoming AS postimage
    FROM held JOIN incoming USING (store_name, sale_id, sale_date)
    WHERE preimage IS DISTINCT FROM postimage)
SELECT 'insert' AS change_type, *
FROM incoming ANTI JOIN held USING (store_name, sale_id, sale_date)
UNION ALL SELECT 'update_preimage', preimage.* FROM images
UNION ALL SELECT 'update_postimage', postimage.* FROM images"""
