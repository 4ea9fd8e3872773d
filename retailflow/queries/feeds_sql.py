"""DuckDB reference queries for `feeds`."""

from retailflow.queries.inputs_sql import (
    DATETIME_PATTERN,
    LAYER_CTES,
    BLANK_PATTERN,
    DECIMAL_PATTERN,
    DEDUP_ORDER,
    INTEGER_PATTERN,
    deduplicate_sales_sql,
    convert_to_eur_sql,
    parse_date_sql,
)


def _error_reason_sql(column: str, parsed_value: str) -> str:
    is_missing = f"regexp_matches(coalesce({column}, ''), '{BLANK_PATTERN}')"
    return f"if({parsed_value} IS NULL, '{column}:' || if({is_missing}, 'missing', 'unreadable'), NULL)"


HARMONISED_LINES = f"{LAYER_CTES} SELECT * FROM typed"

QUARANTINED_ROWS = f"""{LAYER_CTES}
SELECT *, concat_ws(',',
    if(sale_id IS NULL, 'sale_id:missing', NULL),
    {_error_reason_sql("sale_date", parse_date_sql("sale_date", DATETIME_PATTERN))},
    {_error_reason_sql("unit_price", f"try_cast(regexp_extract(unit_price, '{DECIMAL_PATTERN}', 1) AS DEC(10, 2))")},
    {_error_reason_sql("quantity", f"try_cast(regexp_extract(quantity, '{INTEGER_PATTERN}', 1) AS INTEGER)")}
) AS reasons
FROM raw WHERE reasons != ''"""

ERROR_COUNTS = f"""
SELECT store_id, split_part(reason, ':', 1) AS column_name, split_part(reason, ':', 2) AS fault,
    count(*) AS line_count, count(DISTINCT source_file) AS file_count, max(ingested_at) AS last_seen
FROM (SELECT *, unnest(string_split(reasons, ',')) AS reason FROM ({QUARANTINED_ROWS}))
GROUP BY ALL"""

COLUMN_PROFILES = f"""{LAYER_CTES},
cells AS (
    SELECT store_id,
        unnest(['sale_id', 'sale_date', 'product_name', 'category', 'unit_price', 'quantity'])
            AS column_name,
        unnest([sale_id::VARCHAR, sale_date, product_name, category, unit_price, quantity])
            AS value
    FROM raw),
counted AS (
    SELECT *, count(value) OVER (PARTITION BY store_id, column_name, value) AS copies FROM cells)
SELECT store_id, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count, max(length(value))::INTEGER AS max_length,
    first(value ORDER BY copies DESC, value) AS top_value, max(copies) AS top_count
FROM counted GROUP BY store_id, column_name"""

LOAD_LOG = f"""{LAYER_CTES},
marked AS (
    SELECT *, ingested_at > min(ingested_at) OVER (PARTITION BY store_id, source_file) AS again
    FROM raw)
SELECT store_id, row_number() OVER loads AS load_no, ingested_at, count(*) AS inserted_rows,
    (sum(count(*)) OVER loads)::BIGINT AS total_rows, count(DISTINCT source_file) AS file_count,
    count(DISTINCT source_file) FILTER (again) AS reloaded_files
FROM marked GROUP BY store_id, ingested_at
WINDOW loads AS (PARTITION BY store_id ORDER BY ingested_at)"""

KEY_CONFLICTS = f"""{LAYER_CTES}
SELECT store_name, sale_id, sale_date, count(*) AS line_count,
    count(DISTINCT (product_name, category, unit_price, quantity)) AS variant_count,
    count(DISTINCT source_file) AS file_count,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM typed WHERE sale_id IS NOT NULL AND sale_date IS NOT NULL
GROUP BY ALL HAVING count(*) > 1"""

REDATED_SALE_IDS = f"""{LAYER_CTES},
dated AS (SELECT * FROM {convert_to_eur_sql("unified")} WHERE sale_id IS NOT NULL AND sale_date IS NOT NULL),
latest AS {deduplicate_sales_sql("dated", "store_name, sale_id")}
SELECT store_name, sale_id, latest.sale_date AS reported_date, count(*) + 1 AS date_count,
    sum(dated.amount_eur)::DECIMAL(28, 2) AS surplus_eur
FROM latest JOIN dated USING (store_name, sale_id)
WHERE dated.sale_date != latest.sale_date GROUP BY ALL"""

ARRIVAL_LAGS = f"""{LAYER_CTES},
arrivals AS (
    SELECT store_id, strftime(sale_date, '%Y-%m') AS year_month,
        date_diff('month', sale_date, min(ingested_at)::DATE)::INTEGER AS lag_months
    FROM typed WHERE sale_id IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY store_id, sale_id, sale_date)
SELECT DISTINCT *, count(*) OVER (PARTITION BY store_id, year_month, lag_months) AS sale_count,
    cume_dist() OVER (PARTITION BY store_id, year_month ORDER BY lag_months) AS arrived_share
FROM arrivals"""

RECONCILIATION = f"""{LAYER_CTES},
judged AS (
    SELECT *, sale_id IS NULL OR sale_date IS NULL AS keyless,
        keyless OR row_number() OVER (
            PARTITION BY store_name, sale_id, sale_date ORDER BY {DEDUP_ORDER}) = 1 AS kept
    FROM {convert_to_eur_sql("typed")})
SELECT store_id, year_month, count(*) AS raw_rows, count(*) FILTER (kept) AS unified_rows,
    count(*) FILTER (NOT kept) AS superseded_rows, count(*) FILTER (keyless) AS keyless_rows,
    count(*) FILTER (kept AND amount_eur IS NULL) AS unvalued_rows,
    coalesce(sum(amount_eur), 0)::DECIMAL(28, 2) AS raw_eur,
    coalesce(sum(amount_eur) FILTER (kept), 0)::DECIMAL(28, 2) AS unified_eur,
    coalesce(sum(amount_eur) FILTER (NOT kept), 0)::DECIMAL(28, 2) AS superseded_eur
FROM judged GROUP BY ALL"""

SALE_VERSIONS = f"""{LAYER_CTES},
openings AS (
    SELECT * FROM {deduplicate_sales_sql("translated", "store_name, sale_id, sale_date, ingested_at")}
    WHERE sale_id IS NOT NULL AND sale_date IS NOT NULL
    QUALIFY (product_name, category, unit_price, quantity) IS DISTINCT FROM
        lag((product_name, category, unit_price, quantity))
            OVER (PARTITION BY store_name, sale_id, sale_date ORDER BY ingested_at))
SELECT store_name, sale_id, sale_date, (row_number() OVER history)::INTEGER AS version_no,
    product_name, category, unit_price, quantity,
    ingested_at AS valid_from, lead(ingested_at) OVER history AS valid_to
FROM openings
WINDOW history AS (PARTITION BY store_name, sale_id, sale_date ORDER BY ingested_at)"""

REVENUE_AT_MONTH_ENDS = f"""{LAYER_CTES},
cutoffs AS (SELECT DISTINCT last_day(ingested_at) + 1 AS as_of FROM raw),
known AS (SELECT * FROM typed JOIN cutoffs ON ingested_at < as_of)
SELECT as_of, year_month, count(*) AS line_count, sum(amount_eur)::DECIMAL(28, 2) AS revenue_eur
FROM {convert_to_eur_sql(deduplicate_sales_sql("known", "as_of, store_name, sale_id, sale_date"))}
GROUP BY ALL"""
