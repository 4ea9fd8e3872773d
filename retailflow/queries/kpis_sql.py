"""DuckDB SQL equivalents of the queries in `kpis`."""

from retailflow.queries.inputs_sql import LAYER_CTES, convert_to_eur_sql, union_kpis_sql
from retailflow.queries.unified_sql import MERGE_CHANGES

REVENUE = "sum(amount_eur)::DECIMAL(28, 2)"
REVISED_RATES = (
    "WHEN 'EUR' THEN 1 WHEN 'USD' THEN 0.91 WHEN 'JPY' THEN 0.0062 WHEN 'CHF' THEN 1.04"
)

SALES_FACT = f"{LAYER_CTES} SELECT * FROM fact"

MERGED_FACT = f"{LAYER_CTES} SELECT * FROM {convert_to_eur_sql('merged')}"

BOOKED_KPIS = f"{LAYER_CTES} {union_kpis_sql('fact')}"

MONTHLY_REVENUE = f"""{LAYER_CTES}
SELECT year_month, {REVENUE} AS revenue_eur FROM fact
GROUP BY ALL ORDER BY year_month NULLS FIRST"""

MONTHLY_STORE_REVENUE = f"""{LAYER_CTES}
SELECT year_month, store_name, {REVENUE} AS revenue_eur FROM fact
GROUP BY ALL ORDER BY year_month NULLS FIRST, store_name"""

PRODUCTS_BY_QUANTITY = """
SELECT product_name, sum(quantity)::BIGINT AS total_quantity,
    row_number() OVER (ORDER BY sum(quantity) DESC NULLS LAST, product_name NULLS LAST) AS rank_no
FROM booked_sales GROUP BY product_name ORDER BY rank_no"""

PRODUCTS_BY_REVENUE = f"""{LAYER_CTES}
SELECT product_name, {REVENUE} AS revenue_eur,
    row_number() OVER (ORDER BY {REVENUE} DESC NULLS LAST, product_name NULLS LAST) AS rank_no
FROM fact GROUP BY product_name ORDER BY rank_no"""

REFRESHED_STORE_REVENUE = f"""{LAYER_CTES},
earlier AS (SELECT year_month, store_name, {REVENUE} AS revenue_eur FROM fact GROUP BY ALL),
later AS (
    SELECT year_month, store_name, {REVENUE} AS revenue_eur FROM {convert_to_eur_sql("merged")} GROUP BY ALL)
SELECT later.*, earlier.revenue_eur AS previous_eur,
    coalesce(later.year_month, '') IN (SELECT coalesce(year_month, '') FROM {convert_to_eur_sql("unified")})
        AS refreshed
FROM later LEFT JOIN earlier
    ON later.year_month IS NOT DISTINCT FROM earlier.year_month
    AND later.store_name = earlier.store_name"""

MERGED_PRODUCT_TOTALS = f"""{LAYER_CTES}
SELECT product_name, count(*) AS line_count, sum(quantity)::BIGINT AS total_quantity,
    {REVENUE} AS revenue_eur
FROM {convert_to_eur_sql("merged")} GROUP BY ALL"""

MERGE_EFFECT = f"""
SELECT year_month, store_name,
    count(*) FILTER (change_type = 'insert') AS inserted_rows,
    count(*) FILTER (change_type = 'update_postimage') AS updated_rows,
    coalesce(sum(amount_eur) FILTER (change_type = 'insert'), 0)::DECIMAL(28, 2) AS inserted_eur,
    (coalesce(sum(amount_eur) FILTER (change_type = 'update_postimage'), 0)
        - coalesce(sum(amount_eur) FILTER (change_type = 'update_preimage'), 0)
    )::DECIMAL(28, 2) AS corrected_eur
FROM {convert_to_eur_sql(f"({MERGE_CHANGES})")} GROUP BY year_month, store_name"""

RESTATEMENT_EFFECT = f"""{LAYER_CTES},
stored AS (SELECT * EXCLUDE (rate_eur, amount_eur, year_month), amount_eur AS was FROM fact)
SELECT year_month, currency, count(*) AS line_count, sum(was)::DECIMAL(28, 2) AS old_eur,
    {REVENUE} AS new_eur,
    (coalesce(new_eur, 0) - coalesce(old_eur, 0))::DECIMAL(28, 2) AS difference_eur
FROM {convert_to_eur_sql("stored", REVISED_RATES)} GROUP BY year_month, currency"""

SALES_WITHOUT_RATE = f"""{LAYER_CTES}
SELECT currency, store_name, year_month, count(*) AS line_count,
    sum(line_amount)::DECIMAL(31, 2) AS local_amount
FROM fact WHERE rate_eur IS NULL GROUP BY ALL"""
