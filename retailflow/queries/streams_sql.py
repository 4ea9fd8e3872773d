"""DuckDB SQL for the final results of the streaming KPIs in `streams`.

Streams whose final output must match a batch job or report reuse that query's SQL.
"""

from retailflow.queries.inputs_sql import LAYER_CTES, convert_to_eur_sql
from retailflow.queries.kpis_sql import REVENUE

LIVE_STORE_REVENUE = f"""{LAYER_CTES}
SELECT year_month, store_name, count(*) AS line_count, {REVENUE} AS revenue_eur
FROM {convert_to_eur_sql("unified")} GROUP BY ALL"""

LOAD_QUALITY = f"""{LAYER_CTES}
SELECT store_id, ingested_at::DATE AS load_date, count(*) AS line_count,
    count(*) FILTER (sale_id IS NULL OR sale_date IS NULL) AS keyless_lines,
    count(*) FILTER (line_amount IS NULL) AS unvalued_lines,
    count(*) FILTER (store_id != 'paris' AND row_count IS NULL) AS unmatched_lines,
    count(*) FILTER (date_diff('month', sale_date, ingested_at::DATE) > 1) AS late_lines
FROM typed LEFT JOIN lookup ON product_name = product_name_en AND category = category_en
GROUP BY ALL"""

FOUR_WEEK_REVENUE = f"""{LAYER_CTES},
spread AS (
    SELECT *, sale_date - (isodow(sale_date)::INTEGER - 1) - unnest([0, 7, 14, 21]) AS window_start
    FROM fact WHERE sale_date IS NOT NULL)
SELECT window_start, window_start + 28 AS window_end, store_name, category,
    count(*) AS line_count, {REVENUE} AS revenue_eur
FROM spread GROUP BY ALL"""
