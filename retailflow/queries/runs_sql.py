"""DuckDB SQL equivalents of the queries in `runs`."""

from retailflow.queries.inputs_sql import (
    LAYER_CTES,
    merged,
    deduplicate_sales_sql,
    convert_to_eur_sql,
    union_kpis_sql,
    translated,
    typed,
)
from retailflow.queries.landing_sql import LANDING_CTES, RECOVERY_CTES, build_load_ctes

_NEW_RAW = "SELECT *, TIMESTAMP '9999-12-31' AS ingested_at FROM records"
_FIRST_RUN_CTES = f"""
first_unified AS {deduplicate_sales_sql(translated(typed(f"({_NEW_RAW})")))},
first_fact AS {convert_to_eur_sql("first_unified")}"""
_LANDED_OR_RESTORED = """(
    SELECT * FROM landing_lines WHERE area IN ('landing', 'archive')
    QUALIFY area = max(area) OVER (PARTITION BY store_id, file_name))"""

FIRST_RUN_KPIS = f"{LANDING_CTES}, {_FIRST_RUN_CTES} {union_kpis_sql('first_fact')}"

REPLAY_KPIS = f"{build_load_ctes(_LANDED_OR_RESTORED)}, {_FIRST_RUN_CTES} {union_kpis_sql('first_fact')}"

ADMITTED_KPIS = f"""{RECOVERY_CTES},
all_raw AS (
    SELECT *, TIMESTAMP '2000-01-01' AS ingested_at FROM records
    UNION ALL SELECT *, TIMESTAMP '2000-01-02' FROM recovered),
whole_fact AS {convert_to_eur_sql(deduplicate_sales_sql(translated(typed("all_raw"))))}
{union_kpis_sql("whole_fact")}"""

_WITHOUT_FIXES = (
    "(SELECT * FROM translated WHERE NOT ends_with(source_file, '_fix.csv'))"
)
FACT_WITHOUT_FIX_FILES = f"{LAYER_CTES} SELECT * FROM {convert_to_eur_sql(deduplicate_sales_sql(_WITHOUT_FIXES))}"

# Prefix file names with the run number to avoid collisions between the two runs.
_TWO_RUNS = """(
    SELECT * REPLACE (if(area = 'archive', '1', '2') || file_name AS file_name)
    FROM landing_lines WHERE area IN ('archive', 'landing'))"""
KPIS_BEFORE_AND_AFTER_REBUILD = f"""{build_load_ctes(_TWO_RUNS)},
all_raw AS (
    SELECT * REPLACE (substr(source_file, 2) AS source_file),
        ('2000-01-0' || left(source_file, 1))::TIMESTAMP AS ingested_at
    FROM records),
fact_before AS {convert_to_eur_sql(deduplicate_sales_sql(translated(typed("all_raw"))))},
fact_after AS {convert_to_eur_sql(deduplicate_sales_sql(translated(typed("all_raw"), "catalogue_revision")))}
SELECT 'before' AS stage, * FROM ({union_kpis_sql("fact_before")})
UNION ALL SELECT 'after', * FROM ({union_kpis_sql("fact_after")})"""

SCHEDULED_RUN_KPIS = f"""{LANDING_CTES},
all_raw AS (SELECT * FROM raw UNION ALL {_NEW_RAW}),
updates AS {deduplicate_sales_sql(translated(typed("all_raw")))},
whole_fact AS {convert_to_eur_sql(merged("updates"))}
{union_kpis_sql("whole_fact")}"""

STORE_STATUS = f"""{LANDING_CTES}, {_FIRST_RUN_CTES},
left_over AS (
    SELECT DISTINCT store_id, file_name FROM landing_lines WHERE area = 'landing'
    EXCEPT SELECT store_id, file_name FROM verdicts WHERE status = 'ok')
SELECT store_id,
    (SELECT count(*) FROM records WHERE store_id = stores.store_id) AS raw_rows,
    (SELECT count(*) FROM first_unified WHERE store_id = stores.store_id) AS unified_rows,
    (SELECT count(*) FROM first_fact WHERE store_id = stores.store_id) AS fact_rows,
    (SELECT sum(amount_eur)::DECIMAL(28, 2) FROM first_fact WHERE store_id = stores.store_id)
        AS revenue_eur,
    (SELECT count(*) FROM left_over WHERE store_id = stores.store_id) AS files_left
FROM stores"""

BUSINESS_COLUMN_COUNTS = f"""{LANDING_CTES}, {_FIRST_RUN_CTES},
counts AS (
    SELECT count(*) AS row_count, [
        count(sale_id), count(sale_date), count(product_name), count(category), count(unit_price),
        count(quantity), count(line_amount), count(currency), count(store_name), count(city),
        count(country)] AS filled
    FROM first_unified)
SELECT
    unnest([
        'sale_id', 'sale_date', 'product_name', 'category', 'unit_price', 'quantity',
        'line_amount', 'currency', 'store_name', 'city', 'country']) AS column_name,
    unnest([
        'bigint', 'date', 'string', 'string', 'decimal(10,2)', 'int',
        'decimal(21,2)', 'string', 'string', 'string', 'string']) AS data_type,
    row_count, row_count - unnest(filled) AS null_count
FROM counts"""
