"""DuckDB SQL equivalents of the queries in `landing`."""

from retailflow.queries.inputs_sql import (
    DATE_PATTERN,
    LAYER_CTES,
    BLANK_PATTERN,
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    parse_date_sql,
)

IS_SELECTED_FILE = """(
    store_id IN ('new_york', 'paris', 'tokyo')
    AND file_name NOT LIKE '%/%' AND lower(file_name) LIKE '%.csv')"""
IS_NON_BLANK = "coalesce(trim(line_text, ' ') != '', false)"
CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,]*),'


def build_load_ctes(lines_relation: str) -> str:
    """Extend LAYER_CTES with CTEs that validate and parse the files in `lines_relation`."""
    return f"""{LAYER_CTES},
landed AS (SELECT * FROM {lines_relation} WHERE {IS_SELECTED_FILE}),
headers AS (
    SELECT store_id, file_name,
        min(line_no) FILTER ({IS_NON_BLANK}) AS header_no,
        greatest(count(*) FILTER ({IS_NON_BLANK}) - 1, 0) AS record_count,
        string_split(regexp_replace(
            arg_min(line_text, line_no) FILTER ({IS_NON_BLANK}), '^' || chr(65279), ''), ',') AS header,
        if(store_id = 'paris',
            ['ID_Vente', 'Date_Vente', 'Nom_Produit', 'Catégorie', 'Prix_Unitaire', 'Quantité'],
            ['ID_Sale', 'Sale_Date', 'Product_Name', 'Category', 'Unit_Price', 'Quantity']
        ) AS expected
    FROM landed GROUP BY store_id, file_name),
verdicts AS (
    SELECT *, CASE
        WHEN header IS NULL THEN 'empty'
        WHEN header = expected THEN 'ok'
        WHEN len(header) = 6 AND list_has_all(header, expected) THEN 'reordered'
        ELSE 'wrong_columns' END AS status
    FROM headers),
body AS (
    SELECT *, [
        nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line_text || ',', '{CSV_FIELD_PATTERN}', 1)] AS fields
    FROM landed JOIN verdicts USING (store_id, file_name)
    WHERE {IS_NON_BLANK} AND line_no > header_no),
loaded AS (SELECT * FROM body WHERE status = 'ok' AND len(fields) = 6),
records AS ({_records_sql("loaded")})"""


def _records_sql(source: str) -> str:
    return f"""
    SELECT store_id, file_name AS source_file,
        try_cast(regexp_extract(fields[1], '{INTEGER_PATTERN}', 1) AS BIGINT) AS sale_id,
        fields[2] AS sale_date, fields[3] AS product_name, fields[4] AS category,
        fields[5] AS unit_price, fields[6] AS quantity
    FROM {source}"""


LANDING_CTES = build_load_ctes("(SELECT * FROM landing_lines WHERE area = 'landing')")

LANDED_FILES = f"""
SELECT store_id, file_name, {IS_SELECTED_FILE} AS selected, count(*) FILTER ({IS_NON_BLANK}) AS line_count
FROM landing_lines WHERE area = 'landing' GROUP BY store_id, file_name"""

HEADER_CHECKS = f"""{LANDING_CTES}
SELECT store_id, file_name, status,
    coalesce(array_to_string(
        [name FOR name IN expected IF header IS NULL OR NOT list_contains(header, name)], ','), ''
    ) AS missing_columns,
    record_count
FROM verdicts"""

REJECTED_LINES = f"""{LANDING_CTES}
SELECT store_id, file_name, line_no,
    CASE WHEN status != 'ok' THEN 'bad_header'
        WHEN len(fields) < 6 THEN 'too_few_fields'
        ELSE 'too_many_fields' END AS reason,
    line_text
FROM body WHERE status != 'ok' OR len(fields) != 6"""

RECOVERY_CTES = f"""{LANDING_CTES},
rearranged AS (
    SELECT store_id, file_name,
        [fields[list_position(header, name)] FOR name IN expected] AS fields
    FROM body
    WHERE status != 'ok' AND list_unique(header) = len(header)
        AND list_has_all(header, expected[1:2]) AND len(body.fields) = len(header)),
recovered AS ({_records_sql("rearranged")})"""

RECOVERED_RECORDS = f"{RECOVERY_CTES} SELECT * FROM recovered"

INFERRED_TYPES = f"""{LANDING_CTES},
cells AS (
    SELECT store_id, file_name, generate_subscripts(fields, 1)::INTEGER AS field_no,
        unnest(fields) AS value
    FROM loaded),
fits AS (
    SELECT *, NOT regexp_matches(coalesce(value, ''), '{BLANK_PATTERN}') AS counts,
        try_cast(regexp_extract(value, '{INTEGER_PATTERN}', 1) AS INTEGER) IS NOT NULL AS is_int,
        try_cast(regexp_extract(value, '{INTEGER_PATTERN}', 1) AS BIGINT) IS NOT NULL AS is_bigint,
        regexp_matches(value, '{DECIMAL_PATTERN}') AS is_double,
        {parse_date_sql("value", DATE_PATTERN)} IS NOT NULL AS is_date,
        list_position([is_int, is_bigint, is_double, is_date, true], true) AS first_fit
    FROM cells),
votes AS (
    SELECT *, count(*) FILTER (counts)
        OVER (PARTITION BY store_id, file_name, field_no, first_fit) AS votes
    FROM fits)
SELECT store_id, file_name, field_no, count(*) FILTER (counts) AS value_count,
    CASE WHEN bool_and(is_int) FILTER (counts) THEN 'int'
        WHEN bool_and(is_bigint) FILTER (counts) THEN 'bigint'
        WHEN bool_and(is_double) FILTER (counts) THEN 'double'
        WHEN bool_and(is_date) FILTER (counts) THEN 'date'
        ELSE 'string' END AS inferred_type,
    ['int', 'bigint', 'double', 'date', 'string'][
        first(first_fit ORDER BY votes DESC, first_fit)] AS usual_type
FROM votes GROUP BY store_id, file_name, field_no"""

DUPLICATE_FILES = f"""
WITH contents AS (
    SELECT store_id, area, file_name, list(line_text ORDER BY line_no) AS content
    FROM landing_lines WHERE lower(file_name) LIKE '%.csv' AND {IS_NON_BLANK}
    GROUP BY ALL HAVING count(*) >= 2)
SELECT store_id, area, file_name, first(area) OVER copies AS original_area,
    first(file_name) OVER copies AS original_name, len(content) AS line_count
FROM contents
WINDOW copies AS (PARTITION BY store_id, content ORDER BY area, file_name)
QUALIFY row_number() OVER copies > 1"""

LOADED_RECORDS = f"{LANDING_CTES} SELECT * FROM records"

PARIS_AFTER_APPEND = f"""{LANDING_CTES}
SELECT id_vente, date_vente, nom_produit, categorie, prix_unitaire, quantite, source_file,
    false AS is_new
FROM feed_paris
UNION ALL
SELECT sale_id, sale_date, product_name, category, unit_price, quantity, source_file, true
FROM records WHERE store_id = 'paris'"""

RESTORE_OUTCOMES = f"""
WITH files AS (
    SELECT area, store_id, file_name, count(*) FILTER ({IS_NON_BLANK}) AS line_count
    FROM landing_lines GROUP BY ALL)
SELECT store_id, file_name,
    CASE WHEN NOT {IS_SELECTED_FILE} THEN 'ignored'
        WHEN landed.area IS NOT NULL THEN 'skipped'
        ELSE 'restored' END AS outcome,
    if(outcome = 'restored', archived.line_count, landed.line_count) AS landing_line_count
FROM (SELECT * FROM files WHERE area = 'archive') AS archived
LEFT JOIN (SELECT * FROM files WHERE area = 'landing') AS landed USING (store_id, file_name)"""
