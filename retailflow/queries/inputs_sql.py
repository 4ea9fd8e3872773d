"""The warehouse layers as DuckDB common table expressions over an export's tables.

Queries in the other `_sql` modules begin with LAYER_CTES. They favour readability over speed
and share no code with the Spark jobs, so they serve as an independent reference implementation.
"""

_WHITESPACE = r"[ \t\n\r\f\x0B]*"
INTEGER_PATTERN = f"^{_WHITESPACE}([+-]?[0-9]+){_WHITESPACE}$"
DECIMAL_PATTERN = rf"^{_WHITESPACE}([+-]?[0-9]+(\.[0-9]+)?){_WHITESPACE}$"
DATE_PATTERN = f"^{_WHITESPACE}([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}){_WHITESPACE}$"
DATETIME_PATTERN = (
    f"^{_WHITESPACE}([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})([ T]|{_WHITESPACE}$)"
)
BLANK_PATTERN = f"^{_WHITESPACE}$"

DEDUP_ORDER = """
    ingested_at DESC, source_file DESC, sale_date DESC NULLS LAST, quantity DESC NULLS LAST,
    unit_price DESC NULLS LAST, product_name DESC NULLS LAST, category DESC NULLS LAST"""
SALE_COLUMNS = """
    sale_id, sale_date, product_name, category, unit_price, quantity,
    (unit_price::DECIMAL(21, 2) * quantity)::DECIMAL(21, 2) AS line_amount,
    currency, store_name, city, country, ingested_at, source_file, store_id"""
RATES = "WHEN 'EUR' THEN 1 WHEN 'USD' THEN 0.93 WHEN 'JPY' THEN 0.006"


def parse_date_sql(text: str, pattern: str) -> str:
    """Build SQL that parses the date `pattern` extracts from `text`, giving NULL if invalid."""
    date_text = f"regexp_extract({text}, '{pattern}', 1)"
    return f"CASE WHEN {date_text} >= '0001' THEN try_cast({date_text} AS DATE) END"


def convert_to_eur_sql(sales: str, rates: str = RATES) -> str:
    """Build SQL that adds the exchange rate, euro amount and month to `sales`."""
    return f"""(
    SELECT *,
        (CASE currency {rates} END)::DECIMAL(10, 6) AS rate_eur,
        try_cast(round(line_amount * rate_eur, 2) AS DECIMAL(18, 2)) AS amount_eur,
        strftime(sale_date, '%Y-%m') AS year_month
    FROM {sales})"""


def clean_catalogue_sql(table: str) -> str:
    """Build SQL that renames the catalogue columns and converts empty strings to NULL."""
    return f"""(
    SELECT nullif(nom_produit_anglais, '') AS product_name_en,
        nullif(categorie_anglais, '') AS category_en,
        nullif(nom_produit_francais, '') AS product_name_fr,
        nullif(categorie_francais, '') AS category_fr
    FROM {table})"""


def lookup_sql(table: str) -> str:
    """Build SQL that deduplicates a catalogue to one translation per English name and category."""
    return f"""(
    SELECT *, count(*) OVER (PARTITION BY product_name_en, category_en) AS row_count
    FROM {clean_catalogue_sql(table)}
    WHERE product_name_en IS NOT NULL AND category_en IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_name_en, category_en
        ORDER BY product_name_fr NULLS LAST, category_fr NULLS LAST) = 1)"""


def typed(raw: str) -> str:
    """Build SQL that parses raw rows into typed columns and joins the store attributes."""
    return f"""(
    SELECT {SALE_COLUMNS} FROM (
        SELECT * REPLACE (
            {parse_date_sql("sale_date", DATETIME_PATTERN)} AS sale_date,
            try_cast(regexp_extract(unit_price, '{DECIMAL_PATTERN}', 1) AS DECIMAL(10, 2)) AS unit_price,
            try_cast(regexp_extract(quantity, '{INTEGER_PATTERN}', 1) AS INTEGER) AS quantity)
        FROM {raw}
    ) JOIN stores USING (store_id))"""


def translated(lines: str, table: str = "product_catalogue") -> str:
    """Build SQL that translates the labels of typed lines into French."""
    return f"""(
    SELECT line.* REPLACE (
        coalesce(product_name_fr, line.product_name) AS product_name,
        coalesce(category_fr, line.category) AS category)
    FROM {lines} AS line LEFT JOIN {lookup_sql(table)}
        ON if(store_id = 'paris', NULL, product_name) = product_name_en
        AND category = category_en)"""


def deduplicate_sales_sql(
    lines: str, key: str = "store_name, sale_id, sale_date"
) -> str:
    """Build SQL that keeps the latest line per key, plus all lines with a null key column."""
    has_null_key = " OR ".join(f"{column} IS NULL" for column in key.split(", "))
    return f"""(
    SELECT * FROM {lines}
    QUALIFY {has_null_key} OR row_number() OVER (PARTITION BY {key} ORDER BY {DEDUP_ORDER}) = 1)"""


def merged(updates: str, key: str = "store_name, sale_id, sale_date") -> str:
    """Build SQL that returns the booked sales after upserting `updates`."""
    return f"""(
    SELECT * FROM booked ANTI JOIN {updates} USING ({key})
    UNION ALL
    SELECT fresh.* FROM {updates} AS fresh LEFT JOIN booked USING ({key}))"""


def union_kpis_sql(fact: str) -> str:
    """Build SQL that unions the four KPI aggregates of a fact table."""
    return f"""
SELECT kpi, year_month, store_name, product_name, revenue_eur, total_quantity FROM (
    SELECT 'revenue_monthly' AS kpi, year_month, sum(amount_eur)::DECIMAL(28, 2) AS revenue_eur
    FROM {fact} GROUP BY year_month
    UNION ALL BY NAME
    SELECT 'revenue_store_monthly' AS kpi, year_month, store_name,
        sum(amount_eur)::DECIMAL(28, 2) AS revenue_eur
    FROM {fact} GROUP BY year_month, store_name
    UNION ALL BY NAME
    SELECT 'products_by_revenue' AS kpi, product_name,
        sum(amount_eur)::DECIMAL(28, 2) AS revenue_eur
    FROM {fact} GROUP BY product_name
    UNION ALL BY NAME
    SELECT 'products_by_quantity' AS kpi, product_name, sum(quantity)::BIGINT AS total_quantity
    FROM {fact} GROUP BY product_name)"""


LAYER_CTES = f"""
WITH RECURSIVE
stores (store_id, currency, store_name, city, country) AS (VALUES
    ('new_york', 'USD', 'Boutique New York', 'New York', 'USA'),
    ('paris', 'EUR', 'Boutique Paris', 'Paris', 'France'),
    ('tokyo', 'JPY', 'Boutique Tokyo', 'Tokyo', 'Japon')),
raw AS (
    SELECT 'new_york' AS store_id, source_file, id_sale AS sale_id, sale_date, product_name,
        category, unit_price, quantity, ingested_at
    FROM feed_new_york
    UNION ALL
    SELECT 'paris', source_file, id_vente, date_vente, nom_produit, categorie, prix_unitaire,
        quantite, ingested_at
    FROM feed_paris
    UNION ALL
    SELECT 'tokyo', source_file, id_sale, sale_date, product_name, category, unit_price,
        quantity, ingested_at
    FROM feed_tokyo),
english AS (SELECT * FROM raw WHERE store_id != 'paris'),
lookup AS {lookup_sql("product_catalogue")},
typed AS {typed("raw")},
translated AS {translated("typed")},
unified AS {deduplicate_sales_sql("translated")},
booked AS (SELECT {SALE_COLUMNS} FROM booked_sales),
merged AS {merged("unified")},
fact AS {convert_to_eur_sql("booked")}"""
