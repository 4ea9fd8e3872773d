"""DuckDB SQL equivalents of the queries in `reports`."""

from retailflow.queries.inputs_sql import LAYER_CTES
from retailflow.queries.kpis_sql import REVENUE

LOWER_MEDIAN = "list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2]"

DAYS_WITHOUT_SALES = f"""{LAYER_CTES},
active AS (SELECT store_id, sale_date FROM booked UNION SELECT store_id, sale_date FROM typed)
SELECT store_id, lag(sale_date) OVER (PARTITION BY store_id ORDER BY sale_date) + 1 AS gap_start,
    sale_date - 1 AS gap_end, (sale_date - gap_start)::INTEGER AS day_count
FROM active QUALIFY day_count > 0"""

SALE_ID_GAPS = """
WITH neighbours AS (
    SELECT store_name, sale_id::HUGEINT AS above,
        lag(sale_id::HUGEINT) OVER (PARTITION BY store_name ORDER BY sale_id) AS below
    FROM booked_sales)
SELECT store_name, (below + 1)::BIGINT AS gap_start, (above - 1)::BIGINT AS gap_end,
    try_cast(above - below - 1 AS BIGINT) AS missing_count
FROM neighbours WHERE above - below > 1"""

PRICE_OUTLIERS = f"""
WITH usual AS (
    SELECT product_name, currency, {LOWER_MEDIAN} AS usual_price
    FROM booked_sales WHERE unit_price > 0 GROUP BY ALL HAVING count(*) >= 5)
SELECT store_name, sale_id, sale_date, product_name, currency, unit_price, usual_price,
    if(unit_price > usual_price, 'high', 'low') AS direction
FROM booked_sales JOIN usual USING (product_name, currency)
WHERE unit_price > 0 AND (unit_price >= 10 * usual_price OR 10 * unit_price <= usual_price)"""

LEADERBOARDS = f"""{LAYER_CTES},
totals AS (
    SELECT product_name, {REVENUE} AS revenue_eur, sum(quantity)::BIGINT AS total_quantity
    FROM fact WHERE product_name IS NOT NULL GROUP BY ALL),
entrants AS (
    SELECT *, 'revenue' AS ranked_by, revenue_eur AS score FROM totals
    UNION ALL SELECT *, 'quantity', total_quantity FROM totals)
SELECT ranked_by,
    (row_number() OVER (PARTITION BY ranked_by ORDER BY score DESC, product_name))::INTEGER
        AS rank_no,
    product_name, revenue_eur, total_quantity
FROM entrants WHERE score IS NOT NULL QUALIFY rank_no <= 10"""

TOP_PRODUCTS_BY_STORE_MONTH = f"""{LAYER_CTES},
totals AS (
    SELECT store_name, year_month, product_name, {REVENUE} AS revenue_eur,
        sum(quantity)::BIGINT AS total_quantity
    FROM fact WHERE sale_date IS NOT NULL AND product_name IS NOT NULL GROUP BY ALL),
entrants AS (
    SELECT *, 'revenue' AS ranked_by, revenue_eur AS score FROM totals
    UNION ALL SELECT *, 'quantity', total_quantity FROM totals)
SELECT store_name, year_month, ranked_by,
    (row_number() OVER (
        PARTITION BY store_name, year_month, ranked_by ORDER BY score DESC, product_name)
    )::INTEGER AS rank_no,
    product_name, revenue_eur, total_quantity
FROM entrants WHERE score IS NOT NULL QUALIFY rank_no <= 10"""

CUBE_TOTALS = f"""{LAYER_CTES}
SELECT grouping(country, category, year_month)::INTEGER AS total_level, country, category,
    year_month, count(*) AS line_count, count(DISTINCT product_name) AS product_count,
    sum(quantity)::BIGINT AS total_quantity, {REVENUE} AS revenue_eur
FROM fact GROUP BY CUBE (country, category, year_month) HAVING count(*) > 0"""

MONTHLY_GROWTH = f"""{LAYER_CTES},
months AS (
    SELECT store_name, year_month, date_trunc('month', sale_date) AS first_day,
        {REVENUE} AS revenue
    FROM fact WHERE sale_date IS NOT NULL GROUP BY ALL)
SELECT this.store_name, this.year_month, this.revenue AS revenue_eur,
    (this.revenue - month_ago.revenue) / nullif(month_ago.revenue, 0) AS month_growth,
    (this.revenue - year_ago.revenue) / nullif(year_ago.revenue, 0) AS year_growth,
    (sum(this.revenue) OVER (
        PARTITION BY this.store_name, year(this.first_day) ORDER BY this.first_day)
    )::DECIMAL(28, 2) AS year_to_date_eur
FROM months AS this
LEFT JOIN months AS month_ago ON month_ago.store_name = this.store_name
    AND month_ago.first_day = this.first_day - INTERVAL 1 MONTH
LEFT JOIN months AS year_ago ON year_ago.store_name = this.store_name
    AND year_ago.first_day = this.first_day - INTERVAL 1 YEAR"""

DAILY_TREND = f"""{LAYER_CTES},
calendar AS (
    SELECT store_name,
        unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM fact GROUP BY store_name),
days AS (
    SELECT store_name, sale_date, count(store_id) AS line_count,
        coalesce({REVENUE}, 0) AS revenue_eur
    FROM calendar LEFT JOIN fact USING (store_name, sale_date) GROUP BY ALL)
SELECT *, (sum(revenue_eur) OVER (store ROWS 6 PRECEDING))::DECIMAL(28, 2) AS revenue_7d_eur,
    (sum(revenue_eur) OVER (store ROWS 27 PRECEDING))::DECIMAL(28, 2) AS revenue_28d_eur
FROM days WINDOW store AS (PARTITION BY store_name ORDER BY sale_date)"""

YEARLY_BRIDGE = f"""{LAYER_CTES},
years AS (
    SELECT store_name, product_name, year(sale_date)::INTEGER AS sale_year,
        sum(amount_eur) AS r1, sum(quantity) AS q1
    FROM fact
    WHERE product_name IS NOT NULL AND sale_date IS NOT NULL AND amount_eur IS NOT NULL
        AND quantity > 0
    GROUP BY ALL),
bases AS (
    SELECT store_name, product_name, sale_year + 1 AS sale_year, r1 AS r0, q1 AS q0 FROM years)
SELECT store_name, sale_year, (sum(r1) - sum(r0))::DECIMAL(28, 2) AS change_eur,
    coalesce(sum((q1 - q0) * (r0 / q0)), 0) AS volume_eur,
    coalesce(sum((r1 / q1 - r0 / q0) * q1), 0) AS price_eur,
    sum(if(q0 IS NULL, r1, 0))::DECIMAL(28, 2) AS new_eur,
    sum(if(q1 IS NULL, r0, 0))::DECIMAL(28, 2) AS lost_eur
FROM years FULL JOIN bases USING (store_name, product_name, sale_year)
GROUP BY ALL HAVING count(q0) > 0 AND count(q1) > 0"""

ABC_CLASSES = f"""{LAYER_CTES},
earners AS (
    SELECT product_name, {REVENUE} AS revenue_eur FROM fact WHERE product_name IS NOT NULL
    GROUP BY ALL HAVING revenue_eur > 0),
running AS (
    SELECT *, sum(revenue_eur) OVER (ORDER BY revenue_eur DESC, product_name) AS so_far,
        sum(revenue_eur) OVER () AS total
    FROM earners)
SELECT product_name, revenue_eur, so_far / total AS cumulative_share,
    CASE WHEN so_far - revenue_eur < 0.8 * total THEN 'A'
        WHEN so_far - revenue_eur < 0.95 * total THEN 'B'
        ELSE 'C' END AS abc_class
FROM running"""

PRICES_BY_STORE = f"""{LAYER_CTES},
prices AS (
    SELECT product_name, year(sale_date)::INTEGER AS sale_year, store_id,
        sum(amount_eur) / sum(quantity) AS price
    FROM fact SEMI JOIN stores USING (store_id)
    WHERE product_name IS NOT NULL AND sale_date IS NOT NULL AND quantity > 0 AND amount_eur > 0
    GROUP BY ALL)
SELECT product_name, sale_year, max(price) FILTER (store_id = 'new_york') AS new_york_eur,
    max(price) FILTER (store_id = 'paris') AS paris_eur,
    max(price) FILTER (store_id = 'tokyo') AS tokyo_eur, max(price) / min(price) AS price_ratio
FROM prices GROUP BY ALL HAVING count(*) >= 2"""

CATEGORY_ELASTICITIES = f"""
WITH observations AS (
    SELECT category, (category, product_name, store_name, currency) AS series,
        ln({LOWER_MEDIAN}) AS x, ln(sum(quantity)) AS y
    FROM booked_sales
    WHERE category IS NOT NULL AND product_name IS NOT NULL AND sale_date IS NOT NULL
        AND unit_price > 0 AND quantity > 0
    GROUP BY category, series, strftime(sale_date, '%Y-%m') HAVING count(*) >= 3),
centred AS (
    SELECT category, series, x - avg(x) OVER own AS dx, y - avg(y) OVER own AS dy
    FROM observations WINDOW own AS (PARTITION BY series) QUALIFY count(*) OVER own > 1)
SELECT category, count(DISTINCT series) AS series_count, count(*) AS observation_count,
    if(sum(dx * dx) < 0.000001, NULL, sum(dx * dy) / sum(dx * dx)) AS elasticity
FROM centred GROUP BY category"""
