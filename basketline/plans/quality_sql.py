"""DuckDB reference SQL for the deterministic queries in ``quality``."""

from basketline.plans import common_sql as sql

QUOTE_QUALITY_REPORT = f"""
SELECT category_id, {sql.MONTH_START} AS month_start, count(*) AS quote_count,
       count(*) FILTER (NOT ids) AS bad_id,
       count(*) FILTER (ids AND date IS NULL) AS bad_date,
       count(*) FILTER (ids AND date IS NOT NULL AND coalesce(sales, -1) < 0) AS bad_sales,
       count(*) FILTER (ids AND date IS NOT NULL AND sales >= 0 AND NOT {sql.IS_VALID}) AS bad_price,
       count(*) FILTER ({sql.IS_VALID}) AS valid_count
FROM (SELECT *, product_id IS NOT NULL AND category_id IS NOT NULL AS ids FROM {sql.DATED_QUOTES}) GROUP BY ALL
"""

REPEATED_QUOTE_IMPACT = f"""
SELECT product_id, count(*) AS quote_count, sum(sales)::BIGINT AS total_sales,
       count(*) FILTER (surplus) AS surplus_quotes, (sum(sales) FILTER (surplus))::BIGINT AS surplus_sales
FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, category_id, name, price, change_date, sales) > 1 AS surplus
    FROM {sql.VALID_QUOTES}
)
GROUP BY product_id HAVING surplus_quotes > 0
"""

WAREHOUSE_AUDIT = f"""
SELECT {sql.MONTH_START} AS month_start, count(*) AS fact_rows,
       count(*) - count(DISTINCT (date, sku_id, fact.category_id)) AS surplus_rows,
       count(*) FILTER (price = 0) AS zero_price_rows,
       count(*) FILTER (product.insert_no IS NULL) AS unknown_sku_rows,
       count(*) FILTER (node.category_id IS NULL) AS unknown_category_rows,
       count(*) FILTER (product.category_id <> fact.category_id) AS moved_rows
FROM stored_facts fact LEFT JOIN {sql.CURRENT_PRODUCTS} product USING (sku_id)
LEFT JOIN category_tree node ON node.category_id = fact.category_id
GROUP BY month_start
"""

PRICE_OUTLIERS = f"""
SELECT product_id, category_id, date, price,
       median(price) OVER (PARTITION BY product_id, {sql.MONTH_START}) AS median_price
FROM {sql.VALID_QUOTES} QUALIFY price > 4 * median_price OR price < median_price / 4
"""

QUOTE_DISPERSION = f"""
SELECT product_id, date, count(*) AS quote_count, min(price) AS min_price, median(price) AS median_price,
       max(price) AS max_price, exp(avg(ln(price))) AS jevons_price,
       sum(price * sales) / nullif(sum(sales), 0) AS unit_value
FROM {sql.VALID_QUOTES} GROUP BY product_id, date HAVING quote_count > 1
"""

PRODUCT_CHURN = f"""
WITH active AS (SELECT DISTINCT category_id, product_id, {sql.MONTH_START} AS month_start FROM {sql.VALID_QUOTES})
SELECT category_id, month_start, count(first_month) AS active_count,
       count(*) FILTER (first_month = month_start) AS new_count,
       count(*) FILTER (first_month < month_start AND was_active IS NULL) AS returned_count,
       count(*) FILTER (first_month IS NULL) AS lost_count
FROM (SELECT *, min(month_start) OVER (PARTITION BY category_id, product_id) AS first_month FROM active)
FULL JOIN (
    SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start), true AS was_active FROM active
) USING (category_id, product_id, month_start)
GROUP BY category_id, month_start HAVING active_count > 0
"""

HEAVILY_QUOTED_PRODUCTS = """
SELECT category_id, product_id, (sum(count(*)) OVER (PARTITION BY category_id))::BIGINT AS category_quotes,
       count(*) AS quote_estimate
FROM price_quotes WHERE product_id IS NOT NULL AND category_id IS NOT NULL
GROUP BY category_id, product_id QUALIFY 100 * quote_estimate >= category_quotes
"""
