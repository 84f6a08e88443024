"""Equivalent DuckDB SQL for the output of the jobs in ``streams`` once all input has been processed."""

from basketline.plans import common_sql as sql

STREAM_LANDED_FILES = f"SELECT * FROM {sql.LANDED_FACTS}"

STREAM_YOY_INDEX = f"SELECT * FROM {sql.build_levels_query(sql.build_pairs_query(sql.CLEAN_FACTS))} WHERE index_value IS NOT NULL"

STREAM_JUMP_ALERTS = f"""
SELECT dimension, dimension_id, index_type, date, previous_date, step::DOUBLE AS step
FROM {sql.PUBLISHED_STEPS} WHERE abs(step) > 50
"""

STREAM_LATEST_PRICE = f"""
SELECT product_id, date AS last_date, {sql.MEAN_PRICE} AS price, count(*) AS quote_count
FROM {sql.VALID_QUOTES} GROUP BY product_id, date QUALIFY date = max(date) OVER (PARTITION BY product_id)
"""

STREAM_FEED_HEALTH = f"""
SELECT window_start, category_id, count(*) AS quote_count, count(*) FILTER (NOT is_valid) AS invalid_count,
       count(*) FILTER (is_valid AND delay > 0) AS late_count, (max(delay) FILTER (is_valid))::INT AS max_delay_days
FROM (
    SELECT category_id, {sql.IS_VALID} AS is_valid, landed_at::DATE - date AS delay,
           landed_at::DATE - unnest(range(7))::INT AS window_start
    FROM {sql.DATED_QUOTES}
)
GROUP BY window_start, category_id
"""

STREAM_QUOTE_SESSIONS = """
WITH moments AS (
    SELECT product_id, landed_at, count(*) AS quotes,
           landed_at > lag(landed_at) OVER (PARTITION BY product_id ORDER BY landed_at) + INTERVAL 72 HOUR AS starts
    FROM price_quotes WHERE product_id IS NOT NULL GROUP BY product_id, landed_at
)
SELECT product_id, min(landed_at) AS first_landed, max(landed_at) AS last_landed, sum(quotes)::BIGINT AS quote_count
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY product_id ORDER BY landed_at) AS stretch FROM moments)
GROUP BY product_id, stretch
"""

STREAM_QUOTE_CHECKS = f"""
SELECT product_id, quoted.category_id, date, product.category_id AS expected_category_id, CASE
    WHEN quoted.category_id NOT IN (SELECT category_id FROM category_tree) THEN 'unknown_category'
    WHEN product.sku_id IS NULL THEN 'unknown_product'
    WHEN product.category_id <> quoted.category_id THEN 'category_mismatch'
END AS finding
FROM {sql.VALID_QUOTES} quoted LEFT JOIN {sql.CURRENT_PRODUCTS} product ON product.sku_id = quoted.product_id
WHERE finding IS NOT NULL
"""

STREAM_FACT_CORRECTIONS = f"""
SELECT date, sku_id, category_id, correction_id, change_kind,
       CASE WHEN change_kind = 'upsert' THEN price END AS price,
       CASE WHEN change_kind = 'upsert' THEN sales END AS sales, correction_count
FROM {sql.LATEST_CORRECTIONS} JOIN (
    SELECT date, sku_id, category_id, count(DISTINCT correction_id) AS correction_count
    FROM {sql.VALID_CORRECTIONS} GROUP BY ALL
) USING (date, sku_id, category_id)
"""
