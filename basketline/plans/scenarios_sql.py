"""Equivalent DuckDB SQL for the queries in ``scenarios`` that don't use random sampling."""

from basketline.plans import common_sql as sql

_PRODUCT_DAYS = """(
    SELECT * FROM (
        SELECT *, unnest((SELECT generate_series(min(date), max(date), INTERVAL 1 DAY) FROM category_rates))::DATE
               AS date
        FROM product_catalog
    ) LEFT JOIN category_rates USING (category_id, date)
)"""

EXPAND_CALENDAR = f"SELECT product_id, date, category_id, rate FROM {_PRODUCT_DAYS}"

ATTACH_CATEGORY_RATES = f"SELECT category_id, date, count(*) AS product_count, rate FROM {_PRODUCT_DAYS} GROUP BY ALL"

_REPRICED = f"""(
    SELECT product_id AS sku_id, date, category_id, name, base_sales AS sales,
           start_price * product(1 + rate) OVER (PARTITION BY product_id ORDER BY date) AS price
    FROM {_PRODUCT_DAYS} WHERE start_price > 0 AND start_price < 1e14 AND NOT isnan(start_price)
    QUALIFY bool_and(coalesce(rate > -1 AND isfinite(rate), false)) OVER (PARTITION BY product_id)
)"""

COMPOUND_PRICES = (
    f"SELECT sku_id AS product_id, date, category_id, price FROM {_REPRICED}"
)

SCENARIO_QUOTES = f"""
SELECT sku_id AS product_id, category_id, name, round(price, 4) AS price, date::VARCHAR AS change_date, sales
FROM {_REPRICED}
"""

SCENARIO_YOY = f"SELECT * FROM {sql.build_levels_query(sql.build_pairs_query(_REPRICED), 'q1 > 0')} WHERE index_value IS NOT NULL"
