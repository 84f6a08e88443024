"""Equivalent DuckDB SQL for the queries in ``steps``."""

from basketline.plans import common_sql as sql

WRITE_QUOTES_MONTHLY = f"SELECT {sql.YEAR_MONTH} AS ym, count(*) AS quote_count FROM {sql.DATED_QUOTES} GROUP BY ym"

SOURCE_INVENTORY = """
SELECT file_key, sum(strlen(line_text) + 1)::BIGINT AS byte_size
FROM landed_lines WHERE starts_with(file_key, 'bronze/') GROUP BY file_key
"""

FILTER_VALID_PRICE = f"""
SELECT product_id, category_id, name, price, change_date, sales FROM price_quotes WHERE {sql.IS_VALID_PRICE}
"""

PARSE_QUOTE_DATE = f"SELECT change_date, count(*) AS quote_count, date FROM {sql.DATED_QUOTES} GROUP BY ALL"

CONFORM_FACT = f"""
SELECT date, product_id AS sku_id, category_id, price::DECIMAL(18, 4) AS price, sales FROM {sql.VALID_QUOTES}
"""

DEDUP_QUOTES = f"""
SELECT date, product_id AS sku_id, category_id, count(*) AS quote_count, exp(avg(ln(price))) AS mean_price,
       sum(sales)::BIGINT AS sales
FROM {sql.VALID_QUOTES} GROUP BY ALL
"""

FIXED_POINT = f"""
SELECT date, sku_id, category_id, mean_price, mean_price::DECIMAL(18, 4) AS price
FROM ({DEDUP_QUOTES}) WHERE quote_count > 1
"""

_MONTHLY_SUMMARY = (
    f"SELECT {sql.YEAR_MONTH} AS ym, count(*) AS fact_rows, sum(sales)::BIGINT AS units"
)

WRITE_FACT = f"""
{_MONTHLY_SUMMARY} FROM (SELECT * FROM stored_facts UNION ALL BY NAME SELECT * FROM {sql.CLEAN_FACTS}) GROUP BY ym
"""

FULL_REFRESH = f"{_MONTHLY_SUMMARY} FROM {sql.CLEAN_FACTS} GROUP BY ym"

DATE_SPINE = """
SELECT date, count(sku_id) AS fact_rows
FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM stored_facts)
LEFT JOIN stored_facts USING (date) GROUP BY date
"""

MONTH_SPINE = f"""
WITH facts AS (SELECT {sql.MONTH_START} AS month_start, sku_id FROM stored_facts)
SELECT month_start, count(sku_id) AS fact_rows
FROM (SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE FROM facts)
    spine(month_start)
LEFT JOIN facts USING (month_start) GROUP BY month_start
"""

DISTINCT_PRODUCTS = (
    "SELECT sku_id, category_id, max(date) AS last_seen FROM stored_facts GROUP BY ALL"
)

PRODUCT_LABELS = """
SELECT DISTINCT sku_id, category_id, '商品_' || (sku_id - 290000000000) AS name, '类目' || category_id AS category_name
FROM stored_facts
"""

WRITE_DIM = f"SELECT * FROM {sql.build_products_query('stored_facts')}"

FILTER_CATEGORIES = f"SELECT * FROM stored_facts WHERE {sql.IS_TRACKED}"

ADD_ONE_YEAR = (
    "SELECT DISTINCT date, (date + INTERVAL 1 YEAR)::DATE AS base_for FROM stored_facts"
)

BASE_PERIOD_VIEW = """
SELECT (date + INTERVAL 1 YEAR)::DATE AS date, sku_id, category_id, price::DOUBLE AS p0, sales AS q0
FROM stored_facts
"""

MATCH_YEAR_AGO_PANEL = f"SELECT date, sku_id, p0, q0, p1, q1 FROM {sql.build_pairs_query('stored_facts', on=('sku_id',))}"

PRICE_MATH = f"""
SELECT date, sku_id, category_id,
       sum(p1 * q0) AS l_num, sum(p0 * q0) AS l_den, sum(p1 * q1) AS p_num, sum(p0 * q1) AS p_den,
       coalesce(sum(ln(nullif(p1, 0) / nullif(p0, 0))), 0) AS log_ratio_sum,
       count(*) FILTER (p0 > 0 AND p1 > 0) AS priced_pairs
FROM {sql.STORED_PAIRS} GROUP BY ALL
"""

LASPEYRES_INDEX = f"""
SELECT date, {sql.DIMENSIONS}, 100 * sum(p1 * q0) / nullif(sum(p0 * q0), 0) AS index_value
FROM {sql.STORED_PAIRS} {sql.GROUP_BY_LEVEL}
"""

PAASCHE_INDEX = f"""
SELECT date, {sql.DIMENSIONS}, 100 * sum(p1 * q1) / nullif(sum(p0 * q1), 0) AS index_value
FROM {sql.STORED_PAIRS} {sql.GROUP_BY_LEVEL}
"""

FISHER_INDEX = f"""
SELECT category_id, {sql.MONTH_START} AS month_start, {sql.FISHER} AS index_value
FROM {sql.STORED_PAIRS} GROUP BY ALL
"""

UNION_LEVELS = f"SELECT * FROM {sql.build_levels_query(sql.STORED_PAIRS)}"

FISHER_BY_CATEGORY = f"{UNION_LEVELS} WHERE dimension = 'category'"

FISHER_OVERALL = f"{UNION_LEVELS} WHERE dimension = 'overall'"

DROP_UNDEFINED = f"{UNION_LEVELS} WHERE index_value IS NOT NULL"

LABEL_INDEX_ROWS = f"SELECT * FROM {sql.build_results_query(sql.STORED_PAIRS)}"

WRITE_INDEX = f"""
SELECT date, {sql.DIMENSIONS}, 'jevons' AS index_type, round(100 * exp(avg(ln(p1 / p0))), 6) AS index_value,
       round(100 * exp(avg(ln(p1 / p0))) - 100, 4) AS yoy_pct, 0::DOUBLE AS mom_pct
FROM {sql.STORED_PAIRS} WHERE p0 > 0 AND p1 > 0 {sql.GROUP_BY_LEVEL}
"""

QUERY_TABLES = """
SELECT dimension_id, index_type, date, round(avg(yoy_pct), 8) AS yoy_pct
FROM stored_results WHERE dimension = 'category' GROUP BY dimension_id, index_type, date
QUALIFY date = max(date) OVER (PARTITION BY dimension_id, index_type)
"""

SELECT_DIMENSION = "SELECT * FROM stored_results WHERE dimension = 'overall'"

ORDER_SERIES = (
    "SELECT * FROM stored_results ORDER BY dimension, dimension_id, index_type, date"
)

YOY_STEP = f"""
SELECT dimension, dimension_id, index_type, date, point::DOUBLE AS yoy_pct, previous_date, step::DOUBLE AS step
FROM {sql.PUBLISHED_STEPS}
"""

PERIOD_BUCKET = f"""
SELECT DISTINCT date, date_trunc('week', date)::DATE AS week_start, {sql.MONTH_START} AS month_start,
       {sql.YEAR_MONTH} AS ym
FROM stored_results
"""
