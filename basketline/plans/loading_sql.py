"""DuckDB reference SQL for the queries in ``loading``."""

from basketline.plans import common_sql as sql

LANDING_INVENTORY = """
SELECT file_key, count(*) AS line_count, sum(strlen(line_text) + 1)::BIGINT AS byte_size,
       count(*) OVER () AS total_files
FROM landed_lines WHERE starts_with(file_key, 'bronze/') GROUP BY file_key
"""

_LANDED_RESULTS = sql.build_results_query(
    sql.build_pairs_query(sql.LANDED_FACTS),
    "category_id BETWEEN 1101010001 AND 1101010005",
)
_FEED_RESULTS = sql.build_results_query(
    sql.build_pairs_query(sql.CLEAN_FACTS), sql.IS_TRACKED
)

IMPORT_LANDED_FILES = f"SELECT * FROM {_LANDED_RESULTS}"

FULL_RUN = f"""
SELECT CASE dimension WHEN 'overall' THEN 'Overall' ELSE 'Cat ' || dimension_id END AS series,
       date AS bucket, yoy_pct
FROM {_FEED_RESULTS}
"""

RESET_AND_REBUILD = f"""
SELECT 'fact_price_daily' AS table_name, (SELECT count(*) FROM stored_facts) AS rows_before,
       (SELECT count(*) FROM {sql.CLEAN_FACTS}) AS rows_after
UNION ALL
SELECT 'dim_product', (SELECT count(*) FROM stored_products),
       (SELECT count(DISTINCT product_id) FROM {sql.VALID_QUOTES})
UNION ALL
SELECT 'index_result', (SELECT count(*) FROM stored_results), (SELECT count(*) FROM {_FEED_RESULTS})
"""

CLEAN_AND_LOAD = (
    f"SELECT * FROM stored_facts UNION ALL BY NAME SELECT * FROM {sql.LANDED_FACTS}"
)

LAND_QUOTES_MONTHLY = f"""
SELECT {sql.YEAR_MONTH} AS ym, product_id, category_id, nullif(name, '') AS name,
       CASE WHEN NOT isnan(price) THEN price END AS price, nullif(change_date, '') AS change_date, sales
FROM {sql.DATED_QUOTES}
"""

_COUNTS = ", count(*) AS quote_count, count(DISTINCT file_key) AS file_count"

RESUME_IMPORT = (
    f"SELECT * FROM {sql.build_facts_query(sql.VALID_LANDED_QUOTES, _COUNTS)}"
)

SCAN_QUOTES_CSV = f"""
SELECT file_key, product_id, category_id, price, change_date, sales FROM {sql.LANDED_RECORDS} WHERE well_formed
"""

QUARANTINE_CSV_LINES = f"""
SELECT file_key, line_no, CASE
    WHEN header IS NULL THEN 'header'
    WHEN NOT header @> ['product_id', 'category_id', 'price', 'change_date', 'sales'] THEN 'header'
    WHEN NOT well_formed THEN 'fields'
    WHEN product_id IS NULL OR category_id IS NULL THEN 'id'
    WHEN date IS NULL THEN 'date'
    WHEN sales IS NULL OR sales < 0 THEN 'sales'
    WHEN price IS NULL OR price <= 0 OR price >= 1e14 THEN 'price'
END AS reason, line_text
FROM {sql.LANDED_RECORDS} WHERE line_text <> '' AND reason IS NOT NULL
"""

CLEAN_QUOTES = f"SELECT * FROM {sql.CLEAN_FACTS}"

_PRICED_FACTS = sql.build_facts_query(
    f"(SELECT * REPLACE (0 AS sales) FROM {sql.LANDED_RECORDS} WHERE well_formed AND {sql.IS_PRICED})"
)

IMPORT_WITHOUT_SALES = f"""
SELECT date, {sql.DIMENSIONS}, 'jevons' AS index_type, round(100 * exp(avg(ln(p1 / p0))), 6) AS index_value
FROM {sql.build_pairs_query(_PRICED_FACTS)}
WHERE p0 > 0 AND p1 > 0 AND category_id BETWEEN 1101010001 AND 1101010005 {sql.GROUP_BY_LEVEL}
"""

RECONCILE_LANDED_FILES = f"""
SELECT file_key, line_count, count(*) FILTER (line_text = '') AS empty_lines,
       count(*) FILTER (accepted) AS accepted_lines,
       count(*) FILTER (line_text <> '' AND NOT accepted) AS rejected_lines,
       coalesce(sum(sales) FILTER (accepted), 0)::BIGINT AS accepted_sales,
       min(date) FILTER (accepted) AS first_date, max(date) FILTER (accepted) AS last_date
FROM ({LANDING_INVENTORY})
LEFT JOIN (SELECT *, well_formed AND {sql.IS_VALID} AS accepted FROM {sql.LANDED_RECORDS}) USING (file_key)
GROUP BY file_key, line_count
"""

RESET_THEN_IMPORT = f"""
SELECT file_key, count(*) AS line_count, regexp_matches(file_key, '^(bronze|output)/') AS discarded,
       (SELECT count(*) FROM {sql.CLEAN_FACTS}) AS fact_rows,
       (SELECT coalesce(sum(sales), 0)::BIGINT FROM {sql.VALID_QUOTES}) AS fact_sales
FROM landed_lines GROUP BY file_key
"""
