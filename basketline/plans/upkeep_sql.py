"""Equivalent DuckDB SQL for the queries in ``upkeep``."""

from basketline.plans import common_sql as sql

PRODUCT_DIMENSION = f"SELECT * FROM {sql.build_products_query(sql.CLEAN_FACTS)}"

LATEST_PRODUCT_ROW = f"""
SELECT sku_id, name, category_id, category_name, version_count
FROM {sql.CURRENT_PRODUCTS}
JOIN (SELECT sku_id, count(*) AS version_count FROM stored_products GROUP BY sku_id) USING (sku_id)
"""

UPSERT_PRODUCT_DIMENSION = f"""
SELECT *, CASE WHEN sku_id IN (SELECT sku_id FROM stored_products) THEN 'replaced' ELSE 'inserted' END AS outcome
FROM {sql.build_products_query("stored_facts")}
UNION ALL
SELECT sku_id, name, category_id, category_name, 'kept'
FROM {sql.CURRENT_PRODUCTS} ANTI JOIN stored_facts USING (sku_id)
"""

CATEGORY_HISTORY = """
WITH days AS (
    SELECT sku_id, date, max(category_id) AS category_id FROM stored_facts GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY date)
            - row_number() OVER (PARTITION BY sku_id, category_id ORDER BY date) AS run
    FROM days
)
SELECT sku_id, min(date) AS valid_from,
       lead(min(date)) OVER (PARTITION BY sku_id ORDER BY min(date)) AS valid_to, category_id
FROM runs GROUP BY sku_id, category_id, run
"""

_ARRIVAL_AGGREGATES = ", count(*) AS quote_count, max(landed_at)::DATE AS last_landed"

MERGE_LATE_QUOTES = (
    f"SELECT * FROM {sql.build_facts_query(sql.VALID_QUOTES, _ARRIVAL_AGGREGATES)}"
)

APPLY_FACT_CORRECTIONS = f"SELECT * FROM {sql.CORRECTED_FACTS}"

COMPACT_STORED_FACTS = f"""
SELECT date, sku_id, category_id, {sql.MEAN_PRICE} AS price, sum(sales)::BIGINT AS sales, count(*) AS merged_rows
FROM stored_facts WHERE price > 0 GROUP BY date, sku_id, category_id
"""

_IN_QUARTER = "date BETWEEN '2025-01-01' AND '2025-03-31'"

BACKFILL_INDEX_MONTHS = f"""
SELECT * FROM {sql.build_results_query(sql.STORED_PAIRS, _IN_QUARTER)}
UNION ALL BY NAME
SELECT * FROM stored_results WHERE NOT {_IN_QUARTER}
"""

QUERY_STORED_TABLES = f"""
SELECT {sql.MONTH_START} AS month_start, category_name, count(DISTINCT sku_id) AS sku_count,
       sum(sales)::BIGINT AS units, sum(price * sales) AS revenue
FROM stored_facts LEFT JOIN {sql.CURRENT_PRODUCTS} USING (sku_id) GROUP BY ALL
"""
