"""DuckDB reference SQL for the queries in ``learning`` that have a closed-form solution."""

PRICE_ELASTICITY = """
WITH kept AS (
    SELECT category_id, sku_id, ln(price) AS x, ln(sales) AS y FROM stored_facts WHERE price > 0 AND sales > 0
    QUALIFY abs(x - avg(x) OVER (PARTITION BY category_id, sku_id)) <= ln(4)
), centred AS (
    SELECT *, x - avg(x) OVER item AS dx, y - avg(y) OVER item AS dy, min(x) OVER item < max(x) OVER item AS varies
    FROM kept WINDOW item AS (PARTITION BY category_id, sku_id)
)
SELECT category_id, count(*) AS row_count, count(DISTINCT sku_id) AS sku_count,
       CASE WHEN bool_or(varies) THEN sum(dx * dy) / sum(dx * dx) END AS elasticity
FROM centred GROUP BY category_id
"""
