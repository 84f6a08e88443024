"""DuckDB reference SQL for the queries in ``daily``."""

from basketline.plans import common_sql as sql

YOY_INDEX = f"SELECT * FROM {sql.build_results_query(sql.STORED_PAIRS, sql.IS_TRACKED)}"

ANNUAL_FISHER = f"""
SELECT date, {sql.FISHER} AS index_value, round(index_value - 100, 4) AS yoy_pct
FROM {sql.build_pairs_query("stored_facts", on=("sku_id",))} GROUP BY date
"""

MATCH_YEAR_AGO = (
    f"SELECT date, sku_id, category_id, p0, q0, p1, q1 FROM {sql.STORED_PAIRS}"
)

INDEX_COMPONENTS = f"""
SELECT date, category_id, count(*) AS pair_count,
       sum(p1 * q0) AS l_num, sum(p0 * q0) AS l_den, sum(p1 * q1) AS p_num, sum(p0 * q1) AS p_den,
       100 * l_num / nullif(l_den, 0) AS laspeyres, 100 * p_num / nullif(p_den, 0) AS paasche,
       sqrt(laspeyres * paasche) AS fisher
FROM {sql.STORED_PAIRS} GROUP BY date, category_id
"""

YOY_BY_SKU = f"""
SELECT date, 'sku' AS dimension, sku_id::VARCHAR AS dimension_id, 'fisher_yoy' AS index_type,
       {sql.FISHER} AS index_value
FROM {sql.STORED_PAIRS} GROUP BY date, sku_id HAVING index_value IS NOT NULL
"""

JEVONS_MEAN = f"""
SELECT category_id, date, count(usable) AS price_count, exp(avg(ln(usable))) AS mean_price
FROM (SELECT *, CASE WHEN {sql.IS_VALID_PRICE} THEN price END AS usable FROM {sql.DATED_QUOTES})
WHERE category_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
"""

JEVONS_YOY = f"""
WITH priced AS (SELECT * FROM {sql.DATED_QUOTES} WHERE {sql.IS_PRICED})
SELECT date, {sql.DIMENSIONS}, 'jevons' AS index_type, count(*) AS pair_count,
       100 * exp(avg(ln(p1 / p0))) AS index_value
FROM {sql.build_pairs_query(sql.build_facts_query("priced"))} WHERE p0 > 0 AND p1 > 0 {sql.GROUP_BY_LEVEL}
"""

INDEX_WITH_FALLBACK = f"""
SELECT date, dimension, dimension_id, CASE WHEN fisher IS NULL THEN 'jevons' ELSE 'fisher_yoy' END AS index_type,
       coalesce(fisher, jevons) AS index_value
FROM (
    SELECT date, {sql.DIMENSIONS}, {sql.FISHER} AS fisher,
           100 * exp(avg(ln(nullif(p1, 0) / nullif(p0, 0)))) AS jevons
    FROM {sql.STORED_PAIRS} {sql.GROUP_BY_LEVEL}
)
WHERE index_value IS NOT NULL
"""

MOM_CHANGE = f"""
SELECT date, {sql.DIMENSIONS}, count(p0) AS pair_count, round({sql.FISHER} - 100, 4) AS mom_pct
FROM (
    SELECT now.date, now.category_id, base.price::DOUBLE AS p0, base.sales AS q0,
           CASE WHEN base.date IS NOT NULL THEN now.price::DOUBLE END AS p1, now.sales AS q1
    FROM stored_facts now LEFT JOIN stored_facts base
      ON now.sku_id = base.sku_id AND now.category_id = base.category_id
     AND base.date = (now.date - INTERVAL 1 MONTH)::DATE
) {sql.GROUP_BY_LEVEL}
"""

BASKET_WEIGHTED_INDEX = f"""
SELECT date, count(*) AS category_count, sum(basket_weight) AS weight_used,
       sum(basket_weight * fisher) / sum(basket_weight) AS index_value
FROM ({INDEX_COMPONENTS}) JOIN category_tree USING (category_id)
WHERE fisher IS NOT NULL AND basket_weight > 0 AND isfinite(basket_weight) GROUP BY date
"""

CATEGORY_TREE_INDEX = f"""
WITH RECURSIVE climb AS (
    SELECT category_id AS leaf, category_id AS node, parent_id FROM category_tree
    UNION
    SELECT leaf, up.category_id, up.parent_id FROM climb JOIN category_tree up ON up.category_id = climb.parent_id
)
SELECT date, node AS category_id, count(*) AS pair_count, {sql.FISHER} AS index_value
FROM {sql.STORED_PAIRS} pairs JOIN climb ON leaf = pairs.category_id
GROUP BY date, node HAVING index_value IS NOT NULL
"""

_IS_WITHIN_MAX_RATIO = "(p0 > 0 AND p1 BETWEEN p0 / 4 AND 4 * p0)"

SCREENED_YOY = f"""
SELECT date, {sql.DIMENSIONS}, count(*) FILTER (NOT {_IS_WITHIN_MAX_RATIO}) AS dropped_pairs,
       {sql.FISHER} AS raw_index, {sql.fisher_where(_IS_WITHIN_MAX_RATIO)} AS screened_index
FROM {sql.STORED_PAIRS} {sql.GROUP_BY_LEVEL}
"""

CORE_INFLATION = f"""
WITH weighted AS (
    SELECT date, 100 * p1 / p0 AS ratio, p0::DECIMAL(18, 4) * q0 AS weight
    FROM {sql.STORED_PAIRS} WHERE p0 > 0 AND p1 > 0 AND q0 > 0
), ranked AS (
    SELECT *, sum(weight) OVER (PARTITION BY date ORDER BY ratio ROWS UNBOUNDED PRECEDING) AS through,
           sum(weight) OVER (PARTITION BY date) AS total
    FROM weighted
), trimmed AS (
    SELECT *, greatest(0, least(through / total, 0.9) - greatest((through - weight) / total, 0.1)) AS inside
    FROM ranked
)
SELECT date, count(*) AS pair_count, min(ratio) FILTER (2 * through >= total) AS median_index,
       sum(inside * ratio) / sum(inside) AS trimmed_index
FROM trimmed GROUP BY date
"""

RELAUNCH_FAMILIES = """
WITH RECURSIVE links AS (
    SELECT product_id AS a, replaces_id AS b FROM product_catalog
    WHERE replaces_id IN (SELECT product_id FROM product_catalog)
), reach AS (
    SELECT product_id, product_id AS member FROM product_catalog
    UNION
    SELECT product_id, b FROM reach JOIN (SELECT a, b FROM links UNION SELECT b, a FROM links) ON a = member
)
SELECT product_id, min(member) AS family_id, count(*) AS family_size FROM reach GROUP BY product_id
"""

RELAUNCH_LINKED_YOY = f"""
WITH members AS (
    SELECT stored_facts.*, coalesce(family_id, sku_id) AS family
    FROM stored_facts LEFT JOIN ({RELAUNCH_FAMILIES}) ON product_id = sku_id
)
SELECT date, count(*) AS pair_count, count(*) FILTER (sku_id <> base_sku_id) AS linked_pairs,
       {sql.FISHER} AS index_value
FROM {sql.build_pairs_query("members", on=("family",))} GROUP BY date
"""

_DETAILED_FISHER = f"""
SELECT date, coalesce(coalesce(sku_id, category_id)::VARCHAR, 'ALL') AS dimension_id, {sql.FISHER} AS fisher,
       CASE WHEN grouping(sku_id) = 0 THEN 'sku' WHEN grouping(category_id) = 0 THEN 'category' ELSE 'overall' END
           AS dimension
"""
_BY_DETAILED_LEVEL = f"WHERE {sql.IS_TRACKED} GROUP BY GROUPING SETS ((date, sku_id), (date, category_id), (date))"

PUBLISH_DETAILED_INDEX = f"""
WITH month_pairs AS (
    SELECT now.date, sku_id, category_id,
           base.price::DOUBLE AS p0, base.sales AS q0, now.price::DOUBLE AS p1, now.sales AS q1
    FROM (SELECT *, (date - INTERVAL 1 MONTH)::DATE AS base_date FROM stored_facts) now
    JOIN (SELECT * RENAME (date AS base_date) FROM stored_facts) base USING (sku_id, category_id, base_date)
)
SELECT date, dimension, dimension_id, 'fisher_yoy' AS index_type, round(yearly.fisher, 6) AS index_value,
       round(yearly.fisher - 100, 4) AS yoy_pct, round(monthly.fisher - 100, 4) AS mom_pct
FROM ({_DETAILED_FISHER} FROM {sql.STORED_PAIRS} {_BY_DETAILED_LEVEL}) yearly
LEFT JOIN ({_DETAILED_FISHER} FROM month_pairs {_BY_DETAILED_LEVEL}) monthly USING (date, dimension, dimension_id)
WHERE yearly.fisher IS NOT NULL
"""
