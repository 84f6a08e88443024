"""DuckDB reference SQL for queries in ``monthly`` that do not require solving a system of equations."""

from basketline.plans import common_sql as sql

_CELLS = f"""cells AS (
    SELECT category_id, sku_id, {sql.MONTH_START} AS month_start,
           sum(sales)::DOUBLE AS q, sum(price * sales) / sum(sales) AS p
    FROM stored_facts WHERE price > 0 AND sales > 0 GROUP BY ALL
), months AS (
    SELECT *, min(month_start) OVER by_month AS first_month, lag(month_start) OVER by_month AS previous_month
    FROM (SELECT DISTINCT category_id, month_start FROM cells)
    WINDOW by_month AS (PARTITION BY category_id ORDER BY month_start)
), pairs AS (
    SELECT category_id, base.month_start AS base_month, now.month_start,
           base.p AS p0, base.q AS q0, now.p AS p1, now.q AS q1
    FROM cells now JOIN cells base USING (category_id, sku_id)
)"""

FIXED_BASE_INDEX = f"""
WITH {_CELLS}, shares AS (
    SELECT *, p0 * q0 / sum(p0 * q0) OVER comparison AS s0, p1 * q1 / sum(p1 * q1) OVER comparison AS s1
    FROM pairs JOIN months USING (category_id, month_start) WHERE base_month = first_month
    WINDOW comparison AS (PARTITION BY category_id, month_start)
)
SELECT category_id, month_start, count(*) AS matched_skus,
       100 * sum(p1 * q0) / sum(p0 * q0) AS laspeyres, 100 * sum(p1 * q1) / sum(p0 * q1) AS paasche,
       {sql.FISHER} AS fisher, 100 * exp(sum((s0 + s1) / 2 * ln(p1 / p0))) AS tornqvist
FROM shares GROUP BY category_id, month_start
"""

CHAINED_MONTHLY_FISHER = f"""
WITH {_CELLS}, links AS (
    SELECT category_id, month_start, count(*) FILTER (base_month = previous_month) AS matched_skus,
           {sql.fisher_where("base_month = previous_month")} / 100 AS link_ratio
    FROM pairs JOIN months USING (category_id, month_start) GROUP BY category_id, month_start
)
SELECT *, 100 * product(coalesce(link_ratio, 1)) OVER (PARTITION BY category_id ORDER BY month_start) AS index_value
FROM links
"""

CARRY_OVER_EFFECTS = f"""
WITH levels AS ({CHAINED_MONTHLY_FISHER})
SELECT category_id, now.month_start, 100 * now.index_value / year_ago.index_value - 100 AS yoy_pct,
       100 * december.index_value / year_ago.index_value - 100 AS carry_over_pct,
       100 * now.index_value / december.index_value - 100 AS new_change_pct
FROM levels now JOIN levels year_ago USING (category_id) JOIN levels december USING (category_id)
WHERE year_ago.month_start = now.month_start - INTERVAL 1 YEAR
  AND december.month_start = make_date(year(now.month_start) - 1, 12, 1)
"""

GEKS_INDEX = f"""
WITH {_CELLS}, links AS (
    SELECT category_id, base_month, month_start, first_month, {sql.FISHER} / 100 AS ratio
    FROM pairs JOIN months USING (category_id, month_start) GROUP BY ALL
)
SELECT onward.category_id, onward.month_start, count(*) AS bridge_count,
       100 * exp(avg(ln(to_bridge.ratio * onward.ratio))) AS index_value
FROM links to_bridge
JOIN links onward ON to_bridge.category_id = onward.category_id AND to_bridge.month_start = onward.base_month
WHERE to_bridge.base_month = to_bridge.first_month GROUP BY ALL
"""

REVENUE_DECOMPOSITION = f"""
WITH {_CELLS}
SELECT category_id, month_start, round(sum(p1 * q1) - sum(p0 * q0), 4) AS revenue_change,
       round(coalesce(sum((p1 - p0) * (q0 + q1) / 2), 0), 4) AS price_effect,
       round(coalesce(sum((q1 - q0) * (p0 + p1) / 2), 0), 4) AS volume_effect,
       round(coalesce(sum(p1 * q1) FILTER (p0 IS NULL), 0), 4) AS entry_revenue,
       round(coalesce(sum(p0 * q0) FILTER (p1 IS NULL), 0), 4) AS exit_revenue
FROM (SELECT category_id, sku_id, month_start, p AS p1, q AS q1 FROM cells)
FULL JOIN (
    SELECT category_id, sku_id, (month_start + INTERVAL 1 YEAR)::DATE AS month_start, p AS p0, q AS q0 FROM cells
) USING (category_id, sku_id, month_start)
GROUP BY category_id, month_start HAVING revenue_change IS NOT NULL
"""

IMPUTE_MONTHLY_PRICES = f"""
WITH RECURSIVE {_CELLS}, links AS (
    SELECT category_id, month_start, exp(avg(ln(p1 / p0))) AS link
    FROM pairs WHERE month_start = base_month + INTERVAL 1 MONTH GROUP BY ALL
), filled AS (
    SELECT category_id, sku_id, month_start, p::DOUBLE AS price, false AS is_imputed,
           lead(month_start) OVER (PARTITION BY category_id, sku_id ORDER BY month_start) AS next_seen
    FROM cells
    UNION ALL
    SELECT category_id, sku_id, month_start, price * coalesce(link, 1), true, next_seen
    FROM (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM filled)
    LEFT JOIN links USING (category_id, month_start)
    WHERE month_start < next_seen
)
SELECT * EXCLUDE (next_seen) FROM filled
"""
