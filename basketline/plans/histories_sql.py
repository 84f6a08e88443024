"""DuckDB reference SQL for the queries in ``histories``."""

from basketline.plans import common_sql as sql

FORWARD_FILL = f"""
WITH panel AS {sql.SKU_PANEL}, days AS (
    SELECT sku_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM panel GROUP BY sku_id
)
SELECT days.date, days.sku_id, category_id, price, CASE WHEN days.date = panel.date THEN sales ELSE 0 END AS sales,
       days.date <> panel.date AS is_filled
FROM days ASOF JOIN panel ON days.sku_id = panel.sku_id AND days.date >= panel.date
"""

NEAREST_DAY_YOY = f"""
WITH panel AS (SELECT *, (date - INTERVAL 1 YEAR)::DATE AS target FROM {sql.SKU_PANEL})
SELECT date, count(*) AS pair_count, count(*) FILTER (distance = 0) AS exact_count, {sql.FISHER} AS index_value
FROM (
    SELECT now.date, now.target - base.date AS distance,
           base.price::DOUBLE AS p0, base.sales AS q0, now.price::DOUBLE AS p1, now.sales AS q1
    FROM panel now ASOF JOIN panel base ON now.sku_id = base.sku_id AND now.target >= base.date
)
WHERE distance <= 7 GROUP BY date
"""

FILLED_JEVONS_YOY = f"""
WITH dense AS ({FORWARD_FILL})
SELECT now.date, now.category_id, count(*) AS pair_count,
       count(*) FILTER (now.is_filled OR base.is_filled) AS filled_pairs,
       count(*) FILTER (now.price > base.price) AS rising_pairs,
       100 * exp(avg(ln(now.price / base.price))) AS index_value
FROM dense now JOIN dense base
  ON now.sku_id = base.sku_id AND now.category_id = base.category_id
 AND now.date = (base.date + INTERVAL 1 YEAR)::DATE
GROUP BY ALL
"""

PRICE_SPELLS = f"""
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY date)
            - row_number() OVER (PARTITION BY sku_id, price ORDER BY date) AS run
    FROM {sql.SKU_PANEL}
)
SELECT sku_id, min(date) AS start_date, max(date) AS end_date, price, count(*) AS observed_days,
       lead(price) OVER (PARTITION BY sku_id ORDER BY min(date)) AS next_price
FROM runs GROUP BY sku_id, price, run
"""

PRICE_CHANGE_FREQUENCY = f"""
WITH panel AS {sql.SKU_PANEL}
SELECT category_id, {sql.MONTH_START} AS month_start, count(*) AS comparisons,
       count(*) FILTER (p1 > p0) AS rises, count(*) FILTER (p1 < p0) AS cuts,
       avg(abs(ln(p1 / p0))) FILTER (p1 <> p0) AS mean_change
FROM (
    SELECT now.date, now.category_id, base.price AS p0, now.price AS p1
    FROM panel now JOIN panel base ON now.sku_id = base.sku_id AND now.date = base.date + 1
)
GROUP BY ALL
"""

_WITH_REGULAR_PRICE = f"""(
    WITH panel AS {sql.SKU_PANEL}, higher AS (
        SELECT sku_id, dip.date, other.date AS seen, other.price AS rim
        FROM (SELECT *, date + unnest(range(-14, 15))::INT AS near FROM panel) dip
        JOIN (SELECT *, date AS near FROM panel) other USING (sku_id, near)
        WHERE dip.price BETWEEN 0.25 * other.price::DECIMAL(30, 4) AND 0.95 * other.price::DECIMAL(30, 4)
    ), dips AS (
        SELECT sku_id, date, max(least(earlier.rim, later.rim)) AS rim
        FROM higher earlier JOIN higher later USING (sku_id, date)
        WHERE earlier.seen < date AND date < later.seen AND later.seen - earlier.seen <= 15 GROUP BY ALL
    )
    SELECT panel.*, coalesce(rim, price) AS regular_price FROM panel LEFT JOIN dips USING (sku_id, date)
)"""

PROMOTION_INTENSITY = f"""
SELECT category_id, {sql.MONTH_START} AS month_start, count(*) AS sku_days,
       count(*) FILTER (price < regular_price) AS promoted_days,
       coalesce(sum(price * sales) FILTER (price < regular_price), 0) / nullif(sum(price * sales), 0)
           AS promoted_revenue_share,
       avg(1 - price / regular_price) FILTER (price < regular_price) AS mean_discount
FROM {_WITH_REGULAR_PRICE} GROUP BY ALL
"""

REGULAR_PRICE_YOY = f"""
WITH regular AS (SELECT * REPLACE (regular_price AS price) FROM {_WITH_REGULAR_PRICE})
SELECT * FROM {sql.build_levels_query(sql.build_pairs_query("regular"))} WHERE index_value IS NOT NULL
"""
