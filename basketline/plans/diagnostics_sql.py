"""DuckDB reference SQL for the queries in ``diagnostics`` that do not use random sampling."""

from basketline.plans import common_sql as sql

JUMP_ALERT = f"""
SELECT date, lag(date) OVER (ORDER BY date) AS previous_date, index_value,
       index_value - lag(index_value) OVER (ORDER BY date) AS step
FROM (SELECT date, {sql.FISHER} AS index_value FROM {sql.STORED_PAIRS} WHERE {sql.IS_TRACKED} GROUP BY date)
QUALIFY abs(step) > 50
"""

INDEX_REVISIONS = f"""
WITH prompt AS (SELECT * FROM {sql.VALID_QUOTES} WHERE landed_at < date + 2),
known_a_year_on AS (SELECT * FROM {sql.VALID_QUOTES} WHERE landed_at < date + INTERVAL 1 YEAR + INTERVAL 2 DAY)
SELECT date, coalesce(first_pairs, 0) AS first_pairs, final_pairs, first_index, final_index
FROM (
    SELECT date, count(*) AS final_pairs, {sql.FISHER} AS final_index
    FROM {sql.build_pairs_query(sql.CLEAN_FACTS)} GROUP BY date
) LEFT JOIN (
    SELECT date, count(*) AS first_pairs, {sql.FISHER} AS first_index
    FROM {sql.build_pairs_query(sql.build_facts_query("prompt"), sql.build_facts_query("known_a_year_on"))} GROUP BY date
) USING (date)
"""

RESTATE_CORRECTED_INDEX = f"""
SELECT date, category_id, old_index, new_index
FROM (SELECT date, category_id, {sql.FISHER} AS old_index FROM {sql.STORED_PAIRS} GROUP BY ALL)
FULL JOIN (
    SELECT date, category_id, {sql.FISHER} AS new_index FROM {sql.build_pairs_query(sql.CORRECTED_FACTS)} GROUP BY ALL
) USING (date, category_id)
WHERE abs(old_index - new_index) > 0.0001 OR (old_index IS NULL) <> (new_index IS NULL)
"""

MATCH_COVERAGE = """
SELECT date, category_id, count(DISTINCT sku_id) AS sku_count,
       count(DISTINCT sku_id) FILTER (has_match) AS matched_skus,
       coalesce(sum(price * sales) FILTER (has_match), 0) / nullif(sum(price * sales), 0) AS matched_share
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM stored_facts base
        WHERE base.sku_id = now.sku_id AND base.category_id = now.category_id
          AND (base.date + INTERVAL 1 YEAR)::DATE = now.date
    ) AS has_match
    FROM stored_facts now
)
GROUP BY date, category_id
"""

CATEGORY_CONTRIBUTIONS = f"""
WITH pairs AS {sql.STORED_PAIRS}, days AS (
    SELECT date, sqrt(sum(p0 * q1) / sum(p0 * q0) * sum(p1 * q1) / sum(p1 * q0)) AS quantity_index
    FROM pairs GROUP BY date HAVING least(sum(p0 * q0), sum(p0 * q1), sum(p1 * q0), sum(p1 * q1)) > 0
), weighted AS (
    SELECT *, q0 + q1 / quantity_index AS w, sum(p0 * w) OVER (PARTITION BY date) AS day_cost
    FROM pairs JOIN days USING (date)
)
SELECT date, category_id, sum(p0 * w / day_cost) AS weight_share,
       round(100 * sum((p1 - p0) * w / day_cost), 6) AS contribution
FROM weighted GROUP BY date, category_id
"""

INFLATION_BREADTH = f"""
SELECT date, {sql.DIMENSIONS}, count(*) AS item_count, count(*) FILTER (change > 0) AS rising,
       count(*) FILTER (change < 0) AS falling, avg(50 + 50 * sign(change)) AS diffusion_index
FROM (
    SELECT date, sku_id, category_id, round(avg(ln(p1 / p0)), 12) AS change
    FROM {sql.STORED_PAIRS} WHERE p0 > 0 AND p1 > 0 GROUP BY ALL
) {sql.GROUP_BY_LEVEL}
"""

INFLUENTIAL_SKUS = f"""
WITH skus AS (
    SELECT date, sku_id, sum(p1 * q0) AS a, sum(p0 * q0) AS b, sum(p1 * q1) AS c, sum(p0 * q1) AS d
    FROM {sql.STORED_PAIRS} GROUP BY ALL
), effects AS (
    SELECT date, sku_id, round(100 * (
        sqrt(sum(a) OVER whole * sum(c) OVER whole / nullif(sum(b) OVER whole * sum(d) OVER whole, 0))
      - sqrt(sum(a) OVER rest * sum(c) OVER rest / nullif(sum(b) OVER rest * sum(d) OVER rest, 0))
    ), 6) AS effect
    FROM skus
    WINDOW whole AS (PARTITION BY date), rest AS (
        PARTITION BY date ORDER BY sku_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
)
SELECT date, row_number() OVER (PARTITION BY date ORDER BY abs(effect) DESC, sku_id)::INT AS effect_rank,
       sku_id, effect
FROM effects WHERE effect IS NOT NULL QUALIFY effect_rank <= 10
"""

APPROX_INFLATION_QUANTILES = f"""
SELECT category_id, {sql.MONTH_START} AS month_start, count(*) AS pair_count,
       quantile_disc(100 * p1 / p0, 0.1) AS p10, quantile_disc(100 * p1 / p0, 0.5) AS p50,
       quantile_disc(100 * p1 / p0, 0.9) AS p90
FROM {sql.STORED_PAIRS} WHERE p0 > 0 AND p1 > 0 GROUP BY ALL
"""
