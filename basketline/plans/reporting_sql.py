"""DuckDB reference SQL for the queries in ``reporting``."""

from basketline.plans import common_sql as sql

CHART_SERIES = """
SELECT CASE dimension WHEN 'overall' THEN 'Overall' ELSE 'Cat ' || dimension_id END AS series,
       date AS bucket, round(avg(yoy_pct), 8) AS yoy_pct
FROM stored_results WHERE index_type = 'fisher_yoy' AND dimension IN ('overall', 'category') GROUP BY ALL
"""

EXPORT_INDEX_CSV = "SELECT date, dimension, dimension_id, yoy_pct FROM stored_results"

RESAMPLE_YOY = " UNION ALL ".join(f"""
    SELECT '{freq}' AS freq, dimension, dimension_id, date_trunc('{unit}', date)::DATE AS bucket,
           round(avg(yoy_pct), 8) AS yoy_pct
    FROM stored_results WHERE index_type = 'fisher_yoy' GROUP BY ALL
    """ for freq, unit in {"D": "day", "W": "week", "M": "month"}.items())

MAX_YOY_JUMP = f"""
SELECT dimension, dimension_id, index_type, count(*) AS point_count, max(abs(step))::DOUBLE AS max_step,
       first(date ORDER BY abs(step) DESC, date) FILTER (step IS NOT NULL) AS jump_date,
       coalesce(max(abs(step)) > 50, false) AS alert
FROM {sql.PUBLISHED_STEPS} GROUP BY dimension, dimension_id, index_type
"""

ROLLING_INDEX_MEAN = """
SELECT dimension, dimension_id, index_type, date, count(*) OVER recent AS window_points,
       avg(point) OVER recent AS smoothed_index
FROM (SELECT dimension, dimension_id, index_type, date, avg(index_value) AS point FROM stored_results GROUP BY ALL)
WINDOW recent AS (PARTITION BY dimension, dimension_id, index_type ORDER BY date RANGE INTERVAL 27 DAY PRECEDING)
"""
