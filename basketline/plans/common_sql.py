"""DuckDB SQL fragments shared by the reference queries."""

QUOTE_DATE = r"""CASE
    WHEN regexp_matches(change_date, '^\d{4}-\d\d-\d\d') THEN try_strptime(change_date[:10], '%Y-%m-%d')
    WHEN regexp_matches(change_date, '^\d{8}') THEN try_strptime(change_date[:8], '%Y%m%d')
END::DATE"""

# Check for NaN explicitly: Parquet statistics exclude it, so DuckDB may skip the upper-bound filter.
IS_VALID_PRICE = "coalesce(price > 0 AND price < 1e14 AND NOT isnan(price), false)"
IS_PRICED = f"(product_id IS NOT NULL AND category_id IS NOT NULL AND date IS NOT NULL AND {IS_VALID_PRICE})"
IS_VALID = f"({IS_PRICED} AND coalesce(sales >= 0, false))"

MONTH_START = "date_trunc('month', date)::DATE"
YEAR_MONTH = "(year(date) * 100 + month(date))::INT"
MEAN_PRICE = """CASE
    WHEN min(price) = max(price) THEN min(price)::DECIMAL(18, 4) ELSE exp(avg(ln(price::DOUBLE)))::DECIMAL(18, 4)
END"""

DATED_QUOTES = f"(SELECT *, {QUOTE_DATE} AS date FROM price_quotes)"
VALID_QUOTES = f"(SELECT * FROM {DATED_QUOTES} WHERE {IS_VALID})"
IS_TRACKED = "category_id IN (SELECT category_id FROM category_tree WHERE tracked)"

DIMENSIONS = """CASE WHEN grouping(category_id) = 1 THEN 'overall' ELSE 'category' END AS dimension,
    coalesce(category_id::VARCHAR, 'ALL') AS dimension_id"""
GROUP_BY_LEVEL = "GROUP BY GROUPING SETS ((date, category_id), (date))"


def build_facts_query(valid_quotes: str, extra_cols: str = "") -> str:
    return f"""(
        SELECT date, product_id AS sku_id, category_id, {MEAN_PRICE} AS price, sum(sales)::BIGINT AS sales {extra_cols}
        FROM {valid_quotes} GROUP BY date, product_id, category_id
    )"""


def build_pairs_query(
    current: str,
    base: str | None = None,
    on: tuple[str, ...] = ("sku_id", "category_id"),
) -> str:
    join_condition = " AND ".join(f"now.{key} = base.{key}" for key in on)
    return f"""(
        SELECT now.date, now.sku_id, now.category_id, base.sku_id AS base_sku_id,
               base.price::DOUBLE AS p0, base.sales AS q0, now.price::DOUBLE AS p1, now.sales AS q1
        FROM {current} now JOIN {base or current} base
          ON {join_condition} AND now.date = (base.date + INTERVAL 1 YEAR)::DATE
    )"""


def fisher_where(condition: str) -> str:
    l_num, l_den, p_num, p_den = (
        f"sum({expr}) FILTER ({condition})"
        for expr in ("p1 * q0", "p0 * q0", "p1 * q1", "p0 * q1")
    )
    return f"100 * sqrt({l_num} / nullif({l_den}, 0) * {p_num} / nullif({p_den}, 0))"


FISHER = fisher_where("true")
CLEAN_FACTS = build_facts_query(VALID_QUOTES)
STORED_PAIRS = build_pairs_query("stored_facts")


def build_levels_query(pairs: str, condition: str = "true") -> str:
    return f"(SELECT date, {DIMENSIONS}, {FISHER} AS index_value FROM {pairs} WHERE {condition} {GROUP_BY_LEVEL})"


def build_results_query(pairs: str, condition: str = "true") -> str:
    return f"""(
        SELECT date, dimension, dimension_id, 'fisher_yoy' AS index_type, round(l.index_value, 6) AS index_value,
               round(l.index_value - 100, 4) AS yoy_pct, 0::DOUBLE AS mom_pct
        FROM {build_levels_query(pairs, condition)} l WHERE l.index_value IS NOT NULL
    )"""


def build_products_query(facts: str) -> str:
    return f"""(
        SELECT sku_id, '商品_' || (sku_id::HUGEINT - 290000000000) AS name,
               category_id, '类目' || category_id AS category_name
        FROM {facts} QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY date DESC, category_id DESC) = 1
    )"""


CURRENT_PRODUCTS = """(
    SELECT * FROM stored_products QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY insert_no DESC) = 1
)"""

SKU_PANEL = f"""(
    SELECT date, sku_id, max(category_id) AS category_id, {MEAN_PRICE} AS price, sum(sales)::BIGINT AS sales
    FROM stored_facts WHERE price > 0 GROUP BY date, sku_id
)"""

VALID_CORRECTIONS = """(
    SELECT * FROM fact_corrections
    WHERE change_kind = 'delete' OR (change_kind = 'upsert' AND price > 0 AND sales >= 0)
)"""

LATEST_CORRECTIONS = f"""(
    SELECT * FROM {VALID_CORRECTIONS} QUALIFY row_number() OVER (
        PARTITION BY date, sku_id, category_id ORDER BY issued_at DESC, correction_id DESC) = 1
)"""

CORRECTED_FACTS = f"""(
    SELECT date, sku_id, category_id, price, sales, false AS corrected
    FROM stored_facts ANTI JOIN {LATEST_CORRECTIONS} USING (date, sku_id, category_id)
    UNION ALL
    SELECT date, sku_id, category_id, price, sales, true FROM {LATEST_CORRECTIONS} WHERE change_kind = 'upsert'
)"""

PUBLISHED_STEPS = """(
    SELECT *, lag(date) OVER series AS previous_date, point - lag(point) OVER series AS step
    FROM (
        SELECT dimension, dimension_id, index_type, date, avg(yoy_pct)::DECIMAL(22, 8) AS point
        FROM stored_results GROUP BY ALL
    )
    WINDOW series AS (PARTITION BY dimension, dimension_id, index_type ORDER BY date)
)"""


def _extract_field(name: str) -> str:
    return f"nullif(fields[list_position(header, '{name}')], '')"


def _parse_number(
    name: str, pattern: str = r"[+-]?\d+", data_type: str = "BIGINT"
) -> str:
    field_expr = _extract_field(name)
    return f"CASE WHEN regexp_full_match({field_expr}, '{pattern}') THEN try_cast({field_expr} AS {data_type}) END AS {name}"


_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|),'

LANDED_RECORDS = f"""(
    WITH lines AS (
        SELECT *, CASE WHEN line_no = 1 THEN ltrim(line_text, chr(65279)) ELSE line_text END || ',' AS text
        FROM landed_lines WHERE starts_with(file_key, 'bronze/')
    ), split AS (
        SELECT *, CASE WHEN regexp_full_match(text, '({_CSV_FIELD_PATTERN})*') THEN [
            CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(text, '{_CSV_FIELD_PATTERN}', 1)
        ] END AS fields
        FROM lines
    ), typed AS (
        SELECT file_key, line_no, line_text, header, coalesce(len(fields) = len(header), false) AS well_formed,
               {_parse_number("product_id")}, {_parse_number("category_id")}, {_parse_number("sales")},
               {_parse_number("price", _DECIMAL_PATTERN, "DOUBLE")}, {_extract_field("change_date")} AS change_date
        FROM split JOIN (SELECT file_key, fields AS header FROM split WHERE line_no = 1) USING (file_key)
        WHERE line_no > 1
    )
    SELECT *, {QUOTE_DATE} AS date FROM typed
)"""

VALID_LANDED_QUOTES = (
    f"(SELECT * FROM {LANDED_RECORDS} WHERE well_formed AND {IS_VALID})"
)
LANDED_FACTS = build_facts_query(VALID_LANDED_QUOTES)
