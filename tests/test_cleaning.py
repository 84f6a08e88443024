import re
from decimal import Decimal

import pytest

from basketline.functions.dates import parse_quote_date
from basketline.functions.prices import geometric_mean
from basketline.operators import cleaning, products
from basketline.schemas import DOUBLE, TEXT, build_schema
from tests.rows import day, facts, make_df, plain, quotes

NAN = float("nan")


@pytest.mark.parametrize(
    ("prices", "mean"),
    [([2, 8], 4), ([2, 8, 0, -5], 4), ([2, 8, NAN, None, 1e14], 4), ([0, -1], None)],
)
def test_geometric_mean_ignores_invalid_prices(spark, prices, mean):
    prices_df = make_df(
        spark, build_schema(price=DOUBLE), [(price,) for price in prices]
    )
    assert plain(prices_df.agg(geometric_mean("price").alias("mean"))) == [(mean,)]


def test_parse_quote_date_uses_date_prefix(spark):
    leap_days = [
        "2024-02-29",
        "20240229",
        "2024-02-29T23:59:59-11:00",
        "2024-02-29 00:00",
        "20240229T01Z",
    ]
    invalid_dates = [
        "2023-02-29",
        "20231301",
        "0000-01-01",
        "2024-2-29",
        "2024-02",
        "2024",
        " 2024-02-29",
        "",
        None,
    ]
    texts_df = make_df(
        spark, build_schema(text=TEXT), [(text,) for text in leap_days + invalid_dates]
    )
    parsed_dates = dict(plain(texts_df.withColumn("date", parse_quote_date("text"))))
    assert parsed_dates == dict.fromkeys(leap_days, "2024-02-29") | dict.fromkeys(
        invalid_dates
    )


def test_parse_quote_date_rejects_malformed_dates(spark):
    def parse_strict_date(text):
        match = re.match(r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8}", text)
        try:
            return day(match[0]) if match else None
        except ValueError:
            return None

    texts = {"2024-11-12", "20241112", "0000-11-12"}
    for _ in range(2):
        texts |= {
            text[:i] + char + text[i + 1 :]
            for text in texts
            for i in range(11)
            for char in ["", *"1-+ T"]
        }
    texts_df = make_df(spark, build_schema(text=TEXT), [(text,) for text in texts])
    assert dict(texts_df.withColumn("date", parse_quote_date("text")).collect()) == {
        text: parse_strict_date(text) for text in texts
    }


def test_clean_quotes_drops_invalid_rows_and_their_sales(spark):
    quotes_df = quotes(
        spark,
        *[
            (1, 100, "a", price, "2025-05-01", 10)
            for price in (0, -5, NAN, None, 1e14, 4)
        ],
        *[(1, 100, "a", 9, "2025-05-01", sales) for sales in (None, -1)],
        (None, 100, "a", 9, "2025-05-01", 1),
        (1, None, "a", 9, "2025-05-01", 1),
        (1, 100, "a", 9, "soon", 1),
    )
    assert plain(cleaning.clean_quotes(quotes_df)) == [("2025-05-01", 1, 100, 4, 10)]


def test_clean_quotes_aggregates_by_day_without_deduplicating(spark):
    quotes_df = quotes(
        spark,
        (1, 100, "a", 2, "2025-05-01", 10),
        (1, 100, "b", 8, "2025-05-01T22:00:00Z", 20),
        *[(1, 200, "a", price, "20250501", 10) for price in (1, 1, 27)],
    )
    assert plain(cleaning.clean_quotes(quotes_df)) == [
        ("2025-05-01", 1, 100, 4, 30),
        ("2025-05-01", 1, 200, 3, 30),
    ]


@pytest.mark.parametrize(
    ("price", "stored"), [(10.00005, "10.0001"), (99999999999999.5, "99999999999999.5")]
)
def test_geometric_mean_of_equal_prices_preserves_precision(spark, price, stored):
    quotes_df = quotes(spark, *[(1, 100, "a", price, "2025-05-01", 1)] * 3)
    assert cleaning.clean_quotes(quotes_df).first().price == Decimal(stored)


def test_compact_facts_preserves_unique_rows_and_is_idempotent(spark):
    max_price = "99999999999999.9999"
    facts_df = facts(
        spark,
        *[("2025-05-01", 1, 100, p, 5) for p in (2, 8, 0)],
        ("2025-05-01", 2, 100, max_price, 1),
    )
    compacted_df = cleaning.compact_facts(facts_df)
    assert sorted(compacted_df.select("price", "sales", "merged_rows").collect()) == [
        (4, 10, 2),
        (Decimal(max_price), 1, 1),
    ]
    assert plain(cleaning.compact_facts(compacted_df), "price", "sales") == plain(
        compacted_df, "price", "sales"
    )


def test_derive_products_uses_latest_category_and_generates_labels(spark):
    sku = 290000000007
    facts_df = facts(
        spark,
        ("2026-05-01", sku, 900, 1, 1),
        ("2027-05-01", sku, 100, 1, 1),
        ("2027-05-01", sku, 200, 1, 1),
        ("2027-05-01", sku - 10, 100, 1, 1),
    )
    assert plain(products.derive_products(facts_df)) == [
        (sku - 10, "商品_-3", 100, "类目100"),
        (sku, "商品_7", 200, "类目200"),
    ]
