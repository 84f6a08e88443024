import datetime as dt

from basketline.models.anomalies import score_quotes
from basketline.schemas import DATE, DOUBLE, LONG, build_schema
from tests.rows import day, make_df, plain

VALID_QUOTES_SCHEMA = build_schema(
    product_id=LONG, category_id=LONG, date=DATE, price=DOUBLE, sales=LONG
)


def test_flags_price_spikes_but_not_level_shifts(spark):
    price_histories = {
        1: [10] * 20 + [30] * 40,
        2: [30] * 29 + [6] * 31,
        3: [10] * 20 + [30] + [10] * 39,
        4: [10] * 20 + [100] * 3 + [10] * 37,
        5: [10] * 20 + [30] * 2 + [300] + [30] * 37,
        6: [10] * 29 + [100] * 2,
    }
    rows = [
        (product_id, 1, day("2024-01-01") + dt.timedelta(days=day_offset), price, 5)
        for product_id, prices in price_histories.items()
        for day_offset, price in enumerate(prices)
    ]
    scored_df = score_quotes(make_df(spark, VALID_QUOTES_SCHEMA, rows))
    assert scored_df.count() == len(rows)
    assert plain(scored_df.filter("verdict = 'error'"), "product_id", "date") == [
        (3, "2024-01-21"),
        (4, "2024-01-21"),
        (4, "2024-01-22"),
        (4, "2024-01-23"),
        (5, "2024-01-23"),
        (6, "2024-01-30"),
        (6, "2024-01-31"),
    ]
