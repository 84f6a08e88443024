import logging

from basketline.operators.scenarios import Scenario
from basketline.plans import scenarios
from tests.rows import make_catalog_df, make_df, plain


def test_scenario_compounds_prices_from_first_day_and_reports_rejection_reasons(spark):
    rates = {1: [0.01, 0.02, -0.01], 2: [0.01, None, 0.01], 3: [0.01, -1.0, 0.01]}
    rows = [
        (c, f"2025-03-0{d}", rate)
        for c in rates
        for d, rate in enumerate(rates[c], 7)
        if rate is not None
    ]
    scenario = Scenario(make_df(spark, "category_rates", rows))
    product_rows = [(1, 1, 100), (2, 2, 100), (3, 3, 100), (4, None, 100), (5, 1, 0)]
    products = make_catalog_df(
        spark,
        *[
            dict(zip(("product_id", "category_id", "start_price"), row))
            for row in product_rows
        ],
    )
    assert plain(scenario.prices(products)) == [
        (1, "2025-03-07", 1, 101),
        (1, "2025-03-08", 1, 103.02),
        (1, "2025-03-09", 1, 101.9898),
    ]
    rejected = plain(scenario.rejected_products(products), "product_id", "reason")
    assert rejected == [(2, "rate"), (3, "rate"), (4, "rate"), (5, "start_price")]


def test_scenario_generates_quotes_with_base_sales(spark):
    scenario = Scenario(
        make_df(
            spark,
            "category_rates",
            [(1, "2025-03-07", 0.1), (1, "2025-03-08", 0.00001)],
        )
    )
    product = {
        "product_id": 5,
        "category_id": 1,
        "name": "rice",
        "start_price": 20,
        "base_sales": 3,
    }
    assert plain(scenario.quotes(make_catalog_df(spark, product))) == [
        (5, 1, "rice", 22, "2025-03-07", 3),
        (5, 1, "rice", 22.0002, "2025-03-08", 3),
    ]


def test_expand_calendar_reports_missing_rates(spark, odd_dir, caplog):
    with caplog.at_level(logging.WARNING, "basketline"):
        calendar_df = scenarios.expand_calendar(spark, odd_dir)
    report = spark.read.parquet(caplog.records[-1].args[-1])
    assert plain(report, "category_id", "date", "product_count") == plain(
        calendar_df.filter("rate IS NULL").groupBy("category_id", "date").count()
    )
