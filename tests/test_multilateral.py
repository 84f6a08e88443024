import random
import statistics

import numpy as np
import pandas as pd
import pytest

from basketline.operators import monthly_index, multilateral
from tests.rows import facts, plain


@pytest.fixture(scope="module")
def months(spark):
    """Build monthly unit values.

    Category 1 is sparse and spans multiple SKU blocks. In category 2, January and March are connected only via May.
    """
    rng = random.Random(3)
    sparse_rows = [
        (
            f"2025-0{month}-10",
            sku,
            1,
            round(rng.uniform(1, 3) * (1 + sku % 40) * month, 2),
            rng.randint(1, 50),
        )
        for sku in range(2500)
        for month in rng.sample(range(1, 8), 2)
    ]
    connected_prices = [(1, 1, 10), (5, 1, 20), (5, 2, 8), (3, 2, 2)]
    connected_rows = [
        (f"2025-0{month}-10", sku, 2, price, 4)
        for month, sku, price in connected_prices
    ]
    disconnected_rows = [("2025-02-10", 3, 2, 5, 1), ("2025-04-10", 3, 2, 7, 1)]
    return monthly_index.compute_unit_values(
        facts(
            spark,
            *sparse_rows,
            *connected_rows,
            *disconnected_rows,
            ("2025-06-01", 1, 3, 9, 9),
        )
    )


def pivot_by_month(months, value_col):
    return (
        months.where("category_id = 1")
        .toPandas()
        .pivot(index="sku_id", columns="month_start", values=value_col)
    )


def levels(index_df):
    return [
        row.index_value
        for row in index_df.where("category_id = 1").orderBy("month_start").collect()
    ]


def test_geary_khamis_matches_fixed_point_iteration(months):
    revenue = pivot_by_month(months, "revenue")
    sales = pivot_by_month(months, "sales")
    level = pd.Series(1.0, revenue.columns)
    for _ in range(300):
        reference_price = (revenue / level).sum(axis=1) / sales.sum(axis=1)
        level = revenue.sum() / sales.mul(reference_price, axis=0).sum()
    assert levels(multilateral.geary_khamis(months)) == pytest.approx(
        list(100 * level / level.iloc[0]), rel=1e-9
    )


def test_time_product_dummy_matches_weighted_least_squares(months):
    log_price = np.log(pivot_by_month(months, "price"))
    revenue = pivot_by_month(months, "revenue")
    weight = revenue / revenue.sum()
    month_effect = pd.Series(0.0, revenue.columns)
    for _ in range(300):
        sku_effect = (weight * (log_price - month_effect)).sum(axis=1) / weight.sum(
            axis=1
        )
        month_effect = (weight * log_price.sub(sku_effect, axis=0)).sum()
    expected = 100 * np.exp(month_effect - month_effect.iloc[0])
    assert levels(multilateral.time_product_dummy(months)) == pytest.approx(
        list(expected), rel=1e-9
    )


@pytest.mark.parametrize(
    "method", [multilateral.geary_khamis, multilateral.time_product_dummy]
)
def test_index_excludes_months_disconnected_from_base_month(months, method):
    assert plain(method(months).where("category_id > 1")) == [
        (2, "2025-01-01", 1, 100),
        (2, "2025-03-01", 1, 50),
        (2, "2025-05-01", 2, 200),
        (3, "2025-06-01", 1, 100),
    ]


def test_geks_avoids_chain_drift_after_promotion(spark):
    prices_and_sales = [(10, 10), (5, 200), (10, 1), (10, 10)]
    rows = [
        (f"2025-0{month}-01", 1, 1, *observation)
        for month, observation in enumerate(prices_and_sales, 1)
    ]
    months = monthly_index.compute_unit_values(
        facts(spark, *rows, *[(row[0], 2, 1, 10, 10) for row in rows])
    )
    assert levels(multilateral.compute_geks(months))[-1] == pytest.approx(100)
    assert levels(monthly_index.compute_chained_fisher(months))[-1] < 90


def test_rolling_geks_applies_mean_splice_to_published_levels(months):
    price, sales = (
        pivot_by_month(months, value_col).to_numpy() for value_col in ("price", "sales")
    )

    def compute_fisher(base, current):
        is_matched = ~np.isnan(price[:, base] + price[:, current])
        p0 = price[is_matched, base]
        q0 = sales[is_matched, base]
        p1 = price[is_matched, current]
        q1 = sales[is_matched, current]
        return np.sqrt(p1 @ q0 / (p0 @ q0) * (p1 @ q1) / (p0 @ q1))

    published = [100.0]
    for month in range(1, price.shape[1]):
        window = range(max(0, month - 2), month + 1)
        estimates = [
            published[link] * compute_fisher(link, via) * compute_fisher(via, month)
            for link in window[:-1]
            for via in window
        ]
        published.append(statistics.geometric_mean(estimates))
    rolling_df = multilateral.compute_rolling_geks(months, window=3)
    assert levels(rolling_df) == pytest.approx(published, rel=1e-9)
    sparse_rows = plain(
        rolling_df.where("category_id = 2"),
        "month_start",
        "splice_months",
        "index_value",
    )
    assert [row[1:] for row in sparse_rows] == [
        (0, 100),
        (0, 100),
        (0, 100),
        (1, 140),
        (1, 400),
    ]


def test_rolling_geks_does_not_link_across_gaps_over_twelve_months(spark):
    end_dates = {1: "2021-01-10", 2: "2021-02-10", 3: "2024-01-10"}
    rows = [("2020-01-10", 1, category, 5, 1) for category in end_dates]
    rows += [(date, 1, category, 10, 1) for category, date in end_dates.items()]
    rolling_df = multilateral.compute_rolling_geks(
        monthly_index.compute_unit_values(facts(spark, *rows))
    ).where("month_start >= '2021'")
    assert plain(rolling_df, "category_id", "splice_months", "index_value") == [
        (1, 1, 200),
        (2, 0, 100),
        (3, 0, 100),
    ]


def test_base_effects_split_yoy_change_at_year_end(spark):
    prices = {"2024-03-01": 10, "2024-12-01": 12, "2025-03-01": 15}
    facts_df = facts(spark, *[(date, 1, 1, price, 1) for date, price in prices.items()])
    chained_df = monthly_index.compute_chained_fisher(
        monthly_index.compute_unit_values(facts_df)
    )
    assert plain(monthly_index.compute_base_effects(chained_df)) == [
        (1, "2025-03-01", 50, 20, 25)
    ]


def test_missing_prices_are_imputed_from_category_price_change(spark):
    # Prices rise 10% in February. March has no observations, so no change applies in March or April.
    observations = [(1, 1, 50), (1, 5, 70), (2, 1, 10), (2, 2, 11), (2, 4, 99)]
    facts_df = facts(
        spark,
        *[
            (f"2025-0{month}-09", sku, 1, price, 1)
            for sku, month, price in observations
        ],
    )
    months = monthly_index.compute_unit_values(facts_df)
    actual = plain(
        monthly_index.impute_prices(months).where("sku_id = 1"),
        "month_start",
        "price",
        "is_imputed",
    )
    assert [row[1:] for row in actual] == [
        (50, False),
        (55, True),
        (55, True),
        (55, True),
        (70, False),
    ]
