import math
from datetime import timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketline.operators import (
    attribution,
    daily_index,
    panel,
    promotions,
    robust_index,
)
from basketline.operators.matching import (
    get_comparable_span,
    build_matched_pairs,
    compute_year_ago_totals,
)
from tests.rows import day, facts, plain

# Two SKUs in two categories; the second has zero sales in the later year.
TWO_CATEGORIES = [
    ("2026-05-01", 1, 100, 10, 5),
    ("2026-05-01", 2, 200, 20, 5),
    ("2027-05-01", 1, 100, 12, 5),
    ("2027-05-01", 2, 200, 20, 0),
]


def published(facts_df, categories=None):
    totals_df = compute_year_ago_totals(
        daily_index.filter_by_categories(facts_df, categories),
        span=get_comparable_span(facts_df),
    )
    levels_df = daily_index.drop_undefined(daily_index.compute_fisher_levels(totals_df))
    return plain(levels_df, "date", "dimension_id", "index_value")


def test_each_formula_uses_its_own_weights(spark):
    totals_df = compute_year_ago_totals(
        facts(spark, *[(date, sku, 100, p, q) for date, sku, _, p, q in TWO_CATEGORIES])
    )
    assert plain(daily_index.compute_category_components(totals_df)) == [
        ("2027-05-01", 100, 2, 160, 150, 60, 50, 106.666667, 120, 113.137085)
    ]
    assert (
        plain(daily_index.compute_jevons_levels(totals_df), "index_value")
        == [(109.544512,)] * 2
    )


def test_overall_index_includes_category_with_undefined_index(spark):
    facts_df = facts(spark, *TWO_CATEGORIES)
    assert published(facts_df) == [
        ("2027-05-01", "100", 120),
        ("2027-05-01", "ALL", 113.137085),
    ]
    assert published(facts_df, [100]) == [
        ("2027-05-01", "100", 120),
        ("2027-05-01", "ALL", 120),
    ]
    assert published(facts_df, []) == []
    fallback_df = daily_index.compute_fisher_or_jevons_levels(
        compute_year_ago_totals(facts_df)
    )
    assert ("200", "jevons", 100) in plain(
        fallback_df, "dimension_id", "index_type", "index_value"
    )


def test_leap_day_is_extra_base_date_but_has_no_year_ago_match(spark):
    prices = {"2023-02-28": 8, "2024-02-28": 10, "2024-02-29": 20, "2025-02-28": 12}
    facts_df = facts(
        spark, *[(date, 1, 100, price, 5) for date, price in prices.items()]
    )
    assert [row for row in published(facts_df) if row[1] == "ALL"] == [
        ("2024-02-28", "ALL", 125),
        ("2025-02-28", "ALL", 80),
    ]
    single_day_df = compute_year_ago_totals(
        facts_df, span=(day("2025-02-28"), day("2025-02-28"))
    )
    assert plain(single_day_df, "date", "pair_count") == [("2025-02-28", 2)]


def test_sku_with_changed_category_matches_only_in_panel_series(spark):
    facts_df = facts(
        spark, ("2026-05-01", 1, 100, 10, 5), ("2027-05-01", 1, 200, 12, 5)
    )
    assert published(facts_df) == []
    assert plain(
        daily_index.compute_overall_fisher(
            compute_year_ago_totals(facts_df, ["sku_id"])
        )
    ) == [("2027-05-01", 120, 20)]


def test_index_is_empty_without_prior_year_data(spark):
    assert published(facts(spark, ("2026-05-01", 1, 100, 10, 5))) == []


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(*[st.integers(1, 500)] * 4), min_size=2, max_size=6))
def test_fisher_satisfies_time_reversal_proportionality_and_bounds(spark, pairs):
    forward, backward, tripled = 1, 2, 3
    rows = []
    for sku, (p0, q0, p1, q1) in enumerate(pairs):
        rows += [
            ("2026-05-01", sku, forward, p0, q0),
            ("2027-05-01", sku, forward, p1, q1),
        ]
        rows += [
            ("2026-05-01", sku, backward, p1, q1),
            ("2027-05-01", sku, backward, p0, q0),
        ]
        rows += [
            ("2026-05-01", sku, tripled, p0, q0),
            ("2027-05-01", sku, tripled, 3 * p1, q1),
        ]
    components = {
        r.category_id: r
        for r in daily_index.compute_category_components(
            compute_year_ago_totals(facts(spark, *rows))
        ).collect()
    }
    low, high = sorted([components[forward].laspeyres, components[forward].paasche])
    assert low - 1e-9 <= components[forward].fisher <= high + 1e-9
    assert components[forward].fisher * components[backward].fisher == pytest.approx(
        10_000
    )
    assert components[tripled].fisher == pytest.approx(3 * components[forward].fisher)


def test_contributions_sum_to_overall_inflation(spark):
    contributions = attribution.compute_category_contributions(
        compute_year_ago_totals(facts(spark, *TWO_CATEGORIES))
    ).collect()
    assert sum(row.weight_share for row in contributions) == pytest.approx(1)
    assert sum(row.contribution for row in contributions) == pytest.approx(13.137085)


def test_nearest_base_date_lookback_is_limited_to_one_week(spark):
    facts_df = facts(
        spark,
        ("2026-05-01", 1, 100, 10, 5),
        *[(f"2027-05-0{d}", 1, 100, 12, 5) for d in (1, 8, 9)],
    )
    assert plain(panel.compute_nearest_day_fisher(panel.build_sku_panel(facts_df))) == [
        ("2027-05-01", 1, 1, 120),
        ("2027-05-08", 1, 0, 120),
    ]


def test_only_temporary_price_drops_are_promotions(spark):
    regular_prices = [10] * 30 + [8] * 15 + [10] * 20
    observed_prices = [
        6 if 10 <= day_offset < 13 else price
        for day_offset, price in enumerate(regular_prices)
    ]
    facts_df = facts(
        spark,
        *[
            (day("2025-01-01") + timedelta(n), 1, 100, price, 1)
            for n, price in enumerate(observed_prices)
        ],
    )
    result_df = promotions.with_regular_price(panel.build_sku_panel(facts_df))
    assert [
        price for _, price in plain(result_df, "date", "regular_price")
    ] == regular_prices


@pytest.mark.parametrize(
    "prices",
    [
        [10] * 20 + [8] * 3 + [None] * 30 + [8] * 20,
        [10] * 20 + [8] * 5,
        [8] * 5 + [10] * 20,
    ],
    ids=["a cut before a gap", "a cut in the latest days", "a low launch price"],
)
def test_promotion_requires_higher_price_before_and_after(spark, prices):
    rows = [
        (day("2025-01-01") + timedelta(n), 1, 100, price, 1)
        for n, price in enumerate(prices)
        if price
    ]
    assert (
        promotions.with_regular_price(facts(spark, *rows))
        .filter("price <> regular_price")
        .isEmpty()
    )


@pytest.mark.parametrize("price", [10**10, 9 * 10**13])
def test_dominant_sku_effect_preserves_precision(spark, price):
    # The index is 100 with the dominant SKU and 100 * 13.7 / 11.3 without it.
    prices = {1: (price, price), 2: (10.1, 12.3), 3: (1.2, 1.4)}
    rows = [
        (f"{2026 + year}-05-01", sku, 1, yearly_prices[year], 1000)
        for sku, yearly_prices in prices.items()
        for year in (0, 1)
    ]
    facts_df = facts(spark, *rows)
    assert plain(
        attribution.find_influential_skus(compute_year_ago_totals(facts_df), top=1),
        "sku_id",
        "effect",
    ) == [(1, -21.238938)]


def test_diffusion_index_ignores_price_change_magnitude(spark):
    current_prices = {1: 11, 2: 10.01, 3: 10, 4: 1, 5: 0}
    rows = [("2026-05-01", sku, 1, 10, 1) for sku in current_prices] + [
        ("2027-05-01", sku, 1, current_prices[sku], 1) for sku in current_prices
    ]
    facts_df = facts(spark, *rows)
    diffusion_df = attribution.compute_diffusion_index(
        compute_year_ago_totals(facts_df)
    )
    assert (
        plain(diffusion_df, "item_count", "rising", "falling", "diffusion_index")
        == [(4, 2, 1, 62.5)] * 2
    )


def make_hot_key_facts(spark, rows_per_side, price_expr):
    return spark.range(2 * rows_per_side).selectExpr(
        "make_date(2026 + id % 2, 5, 1) AS date",
        "1L AS sku_id",
        "100L AS category_id",
        f"CAST({price_expr} AS DECIMAL(18, 4)) AS price",
        "2L AS sales",
    )


def test_hot_key_pairs_are_not_materialized(spark):
    facts_df = make_hot_key_facts(spark, 100_000, "10 + id % 2")
    components_df = daily_index.compute_category_components(
        compute_year_ago_totals(facts_df)
    )
    assert plain(components_df, "pair_count", "fisher") == [(10**10, 110)]
    assert plain(robust_index.core_inflation(facts_df)) == [
        ("2027-05-01", 10**10, 110, 110)
    ]


@pytest.mark.parametrize("price", ["10", "1 + id"], ids=["copies", "distinct prices"])
def test_hot_key_pairs_are_distributed_across_partitions(spark, configure, price):
    configure({"spark.sql.shuffle.partitions": 32})
    pairs_df = build_matched_pairs(make_hot_key_facts(spark, 3000, price))
    partition_sizes = [
        row["count"]
        for row in pairs_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 3000**2 and max(partition_sizes) < 3000**2 / 5


def test_hot_key_quantiles_are_exact_without_materializing_pairs(spark):
    assert_exact_quantiles(spark, 2000)


def assert_exact_quantiles(spark, n):
    """Compare both quantile queries, on one key with ``n`` distinct prices a side, with a bisection."""
    facts_df = make_hot_key_facts(spark, n, f"{n} + id DIV 2")
    base_prices = np.arange(n, 2 * n)

    def count_pairs_up_to(price_relative):
        return np.clip(np.floor(base_prices * price_relative / 100) - n + 1, 0, n)

    def compute_quantile(probability, weights):
        low, high = 1.0, 1000.0
        while high - low > 1e-11:
            mid = (low + high) / 2
            target_reached = (
                weights @ count_pairs_up_to(mid) >= probability * n * weights.sum()
            )
            low, high = (low, mid) if target_reached else (mid, high)
        return high

    def compute_partial_moment(probability):
        cutoff = compute_quantile(probability, base_prices)
        pair_counts = count_pairs_up_to(cutoff)
        return 100 * (pair_counts * (2 * n + pair_counts - 1) / 2).sum() - cutoff * (
            base_prices @ pair_counts - probability * n * base_prices.sum()
        )

    trimmed_mean = (compute_partial_moment(0.9) - compute_partial_moment(0.1)) / (
        0.8 * n * base_prices.sum()
    )
    expected = (n * n, compute_quantile(0.5, base_prices), trimmed_mean)
    assert robust_index.core_inflation(facts_df).first()[1:] == pytest.approx(
        expected, rel=1e-11
    )
    expected = (
        n * n,
        *(compute_quantile(probability, np.ones(n)) for probability in (0.1, 0.5, 0.9)),
    )
    assert robust_index.compute_relative_percentiles(facts_df).first()[
        2:
    ] == pytest.approx(expected, rel=1e-11)


def test_hot_key_screening_runs_in_linear_time(spark):
    n = 50_000
    retained_pair_count = sum(
        min(n, 4 * p0) - math.ceil(p0 / 4) + 1 for p0 in range(1, n + 1)
    )
    screened_df = robust_index.compute_screened_levels(
        make_hot_key_facts(spark, n, "1 + id DIV 2")
    )
    assert (
        plain(screened_df, "dropped_pairs", "screened_index")
        == [(n * n - retained_pair_count, 100)] * 2
    )


def test_index_plan_has_single_scan_with_filter_pushdown_and_no_join(
    spark, odd_dir, capsys
):
    facts_df = spark.read.parquet(f"{odd_dir}/stored_facts.parquet")
    daily_index.compute_fisher_levels(
        compute_year_ago_totals(facts_df, span=(day("2025-01-01"), day("2025-01-31")))
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "Join" not in plan
    assert plan.count("PushedFilters") == 1
    assert "GreaterThanOrEqual(date,2024-01-01)" in plan
