"""Tests for seeded sampling: exact sample sizes, unbiased selection and independence from row order."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, count, count_if, desc

from basketline.operators import attribution, faults, sampling
from basketline.operators.matching import compute_year_ago_totals
from tests.rows import facts, plain, quotes

MONTH_SIZES = {
    "2025-01-05": 1,
    "2025-02-05": 100,
    "2025-03-05": 300,
    "2025-04-05": 500,
    "someday": 2900,
}


@pytest.fixture(scope="module")
def feed(spark):
    """Build a feed sized by MONTH_SIZES, with exact duplicates and rows that differ only in which column is null."""
    ids = [(1, None), (None, 1), (1, 1)]
    return quotes(
        spark,
        *[
            (*ids[n % 3], None, 5.0 + n % 11, date, 1)
            for date, size in MONTH_SIZES.items()
            for n in range(size)
        ],
    )


def test_corrupts_exactly_one_percent_of_each_month(feed):
    corrupted_df = faults.corrupt_prices(feed)
    assert Counter(plain(corrupted_df.where("corrupted"), "ym", "price")) == {
        (202501, -1): 1,
        (202502, -1): 1,
        (202503, 0): 1,
        (202503, -1): 2,
        (202504, 0): 2,
        (202504, -1): 3,
        (None, 0): 14,
        (None, -1): 15,
    }
    assert corrupted_df.where("NOT corrupted AND price <> original_price").isEmpty()
    assert plain(
        corrupted_df.withColumn("price", col("original_price")), *feed.columns
    ) == plain(feed)


def test_duplicate_count_is_rounded_half_to_even(feed):
    duplicated_df = faults.duplicate_quotes(feed)
    assert Counter(plain(duplicated_df.where("is_copy"), "ym")) == {
        (202503,): 2,
        (202504,): 2,
        (None,): 14,
    }
    assert plain(duplicated_df.where("NOT is_copy"), *feed.columns) == plain(feed)
    assert Counter(plain(duplicated_df.where("is_copy"), *feed.columns)) <= Counter(
        plain(feed)
    )


@pytest.mark.parametrize("inject", [faults.corrupt_prices, faults.duplicate_quotes])
def test_fault_injection_depends_on_seed_but_not_row_order(feed, inject):
    baseline = plain(inject(feed))
    assert (
        plain(inject(feed.repartition(5).sortWithinPartitions(desc("price"))))
        == baseline
    )
    assert plain(inject(feed, seed=7)) != baseline


def test_duplicate_and_unique_rows_are_sampled_with_equal_probability(spark):
    half_duplicates_df = spark.range(500_000).selectExpr(
        "IF(id % 2 = 0, 0, id) AS id", "1D AS price", "'' AS change_date"
    )
    corrupted_df = faults.corrupt_prices(half_duplicates_df).where("corrupted")
    total_count, duplicate_count = corrupted_df.agg(
        count("*"), count_if(col("id") == 0)
    ).first()
    assert total_count == 5000
    assert duplicate_count == pytest.approx(2500, abs=150)


def test_rejects_out_of_range_fault_rate(feed):
    with pytest.raises(ValueError, match="between 0 and 1"):
        faults.corrupt_prices(feed, rate=1.5)


def test_index_shift_increases_with_fault_rate(spark):
    rng = random.Random(5)
    dates = [f"{year}-06-{day}" for year in (2024, 2025) for day in range(10, 30)]
    feed = quotes(
        spark,
        *[
            (sku, 1, "", rng.uniform(8, 12), date, 3)
            for sku in range(100)
            for date in dates
        ],
    )
    report = faults.compute_index_sensitivity(feed, [0, 0.02, 0.3, 1]).where(
        "dimension = 'overall'"
    )
    no_faults, few_faults, many_faults, all_faults = report.orderBy(
        "fault_rate"
    ).collect()
    assert (
        no_faults.baseline_points,
        no_faults.lost_points,
        no_faults.lost_pair_share,
        no_faults.max_abs_shift,
    ) == (20, 0, 0, 0)
    assert 0 < few_faults.mean_abs_shift < many_faults.mean_abs_shift < 3
    assert many_faults.lost_pair_share == pytest.approx(1 - 0.7**2, abs=0.04)
    assert (
        all_faults.lost_points,
        all_faults.lost_pair_share,
        all_faults.max_abs_shift,
    ) == (20, 1, None)


def compute_inclusion_probabilities(revenues, sample_size):
    probabilities = np.zeros(len(revenues))
    for _ in revenues:
        uncapped = probabilities < 1
        probabilities[uncapped] = np.minimum(
            1,
            (sample_size - (~uncapped).sum())
            * revenues[uncapped]
            / revenues[uncapped].sum(),
        )
    return probabilities


def test_basket_has_exact_size_and_capped_proportional_inclusion_probabilities(spark):
    revenues = {
        1: [3.0**-n * 1e6 + 1 for n in range(7)] + list(range(1, 60)),
        2: [5] * 21,
        3: [1, 2, 3],
        4: [7] * 20,
    }
    rows = [
        ("2025-01-01", sku, c, round(r, 4), 1)
        for c in revenues
        for sku, r in enumerate(revenues[c])
    ]
    facts_df = facts(spark, *rows, ("2025-01-01", 999, 1, 5, 0))
    basket = sampling.sample_basket(facts_df)
    for category, skus in basket.toPandas().groupby("category_id"):
        sample_size = min(20, len(revenues[category]))
        assert (len(skus), skus.selected.sum()) == (
            len(revenues[category]),
            sample_size,
        )
        assert list(skus.inclusion_chance) == pytest.approx(
            list(compute_inclusion_probabilities(skus.revenue.to_numpy(), sample_size))
        )
        assert skus.selected[skus.inclusion_chance == 1].all()
    assert plain(sampling.sample_basket(facts_df.repartition(5))) == plain(basket)


def test_sku_selection_rates_match_inclusion_probabilities(spark):
    revenues = [1, 2, 3, 4, 40]
    facts_df = facts(
        spark,
        *[
            ("2025-01-01", sku, c, r, 1)
            for c in range(3000)
            for sku, r in enumerate(revenues)
        ],
    )
    selection_rates = (
        sampling.sample_basket(facts_df, size=3)
        .toPandas()
        .groupby("sku_id")
        .selected.mean()
    )
    assert list(selection_rates) == pytest.approx([0.2, 0.4, 0.6, 0.8, 1], abs=0.03)


def test_bootstrap_error_matches_multinomial_resampling(spark):
    rng = np.random.default_rng(0)
    p0, q0, p1, q1 = np.ceil(
        rng.lognormal([[3], [2], [3], [2]], [[0.2], [1], [0.2], [1]], (4, 80))
    )
    rows = [("2024-03-01", sku, 1, p0[sku], int(q0[sku])) for sku in range(80)]
    rows += [("2025-03-01", sku, 1, p1[sku], int(q1[sku])) for sku in range(80)]
    rows += [
        (f"{year}-0{month}-01", 1, 1, year, 5 - month)
        for year in (2024, 2025)
        for month in (4, 5)
    ]
    march_row, single_sku_row = sorted(
        attribution.estimate_bootstrap_error(
            compute_year_ago_totals(facts(spark, *rows))
        ).collect()
    )

    def compute_fisher(weights):
        return 100 * np.sqrt(
            weights
            @ (p1 * q0)
            / (weights @ (p0 * q0))
            * (weights @ (p1 * q1))
            / (weights @ (p0 * q1))
        )

    assert (march_row.sku_count, march_row.index_value) == (
        80,
        pytest.approx(compute_fisher(np.ones(80))),
    )
    assert march_row.std_error == pytest.approx(
        compute_fisher(rng.multinomial(80, [1 / 80] * 80, 20_000)).std(), rel=0.15
    )
    assert (single_sku_row.sku_count, single_sku_row.std_error) == (1, 0)
