"""Test models against brute-force fits, synthetic ground truth and holdout data."""

import datetime as dt
import math
import random
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, count_distinct, expr, struct, trunc

from basketline.limits import ROWS_PER_TASK
from basketline.models import (
    anomalies,
    classification,
    clustering,
    imputation,
    regressions,
    seasonality,
    succession,
)
from basketline.operators import assortment
from basketline.operators.cleaning import filter_priced_quotes, filter_valid_quotes
from basketline.operators.panel import build_sku_panel
from basketline.schemas import DOUBLE, build_schema
from basketline.sources.inputs import read_table
from tests.rows import make_catalog_df, day, facts, make_df, plain, quotes, results


def days(start_date, count):
    return [day(start_date) + dt.timedelta(days=offset) for offset in range(count)]


def test_elasticity_is_robust_to_sku_effects_and_decimal_point_error(spark):
    rows = [
        ("2025-01-01", sku, 1, base_price * ratio, 3600 * sku // ratio**2)
        for sku, base_price in [(1, 3), (2, 500)]
        for ratio in (2, 3, 4, 5) * 3
    ]
    facts_df = facts(
        spark,
        *rows,
        ("2025-01-01", 1, 1, 900, 400),
        ("2025-01-01", 3, 2, 5, 1),
        ("2025-01-02", 3, 2, 5, 9),
    )
    assert plain(regressions.estimate_price_elasticities(facts_df)) == [
        (1, 24, 2, -2),
        (2, 2, 1, None),
    ]


def test_hedonic_model_matches_dense_least_squares(spark, odd_dir):
    isolated_product = {
        "product_id": -1,
        "category_id": -1,
        "brand": "apart",
        "pack_grams": 10,
        "start_price": 3.0,
    }
    products = read_table(spark, odd_dir, "product_catalog").union(
        make_catalog_df(spark, isolated_product)
    )
    valid_pdf = (
        products.toPandas()
        .dropna(subset="category_id")
        .query("pack_grams > 0 and start_price > 0")
    )
    brand = valid_pdf.brand.fillna("").str.strip().str.lower()
    design = np.column_stack(
        [
            pd.get_dummies(valid_pdf.category_id),
            pd.get_dummies(brand),
            np.log(valid_pdf.pack_grams),
        ]
    )
    expected = np.exp(
        design @ np.linalg.lstsq(design, np.log(valid_pdf.start_price))[0]
    )
    fitted = dict(
        regressions.fit_hedonic_model(products)
        .select("product_id", "fitted_price")
        .collect()
    )
    assert fitted == pytest.approx(dict(zip(valid_pdf.product_id, expected)), rel=1e-8)


@pytest.mark.parametrize("categories", [1000, 1001])
def test_hedonic_model_is_exact_regardless_of_category_count(spark, categories):
    products = spark.range(6 * categories).selectExpr(
        "id AS product_id",
        "id DIV 6 AS category_id",
        "string(id % 3) AS brand",
        "int(100 + id % 7) AS pack_grams",
    )
    priced_df = products.selectExpr(
        "*", "(1 + category_id) * (1 + int(brand)) * sqrt(pack_grams) AS start_price"
    )
    assert (
        regressions.fit_hedonic_model(priced_df)
        .where("abs(fitted_price / start_price - 1) < 1e-9")
        .count()
        == 6 * categories
    )


def test_hedonic_model_handles_constant_pack_size(spark):
    rows = [
        {"product_id": n, "category_id": 1, "pack_grams": 300, "start_price": p}
        for n, p in enumerate([1, 3, 9])
    ]
    assert (
        plain(
            regressions.fit_hedonic_model(make_catalog_df(spark, *rows)), "fitted_price"
        )
        == [(3,)] * 3
    )


def test_classifier_ignores_case_and_holdout_labels(spark):
    train_rows = [
        (1, 10, "Acme rice"),
        (2, 10, "Brio 大米"),
        (3, 10, "Brio rice"),
        (4, 20, "Acme Süßtee"),
        (6, 20, "绿茶"),
    ]
    test_rows = [
        (5, 99, " ACME SÜSSTEE "),
        (7, None, "特级绿茶500g"),
        (8, None, "x " * 3000 + "süßtee"),
        (9, None, ""),
    ]
    rows = [
        dict(zip(("product_id", "category_id", "name"), row))
        for row in [*train_rows, *test_rows, (11, 10, None)]
    ]
    predictions = classification.classify_with_holdout(
        make_catalog_df(spark, *rows)
    ).where("data_role <> 'train'")
    assert plain(predictions, "product_id", "predicted_category_id") == [
        (5, 20),
        (7, 20),
        (8, 20),
        (9, 10),
    ]
    untrained_predictions = classification.classify_with_holdout(
        make_catalog_df(spark, *rows[5:])
    )
    assert plain(untrained_predictions, "predicted_category_id") == [(None,)] * 4


def test_classifier_holdout_accuracy_exceeds_threshold(spark, data_root):
    products = read_table(spark, str(data_root / "sf0.1"), "product_catalog")
    holdout_pdf = (
        classification.classify_with_holdout(products)
        .where("data_role = 'holdout'")
        .toPandas()
    )
    assert (holdout_pdf.category_id == holdout_pdf.predicted_category_id).mean() > 0.88


def test_clustering_recovers_synthetic_pricing_styles(spark):
    styles = [(1000, 0), (10, 2), (10, 40), (1, 2)]
    rows = [
        (date, 10 * style + sku, 1, 100 + sku + amplitude * (offset // interval % 2), 1)
        for style, (interval, amplitude) in enumerate(styles)
        for sku in range(5)
        for offset, date in enumerate(days("2025-01-01", 29 if sku == 4 else 40))
    ]
    clusters = clustering.cluster_pricing_styles(
        build_sku_panel(facts(spark, *rows))
    ).toPandas()
    assert len(clusters) == 16
    assert clusters.groupby(clusters.sku_id // 10).cluster_id.nunique().eq(1).all()
    assert set(clusters.cluster_id) == {0, 1, 2, 3}


def test_k_means_finds_global_optimum_regardless_of_row_order(spark):
    points = np.random.default_rng(1).normal(size=(9, 2))
    scaled = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_inertia(labels):
        return sum(
            scaled[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )

    points_df = make_df(spark, build_schema(x=DOUBLE, y=DOUBLE), points.tolist())
    clusters = clustering.k_means(points_df, ["x", "y"], 3, seed=1)
    min_inertia = min(
        compute_inertia(np.array([0, *labels]))
        for labels in product(range(3), repeat=8)
    )
    assert compute_inertia(clusters.toPandas().cluster_id.to_numpy()) == pytest.approx(
        min_inertia
    )
    assert plain(
        clustering.k_means(points_df.repartition(4), ["x", "y"], 3, seed=1)
    ) == plain(clusters)


def test_k_means_iterates_until_convergence():
    assert (
        clustering._iterate_until_converged(
            np.array([[1000.0]]), lambda centroids: 0.9 * centroids
        )
        < 0.01
    )


def test_k_means_handles_identical_points(spark):
    points_df = make_df(spark, build_schema(x=DOUBLE, y=DOUBLE), [(0.1, 0.7)] * 3)
    assert (
        plain(clustering.k_means(points_df, ["x", "y"], 4, seed=1), "cluster_id")
        == [(0,)] * 3
    )


def test_imputation_outperforms_product_mean_without_holdout_leakage(spark, data_root):
    priced_df = filter_priced_quotes(
        read_table(spark, str(data_root / "sf0.01"), "price_quotes")
    )
    product_means = (
        priced_df.where("sales >= 0 AND day(date) <> 15")
        .groupBy("product_id")
        .agg(avg("sales").alias("usual"))
    )
    imputed_df = imputation.impute_with_holdout(priced_df)
    scored_pdf = imputed_df.join(product_means, "product_id").toPandas()
    assert (scored_pdf.sales - scored_pdf.predicted_sales).abs().mean() < 0.92 * (
        scored_pdf.sales - scored_pdf.usual
    ).abs().mean()
    inflated_df = priced_df.withColumn(
        "sales", expr("IF(day(date) = 15, sales * 100, sales)")
    )
    assert plain(imputation.impute_with_holdout(inflated_df).drop("sales")) == plain(
        imputed_df.drop("sales")
    )


def test_imputation_handles_unseen_products(spark):
    unseen_quote = (2, 9, "", 5, "2025-01-02", None)
    feed = quotes(
        spark,
        (1, 1, "", 5, "2025-01-01", 8),
        (1, 1, "", 5, "2025-01-15", -1),
        unseen_quote,
        unseen_quote,
    )
    assert plain(
        imputation.impute_with_holdout(filter_priced_quotes(feed)), "predicted_sales"
    ) == [(8,), (8,)]
    assert plain(
        imputation.impute_with_holdout(
            filter_priced_quotes(quotes(spark, unseen_quote))
        ),
        "predicted_sales",
    ) == [(0,)]


def test_anomaly_scoring_distinguishes_errors_from_promotions(spark):
    rng = random.Random(2)
    anomalies_by_day = {
        3: (10, 1, "error"),
        9: (0.1, 1, "error"),
        12: (3, 1, "error"),
        20: (0.6, 2, "promotion"),
    }
    anomalies_by_day |= {21: (0.3, 4, "promotion"), 25: (0.25, 1, "error")}
    rows, expected = [], []
    for sku, date in product(range(40), days("2025-03-01", 30)):
        is_affected = sku % 2 == 0 if date.day in (20, 21) else sku == date.day
        price_ratio, sales_ratio, verdict = (
            is_affected and anomalies_by_day.get(date.day) or (1, 1, "regular")
        )
        price = (5 + sku) * price_ratio * rng.uniform(0.98, 1.02)
        rows.append((sku, 1, "", price, str(date), rng.randint(18, 22) * sales_ratio))
        expected.append((sku, str(date), verdict))
    scored_df = anomalies.score_quotes(filter_valid_quotes(quotes(spark, *rows)))
    assert plain(scored_df, "product_id", "date", "verdict") == expected


def test_seasonal_adjustment_recovers_components_despite_sku_churn(spark):
    def compute_components(offset, date):
        festival = (
            0.9 if (date.month, date.day) in [(11, 10), (11, 11), (11, 12)] else 1
        )
        return (
            1.05 ** (offset / 365.25),
            math.exp(0.03 * math.sin(2 * math.pi * offset / 365.25)),
            festival,
        )

    calendar = list(enumerate(days("2023-01-01", 900)))
    active_days_by_level = {10: range(500), 50: range(900), 4000: range(310, 900)}
    rows = [
        (
            date,
            level,
            1,
            round(
                level
                * math.prod(compute_components(offset, date))
                * (10 if offset == level else 1),
                4,
            ),
            1,
        )
        for level, active_days in active_days_by_level.items()
        for offset, date in calendar
        if offset in active_days
    ]
    log_levels = seasonality.compute_daily_log_levels(
        facts(spark, *rows, ("2024-01-01", 1, 2, 5, 1))
    )
    adjusted_pdf = (
        seasonality.seasonally_adjust(log_levels)
        .orderBy("category_id", "date")
        .toPandas()
    )
    trend, seasonal, festival = np.transpose(
        [compute_components(*entry) for entry in calendar] + [(1, 1, 1)]
    )
    np.testing.assert_allclose(adjusted_pdf.adjusted_index, 100 * trend, rtol=0.005)
    np.testing.assert_allclose(adjusted_pdf.seasonal_factor, seasonal, rtol=0.005)
    np.testing.assert_allclose(adjusted_pdf.festival_factor, festival, rtol=0.005)
    np.testing.assert_allclose(
        adjusted_pdf.filter(like="_factor").prod(axis=1) * adjusted_pdf.trend,
        adjusted_pdf.index_value,
    )


def test_seasonality_shrinks_for_short_series_and_level_shifts_are_preserved(spark):
    lengths = {1: 730, 2: 729, 3: 20}
    rows = [
        (
            date,
            category,
            category,
            round(10 * math.exp(0.1 * math.sin(2 * math.pi * offset / 365.25)), 4),
            1,
        )
        for category, length in lengths.items()
        for offset, date in enumerate(days("2023-01-01", length))
    ]
    rows += [
        (date, 4, 4, 10 if offset < 600 else 50, 1)
        for offset, date in enumerate(days("2023-01-01", 900))
    ]
    adjusted_pdf = seasonality.seasonally_adjust(
        seasonality.compute_daily_log_levels(facts(spark, *rows))
    ).toPandas()
    peaks = adjusted_pdf.groupby("category_id")[
        ["seasonal_factor", "season_determined"]
    ].max()
    assert peaks.seasonal_factor[[1, 2, 3]].tolist() == pytest.approx(
        [1.105, 1.105, 1], abs=0.005
    )
    assert peaks.season_determined[[1, 2, 3]].tolist() == pytest.approx(
        [1, 1, 0], abs=0.05
    )
    assert sorted(
        adjusted_pdf[adjusted_pdf.category_id == 4].index_value
    ) == pytest.approx([100] * 600 + [500] * 300)


def test_relaunch_matching_recovers_known_predecessors_without_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    products, facts_df = (
        read_table(spark, data_dir, name)
        for name in ("product_catalog", "stored_facts")
    )
    suggestions = (
        succession.suggest_predecessors(products.drop("replaces_id"), facts_df)
        .toPandas()
        .set_index("product_id")
    )
    expected_ids = (
        products.toPandas().set_index("product_id").replaces_id[suggestions.index]
    )
    is_matchable = pd.to_datetime(
        expected_ids.map(suggestions.last_seen)
    ) < pd.to_datetime(suggestions.first_seen)
    is_correct = suggestions.suggested_id == expected_ids
    matches = suggestions.dropna(subset="suggested_id")
    assert is_correct.sum() > 0.92 * max(len(matches), is_matchable.sum())
    assert matches.suggested_id.is_unique
    assert (matches.suggested_id.map(suggestions.last_seen) < matches.first_seen).all()


def test_smaller_pack_matches_as_relaunch_unless_better_candidate_exists(spark):
    pack_sizes = {1: 500, 2: 450, 3: 500, 4: 500}
    shared_attributes = {"category_id": 1, "name": "Acme rice", "start_price": 9.0}
    rows = [
        {"product_id": n, "pack_grams": grams, **shared_attributes}
        for n, grams in pack_sizes.items()
    ]
    products = make_catalog_df(spark, *rows, {"product_id": 5})
    sale_dates = {1: "2025-01-05", 2: "2025-01-06", 3: "2025-01-06", 4: "2025-01-07"}
    suggestions = succession.suggest_predecessors(
        products, facts(spark, *[(date, n, 1, 9, 1) for n, date in sale_dates.items()])
    )
    assert plain(suggestions, "product_id", "suggested_id") == [
        (1, None),
        (2, None),
        (3, 1),
        (4, 3),
        (5, None),
    ]
    single_candidate_df = succession.suggest_predecessors(
        products, facts(spark, *[(sale_dates[n], n, 1, 9, 1) for n in (1, 2)])
    )
    assert plain(single_candidate_df.dropna(), "product_id", "suggested_id") == [(2, 1)]


def test_relaunch_matching_handles_bulk_same_day_relaunches(spark):
    reused_names = [f"Acme rice {n}" for n in range(1000)]
    similar_names = [
        f"Bolt tea {''.join(letters)}" for letters in product("abcde", repeat=4)
    ]
    old_names = reused_names + similar_names[:300]
    new_names = reused_names + similar_names[300:600]
    shared_attributes = {"category_id": 1, "pack_grams": 500, "start_price": 9.0}
    products = make_catalog_df(
        spark,
        *[
            {"product_id": n, "name": name, **shared_attributes}
            for n, name in enumerate(old_names + new_names)
        ],
    )
    facts_df = facts(
        spark,
        *[
            ("2025-01-05" if n < 1300 else "2025-01-06", n, 1, 9, 1)
            for n in range(2600)
        ],
    )
    matches = succession.suggest_predecessors(products, facts_df).dropna()
    assert plain(matches, "product_id", "suggested_id") == [
        (1300 + n, n) for n in range(1300)
    ]


def test_relaunch_matching_equals_greedy_matching_over_all_blocked_pairs(
    spark, configure
):
    configure({ROWS_PER_TASK: "200"})
    rng = random.Random(0)
    choices = {
        "name": [None, "Acme rice", "Acme brown rice", "Bolt rice"],
        "category_id": [1, 2],
        "pack_grams": [None, 450, 500],
        "start_price": [None, 9.0, 12.0],
    }
    rows = [
        {
            "product_id": n,
            **{name: rng.choice(values) for name, values in choices.items()},
        }
        for n in range(300)
    ]
    dates = rng.choices(
        [day("2020-01-01") + dt.timedelta(n) for n in range(2000)], k=300
    )
    products = make_catalog_df(spark, *rows)
    facts_df = facts(spark, *[(d, n, 1, 500 + n, 1) for n, d in enumerate(dates)])

    spans = products.select("product_id", *succession._matching_attributes()).join(
        succession.get_selling_spans(facts_df), "product_id"
    )
    snapshots = succession._get_boundary_snapshot(spans, "first").select(struct("*"))
    new = col("new")
    old = col("old")
    blocking_condition = """new.list_price = old.list_price OR new.brand = old.brand
        AND (new.words = old.words OR new.pack_grams = old.pack_grams AND new.category_id = old.category_id)"""
    pairs = (
        snapshots.toDF("new")
        .crossJoin(snapshots.toDF("old"))
        .where("old.date < new.date")
        .where(blocking_condition)
    )
    scored_pairs = pairs.select(
        succession._match_score(new, old), new["product_id"], old["product_id"]
    ).collect()
    expected = {}
    for score, new_id, old_id in sorted(scored_pairs, reverse=True):
        if score >= 5 and new_id not in expected and old_id not in expected.values():
            expected[new_id] = old_id
    matches = succession.suggest_predecessors(products, facts_df).dropna()
    assert plain(matches, "product_id", "suggested_id") == sorted(expected.items())


def test_product_estimates_approximate_distinct_counts_and_ignore_duplicates(spark):
    valid_df = spark.range(150_000).selectExpr(
        "id % 100000 AS product_id",
        "IF(id < 3, 1, 2) AS category_id",
        "make_date(2025, 1 + id DIV 75000, 9) AS date",
    )
    exact_counts = valid_df.cube(
        "category_id", trunc("date", "month").alias("month")
    ).agg(count_distinct("product_id"))
    columns = ["category_id", "month_start", "product_estimate"]
    estimates = plain(assortment.estimate_active_products(valid_df), *columns)
    assert estimates == [
        (*group, pytest.approx(count, rel=0.03))
        for *group, count in plain(exact_counts)
    ]
    assert (
        plain(
            assortment.estimate_active_products(valid_df.union(valid_df).coalesce(1)),
            *columns,
        )
        == estimates
    )
