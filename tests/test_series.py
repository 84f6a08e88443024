import pytest

from basketline.operators import series
from basketline.schemas import DOUBLE, LEVEL_SCHEMA, build_schema
from tests.rows import make_df, plain, results


def overall(spark, *values):
    rows = [
        (f"2027-05-{2 * i + 1:02}", "overall", "ALL", value)
        for i, value in enumerate(values)
    ]
    return make_df(spark, build_schema(LEVEL_SCHEMA, index_value=DOUBLE), rows)


def test_resampling_averages_each_series_independently(spark):
    results_df = results(
        spark,
        ("2027-05-01", "overall", "ALL", 10),
        ("2027-05-15", "overall", "ALL", 20),
        ("2027-05-01", "category", "100", 30),
        ("2027-05-01", "sku", "100", 99),
    )
    assert plain(series.build_chart_lines(results_df, "M")) == [
        ("Cat 100", "2027-05-01", 30),
        ("Overall", "2027-05-01", 15),
    ]


def test_resampling_skips_null_and_nan_and_starts_weeks_on_monday(spark):
    yoy_by_date = {
        "2027-05-01": float("nan"),
        "2027-05-02": 5,
        "2027-05-03": None,
        "2027-05-10": float("nan"),
    }
    daily_df = make_df(
        spark,
        build_schema(LEVEL_SCHEMA, yoy_pct=DOUBLE),
        [(d, "overall", "ALL", pct) for d, pct in yoy_by_date.items()],
    )
    assert plain(series.resample(daily_df), "bucket", "yoy_pct") == [("2027-04-26", 5)]


def test_resampling_rejects_unknown_frequency(spark):
    with pytest.raises(ValueError, match="unknown frequency"):
        series.resample(results(spark), ["Q"])


def test_jump_detection_flags_only_steps_above_threshold(spark):
    jumps = series.find_overall_jumps(overall(spark, 100, 150, 200.5, 100))
    assert plain(jumps) == [
        ("2027-05-05", "2027-05-03", 200.5, 50.5),
        ("2027-05-07", "2027-05-05", 100, -100.5),
    ]


def test_jump_detection_ignores_steps_adjacent_to_null(spark):
    assert plain(series.find_overall_jumps(overall(spark, 100, None, 900))) == []


def test_largest_step_breaks_ties_by_earliest_date(spark):
    results_df = results(
        spark,
        *[
            (f"2027-05-0{day}", "overall", "ALL", pct)
            for day, pct in enumerate([0, 50, 0], 1)
        ],
        ("2027-05-01", "sku", "1", 70),
    )
    assert plain(
        series.find_largest_steps(results_df),
        "point_count",
        "max_step",
        "jump_date",
        "alert",
    ) == [
        (1, None, None, False),
        (3, 50, "2027-05-02", False),
    ]
