"""Boundary-value tests for scoring and segmentation."""

import pytest

from shelfscore.columns import SCORECARD_KEY
from shelfscore.operators import classic, scoring, segmentation
from shelfscore.operators.analysis import segment_drift, weight_scheme_correlation
from shelfscore.settings import DEFAULT_SETTINGS
from tests.support import make_df, collect_as_dict

KEY_SCHEMA = ", ".join(f"{column} string" for column in SCORECARD_KEY)
THRESHOLDS = dict(
    zip(scoring.THRESHOLD_COLUMNS, (0.5, 0.1, 0.3, 0.2, 0.4, 0.1, 0.05, 0.2))
)


def score_suppliers(spark, rows):
    columns = (
        *(f"ratio_{name}" for name in scoring.POINTS),
        *scoring.THRESHOLD_COLUMNS,
    )
    schema = f"{KEY_SCHEMA}, " + ", ".join(f"{column} double" for column in columns)
    return scoring.supplier_scoring(make_df(spark, schema, rows))


@pytest.mark.parametrize(
    ("indicator", "points"),
    [
        ("fill_rate", {None: 0, -1.0: 0, 0.5: 30, 1.0: 60, 1.3: 60}),
        ("yoy", {0.0: 0, 0.25: 5, 0.5: 10}),
        ("efficiency", {0.39: 0, 0.4: 0, 0.7: 15, 1.0: 30}),
        ("back_margin", {0.09: 0, 0.1: 0, 0.2: 12.5, 0.3: 25}),
        ("gbd", {0.04: 0, 0.05: 0, 0.075: 10, 0.1: 20, 0.15: 15, 0.2: 10, 0.21: 0}),
    ],
)
def test_indicator_points_follow_scoring_curve(spark, indicator, points):
    scores_df = score_suppliers(
        spark, [{f"ratio_{indicator}": value, **THRESHOLDS} for value in points]
    )
    assert (
        collect_as_dict(scores_df, f"ratio_{indicator}", f"score_{indicator}") == points
    )


def test_null_threshold_propagates_only_when_ratio_can_earn_points(spark):
    rows = [
        {"ratio_yoy": growth, "ratio_otd": 1.0, "ratio_gbd": 0.1}
        for growth in (-0.1, 0.1)
    ]
    totals_expr = "(operations_score, commercial_score, total_score)"
    assert collect_as_dict(score_suppliers(spark, rows), "ratio_yoy", totals_expr) == {
        -0.1: (40, 0, 20),
        0.1: (40, None, None),
    }


def test_classic_points_are_rounded_twice(spark):
    expected = {
        None: 0,
        -0.5: 0,
        32 / 4000: 0,
        33 / 4000: 1,
        1633 / 4000: 25,
        0.975: 59,
        2.0: 60,
    }
    ratios_df = make_df(spark, "value double", [(value,) for value in expected])
    assert (
        collect_as_dict(
            ratios_df, "value", classic.rounded_points_expr("value", 0, 1, 60)
        )
        == expected
    )


@pytest.mark.parametrize(
    ("rules", "small", "popular"),
    [
        (
            segmentation.PENETRATION_WEIGHTED_RULES,
            (0, 0, "Long Tail"),
            (0, 40, "Niche"),
        ),
        (
            segmentation.BASKET_WEIGHTED_RULES,
            (100, 80, "Key Accounts"),
            (0, 20, "Long Tail"),
        ),
    ],
)
def test_assigns_segments_under_each_rule_set(spark, rules, small, popular):
    columns = (*segmentation.SEGMENTATION_INPUTS, "market_customers")
    schema = f"{KEY_SCHEMA}, " + ", ".join(f"{column} bigint" for column in columns)
    inputs_by_entity = {
        "profitable": (1000, 900, 0, 0, None, 1000, 10, 1, 100),
        "popular": (5000, 100, 0, 0, None, 50, 50, 50, 100),
        "small": (999, 900, 0, 0, None, 1000, 10, 1, 100),
        "unsold": (None,) * 9,
    }
    rows = [
        {"entity_key": name, **dict(zip(columns, values))}
        for name, values in inputs_by_entity.items()
    ]
    segments_df = segmentation.assign_segments(
        make_df(spark, schema, rows), rules, DEFAULT_SETTINGS
    )
    actual = collect_as_dict(
        segments_df, "entity_key", "(importance_score, productivity_score, segment)"
    )
    assert actual["profitable"] == (
        100,
        rules.abv_points + rules.frequency_points,
        "Key Accounts",
    )
    assert (actual["small"], actual["popular"]) == (small, popular)
    assert actual["unsold"] == (0, 0, "Long Tail")


def test_segment_drift_of_exactly_five_points_is_within_tolerance(spark):
    rows = [("month", "Standard")] * 7 + [("month", "Long Tail")] * 18
    drift_df = segment_drift(make_df(spark, "time_period string, segment string", rows))
    assert collect_as_dict(drift_df, "segment", "(supplier_count, needs_review)") == {
        "Key Accounts": (0, True),
        "Standard": (7, False),
        "Niche": (0, True),
        "Long Tail": (18, True),
    }


def test_correlation_is_null_for_constant_columns(spark):
    increasing_columns = ("abv_score", "net_profit_lc", "net_sales_lc", "abv_lc")
    constant_columns = (
        "frequency_score",
        "penetration_score",
        "penetration",
        "frequency",
    )
    principals_df = spark.range(0, 21, 1, 4).selectExpr(
        *(f"id / 1 AS {column}" for column in increasing_columns),
        *(f"0.1D AS {column}" for column in constant_columns),
        "if(id = 0, 1D, NULL) AS margin",
    )
    stats_expr = "(r_margin, r_frequency, round(mean_r, 9), place)"
    actual = collect_as_dict(
        weight_scheme_correlation(principals_df), "scheme", stats_expr
    )
    assert actual.pop("0-100-0") == (None, None, None, None)
    assert list(actual.values()) == [(None, None, 1, 1)] * 4
