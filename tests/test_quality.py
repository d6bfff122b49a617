"""Tests that the data quality checks detect invalid data, not just pass on valid tables."""

from datetime import date
from decimal import Decimal

from shelfscore.columns import SCORECARD_KEY
from shelfscore.operators import quality
from tests.support import make_df

KEY_SCHEMA = ", ".join(f"{column} string" for column in SCORECARD_KEY)


def make_keyed_df(spark, schema, rows):
    default_key = dict(
        zip(
            SCORECARD_KEY,
            ("M", "Monthly", "2026-01-01", "division", "supplier", "1", "1"),
        )
    )
    return make_df(
        spark, f"{KEY_SCHEMA}, {schema}", [{**default_key, **row} for row in rows]
    )


def test_grain_coverage_counts_duplicate_keys(spark):
    wide_df = make_keyed_df(
        spark, "net_sales_eur decimal(20,2)", [{}, {}, {}, {"entity_key": "2"}]
    )
    result = quality.grain_coverage(wide_df).first()
    assert (result.row_count, result.repeated_keys, result.rows_without_sales) == (
        4,
        1,
        4,
    )


def test_score_invariants_fail_on_invalid_scores(spark):
    scores = [{"total_score": 50.0}, {"total_score": 100.1}, {"entity_key": "2"}]
    sales = [
        {"net_sales_eur": Decimal(10)},
        {"entity_key": "2", "net_sales_eur": Decimal(99)},
    ]
    result = quality.score_invariants(
        make_keyed_df(spark, "total_score double", scores),
        make_keyed_df(spark, "net_sales_eur decimal(20,2)", sales),
    ).first()
    assert (result.repeated_keys, result.null_scores, result.out_of_range) == (1, 1, 1)
    assert round(result.weighted_score, 6) == 75.05
    assert not result.passed


def test_ytd_reconciliation_reports_mismatch_with_monthly_sum(spark):
    ytd_row = {
        "time_granularity": "YTD",
        "time_period": "YTD-2026",
        "net_sales_eur": Decimal(10),
    }
    df = make_keyed_df(
        spark, "net_sales_eur decimal(20,2)", [ytd_row, {"net_sales_eur": Decimal(9)}]
    )
    result = quality.ytd_reconciliation(df, date(2026, 4, 20)).first()
    assert (result.mismatches, result.max_delta, result.window_mismatches) == (0, 1, 1)


def test_product_master_check_fails_on_conflicting_front_facing_categories(spark):
    schema = """global_entity_id string, sku string, warehouse_id string, supplier_id string,
                front_facing_level_one string, front_facing_level_two string"""
    rows = [
        ("M", "s", None, "1", "Drinks", "Tea"),
        ("M", "s", None, "1", "Drinks", "Coffee"),
    ]
    result = quality.product_master_check(make_df(spark, schema, rows)).first()
    assert (result.level_two_pairs, result.conflicts, result.passed) == (2, 1, False)


def test_missing_and_differing_segment_names_are_mismatches(spark):
    suppliers = [
        {"entity_key": key, "supplier_name": name} for key, name in zip("123", "A2C")
    ]
    master_df = make_keyed_df(spark, "supplier_name string", suppliers)
    segments_df = make_keyed_df(
        spark,
        "supplier_name string",
        [suppliers[0], {**suppliers[1], "supplier_name": "B"}],
    )
    result = quality.name_match_rate(master_df, segments_df).first()
    assert (result.matched_count, result.fallback_count, result.segment_mismatches) == (
        2,
        1,
        2,
    )
