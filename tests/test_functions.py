import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from shelfscore.functions.categories import normalize_category_levels
from shelfscore.functions.numbers import (
    strict_greatest,
    strict_least,
    safe_divide,
    divide_half_up,
)
from shelfscore.functions.payment_terms import payment_days
from shelfscore.functions.text import brand_key, clean_brand, is_in, quoted
from shelfscore.sources.cost_sheet import parse_cost_sheet
from shelfscore.sources.schemas import SCHEMAS
from tests.support import make_df, collect_as_dict


def apply_to_texts(spark, expr_fn, texts):
    return collect_as_dict(
        make_df(spark, "text string", [(t,) for t in texts]), "text", expr_fn("text")
    )


def test_payment_days_uses_first_matching_rule(spark):
    expected_days = {
        "Pay immediately (Z000)": 0,
        "0016": 330,
        "Z114": 14,
        "Z116": 116,
        "NT120": 120,
        "NET120": None,
        "2% within 10 days, net 60": 2,
        "Plan 2: 60 Days End Of Month": 60,
        "75 Days from Invoice Date": 75,
        "End Of Month": None,
        "Days_90_End_Of_Month": 90,
        "99999999999 days": None,
        "NET 30 DAYS": None,
        "N15\n": None,
        "N١٥": None,
        " 0005": None,
        "": None,
        None: None,
    }
    assert apply_to_texts(spark, payment_days, expected_days) == expected_days


def test_brand_key_normalizes_spelling_variants(spark):
    expected_keys = {
        "Été & Co.": "étéco",
        "ÉTÉ_-/\\()[],+CO": "étéco",
        "UnBranded": "_unknown_",
        "un branded": "unbranded",
        "...": "",
        None: "_unknown_",
    }
    assert apply_to_texts(spark, brand_key, expected_keys) == expected_keys
    assert apply_to_texts(spark, clean_brand, [" Été "]) == {" Été ": " été "}


def test_quoting_round_trips_special_characters(spark):
    text = 'it\'s a \\d 100% "name"\n'
    row = spark.range(1).selectExpr(quoted(text), is_in("id", [])).first()
    assert tuple(row) == (text, False)


def test_category_levels_are_normalized(spark):
    unknown = "_unknown_"
    expected = {
        ("bWs", "", ""): ("BWS", "bWs", unknown, ""),
        ("Bws", "Prepared F&V etc", "x"): (
            "BWS",
            "BWS",
            "Prepared F&V / Fresh Herbs",
            "x",
        ),
        ("", "Tea", None): (unknown, "BWS", "Tea", unknown),
        ("Snacks", None, None): ("Impulse", "Snacks", unknown, unknown),
        (None, None, None): (unknown,) * 4,
    }
    categories_df = make_df(spark, "a string, b string, c string", expected)
    rows = categories_df.selectExpr(
        "*", *normalize_category_levels("a", "b", "c")
    ).collect()
    assert {row[:3]: row[3:] for row in rows} == expected


def test_divide_half_up_matches_decimal_arithmetic(spark):
    rng = random.Random(1)
    cents = [(rng.randint(-9999, 9999), rng.randint(1, 400)) for _ in range(2000)]
    cents += [(1, 200), (-1, 200), (1, -200), (4999999, 1000000000), (0, 5)]
    pairs = [(Decimal(a) / 100, Decimal(b) / 100) for a, b in cents]
    df = make_df(
        spark, "a decimal(14,2), b decimal(14,2)", [*pairs, (Decimal(1), Decimal(0))]
    )
    for a, b, quotient in df.selectExpr("a", "b", divide_half_up("a", "b")).collect():
        assert quotient == (
            (a / b).quantize(Decimal("0.01"), ROUND_HALF_UP) if b else None
        )


def test_null_inputs_and_zero_divisors_return_null(spark):
    null_expr = "cast(NULL AS double)"
    exprs = (
        strict_greatest(null_expr, "1"),
        strict_least("1", null_expr),
        safe_divide("1", "0"),
    )
    assert tuple(spark.range(1).selectExpr(*exprs).first()) == (None, None, None)


def test_cost_sheet_keeps_and_flags_malformed_rows(spark):
    # The malformed values are synthetic.
    expected = {
        (" 1/6/2025 ", " A ", "2,718.08", "-.5"): (
            "A",
            date(2025, 6, 1),
            2718.08,
            -0.5,
            True,
        ),
        ("29/02/2024", "B", "+1e3", "7."): ("B", date(2024, 2, 29), 1000.0, 7.0, True),
        ("29/02/2025", "C", "1", "1"): ("C", None, 1.0, 1.0, False),
        ("2025-06-01", "D", "NaN", "12d"): ("D", None, None, None, False),
        ("1/6/25", "", "€1", "1\t"): ("", None, None, None, False),
        (None, None, None, None): (None, None, None, None, False),
    }
    rows = parse_cost_sheet(
        make_df(spark, SCHEMAS["dc_cost_sheet"], expected)
    ).collect()
    assert {row[0]: row[1:] for row in rows} == {
        cells[0]: row for cells, row in expected.items()
    }
