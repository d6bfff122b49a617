from datetime import date

import pytest

from shelfscore.functions.dates import (
    Calendar,
    DateRange,
    month_end,
    month_start,
    quarter_start,
)


def test_month_and_quarter_arithmetic_crosses_years():
    assert month_start(date(2026, 1, 31), -2) == date(2025, 11, 1)
    assert month_end(date(2024, 2, 1)) == date(2024, 2, 29)
    assert quarter_start(date(2026, 3, 31), -4) == date(2025, 1, 1)
    assert quarter_start(date(2025, 12, 1), 1) == date(2026, 1, 1)


def test_look_back_expands_to_full_months():
    run_date = date(2026, 2, 20)
    assert DateRange.look_back(run_date, 90) == DateRange(
        date(2025, 11, 1), date(2026, 2, 28)
    )
    assert DateRange.look_back(run_date, 0).start == date(2026, 2, 1)
    assert DateRange.look_back(run_date, None).start is None


def test_closed_months_exclude_current_month():
    window = DateRange.closed_months(date(2026, 4, 1), 24)
    assert window == DateRange(date(2024, 4, 1), date(2026, 3, 31))


def test_chunks_align_to_month_start_and_stop_at_range_end():
    assert DateRange(date(2025, 2, 10), date(2025, 6, 15)).chunks(3) == [
        DateRange(date(2025, 2, 1), date(2025, 4, 30)),
        DateRange(date(2025, 5, 1), date(2025, 6, 15)),
    ]


def test_invalid_ranges_raise_value_error():
    with pytest.raises(ValueError, match="after its end"):
        DateRange(date(2025, 2, 2), date(2025, 2, 1))
    with pytest.raises(ValueError, match="at least one month"):
        DateRange(date(2025, 1, 1), date(2025, 2, 1)).chunks(0)
    with pytest.raises(ValueError, match="negative"):
        DateRange.look_back(date(2025, 1, 1), -1)


def test_prior_year_ytd_ends_at_current_month():
    calendar = Calendar.two_years(date(2026, 4, 20))
    assert len(calendar.periods) == 16 + 6 + 2
    assert ("YTD", "YTD-2025") in calendar.periods_of(date(2025, 4, 1))
    may_periods = [("Monthly", "2025-05-01"), ("Quarterly", "Q2-2025")]
    assert calendar.periods_of(date(2025, 5, 1)) == may_periods
    assert calendar.periods_of(date(2025, 5, 1), whole_years=True) == [
        *may_periods,
        ("YTD", "YTD-2025"),
    ]


def test_rolling_calendar_has_no_ytd_periods():
    calendar = Calendar.rolling_quarters(date(2026, 5, 31))
    assert calendar.first_month == date(2025, 4, 1)
    assert {granularity for granularity, _ in calendar.periods} == {
        "Monthly",
        "Quarterly",
    }
