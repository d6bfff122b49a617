"""SQL expression builders for amounts and ratios."""

from shelfscore.columns import MONEY_TYPE


def money(amount: str) -> str:
    """Cast `amount` to the decimal type used by all money columns."""
    return f"cast({amount} AS {MONEY_TYPE})"


def money_sum(amount: str) -> str:
    """Sum `amount` as money, defaulting to 0 when there are no non-null values."""
    return money(f"coalesce(sum({amount}), 0)")


def safe_divide(numerator: str, divisor: str) -> str:
    """Divide as doubles, returning null if an operand is null or the divisor is zero."""
    return f"try_divide(cast({numerator} AS double), cast({divisor} AS double))"


def growth_rate(current: str, base: str) -> str:
    """Compute the relative change from `base` to `current`."""
    return safe_divide(f"{current} - {base}", base)


def divide_half_up(numerator: str, divisor: str) -> str:
    """Divide decimals and round half up to two places.

    Integer division computes the third decimal to avoid double rounding: an ordinary quotient is
    already rounded and can land on the wrong side of half a cent. A zero divisor returns null.
    """
    thousandths = f"(1000 * ({numerator})) div nullif({divisor}, 0)"
    return money(f"({thousandths}) * 0.001")


def strict_greatest(*values: str) -> str:
    """Return the greatest value, or null if any is null (`greatest` itself skips nulls)."""
    return _propagate_nulls(f"greatest({', '.join(values)})", values)


def strict_least(*values: str) -> str:
    """Return the least value, or null if any is null (`least` itself skips nulls)."""
    return _propagate_nulls(f"least({', '.join(values)})", values)


def _propagate_nulls(expr: str, values: tuple[str, ...]) -> str:
    all_not_null = " AND ".join(f"({value}) IS NOT NULL" for value in values)
    return f"CASE WHEN {all_not_null} THEN {expr} END"


def interpolate(
    value: str, low: str | float, high: str | float, max_points: float
) -> str:
    """Scale `value` linearly so that `low` maps to 0 and `high` to `max_points`."""
    return safe_divide(f"{max_points} * ({value} - {low})", f"{high} - {low}")
