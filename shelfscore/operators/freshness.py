"""Checks fact table freshness by comparing monthly coverage with each market's sales months.

Late-arriving source data leaves year-to-date metrics incomplete without producing nulls, so data
quality checks on the metrics themselves would not detect it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from shelfscore.columns import MARKET_COL
from shelfscore.functions.numbers import money_sum
from shelfscore.functions.text import quoted
from shelfscore.operators.relational import aggregate, union_all


def source_freshness(
    sales: DataFrame,
    facts: Mapping[str, DataFrame],
    table_names: Sequence[str],
    run_date: date,
) -> DataFrame:
    """Report the lag and missing months per market for each fact table in `table_names`.

    Only markets with sales since January of the previous year are included. `comparable_through` is
    the latest month up to which the current year has no gaps. A table missing from `facts` is
    treated as empty. Each table is scanned once, and only one row per month is shuffled.
    """
    month_key = (MARKET_COL, "month_start")
    recent_sales = sales.filter(f"month_start >= DATE'{date(run_date.year - 1, 1, 1)}'")
    table_name_expr = (
        f"explode(array({', '.join(map(quoted, table_names))})) AS table_name"
    )
    expected_months = aggregate(
        recent_sales, month_key, "sum(net_sales_eur) AS sales"
    ).selectExpr("*", table_name_expr, "true AS sold", "false AS covered")
    covered_months = (
        df.select(*month_key)
        .distinct()
        .selectExpr("*", f"'{name}' AS table_name", "true AS covered")
        for name, df in facts.items()
    )
    monthly_coverage = aggregate(
        union_all([expected_months, *covered_months]),
        [*month_key, "table_name"],
        "sum(sales) AS sales",
        "bool_or(sold) AS sold",
        "bool_or(covered) AS covered",
    )
    is_current_year = f"year(month_start) = {run_date.year}"
    table_coverage = aggregate(
        monthly_coverage,
        [MARKET_COL, "table_name"],
        "max(month_start) FILTER (WHERE sold) AS sales_month",
        "max(month_start) FILTER (WHERE covered) AS fact_month",
        "sort_array(collect_list(month_start) FILTER (WHERE NOT covered)) AS missing_months",
        f"min(month_start) FILTER (WHERE {is_current_year} AND NOT covered) AS first_gap",
        f"collect_list(month_start) FILTER (WHERE {is_current_year} AND sold) AS sold_this_year",
        f"{money_sum(f'if({is_current_year} AND NOT covered, sales, NULL)')} AS uncovered_sales_eur",
    )
    lag_expr = "int(months_between(sales_month, fact_month))"
    return table_coverage.filter("sales_month IS NOT NULL").selectExpr(
        MARKET_COL,
        "table_name",
        "sales_month",
        "fact_month",
        f"if({lag_expr} < 0, 0, {lag_expr}) AS months_behind",
        "missing_months",
        "first_gap IS NULL AS ytd_complete",
        "uncovered_sales_eur",
        "array_max(filter(sold_this_year, m -> nvl(m < first_gap, true))) AS comparable_through",
    )
