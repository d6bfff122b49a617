"""Data quality checks and reconciliations for input tables and scorecard outputs."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from shelfscore.columns import (
    FRONT_FACING_LEVELS,
    SCORECARD_KEY,
    MARKET_COL,
    OWNER_LEVEL_KEY,
    PRODUCT_WAREHOUSE_KEY,
    PRODUCT_KEY,
    UNKNOWN,
)
from shelfscore.functions.dates import MONTHLY, YTD, DateRange, month_start_expr
from shelfscore.functions.numbers import money, money_sum, safe_divide
from shelfscore.operators.facts import IS_REBATE
from shelfscore.operators.relational import aggregate, lookup, union_all
from shelfscore.operators.series import TOTAL_LEVEL


def table_profile(tables: Mapping[str, DataFrame], compared_with: str) -> DataFrame:
    """Profile each table's row, market and supplier counts and its date range.

    Returns one row per table. `row_ratio` is its row count relative to the `compared_with` table.
    """
    profiles = union_all(_profile_table(name, df) for name, df in tables.items())
    # The unpartitioned window is safe because its input has only one row per table.
    baseline_count = f"max(if(table_name = '{compared_with}', row_count, NULL)) OVER ()"
    return profiles.selectExpr(
        "*", f"{safe_divide('row_count', baseline_count)} AS row_ratio"
    )


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    date_column = next(
        (c for c in ("order_date", "month_start") if c in df.columns), None
    )
    has_suppliers = "supplier_id" in df.columns
    date_expr = date_column or "cast(NULL AS date)"
    monthly_stats = aggregate(
        df,
        [
            MARKET_COL,
            *(["supplier_id"] if has_suppliers else []),
            f"{month_start_expr(date_expr)} AS month",
        ],
        "count(*) AS size",
        f"min({date_expr}) AS first_date",
        f"max({date_expr}) AS last_date",
    )
    null_bigint = "cast(NULL AS bigint)"
    return monthly_stats.selectExpr(
        f"'{name}' AS table_name",
        "coalesce(sum(size), 0) AS row_count",
        f"count(DISTINCT {MARKET_COL}) AS market_count",
        f"{'count(DISTINCT supplier_id)' if has_suppliers else null_bigint} AS supplier_count",
        "min(first_date) AS first_date",
        "max(last_date) AS last_date",
        "datediff(max(last_date), min(first_date)) AS days_span",
        f"{'count(DISTINCT month)' if date_column else null_bigint} AS month_count",
    )


def market_coverage(orders: DataFrame) -> DataFrame:
    """Summarize completed orders per market and month. A null month marks the market total."""
    deduped = orders.selectExpr(
        MARKET_COL,
        "order_id",
        "order_date",
        "analytical_customer_id",
        "warehouse_id",
        "country_code",
        "greatest(array_size(order_items.sku), 1) AS line_count",
    ).distinct()
    exploded = deduped.selectExpr(
        "*", f"explode(array({month_start_expr('order_date')}, NULL)) AS month_start"
    )
    return aggregate(
        exploded,
        [MARKET_COL, "month_start"],
        "count(*) AS order_count",
        "sum(line_count) AS line_count",
        "count(DISTINCT analytical_customer_id) AS customer_count",
        "count(DISTINCT warehouse_id) AS warehouse_count",
        "min(order_date) AS first_date",
        "max(order_date) AS last_date",
        """if(count(country_code) > 0, array_join(sort_array(collect_set(country_code)), ','), NULL)
           AS country_list""",
    )


def negative_amounts(
    orders: DataFrame, rebate_lines: DataFrame, window: DateRange
) -> DataFrame:
    """Count monthly rebates and completed orders with a negative amount, per market."""
    monthly_rebates = aggregate(
        rebate_lines.filter(f"{IS_REBATE} AND {window.holds('rebate_month')}"),
        [*PRODUCT_KEY, "supplier_id", f"{month_start_expr('rebate_month')} AS month"],
        f"{money_sum('rebate')} AS amount",
    )
    order_values = orders.selectExpr(
        MARKET_COL, "order_id", "order_value_euro.total_amt_paid_net_eur AS amount"
    ).filter("amount IS NOT NULL")
    amounts = union_all(
        df.selectExpr(
            f"'{check_name}' AS check_name", MARKET_COL, f"{money('amount')} AS amount"
        )
        for check_name, df in (
            ("rebate", monthly_rebates),
            ("order_value", order_values.distinct()),
        )
    )
    return aggregate(
        amounts,
        ["check_name", MARKET_COL],
        "count(*) AS checked",
        "count_if(amount < 0) AS negative_count",
        "min(amount) FILTER (WHERE amount < 0) AS lowest",
        "max(amount) FILTER (WHERE amount < 0) AS highest",
        "count_if(amount < 0) = 0 AS passed",
    )


def product_master_check(products: DataFrame) -> DataFrame:
    """Report coverage and unknown values per market, and check each SKU has one front-facing category."""
    level_one, level_two = FRONT_FACING_LEVELS
    coverage = aggregate(
        aggregate(
            products,
            [*PRODUCT_KEY, "supplier_id", level_one, level_two],
            "count(*) AS size",
        ),
        [MARKET_COL],
        "sum(size) AS row_count",
        "count(DISTINCT sku) AS sku_count",
        "count(DISTINCT supplier_id) AS supplier_count",
        f"sum(if(supplier_id = '{UNKNOWN}', size, 0)) AS unknown_supplier_rows",
        f"sum(if('{UNKNOWN}' IN ({level_one}, {level_two}), size, 0)) AS unknown_category_rows",
        f"count(DISTINCT struct(sku, {level_one})) AS level_one_pairs",
        f"count(DISTINCT struct(sku, {level_two})) AS level_two_pairs",
    )
    variants = aggregate(
        products,
        PRODUCT_WAREHOUSE_KEY,
        f"count(DISTINCT struct({level_one}, {level_two})) AS variants",
    )
    conflicts = aggregate(variants, [MARKET_COL], "count_if(variants > 1) AS conflicts")
    return lookup(coverage, conflicts, [MARKET_COL]).selectExpr(
        "*",
        "conflicts = 0 AND level_one_pairs = sku_count AND level_two_pairs = sku_count AS passed",
    )


def mapping_coverage(lines: DataFrame) -> DataFrame:
    """Compute each supplier mapping type's share of net sales per market."""
    sales_by_mapping_type = aggregate(
        lines,
        [
            MARKET_COL,
            f"if(supplier_id = '{UNKNOWN}', 'none', mapping_type) AS evidence",
        ],
        "count(*) AS line_count",
        f"{money_sum('net_sales_eur')} AS net_sales_eur",
    )
    share_expr = safe_divide(
        "net_sales_eur", f"sum(net_sales_eur) OVER (PARTITION BY {MARKET_COL})"
    )
    return sales_by_mapping_type.selectExpr("*", f"{share_expr} AS sales_share")


def grain_coverage(wide: DataFrame) -> DataFrame:
    """Summarize rows, periods, sales and duplicate keys per market, granularity, owner type and level."""
    # Collect periods into an array so each time series is shuffled as a single row.
    series = aggregate(
        wide,
        [*reversed(OWNER_LEVEL_KEY), MARKET_COL, "time_granularity"],
        "collect_list(struct(time_period)).time_period AS periods",
        "count_if(net_sales_eur IS NULL) AS without_sales",
        "sum(net_sales_eur) AS net_sales_eur",
    )
    duplicate_periods = "filter(periods, (period, i) -> exists(slice(periods, 1, i), p -> p <=> period))"
    has_duplicates = "size(array_distinct(periods)) < size(periods)"
    exploded = series.selectExpr(
        "*",
        f"if({has_duplicates}, size(array_distinct({duplicate_periods})), 0) AS repeated_keys",
    ).selectExpr("* EXCEPT (periods)", "posexplode(periods) AS (place, time_period)")
    return aggregate(
        exploded,
        [MARKET_COL, "time_granularity", "division_type", "supplier_level"],
        "count(*) AS row_count",
        "count(DISTINCT time_period) AS period_count",
        "count(DISTINCT entity_key) AS entity_count",
        "min(DISTINCT time_period) AS first_period",
        "max(DISTINCT time_period) AS last_period",
        f"{money_sum('if(place = 0, net_sales_eur, NULL)')} AS net_sales_eur",
        "sum(if(place = 0, without_sales, 0)) AS rows_without_sales",
        "sum(if(place = 0, repeated_keys, 0)) AS repeated_keys",
    )


def ytd_reconciliation(metrics: DataFrame, run_date: date) -> DataFrame:
    """Reconcile each key's year-to-date sales against the sum of its monthly rows."""
    is_ytd = f"time_granularity = '{YTD}'"
    in_window = f"substr(time_period, 6, 2) <= '{run_date.month:02d}'"
    year_expr = (
        f"cast(if({is_ytd}, right(time_period, 4), left(time_period, 4)) AS int)"
    )
    totals_by_key = aggregate(
        metrics.filter(f"time_granularity IN ('{MONTHLY}', '{YTD}')"),
        [MARKET_COL, f"{year_expr} AS ytd_year", *OWNER_LEVEL_KEY],
        f"sum(net_sales_eur) FILTER (WHERE {is_ytd}) AS ytd",
        f"sum(if({is_ytd}, 0, net_sales_eur)) AS all_months",
        f"sum(if(NOT {is_ytd} AND {in_window}, net_sales_eur, 0)) AS window_months",
    )
    return aggregate(
        totals_by_key.filter("ytd IS NOT NULL"),
        [MARKET_COL, "ytd_year", "supplier_level"],
        "count(*) AS key_count",
        f"{money_sum('ytd')} AS ytd_total",
        f"{money_sum('all_months')} AS monthly_total",
        "count_if(abs(all_months - ytd) > 1) AS mismatches",
        f"{money('max(abs(all_months - ytd))')} AS max_delta",
        "count_if(window_months <> ytd) AS window_mismatches",
    )


def last_year_coverage(metrics: DataFrame) -> DataFrame:
    """Compute the percentage of owner-level year-to-date totals with positive prior-year sales."""
    count_with_ly = "count_if(net_sales_ly_eur > 0)"
    return aggregate(
        metrics.filter(
            f"time_granularity = '{YTD}' AND supplier_level = '{TOTAL_LEVEL}'"
        ),
        [MARKET_COL, "time_period"],
        "count(*) AS row_count",
        f"{count_with_ly} AS rows_with_ly",
        f"{safe_divide(f'100 * {count_with_ly}', 'count(*)')} AS pct_with_ly",
        f"{safe_divide('sum(net_sales_ly_eur)', 'count(*)')} AS avg_ly_eur",
    )


def score_invariants(scoring: DataFrame, ratios: DataFrame) -> DataFrame:
    """Check for duplicate keys and null or out-of-range scores.

    Also reports the unweighted and sales-weighted mean score.
    """
    key_stats = aggregate(
        scoring,
        SCORECARD_KEY,
        "count(*) AS copies",
        "count(total_score) AS scores",
        "count_if(round(total_score, 6) NOT BETWEEN 0 AND 100) AS outside",
        "min(total_score) AS lowest",
        "max(total_score) AS highest",
        "sum(total_score) AS points",
    )
    weighted_mean = safe_divide(
        "sum(points * net_sales_eur)", "sum(scores * cast(net_sales_eur AS double))"
    )
    market_stats = aggregate(
        key_stats.join(
            ratios.selectExpr(*SCORECARD_KEY, "net_sales_eur"),
            list(SCORECARD_KEY),
            "left",
        ),
        [MARKET_COL, "time_granularity"],
        "sum(copies) AS scored_rows",
        "count_if(copies > 1) AS repeated_keys",
        "sum(copies - scores) AS null_scores",
        "sum(outside) AS out_of_range",
        "min(lowest) AS min_score",
        "max(highest) AS max_score",
        f"{safe_divide('sum(points)', 'sum(scores)')} AS mean_score",
        f"{weighted_mean} AS weighted_score",
    )
    return market_stats.selectExpr(
        "*", "repeated_keys + null_scores + out_of_range = 0 AS passed"
    )


def name_match_rate(master: DataFrame, segmentation: DataFrame) -> DataFrame:
    """Report the master's supplier name match rate and name mismatches with the segmentation table."""
    segment_names = segmentation.selectExpr(
        *SCORECARD_KEY, "struct(supplier_name) AS in_segments"
    )
    matched_count = "count_if(supplier_name <> entity_key)"
    return aggregate(
        master.join(segment_names, list(SCORECARD_KEY), "left"),
        [MARKET_COL, "time_period", "division_type"],
        "count(*) AS row_count",
        f"{matched_count} AS matched_count",
        "count_if(supplier_name = entity_key) AS fallback_count",
        "count_if(supplier_name IS NULL) AS null_names",
        f"{safe_divide(f'100 * {matched_count}', 'count(*)')} AS match_rate_pct",
        "count(DISTINCT supplier_name) AS distinct_names",
        "count(DISTINCT entity_key) AS distinct_keys",
        "5 * count(DISTINCT supplier_name) > 4 * count(DISTINCT entity_key) AS is_diverse",
        "count_if(NOT in_segments <=> struct(supplier_name)) AS segment_mismatches",
    )
