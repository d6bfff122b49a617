"""Segmentation analysis: supplier distribution across segments and validation of scoring weights."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfscore.columns import MARKET_COL
from shelfscore.functions.dates import MONTHLY
from shelfscore.functions.numbers import money, money_sum, safe_divide
from shelfscore.operators.quantiles import compute_percentiles, rank_distinct_values
from shelfscore.operators.relational import aggregate, lookup
from shelfscore.operators.segmentation import (
    SEGMENT_METRICS,
    PENETRATION_WEIGHTED_RULES,
)
from shelfscore.settings import DEFAULT_SETTINGS, Settings

# Target percentage of eligible suppliers in each segment.
SEGMENT_TARGETS = {"Key Accounts": 18.5, "Standard": 23, "Niche": 7, "Long Tail": 51}
DRIFT_TOLERANCE = 5

# Candidate productivity score weights, as (basket value, frequency, penetration).
WEIGHT_SCHEMES = ((30, 30, 40), (40, 30, 30), (50, 30, 20), (0, 100, 0), (100, 0, 0))
PREVIOUS_WEIGHTS = (40, 30, 30)

# Margins above this multiple of the market median are treated as data errors.
OUTLIER_MARGIN_RATIO = 100

_OUTCOMES = {
    "r_profit": "net_profit_lc",
    "r_sales": "net_sales_lc",
    "r_margin": "margin",
    "r_penetration": "penetration",
    "r_frequency": "frequency",
    "r_abv": "abv_lc",
}


def segment_distribution(segmentation_df: DataFrame) -> DataFrame:
    """Return supplier counts and mean scores per market, time granularity and segment."""
    return aggregate(
        segmentation_df,
        [MARKET_COL, "time_granularity", "segment"],
        "count(*) AS supplier_count",
        "count_if(is_eligible) AS eligible_count",
        "avg(importance_score) AS avg_importance",
        "avg(productivity_score) AS avg_productivity",
    )


def sizeable_owners(segmentation_df: DataFrame, division_type: str) -> DataFrame:
    """Return the eligible monthly rows for `division_type`, the input to the analyses below.

    `segmentation_df` must contain `net_sales_lc`, which is used to add the profit `margin` column.
    """
    eligible_df = segmentation_df.filter(
        f"is_eligible AND time_granularity = '{MONTHLY}' AND division_type = '{division_type}'"
    )
    return eligible_df.selectExpr(
        "*", f"{safe_divide('net_profit_lc', 'net_sales_lc')} AS margin"
    )


def segment_summary(divisions_df: DataFrame) -> DataFrame:
    """Compute mean, stddev and quartiles of six KPIs per month and segment, across all markets."""
    kpis = (*SEGMENT_METRICS, "importance_score", "productivity_score")
    stack_args = ", ".join(f"'{kpi}', cast({kpi} AS double)" for kpi in kpis)
    group_cols = ("time_period", "segment", "kpi")
    unpivoted_df = divisions_df.selectExpr(
        "time_period", "segment", f"stack({len(kpis)}, {stack_args}) AS (kpi, figure)"
    )
    stats_df = aggregate(
        unpivoted_df,
        group_cols,
        "count(*) AS supplier_count",
        "avg(figure) AS mean_value",
        "stddev_samp(figure) AS std_value",
    )
    monthly_total = "sum(supplier_count) OVER (PARTITION BY time_period, kpi)"
    return lookup(
        stats_df,
        compute_percentiles(unpivoted_df, group_cols, ["figure"], [25, 50, 75]),
        group_cols,
    ).selectExpr(
        *group_cols,
        "supplier_count",
        f"{safe_divide('100 * supplier_count', monthly_total)} AS share_pct",
        "mean_value",
        "std_value",
        "figure_p25 AS q1_value",
        "figure_p50 AS median_value",
        "figure_p75 AS q3_value",
    )


def segment_drift(principals_df: DataFrame) -> DataFrame:
    """Compare each segment's monthly share of eligible principals with its target."""
    monthly_counts_df = aggregate(
        principals_df,
        ["time_period"],
        "count(*) AS total",
        *(
            f"count_if(segment = '{name}') AS size_{i}"
            for i, name in enumerate(SEGMENT_TARGETS)
        ),
    )
    stack_args = ", ".join(
        f"'{name}', size_{i}, {target}D"
        for i, (name, target) in enumerate(SEGMENT_TARGETS.items())
    )
    segments_df = monthly_counts_df.selectExpr(
        "time_period",
        "total",
        f"stack({len(SEGMENT_TARGETS)}, {stack_args}) AS (segment, supplier_count, target_pct)",
    )
    share_expr = safe_divide("100 * supplier_count", "total")
    # Avoid division so that floating-point error cannot flag a drift exactly at the tolerance.
    has_drifted = (
        f"abs(100 * supplier_count - target_pct * total) > {DRIFT_TOLERANCE} * total"
    )
    return segments_df.selectExpr(
        "time_period",
        "segment",
        "supplier_count",
        f"{share_expr} AS share_pct",
        "target_pct",
        f"{share_expr} - target_pct AS drift_points",
        f"{has_drifted} AS needs_review",
    )


def market_normalised_features(principals_df: DataFrame) -> DataFrame:
    """Normalise supplier metrics within each market and month to make them currency-independent."""
    group_cols = (MARKET_COL, "time_period")
    medians_df = compute_percentiles(
        principals_df, group_cols, ["margin", "abv_lc", "frequency"], [50]
    )
    profit_ranks_df = rank_distinct_values(
        principals_df.selectExpr(*group_cols, "net_profit_lc AS value"), group_cols
    )
    percentiles_df = profit_ranks_df.selectExpr(
        *group_cols,
        "value AS net_profit_lc",
        f"coalesce({safe_divide('below', 'total - 1')}, 0) AS profit_percentile",
    )
    margin_ratio = safe_divide("margin", "margin_p50")
    joined_df = lookup(
        lookup(principals_df, medians_df, group_cols),
        percentiles_df,
        [*group_cols, "net_profit_lc"],
    )
    return joined_df.selectExpr(
        *group_cols,
        "entity_key",
        "margin",
        f"{margin_ratio} AS margin_ratio",
        "profit_percentile",
        "penetration",
        f"{safe_divide('abv_lc', 'abv_lc_p50')} AS abv_ratio",
        f"{safe_divide('frequency', 'frequency_p50')} AS frequency_ratio",
        f"coalesce({margin_ratio} > {OUTLIER_MARGIN_RATIO}, false) AS is_outlier",
    )


def weight_scheme_correlation(principals_df: DataFrame) -> DataFrame:
    """Rank the weighting schemes by their mean correlation with six business outcomes.

    All correlations are computed in a single aggregation, so the unpartitioned ranking window only
    processes one row per scheme.
    """
    rules = PENETRATION_WEIGHTED_RULES
    scheme_structs = []
    for abv, frequency, penetration in WEIGHT_SCHEMES:
        score_expr = f"""({abv} * abv_score / {rules.abv_points}
                     + {frequency} * frequency_score / {rules.frequency_points}
                     + {penetration} * penetration_score / {rules.penetration_points})"""
        correlations = ", ".join(
            f"{_pearson_corr_expr(score_expr, c)} AS {alias}"
            for alias, c in _OUTCOMES.items()
        )
        scheme_structs.append(
            f"struct('{abv}-{frequency}-{penetration}' AS scheme, {correlations})"
        )
    non_null_count = " + ".join(f"if({alias} IS NULL, 0, 1)" for alias in _OUTCOMES)
    correlation_sum = " + ".join(f"coalesce({alias}, 0)" for alias in _OUTCOMES)
    rank_expr = "rank() OVER (ORDER BY round(mean_r, 9) DESC NULLS LAST)"
    return (
        principals_df.selectExpr(f"array({', '.join(scheme_structs)}) AS schemes")
        .selectExpr("inline(schemes)")
        .selectExpr("*", f"{safe_divide(correlation_sum, non_null_count)} AS mean_r")
        .selectExpr("*", f"if(mean_r IS NULL, NULL, {rank_expr}) AS place")
    )


def _pearson_corr_expr(score: str, outcome: str) -> str:
    # Detect constant inputs with min/max, since rounding can leave their variance just above zero.
    non_null_filter = f"FILTER (WHERE {outcome} IS NOT NULL)"
    has_variance = f"min({score}) {non_null_filter} < max({score}) {non_null_filter} AND min({outcome}) < max({outcome})"
    stddev_product = f"stddev_pop({score}) {non_null_filter} * stddev_pop({outcome})"
    return f"if({has_variance}, {safe_divide(f'covar_pop({score}, {outcome})', stddev_product)}, NULL)"


def segment_migration(
    principals_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    previous_weights: tuple[int, ...] = PREVIOUS_WEIGHTS,
) -> DataFrame:
    """Aggregate supplier counts and profit by segment transition, from previous to current weights."""
    max_points = {
        "abv_score": PENETRATION_WEIGHTED_RULES.abv_points,
        "frequency_score": PENETRATION_WEIGHTED_RULES.frequency_points,
        "penetration_score": PENETRATION_WEIGHTED_RULES.penetration_points,
    }
    previous_score = " + ".join(
        f"{w} * {score} / {p}"
        for w, (score, p) in zip(previous_weights, max_points.items())
    )
    previous_segment = PENETRATION_WEIGHTED_RULES.segment_of(
        f"round({previous_score}, 6)", settings
    )
    transitions_df = aggregate(
        principals_df,
        [
            MARKET_COL,
            "time_period",
            f"{previous_segment} AS from_segment",
            "segment AS to_segment",
        ],
        "count(*) AS supplier_count",
        f"{money_sum('net_profit_lc')} AS net_profit_lc",
    )
    month_window = f"OVER (PARTITION BY {MARKET_COL}, time_period)"
    key_account_delta = (
        "int(to_segment = 'Key Accounts') - int(from_segment = 'Key Accounts')"
    )
    return transitions_df.selectExpr(
        "* EXCEPT (net_profit_lc)",
        f"100 * supplier_count / sum(supplier_count) {month_window} AS share_pct",
        "net_profit_lc",
        f"{money(f'sum(({key_account_delta}) * net_profit_lc) {month_window}')} AS key_account_gain_lc",
    )
