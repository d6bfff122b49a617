"""Metric tables for supplier assortment size and SKU sales efficiency."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from shelfscore.columns import DIMENSIONS, FRONT_FACING_LEVELS, MARKET_COL
from shelfscore.functions.dates import YTD, DateRange
from shelfscore.functions.numbers import safe_divide
from shelfscore.functions.text import is_in
from shelfscore.operators.measures import (
    DistinctMeasures,
    Measures,
    MetricTable,
    money_columns,
    passthrough_columns,
)
from shelfscore.operators.relational import aggregate, get_first_per_group, lookup

IS_MATURE = "sku_age >= 90"
LIFE_CYCLE = {
    "sku_mature": IS_MATURE,
    "sku_probation": "sku_age BETWEEN 31 AND 89",
    "sku_new": "sku_age <= 30",
}

_IS_EFFICIENT = "sku_efficiency = 'efficient_sku'"

# Require high availability so that stockouts are not mistaken for poor sales.
_IS_SLOW_MOVER = "(sku_efficiency = 'slow_mover' AND round(new_availability, 3) >= 0.8)"
_IS_ZERO_MOVER = "(sku_efficiency = 'zero_mover' AND round(new_availability, 3) = 1)"

_NEW_MOVER_CONDITIONS = {
    "new_efficient_movers": f"sku_age < 90 AND {_IS_EFFICIENT}",
    "new_slow_movers": "sku_age < 30 AND sku_efficiency = 'slow_mover'",
    "new_zero_movers": "sku_age < 30 AND sku_efficiency = 'zero_mover'",
}


def listed_sku_metrics(fact_df: DataFrame, whole_years: bool = True) -> MetricTable:
    """Count the distinct SKUs listed at any point in the period."""
    distinct_skus = DistinctMeasures("sku", {"listed_skus": "true"})
    measures = Measures(
        fact_df, distinct=[distinct_skus], whole_years=whole_years, per_sku=True
    )
    return MetricTable(
        "listed_sku_metrics", measures, passthrough_columns("listed_skus")
    )


def efficiency_metrics(fact_df: DataFrame, whole_years: bool = True) -> MetricTable:
    """Count SKU-months by life-cycle stage and weight sales by assortment efficiency."""
    stage_conditions = {
        "sku_listed": "true",
        **LIFE_CYCLE,
        "efficient_movers": f"{IS_MATURE} AND {_IS_EFFICIENT}",
    }
    availability_cols = ("availability_num", "availability_den")
    weighted_gpv_expr = "gpv_eur * shelf_efficiency AS weight_efficiency"
    weighted_df = _with_shelf_efficiency(fact_df).selectExpr("*", weighted_gpv_expr)
    sum_cols = ("sold_items", *availability_cols, "weight_efficiency")
    measures = _build_sku_month_measures(
        weighted_df, stage_conditions | _NEW_MOVER_CONDITIONS, sum_cols, whole_years
    )
    columns = {
        **passthrough_columns(*stage_conditions),
        **money_columns("gpv_eur"),
        **passthrough_columns(
            *availability_cols,
            "weight_efficiency",
            *_NEW_MOVER_CONDITIONS,
            "sold_items",
        ),
    }
    return MetricTable("efficiency_metrics", measures, columns)


def get_predominant_classes(stock_df: DataFrame, window: DateRange) -> DataFrame:
    """Return the efficiency class reported by the most warehouses in `window` for each SKU code."""
    warehouse_counts_df = aggregate(
        stock_df.filter(
            f"sku_efficiency IS NOT NULL AND {window.holds('stock_month')}"
        ),
        ["sku", "sku_efficiency"],
        "count(DISTINCT warehouse_id) AS warehouse_count",
    )
    return get_first_per_group(
        warehouse_counts_df, ["sku"], "warehouse_count DESC, sku_efficiency"
    )


def predominant_efficiency(
    fact_df: DataFrame, classes_df: DataFrame, window: DateRange
) -> MetricTable:
    """Count SKU-months by predominant efficiency class, so that no SKU is counted in two classes."""
    filtered_df = fact_df.filter(window.holds("month_start")).drop("sku_efficiency")
    mover_conditions = {
        "sku_listed": "true",
        "sku_mature": IS_MATURE,
        "efficient_movers": f"{IS_MATURE} AND {_IS_EFFICIENT}",
        "slow_movers": f"{IS_MATURE} AND {_IS_SLOW_MOVER}",
        "zero_movers": f"{IS_MATURE} AND {_IS_ZERO_MOVER}",
        **_NEW_MOVER_CONDITIONS,
    }
    is_front_facing = is_in("supplier_level", FRONT_FACING_LEVELS)
    return MetricTable(
        "predominant_efficiency",
        _build_sku_month_measures(
            lookup(filtered_df, classes_df, ["sku"]), mover_conditions, ("sold_items",)
        ),
        {
            **passthrough_columns(*mover_conditions, "sold_items"),
            **money_columns("gpv_eur"),
        },
        covers=f"time_granularity <> '{YTD}' AND NOT {is_front_facing}",
    )


def _build_sku_month_measures(
    fact_df: DataFrame,
    conditions: Mapping[str, str],
    sum_cols: Sequence[str],
    whole_years: bool = False,
) -> Measures:
    """Count listed SKUs per condition at supplier-month grain; rollups then sum these counts."""
    sku_months_df = aggregate(
        fact_df,
        [
            MARKET_COL,
            "month_start",
            "sku",
            *(name for name in DIMENSIONS if name in fact_df.columns),
        ],
        *(
            f"max(if(is_listed AND {condition}, 1L, 0L)) AS {name}"
            for name, condition in conditions.items()
        ),
        *(f"sum({name}) AS {name}" for name in (*sum_cols, "gpv_eur")),
    )
    sums = passthrough_columns(*conditions, *sum_cols)
    money_sums = passthrough_columns("gpv_eur")
    return Measures(
        sku_months_df, sums, money_sums, whole_years=whole_years, per_sku=True
    )


def _with_shelf_efficiency(fact_df: DataFrame) -> DataFrame:
    """Add the share of efficient SKUs per supplier, warehouse and month."""
    group_cols = (MARKET_COL, "month_start", "supplier_id", "warehouse_id")
    classified_skus_df = aggregate(
        fact_df.filter(
            f"is_listed AND {IS_MATURE} AND ({_IS_EFFICIENT} OR {_IS_SLOW_MOVER} OR {_IS_ZERO_MOVER})"
        ),
        [*group_cols, "sku"],
        f"bool_or({_IS_EFFICIENT}) AS is_efficient",
    )
    share_expr = safe_divide("count_if(is_efficient)", "count(*)")
    return lookup(
        fact_df,
        aggregate(classified_skus_df, group_cols, f"{share_expr} AS shelf_efficiency"),
        group_cols,
    )
