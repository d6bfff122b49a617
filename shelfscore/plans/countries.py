"""Load products, order lines, purchases and rebates for selected countries.

These tables have a `country_code` column that the daily run's tables lack, so they are written to
a separate subfolder of the output folder. They are partitioned by market and country, so a load
neither reads nor overwrites the partitions of other countries.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from shelfscore.columns import COUNTRY_COL, MARKET_COL
from shelfscore.functions.text import quoted
from shelfscore.operators.relational import aggregate, lookup, union_all
from shelfscore.plans.scorecard import Scorecard
from shelfscore.session import run_concurrently
from shelfscore.sources.raw import matcher

OUTPUT_FOLDER = "by_country"

# Maps each table to its partition columns within a country.
COUNTRY_TABLES = {
    "product_master": (),
    "order_lines": ("partition_month",),
    "purchase_order_month_fact": ("partition_month",),
    "rebate_month_fact": ("partition_month",),
}

# Partition paths cannot distinguish null from an empty string, so the country code is prefixed.
_COUNTRY_CODE_PREFIX = "code-"
_COUNTRY_PARTITION = (
    f"nvl(concat('{_COUNTRY_CODE_PREFIX}', {COUNTRY_COL}), 'none') AS country"
)

_COVERAGE_COLUMNS = {
    "sku_count": "sku",
    "supplier_count": "supplier_id",
    "customer_count": "analytical_customer_id",
    "month_count": "partition_month",
}


def load_countries(card: Scorecard) -> dict[str, DataFrame]:
    """Overwrite the partitions of the selected markets and countries, and return the full tables."""
    load_tasks = (partial(_load_table, card, name) for name in COUNTRY_TABLES)
    return dict(zip(COUNTRY_TABLES, run_concurrently(card.spark, *load_tasks)))


def summarise_coverage(tables: dict[str, DataFrame]) -> DataFrame:
    """Count rows and distinct SKUs, suppliers, customers and months per table, market and country."""
    return union_all(
        aggregate(
            df,
            [f"'{name}' AS table_name", MARKET_COL, COUNTRY_COL],
            "count(*) AS row_count",
            *(
                f"{f'count(DISTINCT {column})' if column in df.columns else 'bigint(NULL)'} AS {alias}"
                for alias, column in _COVERAGE_COLUMNS.items()
            ),
        )
        for name, df in tables.items()
    )


def _load_table(card: Scorecard, name: str) -> DataFrame:
    pattern = card.settings.country_pattern
    matches_pattern = matcher(card.spark, pattern)

    def is_selected_partition(market: str, country: str, *subpartitions: str) -> bool:
        country_matches = country.startswith(_COUNTRY_CODE_PREFIX) and matches_pattern(
            country.removeprefix(_COUNTRY_CODE_PREFIX)
        )
        return card.raw.selects(market) and (pattern is None or country_matches)

    df = card.raw.selected(_with_country(card, name))
    if pattern is not None:
        df = df.filter(f"{COUNTRY_COL} RLIKE {quoted(pattern)}")
    table = card.table(
        f"{OUTPUT_FOLDER}/{name}", (MARKET_COL, "country", *COUNTRY_TABLES[name])
    )
    table.replace_partitions(
        df.selectExpr("*", _COUNTRY_PARTITION), is_selected_partition
    )
    return table.read().drop("country")


def _with_country(card: Scorecard, name: str) -> DataFrame:
    """Add a country code: the source row's for facts, or the market's minimum code for products."""
    if name != "product_master":
        return card.facts.build(name, keep=[COUNTRY_COL])
    market_countries = aggregate(
        card.raw.read("warehouses"),
        [MARKET_COL],
        f"min({COUNTRY_COL}) AS {COUNTRY_COL}",
    )
    return lookup(card.products.product_master(), market_countries, [MARKET_COL])
