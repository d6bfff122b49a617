"""Build the wide table: one row per key with all metrics, supplier names and market totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from shelfscore.columns import SCORECARD_KEY, MARKET_COL, MARKET_PERIOD_KEY
from shelfscore.operators.relational import (
    aggregate,
    broadcast_if_small,
    lookup,
    estimate_num_partitions,
    union_all,
    unpack_structs,
)
from shelfscore.operators.sales import TOTAL_MARGIN

IS_SUPPLIER = "division_type IN ('division', 'principal')"

MERGED_ROWS_PER_TASK = 1_000_000


def merge_on_key(tables: Sequence[DataFrame]) -> DataFrame:
    """Full outer join `tables` on the scorecard key, using a union and a single shuffle.

    Each table must have unique keys and share no non-key columns with the others. Those columns
    are packed into one struct per table, so rows are not padded with a null for every column of
    the other tables. The key's hash is the first grouping column because it is fast to sort.
    """
    tables_by_alias = {f"part_{i}": table for i, table in enumerate(tables)}
    unioned = union_all(
        table.selectExpr(
            *SCORECARD_KEY,
            f"struct({', '.join(table.drop(*SCORECARD_KEY).columns)}) AS {alias}",
        )
        for alias, table in tables_by_alias.items()
    )
    num_partitions = estimate_num_partitions(
        unioned.sparkSession, unioned.count(), MERGED_ROWS_PER_TASK
    )
    repartitioned = unioned.repartition(num_partitions, *SCORECARD_KEY)
    group_keys = [f"xxhash64({', '.join(SCORECARD_KEY)}) AS key_hash", *SCORECARD_KEY]
    merged = aggregate(
        repartitioned,
        group_keys,
        *(f"first({alias}, true) AS {alias}" for alias in tables_by_alias),
    )
    return merged.selectExpr(
        *SCORECARD_KEY, *(f"{alias}.*" for alias in tables_by_alias)
    )


def score_wide(
    metrics: DataFrame, suppliers: DataFrame, market_totals: DataFrame
) -> DataFrame:
    """Enrich rolled-up metrics with the owner's display name, total margin and market totals.

    Args:
        metrics: One row per key, with at least the sales, funding, cost and rebate amounts.
            Struct columns are not unpacked until after the joins.
        suppliers: One `supplier_name` per market and `supplier_id`.
        market_totals: Customers and orders per market and period.
    """
    supplier_names = suppliers.selectExpr(
        MARKET_COL, "supplier_id AS brand_sup", "supplier_name AS name"
    )
    measure_cols = [
        column
        for column in unpack_structs(metrics).columns
        if column not in SCORECARD_KEY
    ]
    with_names = lookup(
        metrics, broadcast_if_small(supplier_names), [MARKET_COL, "brand_sup"]
    )
    return unpack_structs(
        lookup(with_names, broadcast(market_totals), MARKET_PERIOD_KEY)
    ).selectExpr(
        *SCORECARD_KEY,
        f"if({IS_SUPPLIER} AND name IS NOT NULL, name, brand_sup) AS supplier_name",
        *measure_cols,
        f"{TOTAL_MARGIN} AS total_margin_lc",
        "market_customers",
        "market_orders",
    )
