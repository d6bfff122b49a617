"""Write a copy of the raw tables with synthetic data quality issues injected for testing."""

import random
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from shelfscore.sources.schemas import SCHEMAS

# Constraints guaranteed by the sources: non-null columns and tables with unique keys.
NON_NULL_COLUMNS = {
    "customer_orders": {"order_created_date_lt", "ingested_at"},
    "purchase_orders": {"create_date"},
    "sku_store_months": {"sku", "stock_month", "warehouse_id"},
    "rebate_lines": {"rebate_month"},
    "price_benchmarks": {"sku", "stamp_week"},
    "catalog_products": {"sku"},
    "product_suppliers": {"sku"},
}
UNIQUE_KEY_TABLES = {
    "purchase_orders",
    "store_transfers",
    "supplier_accounts",
    "warehouses",
}
ID_COLUMNS = {
    "global_entity_id",
    "order_id",
    "po_order_id",
    "transfer_id",
    "account_id",
    "product_id",
}

# Columns to skew: one hot key per market is assigned to about a third of the rows.
SKEWED_COLUMNS = {"sku", "analytical_customer_id", "brand_name"}


def write_corrupted_copy(source_dir, target_dir, seed=0):
    """Copy the tables, injecting nulls at every nesting level, ties, zeros, blanks, duplicates and skew."""
    rng, hot_keys = random.Random(seed), {}

    def with_probability(probability):
        return rng.random() < probability

    def corrupt_value(name, value, market, nullable=True):
        if name in ID_COLUMNS or value is None:
            return value
        if nullable and with_probability(0.04):
            return None
        if isinstance(value, dict):
            return {
                field: corrupt_value(field, field_value, market)
                for field, field_value in value.items()
            }
        if isinstance(value, list):
            elements = (
                [] if with_probability(0.03) else value + value[: with_probability(0.1)]
            )
            return [corrupt_value(name, element, market) for element in elements]
        if name in SKEWED_COLUMNS and with_probability(1 / 3):
            return hot_keys.setdefault((name, market), value)
        if isinstance(value, datetime):
            return (
                datetime(value.year, value.month, 1) if with_probability(0.4) else value
            )
        if isinstance(value, date):
            return value.replace(day=25) if with_probability(0.1) else value
        if isinstance(value, str) and with_probability(0.03):
            return rng.choice(["", "_unknown_", value.swapcase(), f" {value}"])
        if type(value) in (int, float, Decimal) and with_probability(0.05):
            return value * rng.choice([0, -1])
        return value

    for table in SCHEMAS:
        source_table = pq.read_table(source_dir / f"{table}.parquet")
        corrupted_by_key = {}
        preserved_cols = {"warehouse_id"} if table == "warehouses" else set()
        rows = []
        for index, row in enumerate(source_table.to_pylist()):
            market, non_null_cols = row.get("global_entity_id"), NON_NULL_COLUMNS.get(
                table, ()
            )
            corrupted_row = {
                name: (
                    value
                    if name in preserved_cols
                    else corrupt_value(name, value, market, name not in non_null_cols)
                )
                for name, value in row.items()
            }
            # Rows that share an order ID are exact duplicates and must remain identical.
            corrupted_row = corrupted_by_key.setdefault(
                row.get("order_id", index), corrupted_row
            )
            rows += [corrupted_row] * (
                2 if table not in UNIQUE_KEY_TABLES and with_probability(0.05) else 1
            )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            target_dir / f"{table}.parquet",
        )
    return target_dir
