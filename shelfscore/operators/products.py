"""Build the product master and join it to fact tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfscore.columns import (
    PRODUCT_ATTRIBUTES,
    DIMENSIONS,
    MARKET_COL,
    PRODUCT_WAREHOUSE_KEY,
    PRODUCT_KEY,
    SUPPLIER_KEY,
    UNKNOWN,
)
from shelfscore.functions.text import fill_unknown, translate
from shelfscore.operators.relational import (
    aggregate,
    get_first_per_group,
    lookup,
    lookup_without_broadcast,
    union_all,
)
from shelfscore.sources.scratch import stage

# Supplier mapping types, highest priority first.
MAPPING_TYPE_PRIORITY = (
    "direct_delivery",
    "store_to_store",
    "distr_center",
    "missing_supplier",
    "qc_catalog",
)

_SKU_COLUMNS = (*PRODUCT_ATTRIBUTES, "level_zero")
_UNMATCHED_DEFAULTS = {"mapping_type": "qc_catalog"}


def assign_suppliers(
    routes: DataFrame,
    fallback: DataFrame,
    catalog_map: DataFrame,
    num_partitions: int | None = None,
) -> DataFrame:
    """Select the supplier with the highest-priority mapping for each SKU and warehouse.

    The SKU's latest fallback supplier is used where a route has no supplier. If the SKU has no
    route, the fallback is recorded with a null warehouse. Spark chooses the partition count when
    `num_partitions` is not set.
    """
    columns = (*PRODUCT_WAREHOUSE_KEY, "supplier_id", "updated_at")
    latest_fallback = get_first_per_group(
        fallback, PRODUCT_KEY, "updated_at DESC NULLS LAST, supplier_id"
    )
    routed = routes.selectExpr(
        *PRODUCT_WAREHOUSE_KEY, "supplier_id AS routed_supplier_id"
    )
    unmatched = lookup_without_broadcast(latest_fallback, routed, PRODUCT_KEY).filter(
        "routed_supplier_id IS NULL"
    )
    candidates = union_all(
        [
            routes.selectExpr(*columns, "mapping_type"),
            unmatched.selectExpr(*columns, "'missing_supplier' AS mapping_type"),
            catalog_map.selectExpr(*columns, "'qc_catalog' AS mapping_type"),
        ]
    )
    priority = translate(
        "mapping_type",
        {name: str(i) for i, name in enumerate(MAPPING_TYPE_PRIORITY)},
        "NULL",
    )
    order_by = f"supplier_id IS NULL, {priority}"
    # A SKU has at most five candidates per warehouse. Downstream per-SKU steps reuse this shuffle.
    partitioned = (
        candidates.repartition(num_partitions, *PRODUCT_KEY)
        if num_partitions
        else candidates.repartition(*PRODUCT_KEY)
    )
    return get_first_per_group(partitioned, PRODUCT_WAREHOUSE_KEY, order_by).selectExpr(
        *PRODUCT_WAREHOUSE_KEY,
        "if(supplier_id IS NULL, 'qc_catalog', mapping_type) AS mapping_type",
        "if(supplier_id IS NULL, NULL, updated_at) AS updated_at",
        *fill_unknown("supplier_id"),
    )


def enrich_products(
    assignments: DataFrame, listings: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Add supplier account data and each SKU's brand and categories.

    SKU attributes are shared across markets, so `listings` must cover all markets.
    """
    sku_attributes = aggregate(
        listings, ["sku"], *(f"max({c}) AS {c}" for c in _SKU_COLUMNS)
    )
    return lookup(
        lookup(assignments, suppliers, SUPPLIER_KEY), sku_attributes, ["sku"]
    ).selectExpr(
        *PRODUCT_WAREHOUSE_KEY,
        "supplier_id",
        *fill_unknown(
            "principal_supplier_id",
            *_SKU_COLUMNS,
            "supplier_name",
            "global_supplier_id",
        ),
        "mapping_type",
        "updated_at",
    )


def with_parent_flag(products: DataFrame) -> DataFrame:
    """Flag suppliers that are the principal of another supplier with products in the market."""
    parents = (
        products.filter(f"principal_supplier_id NOT IN (supplier_id, '{UNKNOWN}')")
        .selectExpr(
            MARKET_COL, "principal_supplier_id AS supplier_id", "true AS has_divisions"
        )
        .distinct()
    )
    return lookup(products, parents, SUPPLIER_KEY).selectExpr(
        "* EXCEPT (has_divisions)", "has_divisions IS NOT NULL AS is_parent_supplier"
    )


class ProductLookup:
    """Product master that is staged once and reused for all fact table joins.

    Brand and categories depend only on the SKU, and most warehouses use the SKU's default
    supplier. Fact tables therefore join to one row per SKU, which holds a map of per-warehouse
    overrides. If that lookup table is too large to broadcast, the fact table is shuffled once.
    """

    def __init__(self, products: DataFrame) -> None:
        # In both windows, each partition has at most one row per warehouse.
        sku_window = f"""(PARTITION BY {MARKET_COL}, sku
                      ORDER BY updated_at DESC NULLS LAST, warehouse_id NULLS LAST)"""
        supplier_window = (
            f"(PARTITION BY {MARKET_COL}, sku, supplier_id ORDER BY warehouse_id)"
        )
        flagged = products.selectExpr(
            "*",
            f"row_number() OVER {sku_window} = 1 AS is_usual",
            f"supplier_id <> first(supplier_id) OVER {sku_window} AS has_other_supplier",
            f"mapping_type <> first(mapping_type) OVER {sku_window} AS has_other_evidence",
            f"row_number() OVER {supplier_window} = 1 AS is_first_of_supplier",
        )
        self._rows = stage(flagged, "products")
        self.products = self._rows.selectExpr(*products.columns)

    def at_warehouse(
        self, df: DataFrame, columns: Sequence[str] = DIMENSIONS
    ) -> DataFrame:
        """Look up `columns` by SKU and warehouse, falling back to the SKU's latest record."""
        warehouse_columns = [
            column for column in columns if column not in PRODUCT_ATTRIBUTES
        ]
        differs_from_default = "has_other_supplier"
        if "mapping_type" in warehouse_columns:
            differs_from_default += " OR has_other_evidence"
        is_override = f"({differs_from_default}) AND warehouse_id IS NOT NULL"
        # A SKU has at most one map entry per warehouse.
        map_entries = f"collect_list(struct(warehouse_id, struct({', '.join(warehouse_columns)})))"
        sku_lookup = aggregate(
            self._rows.filter(f"is_usual OR {is_override}"),
            PRODUCT_KEY,
            *(
                f"max({column}) FILTER (WHERE is_usual) AS {column}"
                for column in columns
            ),
            f"map_from_entries({map_entries} FILTER (WHERE {is_override})) AS _exceptions",
        )
        override_expr = "try_element_at(_exceptions, warehouse_id)"
        sources = {
            c: f"{override_expr}.{c}, {c}" if c in warehouse_columns else c
            for c in columns
        }
        return lookup(df, sku_lookup, PRODUCT_KEY).selectExpr(
            f"* EXCEPT (_exceptions, {', '.join(columns)})",
            *(
                f"coalesce({s}, '{_UNMATCHED_DEFAULTS.get(c, UNKNOWN)}') AS {c}"
                for c, s in sources.items()
            ),
        )

    def at_own_warehouse(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Look up `columns` by SKU and warehouse, with no SKU-level fallback."""
        return _join_and_fill(
            df,
            self._rows.filter("warehouse_id IS NOT NULL"),
            PRODUCT_WAREHOUSE_KEY,
            columns,
        )

    def per_supplier(self, df: DataFrame) -> DataFrame:
        """Fan out each row to every supplier of its SKU and add all dimensions."""
        return _join_and_fill(
            df, self._rows.filter("is_first_of_supplier"), PRODUCT_KEY, DIMENSIONS
        )

    def for_own_supplier(self, df: DataFrame) -> DataFrame:
        """Look up the principal supplier by the row's `supplier_id` and product attributes by SKU."""
        with_principal = _join_and_fill(
            df, self.suppliers(), SUPPLIER_KEY, ["principal_supplier_id"]
        )
        return _join_and_fill(
            with_principal,
            self._rows.filter("is_usual"),
            PRODUCT_KEY,
            PRODUCT_ATTRIBUTES,
        )

    def greatest_per_sku(self) -> DataFrame:
        """Return one row per SKU with its maximum supplier ID and maximum principal supplier ID."""
        return aggregate(
            self._rows.filter("is_first_of_supplier"),
            [*PRODUCT_KEY, *PRODUCT_ATTRIBUTES],
            "max(supplier_id) AS supplier_id",
            "max(principal_supplier_id) AS principal_supplier_id",
        )

    def suppliers(self) -> DataFrame:
        """Return the name and principal of every supplier that has products."""
        sku_suppliers = self._rows.filter("is_first_of_supplier")
        return sku_suppliers.selectExpr(
            *SUPPLIER_KEY, "supplier_name", "principal_supplier_id"
        ).distinct()


def _join_and_fill(
    df: DataFrame,
    lookup_table: DataFrame,
    join_keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    joined = lookup(df, lookup_table.selectExpr(*join_keys, *columns), join_keys)
    return joined.selectExpr(
        f"* EXCEPT ({', '.join(columns)})", *fill_unknown(*columns)
    )
