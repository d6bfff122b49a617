"""Infer the actual supplier of each SKU from purchase orders and stock transfers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from shelfscore.columns import MARKET_COL, PRODUCT_WAREHOUSE_KEY, PRODUCT_KEY
from shelfscore.functions.dates import DateRange
from shelfscore.functions.text import is_in
from shelfscore.operators.relational import (
    aggregate,
    get_first_per_group,
    lookup,
    lookup_without_broadcast,
)
from shelfscore.sources.scratch import stage

# A distribution centre (DC) is inactive once all of its storefronts have been migrated.
IS_ACTIVE_DC = """(is_distribution_center AND (
    coalesce(array_size(platform_vendors), 0) = 0
    OR exists(platform_vendors, vendor -> vendor.migrated_at_utc IS NULL)))"""

COMPLETION_TIMES = (
    "filter(status_history, step -> step.status = 'COMPLETED').modified_at"
)

_RECEIPT_COLUMNS = (
    *PRODUCT_KEY,
    "supplier_id",
    "supplier_name",
    "warehouse_id",
    "updated_at",
    "created_localtime_at",
)


def receipt_lines(purchase_orders: DataFrame, window: DateRange) -> DataFrame:
    """Explode the orders fulfilled in `window` into one row per product line and delivery."""
    return (
        purchase_orders.filter(window.holds("fulfilled_localtime_at"))
        .selectExpr("* EXCEPT (products_purchased)", "inline_outer(products_purchased)")
        .selectExpr(
            *_RECEIPT_COLUMNS, "explode_outer(receiving.received_qty) AS qty_received"
        )
    )


def po_receipts(lines: DataFrame) -> DataFrame:
    """Sum the received quantity per product line across split deliveries."""
    return aggregate(lines, _RECEIPT_COLUMNS, "sum(qty_received) AS qty_received")


def filter_attributable_receipts(
    receipts: DataFrame, placeholder_suppliers: Iterable[str]
) -> DataFrame:
    """Keep receipts that have a SKU, a warehouse and a non-placeholder supplier."""
    return receipts.filter(
        f"""sku IS NOT NULL AND warehouse_id IS NOT NULL AND supplier_id IS NOT NULL
            AND supplier_name IS NOT NULL
            AND NOT {is_in("supplier_name", placeholder_suppliers)}"""
    )


def latest_transfers(
    transfers: DataFrame, warehouses: DataFrame, window: DateRange
) -> DataFrame:
    """Return the latest transfer per SKU, destination and source type (active DC or other)."""
    completed_transfers = transfers.selectExpr(
        MARKET_COL,
        "dest_warehouse_id",
        "src_warehouse_id AS warehouse_id",
        "products.sku AS skus",
        f"array_max(filter({COMPLETION_TIMES}, t -> {window.holds('t')})) AS completed_at",
    ).filter("dest_warehouse_id IS NOT NULL AND completed_at IS NOT NULL")
    sku_transfers = lookup(
        completed_transfers, _get_active_dcs(warehouses), ["warehouse_id"]
    ).selectExpr(
        MARKET_COL,
        "explode(skus) AS sku",
        "dest_warehouse_id",
        "dc_id IS NOT NULL AS from_dc",
        "warehouse_id AS src_warehouse_id",
        "completed_at",
    )
    return get_first_per_group(
        sku_transfers.filter("sku IS NOT NULL"),
        [*PRODUCT_KEY, "dest_warehouse_id", "from_dc"],
        "completed_at DESC, src_warehouse_id NULLS LAST",
    )


def supplier_routes(
    receipts: DataFrame, transfers: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Resolve the supplier for each route by which a SKU reaches a warehouse.

    Args:
        receipts: Attributable receipts.
        transfers: The result of `latest_transfers`.
        warehouses: The raw warehouses table.
    """
    direct_routes = stage(_get_direct_routes(receipts), "deliveries")
    route_exprs = (
        *PRODUCT_WAREHOUSE_KEY,
        "'direct_delivery' AS mapping_type",
        "supplier_id",
        "updated_at",
    )
    transfer_routes = _trace_transfer_routes(
        transfers, _get_latest_dc_suppliers(receipts, warehouses), direct_routes
    )
    return direct_routes.selectExpr(*route_exprs).unionByName(transfer_routes)


def _get_active_dcs(warehouses: DataFrame) -> DataFrame:
    return warehouses.filter(IS_ACTIVE_DC).selectExpr(
        "warehouse_id", "warehouse_id AS dc_id"
    )


def _get_direct_routes(receipts: DataFrame) -> DataFrame:
    """Return one supplier per SKU and warehouse, based on each supplier's latest delivery there."""
    lane_key = (MARKET_COL, "warehouse_id", "supplier_id")
    latest_times = aggregate(
        receipts, lane_key, "max(created_localtime_at) AS created_localtime_at"
    )
    latest_receipts = lookup(
        receipts, latest_times, [*lane_key, "created_localtime_at"], "left_semi"
    ).selectExpr(
        *PRODUCT_WAREHOUSE_KEY,
        "supplier_id",
        "cast(created_localtime_at AS date) AS updated_at",
    )
    return get_first_per_group(
        latest_receipts,
        PRODUCT_WAREHOUSE_KEY,
        "updated_at DESC NULLS LAST, supplier_id",
    )


def _get_latest_dc_suppliers(receipts: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Return the supplier and date of each SKU's latest delivery to any active DC."""
    dc_receipts = lookup(
        receipts, _get_active_dcs(warehouses), ["warehouse_id"], "left_semi"
    )
    latest_receipts = get_first_per_group(
        dc_receipts, PRODUCT_KEY, "created_localtime_at DESC NULLS LAST, supplier_id"
    )
    origin_expr = (
        "struct(supplier_id, cast(created_localtime_at AS date) AS updated_at)"
    )
    return latest_receipts.selectExpr(*PRODUCT_KEY, f"{origin_expr} AS dc_origin")


def _trace_transfer_routes(
    transfers: DataFrame, dc_origins: DataFrame, direct_routes: DataFrame
) -> DataFrame:
    """Trace each transfer to a DC (directly or via one store), falling back to a direct delivery."""
    deliveries = direct_routes.selectExpr(
        *PRODUCT_KEY,
        "warehouse_id AS src_warehouse_id",
        "struct(supplier_id, updated_at) AS delivery",
    )
    dc_fed_sources = transfers.filter("from_dc").selectExpr(
        *PRODUCT_KEY,
        "dest_warehouse_id AS src_warehouse_id",
        "true AS source_is_dc_fed",
    )
    source_key = (*PRODUCT_KEY, "src_warehouse_id")
    traced = lookup_without_broadcast(transfers, dc_fed_sources, source_key).selectExpr(
        "*", "from_dc OR source_is_dc_fed AS leads_to_dc"
    )
    with_origins = lookup_without_broadcast(
        lookup(traced, dc_origins, PRODUCT_KEY), deliveries, source_key
    )
    origin_expr = "coalesce(if(leads_to_dc, dc_origin, NULL), delivery)"
    return with_origins.filter("NOT from_dc OR dc_origin IS NOT NULL").selectExpr(
        *PRODUCT_KEY,
        "dest_warehouse_id AS warehouse_id",
        "if(from_dc, 'distr_center', 'store_to_store') AS mapping_type",
        f"{origin_expr}.supplier_id AS supplier_id",
        f"if({origin_expr} IS NULL, cast(completed_at AS date), {origin_expr}.updated_at) AS updated_at",
    )


def fallback_suppliers(
    receipts: DataFrame, warehouses: DataFrame, best_suppliers: DataFrame
) -> DataFrame:
    """Return the purchase batch covering the most non-central warehouses, per SKU and supplier.

    If a SKU has a best catalogue supplier, all of its purchases are attributed to that supplier.
    """
    central_sites = warehouses.filter(f"is_central_site OR {IS_ACTIVE_DC}").selectExpr(
        "warehouse_id"
    )
    local_receipts = lookup(receipts, central_sites, ["warehouse_id"], "left_anti")
    batches = aggregate(
        lookup(local_receipts, best_suppliers, PRODUCT_KEY),
        [
            *PRODUCT_KEY,
            "coalesce(best_supplier_id, supplier_id) AS supplier_id",
            "updated_at",
        ],
        # The set is bounded by the number of warehouses and avoids the shuffle of a distinct count.
        "cast(size(collect_set(warehouse_id)) AS bigint) AS warehouse_count",
        "sum(qty_received) AS qty_received",
    )
    order_by = (
        "warehouse_count DESC, qty_received DESC NULLS LAST, updated_at DESC NULLS LAST"
    )
    return get_first_per_group(
        batches, [*PRODUCT_KEY, "supplier_id"], order_by
    ).selectExpr("* EXCEPT (updated_at)", "cast(updated_at AS date) AS updated_at")
