from datetime import date, datetime

from shelfscore.functions.dates import DateRange
from shelfscore.operators import catalog, sourcing
from shelfscore.operators.products import ProductLookup, assign_suppliers
from tests.support import make_df, collect_as_dict, make_raw_table

DATE_RANGE = DateRange(date(2025, 1, 1), date(2025, 12, 31))
MARCH = datetime(2025, 3, 1)
JUNE = datetime(2025, 6, 1)
PLACEMENT_SCHEMA = "global_entity_id string, sku string, warehouse_id string"
EVIDENCE_SCHEMA = (
    f"{PLACEMENT_SCHEMA}, supplier_id string, updated_at date, mapping_type string"
)


def test_catalog_listings_keep_latest_version_with_nulls_last(spark):
    def make_version(created_at, categories, warehouse_ids):
        return {
            "sku": "s",
            "chain_product_created_at_utc": created_at,
            "master_categories": [
                {"master_category_names": {"level_one": name}} for name in categories
            ],
            "vendor_products": [
                None,
                *({"warehouse_id": warehouse_id} for warehouse_id in warehouse_ids),
            ],
        }

    versions = [
        make_version(MARCH, ["Beverages"], ["a", "b"]),
        make_version(JUNE, [], ["a", ""]),
        make_version(JUNE, [None, "Snacks", "Frozen"], ["a"]),
        make_version(None, [], ["b", "c"]),
    ]
    listings_df = catalog.catalog_listings(
        make_raw_table(spark, "catalog_products", versions)
    )
    assert collect_as_dict(listings_df, "warehouse_id", "(level_one, updated_at)") == {
        "a": ("Frozen", JUNE.date()),
        "b": ("Beverages", MARCH.date()),
        "c": ("_unknown_", date(1999, 1, 1)),
    }


def test_front_facing_categories_count_distinct_vendors_and_prefer_null_on_ties(spark):
    def make_product(sku, *vendor_categories):
        vendor_products = [
            {
                "platform_vendor_id": vendor_id,
                "categories": [
                    {
                        "category_level": 1,
                        "category_details": [
                            {
                                "category_name_local": category,
                                "is_primary_category": True,
                            }
                        ],
                    }
                ],
            }
            for vendor_id, category in vendor_categories
        ]
        return {"sku": sku, "vendor_products": vendor_products}

    rows = [
        make_product(
            "majority", ("1", "A"), ("1", "A"), ("1", "A"), ("2", "B"), ("3", "B")
        ),
        make_product("tie", ("1", "A"), ("2", None)),
        make_product("anonymous", (None, "A")),
        make_product("silent"),
    ]
    categories_df = catalog.front_facing_categories(
        make_raw_table(spark, "catalog_products", rows)
    )
    assert collect_as_dict(
        categories_df, "sku", "(front_facing_level_one, support_one, support_two)"
    ) == {
        "majority": ("B", 2, 0),
        "tie": ("_unknown_", 1, 0),
        "anonymous": ("A", 0, 0),
    }


def test_warehouse_inherits_suppliers_from_its_distribution_center(spark):
    def make_supplier(supplier_id, warehouse_id, is_preferred=None, is_deleted=False):
        warehouses = [
            {"warehouse_id": warehouse_id, "is_preferred_supplier": is_preferred}
        ]
        return {
            "supplier_id": supplier_id,
            "is_supplier_deleted": is_deleted,
            "warehouses": warehouses,
        }

    suppliers = [
        make_supplier(5, "dc", True),
        make_supplier(6, "fed", False),
        make_supplier(10, "own"),
        make_supplier(9, "own"),
    ]
    rows = [
        {
            "sku": "s",
            "suppliers": [*suppliers, make_supplier(1, "own", True, is_deleted=None)],
        },
        {
            "sku": "s",
            "replenishment": [{"warehouse_id": "fed", "dc_warehouse_id": "dc"}] * 2,
        },
    ]
    preferred_df = catalog.preferred_suppliers(
        make_raw_table(spark, "product_suppliers", rows)
    )
    assert collect_as_dict(
        preferred_df, "warehouse_id", "(supplier_id, dc_warehouse_id)"
    ) == {
        "fed": ("5", "dc"),
        "own": ("9", ""),
    }


def test_supplier_routes_trace_at_most_one_store_to_store_hop(spark):
    def make_purchase(supplier_id, warehouse_id, sku, timestamp, supplier_name="Real"):
        return {
            "supplier_id": supplier_id,
            "supplier_name": supplier_name,
            "warehouse_id": warehouse_id,
            "fulfilled_localtime_at": timestamp,
            "products_purchased": [{"sku": sku, "created_localtime_at": timestamp}],
        }

    def make_transfer(source, destination, sku="s"):
        return {
            "src_warehouse_id": source,
            "dest_warehouse_id": destination,
            "status_history": [{"status": "COMPLETED", "modified_at": JUNE}],
            "products": [{"sku": sku}],
        }

    warehouses_df = make_raw_table(
        spark, "warehouses", [{"warehouse_id": "dc", "is_distribution_center": True}]
    )
    purchases = [
        make_purchase("central", "dc", "s", MARCH),
        make_purchase("fake", "dc", "s", JUNE, supplier_name="Test Vendor"),
        make_purchase("local", "a", "s", MARCH),
        make_purchase("local", "d", "s", JUNE),
        make_purchase("local", "d", "not in the last delivery", MARCH),
    ]
    transfers = [
        make_transfer(*pair)
        for pair in (("dc", "a"), ("a", "b"), ("b", "c"), ("d", "e"))
    ]
    transfers.append(make_transfer("dc", "a", "never bought"))
    receipts_df = sourcing.receipt_lines(
        make_raw_table(spark, "purchase_orders", purchases), DATE_RANGE
    )
    latest_transfers_df = sourcing.latest_transfers(
        make_raw_table(spark, "store_transfers", transfers), warehouses_df, DATE_RANGE
    )
    attributable_df = sourcing.filter_attributable_receipts(
        receipts_df, ["Test Vendor"]
    )
    routes_df = sourcing.supplier_routes(
        attributable_df, latest_transfers_df, warehouses_df
    )
    assert collect_as_dict(
        routes_df, "(warehouse_id, mapping_type)", "supplier_id"
    ) == {
        ("dc", "direct_delivery"): "central",
        ("a", "direct_delivery"): "local",
        ("d", "direct_delivery"): "local",
        ("a", "distr_center"): "central",
        ("b", "store_to_store"): "central",
        ("c", "store_to_store"): None,
        ("e", "store_to_store"): "local",
    }


def test_assign_suppliers_prefers_purchase_history_over_catalog(spark):
    earlier, later = MARCH.date(), JUNE.date()
    route_rows = [
        ("M", "s", "both", "dc", later, "distr_center"),
        ("M", "s", "both", "direct", earlier, "direct_delivery"),
        ("M", "s", "gap", None, later, "store_to_store"),
        ("M", "lost", "gap", None, later, "store_to_store"),
    ]
    fallback_rows = [("M", "s", None, "old", earlier), ("M", "s", None, "new", later)]
    fallback_rows.append(("M", "unrouted", None, "only", None))
    catalog_rows = [
        ("M", "s", "gap", "agreed", later),
        ("M", "s", "shelf", "agreed", later),
    ]
    assigned_df = assign_suppliers(
        make_df(spark, EVIDENCE_SCHEMA, route_rows),
        make_df(spark, EVIDENCE_SCHEMA, fallback_rows).drop("warehouse_id"),
        make_df(spark, EVIDENCE_SCHEMA, catalog_rows),
    )
    assert collect_as_dict(
        assigned_df, "(sku, warehouse_id)", "(supplier_id, mapping_type, updated_at)"
    ) == {
        ("s", "both"): ("direct", "direct_delivery", earlier),
        ("s", "gap"): ("new", "missing_supplier", later),
        ("s", "shelf"): ("agreed", "qc_catalog", later),
        ("unrouted", None): ("only", "missing_supplier", None),
        ("lost", "gap"): ("_unknown_", "qc_catalog", None),
    }


def test_lookup_falls_back_to_the_latest_record(spark):
    master_rows = [
        ("M", "s", "old", "1", MARCH.date(), "qc_catalog"),
        ("M", "s", "new", "2", JUNE.date(), "distr_center"),
        ("M", "s", None, "3", MARCH.date(), "missing_supplier"),
    ]
    product_lookup = ProductLookup(make_df(spark, EVIDENCE_SCHEMA, master_rows))
    expected = {
        ("M", "s", "old"): ("1", "qc_catalog"),
        ("M", "s", "elsewhere"): ("2", "distr_center"),
        ("M", "s", None): ("2", "distr_center"),
        ("N", "s", "old"): ("_unknown_", "qc_catalog"),
        ("M", None, "old"): ("_unknown_", "qc_catalog"),
    }
    keys_df = make_df(spark, PLACEMENT_SCHEMA, expected)
    result_df = product_lookup.at_warehouse(keys_df, ["supplier_id", "mapping_type"])
    assert {row[:3]: row[3:] for row in result_df.collect()} == expected
    assert result_df.count() == len(expected)
