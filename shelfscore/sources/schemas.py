"""Declared schemas of the twelve raw tables.

Only fields used by at least one job are declared. Source tables may have additional fields.
"""

_MONEY_TYPE = "decimal(14,2)"

ITEM_AMOUNT_FIELDS = (
    "unit_price_listed",
    "unit_price_paid",
    "unit_discount",
    "unit_cost",
    "total_amt_paid",
    "total_amt_paid_net",
    "amt_cogs",
    "supplier_funded",
)
ORDER_AMOUNT_FIELDS = ("total_amt_paid_net", "amt_gbv")


def _build_amounts_struct_type(field_names: tuple[str, ...], currency: str) -> str:
    return (
        "struct<"
        + ", ".join(f"{name}_{currency} {_MONEY_TYPE}" for name in field_names)
        + ">"
    )


SCHEMAS = {
    "customer_orders": f"""
        order_id bigint, global_entity_id string, country_code string, currency_code string,
        order_created_date_lt timestamp_ntz, ingested_at timestamp_ntz, warehouse_id string,
        platform_vendor_id string, analytical_customer_id string,
        order_status string, payment_method string,
        is_dark_store boolean, is_successful boolean, is_cancelled boolean,
        order_value_euro {_build_amounts_struct_type(ORDER_AMOUNT_FIELDS, "eur")},
        order_value_lc {_build_amounts_struct_type(ORDER_AMOUNT_FIELDS, "lc")},
        order_items array<struct<
            sku string, quantity_ordered int, quantity_delivered int,
            quantity_returned int, quantity_sold int, pickup_issue string,
            value_euro {_build_amounts_struct_type(ITEM_AMOUNT_FIELDS, "eur")},
            value_lc {_build_amounts_struct_type(ITEM_AMOUNT_FIELDS, "lc")}>>""",
    "purchase_orders": """
        po_order_id bigint, global_entity_id string, country_code string,
        supplier_id string, supplier_name string,
        warehouse_id string, created_by string, order_status string, cancel_reason string,
        order_received_on_time int, create_date date,
        fulfilled_localtime_at timestamp_ntz, updated_at timestamp_ntz,
        products_purchased array<struct<
            sku string, created_localtime_at timestamp_ntz, demanded_qty int,
            receiving array<struct<received_qty int>>>>""",
    "store_transfers": """
        transfer_id bigint, global_entity_id string,
        src_warehouse_id string, dest_warehouse_id string,
        status_history array<struct<status string, modified_at timestamp_ntz>>,
        products array<struct<sku string, quantity int>>""",
    "sku_store_months": f"""
        sku string, global_entity_id string, warehouse_id string, stock_month date,
        supplier_id string, is_dark_store boolean, is_listed boolean, sku_age int,
        sku_efficiency string, avg_qty_sold double, sold_items int, gpv_eur {_MONEY_TYPE},
        new_availability double, available_weight double, total_weight double,
        forecast_qty double, stock_value_eur {_MONEY_TYPE}, cogs_monthly_eur {_MONEY_TYPE},
        retail_revenue_eur {_MONEY_TYPE}, retail_revenue_lc {_MONEY_TYPE}, is_sales_considered int,
        wac_eur {_MONEY_TYPE}, wac_lc {_MONEY_TYPE},
        stock_moves array<struct<reason string, movement_qty int>>""",
    "rebate_lines": f"""
        sku string, global_entity_id string, country_code string, supplier_id string,
        rebate_month date, trading_term_name string, trading_term_type string,
        calc_gross_delivered {_MONEY_TYPE}, calc_gross_return {_MONEY_TYPE},
        calc_net_delivered {_MONEY_TYPE}, calc_net_return {_MONEY_TYPE}, rebate {_MONEY_TYPE}""",
    "price_benchmarks": f"""
        sku string, global_entity_id string, stamp_week date,
        median_bp_index double, sku_gpv_eur {_MONEY_TYPE}""",
    "supplier_accounts": """
        account_id string, parent_account_id string, global_entity_id string, supplier_id string,
        global_supplier_id string, supplier_name string, payment_term string""",
    "catalog_products": """
        sku string, global_entity_id string, product_name string, pim_product_id bigint,
        brand_name string, chain_product_created_at_utc timestamp_ntz,
        vendor_products array<struct<
            warehouse_id string, platform_vendor_id string,
            categories array<struct<
                category_level int,
                category_details array<struct<
                    category_name_local string, is_primary_category boolean>>>>>>,
        master_categories array<struct<
            master_category_names struct<
                level_one string, level_two string, level_three string>>>""",
    "pim_products": """
        product_id bigint, brand_name string, brand_owner_name string,
        product_updated_at timestamp_ntz""",
    "product_suppliers": """
        sku string, global_entity_id string,
        suppliers array<struct<
            supplier_id bigint, is_supplier_deleted boolean, supplier_updated_at timestamp_ntz,
            warehouses array<struct<warehouse_id string, is_preferred_supplier boolean>>>>,
        replenishment array<struct<warehouse_id string, dc_warehouse_id string>>""",
    "warehouses": """
        warehouse_id string, global_entity_id string, country_code string, country_name string,
        is_distribution_center boolean, is_central_site boolean,
        platform_vendors array<struct<
            platform_vendor_id string, migrated_at_utc timestamp_ntz>>""",
    "dc_cost_sheet": """
        cost_period string, country string, cost_local_currency string, cost_euro string""",
}
