"""Catalogue transformations for SKU listings, brands, categories and preferred suppliers."""

from pyspark.sql import DataFrame

from shelfscore.columns import (
    CATEGORY_LEVELS,
    PRODUCT_ATTRIBUTES,
    FRONT_FACING_LEVELS,
    MARKET_COL,
    PRODUCT_WAREHOUSE_KEY,
    PRODUCT_KEY,
    SUPPLIER_KEY,
    UNKNOWN,
)
from shelfscore.functions.categories import normalize_category_levels
from shelfscore.functions.text import (
    brand_key,
    clean_brand,
    fill_unknown,
    coalesce_unknown,
)
from shelfscore.operators.relational import (
    aggregate,
    get_first_per_group,
    lookup,
    lookup_without_broadcast,
)

# Sentinel for missing dates, so that undated records rank as older than any dated record.
DEFAULT_DATE = "DATE'1999-01-01'"

_RAW_LEVEL_COLUMNS = tuple(f"raw_{level}" for level in CATEGORY_LEVELS)
_RAW_LEVEL_EXPRS = tuple(
    f"category.{level} AS raw_{level}" for level in CATEGORY_LEVELS
)


def category_tree(catalog_df: DataFrame) -> DataFrame:
    """Return each raw category path with its normalised levels and distinct SKU count."""
    sku_categories_df = catalog_df.selectExpr(
        *PRODUCT_KEY,
        "explode_outer(master_categories.master_category_names) AS category",
    )
    paths_df = aggregate(
        sku_categories_df,
        _RAW_LEVEL_EXPRS,
        f"count(DISTINCT {MARKET_COL}, sku) AS sku_count",
    )
    return paths_df.selectExpr(
        *_RAW_LEVEL_COLUMNS,
        *normalize_category_levels(*_RAW_LEVEL_COLUMNS),
        "sku_count",
    )


def catalog_listings(catalog_df: DataFrame) -> DataFrame:
    """Return the latest catalogue version for each SKU and warehouse."""
    return _get_latest_per_warehouse(_clean_catalog_versions(catalog_df))


def _clean_catalog_versions(catalog_df: DataFrame) -> DataFrame:
    """Clean the brand and categories of each catalogue version and extract its `warehouse_ids`.

    The first category in sort order is selected without exploding the array, which avoids a cross
    product of warehouses and categories.
    """
    sort_fields = ", ".join(
        f"c.{level} IS NULL, c.{level} AS {level}" for level in CATEGORY_LEVELS
    )
    paths_expr = f"transform(master_categories.master_category_names, c -> struct({sort_fields}))"
    versions_df = catalog_df.selectExpr(
        *PRODUCT_KEY,
        "pim_product_id",
        "product_name",
        "brand_name AS raw_brand_name",
        "chain_product_created_at_utc AS created_at",
        f"array_min({paths_expr}) AS category",
        "vendor_products.warehouse_id AS warehouse_ids",
    )
    return versions_df.selectExpr("* EXCEPT (category)", *_RAW_LEVEL_EXPRS).selectExpr(
        "*",
        f"{clean_brand('raw_brand_name')} AS brand_name",
        *normalize_category_levels(*_RAW_LEVEL_COLUMNS),
        f"coalesce(cast(created_at AS date), {DEFAULT_DATE}) AS updated_at",
    )


def _get_latest_per_warehouse(versions_df: DataFrame) -> DataFrame:
    """Deduplicate to the latest version for each SKU and warehouse.

    Repartitions by SKU before exploding the warehouses, so the exploded rows are not shuffled.
    """
    explode_expr = "explode(warehouse_ids) AS warehouse_id"
    candidates_df = (
        versions_df.repartition(*PRODUCT_KEY)
        .selectExpr("*", explode_expr)
        .filter("warehouse_id <> ''")
    )
    tie_breakers = (
        *_RAW_LEVEL_COLUMNS,
        "raw_brand_name",
        "pim_product_id",
        "product_name",
    )
    order_by = ", ".join(
        f"{column} NULLS LAST" for column in ("created_at DESC", *tie_breakers)
    )
    attribute_cols = versions_df.drop(
        *PRODUCT_KEY, "created_at", "warehouse_ids", *_RAW_LEVEL_COLUMNS
    ).columns
    return get_first_per_group(
        candidates_df, PRODUCT_WAREHOUSE_KEY, order_by
    ).selectExpr(*PRODUCT_WAREHOUSE_KEY, *attribute_cols)


def with_brand_owner(products_df: DataFrame, pim_df: DataFrame) -> DataFrame:
    """Add the brand owner, matching on `pim_product_id` and then on normalised `raw_brand_name`."""
    owner_expr = clean_brand("brand_owner_name")
    owners_by_id_df = aggregate(
        pim_df, ["product_id AS pim_product_id"], f"max({owner_expr}) AS owner_by_id"
    )
    valid_pim_df = pim_df.filter(
        "brand_name IS NOT NULL AND brand_owner_name IS NOT NULL"
    )
    owners_by_brand_df = get_first_per_group(
        valid_pim_df.selectExpr("*", f"{brand_key('brand_name')} AS brand_key"),
        ["brand_key"],
        "product_updated_at DESC NULLS LAST, brand_owner_name",
    ).selectExpr("brand_key", f"{owner_expr} AS owner_by_brand")
    keyed_df = products_df.selectExpr(
        "*", f"{brand_key('raw_brand_name')} AS brand_key"
    )
    return lookup(
        lookup(keyed_df, owners_by_id_df, ["pim_product_id"]),
        owners_by_brand_df,
        ["brand_key"],
    ).selectExpr(
        "* EXCEPT (owner_by_id, owner_by_brand)",
        f"coalesce(owner_by_id, owner_by_brand, '{UNKNOWN}') AS brand_owner_name",
        """CASE WHEN owner_by_id IS NOT NULL THEN 'id'
                WHEN owner_by_brand IS NOT NULL THEN 'brand' ELSE 'none' END AS matched_by""",
    )


def brand_owners(catalog_df: DataFrame, pim_df: DataFrame) -> DataFrame:
    """Resolve the brand owner for each distinct product ID and raw brand name in the catalogue."""
    products_df = catalog_df.selectExpr(
        "pim_product_id", "brand_name AS raw_brand_name"
    ).distinct()
    return with_brand_owner(products_df, pim_df)


def front_facing_categories(catalog_df: DataFrame) -> DataFrame:
    """Return each SKU's most common primary category across storefronts, at levels one and two."""
    primary_categories_df = (
        catalog_df.selectExpr(*PRODUCT_KEY, "inline(vendor_products)")
        .selectExpr(*PRODUCT_KEY, "platform_vendor_id", "inline(categories)")
        .filter("category_level IN (1, 2)")
        .selectExpr(
            *PRODUCT_KEY,
            "platform_vendor_id",
            "category_level",
            "inline(category_details)",
        )
        .filter("is_primary_category")
    )
    # Negate the count so that min() picks the most common category, breaking ties by name.
    category_counts_df = aggregate(
        primary_categories_df,
        [*PRODUCT_KEY, "category_level", "category_name_local AS name"],
        "-count(DISTINCT platform_vendor_id) AS standing",
    )
    top_categories_df = aggregate(
        category_counts_df,
        PRODUCT_KEY,
        "min(struct(standing, name)) FILTER (WHERE category_level = 1) AS one",
        "min(struct(standing, name)) FILTER (WHERE category_level = 2) AS two",
    )
    return top_categories_df.selectExpr(
        *PRODUCT_KEY,
        f"{coalesce_unknown('one.name')} AS front_facing_level_one",
        f"{coalesce_unknown('two.name')} AS front_facing_level_two",
        "coalesce(-one.standing, 0) AS support_one",
        "coalesce(-two.standing, 0) AS support_two",
    )


def enrich_listings(catalog_df: DataFrame, pim_df: DataFrame) -> DataFrame:
    """Enrich catalogue listings with their brand owner and front-facing categories."""
    with_owner_df = with_brand_owner(_clean_catalog_versions(catalog_df), pim_df)
    enriched_df = lookup(
        with_owner_df, front_facing_categories(catalog_df), PRODUCT_KEY
    )
    return _get_latest_per_warehouse(enriched_df).selectExpr(
        *PRODUCT_WAREHOUSE_KEY,
        "brand_owner_name",
        "brand_name",
        *CATEGORY_LEVELS,
        *fill_unknown(*FRONT_FACING_LEVELS),
        "level_zero",
        "updated_at",
    )


def preferred_suppliers(product_suppliers_df: DataFrame) -> DataFrame:
    """Select one preferred supplier for each SKU and warehouse.

    Offers at a distribution centre (DC) are reassigned to the stores it replenishes.
    """
    offers_df = (
        product_suppliers_df.selectExpr(*PRODUCT_KEY, "inline(suppliers)")
        .filter("NOT is_supplier_deleted AND supplier_id IS NOT NULL")
        .selectExpr(
            *PRODUCT_KEY, "supplier_id", "supplier_updated_at", "inline(warehouses)"
        )
        .filter("warehouse_id IS NOT NULL")
    )
    dc_to_store_df = (
        product_suppliers_df.selectExpr(*PRODUCT_KEY, "inline(replenishment)")
        .filter("warehouse_id IS NOT NULL AND dc_warehouse_id IS NOT NULL")
        .selectExpr(
            *PRODUCT_KEY, "dc_warehouse_id AS warehouse_id", "warehouse_id AS store_id"
        )
        .distinct()
    )
    resolved_offers_df = lookup_without_broadcast(
        offers_df, dc_to_store_df, PRODUCT_WAREHOUSE_KEY
    ).selectExpr(
        "* EXCEPT (warehouse_id, store_id)",
        "if(store_id IS NULL, '', warehouse_id) AS dc_warehouse_id",
        "coalesce(store_id, warehouse_id) AS warehouse_id",
    )
    order_by = """is_preferred_supplier DESC NULLS LAST, supplier_updated_at DESC NULLS LAST,
               supplier_id, dc_warehouse_id"""
    return get_first_per_group(
        resolved_offers_df, PRODUCT_WAREHOUSE_KEY, order_by
    ).selectExpr(
        *PRODUCT_WAREHOUSE_KEY,
        "cast(supplier_id AS string) AS supplier_id",
        "dc_warehouse_id",
        "is_preferred_supplier",
        "cast(supplier_updated_at AS date) AS updated_at",
    )


def get_latest_preferred_suppliers(
    preferred_df: DataFrame, listings_df: DataFrame, accounts_df: DataFrame
) -> DataFrame:
    """Return the latest preferred supplier with a rooted account for each market and SKU."""
    matched_df = lookup(
        preferred_df, accounts_df.selectExpr(*SUPPLIER_KEY), SUPPLIER_KEY, "left_semi"
    )
    listing_dates_df = listings_df.selectExpr(
        *PRODUCT_WAREHOUSE_KEY, "updated_at AS listed_at"
    )
    candidates_df = lookup_without_broadcast(
        matched_df, listing_dates_df, PRODUCT_WAREHOUSE_KEY
    )
    order_by = f"coalesce(updated_at, listed_at, {DEFAULT_DATE}) DESC, cast(supplier_id AS bigint) DESC"
    return get_first_per_group(candidates_df, PRODUCT_KEY, order_by).selectExpr(
        *PRODUCT_KEY, "supplier_id AS best_supplier_id"
    )


def catalog_supplier_map(
    listings_df: DataFrame, preferred_df: DataFrame, sku_suppliers_df: DataFrame
) -> DataFrame:
    """Map each enriched listing to its warehouse's supplier, falling back to the SKU-level one."""
    warehouse_suppliers_df = preferred_df.selectExpr(
        *PRODUCT_WAREHOUSE_KEY, "supplier_id AS local_supplier_id"
    )
    return lookup(
        lookup_without_broadcast(
            listings_df, warehouse_suppliers_df, PRODUCT_WAREHOUSE_KEY
        ),
        sku_suppliers_df,
        PRODUCT_KEY,
    ).selectExpr(
        *PRODUCT_WAREHOUSE_KEY,
        f"coalesce(local_supplier_id, best_supplier_id, '{UNKNOWN}') AS supplier_id",
        """CASE WHEN local_supplier_id IS NOT NULL THEN 'warehouse'
                WHEN best_supplier_id IS NOT NULL THEN 'sku' ELSE 'none' END AS supplier_source""",
        *PRODUCT_ATTRIBUTES,
        "level_zero",
        "updated_at",
    )
