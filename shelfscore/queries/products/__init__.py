"""Supplier and product queries: the supplier hierarchy, the product master and its inputs."""

from pyspark.sql import DataFrame, SparkSession

from shelfscore.operators import branches, catalog, hierarchy, sourcing, unrooted
from shelfscore.plans.scorecard import Scorecard
from shelfscore.settings import DEFAULT_SETTINGS, Settings


def supplier_hierarchy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish every supplier account with its parent, its principal and its account family."""
    scorecard = Scorecard(spark, data_dir, settings)
    return scorecard.publish(
        "supplier_hierarchy", scorecard.products.supplier_hierarchy()
    )


def family_members(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return account families with one row per member, which scales to families of any size."""
    scorecard = Scorecard(spark, data_dir, settings)
    return hierarchy.family_members(scorecard.products.accounts)


def unrooted_accounts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the accounts dropped from the hierarchy, with the cause and the link to fix."""
    scorecard = Scorecard(spark, data_dir, settings)
    all_accounts_df = scorecard.raw.read_all("supplier_accounts")
    selected_df = scorecard.raw.selected(all_accounts_df)
    unrooted_df = unrooted.unrooted_accounts(
        selected_df, scorecard.products.accounts, all_accounts_df
    )
    return scorecard.publish("unrooted_accounts", unrooted_df)


def account_branches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish each account's depth and the range of positions covered by its subtree."""
    scorecard = Scorecard(spark, data_dir, settings)
    return scorecard.publish(
        "account_branches", branches.label_subtree_ranges(scorecard.products.accounts)
    )


def category_tree(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the cleaned master category paths with a top-level category added."""
    scorecard = Scorecard(spark, data_dir, settings)
    return catalog.category_tree(scorecard.raw.read("catalog_products"))


def catalog_listings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest catalog record for each SKU and warehouse."""
    scorecard = Scorecard(spark, data_dir, settings)
    return catalog.catalog_listings(scorecard.raw.read("catalog_products"))


def brand_owners(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Look up each catalog product's brand owner by product id, falling back to brand name."""
    scorecard = Scorecard(spark, data_dir, settings)
    return catalog.brand_owners(
        scorecard.raw.read("catalog_products"), scorecard.raw.read_all("pim_products")
    )


def front_facing_categories(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the most common storefront categories for each SKU."""
    scorecard = Scorecard(spark, data_dir, settings)
    return catalog.front_facing_categories(scorecard.raw.read("catalog_products"))


def preferred_suppliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a single preferred supplier for each SKU and warehouse."""
    return Scorecard(spark, data_dir, settings).products.preferred_suppliers()


def catalog_supplier_map(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the supplier, brand and categories of each listing, using catalog data only."""
    return Scorecard(spark, data_dir, settings).products.catalog_supplier_map()


def po_receipts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return received quantities per purchase order line for the last 24 closed months."""
    scorecard = Scorecard(spark, data_dir, settings)
    return sourcing.po_receipts(scorecard.products.receipt_lines())


def latest_transfers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest distribution center and other transfer source per SKU and warehouse."""
    return Scorecard(spark, data_dir, settings).products.latest_transfers()


def supplier_routes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the supplier for each direct, central or store-to-store route of a SKU."""
    return Scorecard(spark, data_dir, settings).products.supplier_routes()


def fallback_suppliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return suppliers from local purchases for SKUs with no matching route."""
    return Scorecard(spark, data_dir, settings).products.fallback_suppliers()


def product_master(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish one supplier, principal, brand and category set per SKU and warehouse."""
    scorecard = Scorecard(spark, data_dir, settings)
    return scorecard.publish("product_master", scorecard.products.product_master())
