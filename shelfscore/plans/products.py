"""Build the product master from the master data and purchasing sources."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from shelfscore.columns import PRODUCT_KEY
from shelfscore.functions.dates import DateRange
from shelfscore.operators import catalog, hierarchy, products, sourcing
from shelfscore.operators.relational import estimate_num_partitions
from shelfscore.session import memoize, run_concurrently
from shelfscore.settings import Settings
from shelfscore.sources.raw import RawTables
from shelfscore.sources.scratch import stage

# Number of closed months of purchases and transfers used to assign suppliers.
EVIDENCE_MONTHS = 24

# Target number of listings and routes per task. Spark would size tasks by shuffle bytes, but these
# rows are small in the shuffle and are then enriched and sorted several times.
CANDIDATES_PER_TASK = 100_000


class ProductPlan:
    """Builds the product master and its intermediate tables.

    `accounts` and `master` are computed once. Assign a stored table to `master` to use it instead.
    """

    def __init__(self, raw: RawTables, settings: Settings) -> None:
        self.raw = raw
        self.settings = settings
        self.window = DateRange.closed_months(settings.run_date, EVIDENCE_MONTHS)
        self._lookup = memoize(lambda: products.ProductLookup(self.master))
        self._accounts = memoize(
            lambda: hierarchy.resolve_root_accounts(raw.read("supplier_accounts"))
        )
        self._receipts = memoize(self._stage_receipts)

    def serves(self, settings: Settings) -> bool:
        """Return whether this master contains every row of the one `settings` would produce."""
        return (
            self.settings.market_pattern in (None, settings.market_pattern)
            and self.window
            == DateRange.closed_months(settings.run_date, EVIDENCE_MONTHS)
            and self.settings.placeholder_suppliers == settings.placeholder_suppliers
        )

    @property
    def accounts(self) -> DataFrame:
        """Supplier accounts with their resolved root account."""
        return self._accounts()

    def supplier_hierarchy(self) -> DataFrame:
        return hierarchy.supplier_hierarchy(self.accounts)

    def listings(self) -> DataFrame:
        """Return enriched listings for all markets, since a SKU's attributes are shared across them."""
        return catalog.enrich_listings(
            self.raw.read_all("catalog_products"), self.raw.read_all("pim_products")
        )

    def preferred_suppliers(self) -> DataFrame:
        return catalog.preferred_suppliers(self.raw.read("product_suppliers"))

    def receipt_lines(self) -> DataFrame:
        return sourcing.receipt_lines(
            self.raw.read("purchase_orders", self.window), self.window
        )

    def latest_transfers(self) -> DataFrame:
        transfers = self.raw.read("store_transfers")
        return sourcing.latest_transfers(transfers, self._warehouses(), self.window)

    def supplier_routes(self) -> DataFrame:
        receipts, transfers = run_concurrently(
            self.raw.spark,
            self._receipts,
            lambda: stage(self.latest_transfers(), "transfers"),
        )
        return sourcing.supplier_routes(receipts, transfers, self._warehouses())

    def catalog_supplier_map(self) -> DataFrame:
        listings = self.raw.selected(self.listings())
        preferred = self.preferred_suppliers()
        latest_preferred = catalog.get_latest_preferred_suppliers(
            preferred, listings, self.accounts
        )
        return catalog.catalog_supplier_map(listings, preferred, latest_preferred)

    def fallback_suppliers(self) -> DataFrame:
        listings = catalog.catalog_listings(self.raw.read("catalog_products"))
        latest_preferred = catalog.get_latest_preferred_suppliers(
            self.preferred_suppliers(), listings, self.accounts
        )
        return sourcing.fallback_suppliers(
            self._receipts(), self._warehouses(), latest_preferred
        )

    @cached_property
    def master(self) -> DataFrame:
        """The product master without the parent supplier flag, which no fact table needs."""
        accounts, all_listings, preferred, routes = run_concurrently(
            self.raw.spark,
            lambda: self.accounts,
            lambda: stage(self.listings(), "listings"),
            lambda: stage(self.preferred_suppliers(), "preferred"),
            lambda: stage(self.supplier_routes(), "routes"),
        )
        listings = self.raw.selected(all_listings)
        latest_preferred = catalog.get_latest_preferred_suppliers(
            preferred, listings, accounts
        )
        num_partitions = estimate_num_partitions(
            self.raw.spark, listings.count() + routes.count(), CANDIDATES_PER_TASK
        )
        assigned_df = products.assign_suppliers(
            routes,
            sourcing.fallback_suppliers(
                self._receipts(), self._warehouses(), latest_preferred
            ),
            catalog.catalog_supplier_map(listings, preferred, latest_preferred),
            num_partitions,
        )
        supplier_directory = hierarchy.build_supplier_directory(accounts)
        enriched_df = products.enrich_products(
            assigned_df, all_listings, supplier_directory
        )
        # The data is already partitioned this way, unless enrichment required a shuffle.
        return enriched_df.repartition(num_partitions, *PRODUCT_KEY)

    @property
    def lookup(self) -> products.ProductLookup:
        """The product master prepared for joins, shared by facts that are built concurrently."""
        return self._lookup()

    def product_master(self) -> DataFrame:
        return products.with_parent_flag(
            self.lookup.products.drop("is_parent_supplier")
        )

    def _stage_receipts(self) -> DataFrame:
        receipts = sourcing.filter_attributable_receipts(
            self.receipt_lines(), self.settings.placeholder_suppliers
        )
        return stage(receipts.drop("supplier_name"), "receipts")

    def _warehouses(self) -> DataFrame:
        return self.raw.read_all("warehouses")
