"""Main entry point for building and publishing scorecard tables."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfscore.columns import SCORECARD_KEY, MARKET_COL
from shelfscore.plans.classic import ClassicPlan
from shelfscore.plans.facts import FactPlan
from shelfscore.plans.metrics import MetricPlan
from shelfscore.plans.products import ProductPlan
from shelfscore.plans.ratings import RatingPlan
from shelfscore.settings import DEFAULT_SETTINGS, Settings
from shelfscore.sources.raw import RawTables
from shelfscore.sources.scratch import create_scratch_folder
from shelfscore.sources.tables import PERIOD_PAGE_ROWS, StoredTable


class MissingMarketsError(ValueError):
    """Raised when an upstream table is missing markets that the job was asked to process."""


class Scorecard:
    """Builds each layer of the scorecard from the raw tables in `data_dir`.

    Tables are computed lazily. The product master is built at most once per instance, so reuse
    one instance for all the tables you need.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
        products: ProductPlan | None = None,
    ) -> None:
        if settings.output_dir is None:
            settings = replace(
                settings, output_dir=create_scratch_folder(spark, "output")
            )
        self.spark = spark
        self.settings = settings
        self.raw = RawTables(spark, data_dir, settings.market_pattern)
        self.products = products or ProductPlan(self.raw, settings)
        self.facts = FactPlan(self.raw, settings, self.products)
        self.metrics = MetricPlan(self.facts)
        self.ratings = RatingPlan(self.metrics)
        self.classic = ClassicPlan(self.facts)

    def varied(self, **overrides: object) -> Scorecard:
        """Return a scorecard with the given settings overridden and the same output directory.

        The product master is reused if it already has every row that the new settings require.
        """
        settings = replace(self.settings, **overrides)
        products = self.products if self.products.serves(settings) else None
        return Scorecard(self.spark, self.raw.folder, settings, products)

    def use_stored_master(self) -> None:
        """Use the published product master, which must contain every selected market."""
        master_table = self.table("product_master")
        if missing_markets := sorted(
            set(self.raw.markets()) - master_table.partitions()
        ):
            raise MissingMarketsError(
                f"{master_table.path} has no products for {', '.join(missing_markets)}"
            )
        self.products.master = master_table.read(self.raw.selects)

    def table(
        self,
        name: str,
        partition_by: str | Sequence[str] = (),
        key: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> StoredTable:
        """Return a handle to the table `name` in the output directory."""
        return StoredTable(
            self.spark, self.settings.output_dir, name, partition_by, key, sort_by
        )

    def market_table(
        self, name: str, rows: DataFrame, key: Sequence[str] = ()
    ) -> StoredTable:
        """Return the table `name`, partitioned by market.

        If `rows` has the scorecard key columns, the table is also sorted by period. Dashboards
        filter on one market and period, so they can skip most of the data. Within a period, keys
        with identical values stay adjacent and compress well.
        """
        has_scorecard_key = set(SCORECARD_KEY) <= set(rows.columns)
        table = self.table(
            name, MARKET_COL, key, ("time_period",) if has_scorecard_key else ()
        )
        table.page_rows = PERIOD_PAGE_ROWS
        return table

    def stored(self, name: str) -> DataFrame:
        """Read a published table, filtered to the selected markets."""
        return self.table(name).read(
            lambda market, *subpartitions: self.raw.selects(market)
        )

    def publish(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str] = (),
        run: str | None = None,
    ) -> DataFrame:
        """Overwrite the selected markets' partitions of table `name` with `rows` and read them back."""
        table = self.market_table(name, rows, key)
        if self.settings.market_pattern is None:
            table.replace(rows, {"run": run})
        else:
            table.replace_partitions(
                self.raw.selected(rows), self.raw.selects, {"run": run}
            )
        return table.read(self.raw.selects)

    def publish_comparison(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a cross-market comparison table and read it back.

        Its rows depend on which markets are compared, so each market pattern gets its own table.
        """
        if (pattern := self.settings.market_pattern) is not None:
            name = f"{name}-{hashlib.sha256(pattern.encode()).hexdigest()[:8]}"
        table = self.table(name)
        table.replace(rows)
        return table.read()
