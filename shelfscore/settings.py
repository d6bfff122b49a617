"""Run configuration: the run date, market selection and the retailer's business rules."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import date

# Target gross basket discount per market, as a share of gross sales.
DISCOUNT_TARGETS = {"KB_XA": 0.08, "KB_XB": 0.13, "ZP_XC": 0.04}

# Retail banner names, keyed by the first two characters of the market id.
BANNERS = {"KB": "Banner KB", "MV": "Banner MV", "RQ": "Banner RQ", "ZP": "Banner ZP"}


@dataclass(frozen=True)
class Settings:
    """Parameters for a single run. The library never reads the system clock.

    Attributes:
        run_date: The as-of date of the run; all date windows are derived from it.
        market_pattern: Regex matched anywhere in the market id; None selects all markets.
        country_pattern: Equivalent regex for the country code, used when loading tables by country.
        only_arrived_orders: Whether to exclude orders ingested after the run date, so that
            a backfill sees the orders that were available on that date.
        output_dir: Directory for published tables. If None, they are written to a new folder under
            `spark.checkpoint.dir` and deleted when the application exits.
        history_start: First month of the classic scorecard.
        min_sales_eur: Minimum sales in a period for a supplier to be rated.
        importance_cutoff: The importance score that a key or standard account must exceed.
        productivity_cutoff: The minimum productivity score for a key or niche account.
        placeholder_suppliers: Dummy supplier names that appear on purchase orders.
        planner_markets: Markets where only orders raised by a demand planner count toward
            supplier performance.
        discount_targets: Discount target per market.
        default_discount_target: Discount target for markets not in `discount_targets`.
        banners: Banner name per two-character market prefix.
        dc_cost_is_monthly_total: Whether the cost sheet holds monthly totals, to be allocated
            by quantity, rather than unit costs.
        like_for_like_years: Whether assortment and market counts also cut off the prior
            year-to-date at the run date's month. By default they cover the full prior year.
        attempt: Free-form label. Jobs skip work already completed with the same settings, so
            change the label to force a rerun after correcting source data.
    """

    run_date: date = date(2026, 4, 20)
    market_pattern: str | None = None
    country_pattern: str | None = None
    only_arrived_orders: bool = False
    output_dir: str | None = None
    history_start: date = date(2023, 7, 1)
    min_sales_eur: int = 1000
    importance_cutoff: int = 15
    productivity_cutoff: int = 40
    placeholder_suppliers: tuple[str, ...] = ("Test Vendor", "Own Depot", "House Fleet")
    planner_markets: tuple[str, ...] = ("KB_XA", "KB_XB")
    discount_targets: Mapping[str, float] = field(default_factory=DISCOUNT_TARGETS.copy)
    default_discount_target: float = 0.05
    banners: Mapping[str, str] = field(default_factory=BANNERS.copy)
    dc_cost_is_monthly_total: bool = False
    like_for_like_years: bool = False
    attempt: str = ""

    def fingerprint(self, *extra_values: object) -> str:
        """Return a short deterministic id for the settings (except `output_dir`) and `extra_values`."""
        params = {**asdict(self), "output_dir": None}
        payload = json.dumps([params, *extra_values], sort_keys=True, default=str)
        return f"{self.run_date}-{hashlib.sha256(payload.encode()).hexdigest()[:12]}"


DEFAULT_SETTINGS = Settings()
