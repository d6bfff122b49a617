"""Published tables derived from the facts, rebuilt incrementally when their inputs change.

Each table stores lineage metadata per market: a fingerprint of the input revisions and business
rules that produced its rows. Any later change to an input (a daily load, a backfill or a manual
fix) makes that market of the table stale. An interrupted rebuild needs no checkpoint, because the
unfinished markets are still stale on the next run.
"""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, inline, lit

from shelfscore.columns import SCORECARD_KEY, MARKET_COL, MARKET_PERIOD_KEY
from shelfscore.functions.text import quoted
from shelfscore.operators import master, scoring, segmentation, wide
from shelfscore.operators.relational import (
    is_broadcastable,
    unpack_structs,
    widen_money,
)
from shelfscore.operators.rollup import RollUp, roll_up_groups
from shelfscore.plans.facts import FactPlan
from shelfscore.plans.metrics import METRIC_TABLES, MetricPlan
from shelfscore.plans.ratings import MARGIN_TABLES, RATING_INPUTS, SCORED_TABLES
from shelfscore.plans.scorecard import Scorecard
from shelfscore.session import (
    concurrent_partition_writers,
    memoize,
    run_concurrently,
    tuned_session,
)
from shelfscore.sources.compact import COMPACT_MONEY_TYPE
from shelfscore.sources.folders import Folder
from shelfscore.sources.scratch import release_staged, stage
from shelfscore.sources.tables import SORTED_PAGE_ROWS

log = logging.getLogger(__name__)

# Upstream tables of each derived table, in topological order. Thresholds and scores are computed
# from the wide table, but depend on only some of the metric tables in it.
TABLE_DEPENDENCIES = {
    "financial_prev_year": ("financial_month_fact",),
    **{name: (name.replace("_metrics", "_month_fact"),) for name in METRIC_TABLES},
    "market_customers": ("order_lines",),
    "score_wide": (*METRIC_TABLES, "market_customers", "product_master"),
    "market_yoy": ("financial_metrics",),
    "scoring_params": MARGIN_TABLES,
    "supplier_scoring": (*SCORED_TABLES, "market_yoy", "scoring_params"),
    "supplier_segmentation": ("score_wide",),
    "supplier_master": ("score_wide", "supplier_scoring", "supplier_segmentation"),
}

TABLE_KEYS = dict.fromkeys(TABLE_DEPENDENCIES, SCORECARD_KEY) | {
    "market_customers": MARKET_PERIOD_KEY,
    "market_yoy": (MARKET_COL, "time_period"),
    "scoring_params": (MARKET_COL, "time_period"),
}

# Score columns in the range 0 to 100, and the data quality metrics collected per market on write.
HEADLINE_SCORES = ("total_score", "importance_score", "productivity_score")
SCORE_CHECKS = {
    "null_scores": "IS NULL",
    "scores_below_0": "< 0",
    "scores_above_100": "> 100",
}
QUALITY_METRICS = ("row_count", *SCORE_CHECKS)

# Key prefixes of the two metadata entries that a table stores for each market.
_LINEAGE_PREFIX = "origin of "
_QUALITY_METRICS_PREFIX = "figures of "

# Below this input size, rebalance by period, as each task would write less than one full page.
_SMALL_INPUT_BYTES = 16 << 20


@dataclass(frozen=True)
class RollUpSlice:
    """Roll-up output with money columns not yet widened; `in_order` if already sorted for writing."""

    rows: DataFrame
    in_order: bool = True


Markets = frozenset[str]
Build = Callable[[Markets], DataFrame | RollUpSlice]


class DerivedTables:
    """Maintains the `TABLE_DEPENDENCIES` tables in a scorecard's output for its selected markets."""

    def __init__(self, scorecard: Scorecard) -> None:
        self.card = scorecard
        # These settings only affect which data is loaded, which the fact revisions already reflect.
        load_defaults = {
            "market_pattern": None,
            "country_pattern": None,
            "only_arrived_orders": False,
        }
        self._rules = replace(scorecard.settings, attempt="", **load_defaults)

    def stale_markets(self, name: str) -> Markets:
        """Return the selected markets for which table `name` is out of date."""
        table = self.card.table(name)
        input_revisions = self._input_revisions(name)
        metadata = table.marks()
        table_revisions = table.revisions()
        return frozenset(
            market
            for market in filter(
                self.card.raw.selects, set(table_revisions).union(*input_revisions)
            )
            if metadata.get(_LINEAGE_PREFIX + market)
            != self._origin(market, [table_revisions, *input_revisions])
        )

    def rebuild(self) -> None:
        """Bring every table up to date with the stored facts and product master."""
        with tuned_session(self.card.spark):
            self._rebuild_metrics()
            self._rebuild_ratings()

    def figures(self, names: Sequence[str] = tuple(TABLE_DEPENDENCIES)) -> DataFrame:
        """Return the last recorded `QUALITY_METRICS` and a staleness flag per table and market.

        Only metadata is read. Score check counts are null for tables without score columns.
        """
        rows = []
        for name in names:
            metadata, stale = self.card.table(name).marks(), self.stale_markets(name)
            recorded = {
                k.removeprefix(_QUALITY_METRICS_PREFIX)
                for k in metadata
                if k.startswith(_QUALITY_METRICS_PREFIX)
            }
            for market in sorted(filter(self.card.raw.selects, recorded | stale)):
                row = {
                    "table_name": name,
                    MARKET_COL: market,
                    "is_stale": market in stale,
                }
                rows.append(
                    row
                    | json.loads(metadata.get(_QUALITY_METRICS_PREFIX + market, "{}"))
                )
        metric_fields = ", ".join(f"{metric} bigint" for metric in QUALITY_METRICS)
        schema = f"array<struct<table_name string, {MARKET_COL} string, {metric_fields}, is_stale boolean>>"
        rows_array = from_json(lit(json.dumps(rows)), schema)
        return self.card.spark.range(1).select(inline(rows_array))

    def _rebuild_metrics(self) -> None:
        """Rebuild the metric tables, sharing one roll-up among those with the same stale markets."""
        tables_by_markets = defaultdict(list)
        for name in METRIC_TABLES:
            tables_by_markets[self.stale_markets(name)].append(name)
        roll_ups = {
            m: memoize(partial(self._roll_up, m, names))
            for m, names in tables_by_markets.items()
        }

        def build_metric_table(name: str, markets: Markets) -> RollUpSlice:
            return RollUpSlice(unpack_structs(roll_ups[markets]().by_period(name)))

        def build_prev_year(markets: Markets) -> DataFrame:
            return self._metric_plan(markets, ["financial_prev_year"]).table(
                "financial_prev_year"
            )

        def build_market_customers(markets: Markets) -> DataFrame:
            return self._metric_plan(markets, ["market_customers"]).market_customers()

        def build_score_wide(markets: Markets) -> DataFrame | RollUpSlice:
            suppliers = self.card.products.lookup.suppliers()
            market_totals = self._read("market_customers", markets)
            if tables_by_markets.get(markets) == list(METRIC_TABLES):
                metrics = roll_ups[markets]().by_period(*METRIC_TABLES)
                # If the suppliers are too large to broadcast, the join shuffles and loses the sort order.
                return RollUpSlice(
                    wide.score_wide(metrics, suppliers, market_totals),
                    is_broadcastable(suppliers),
                )
            metrics = wide.merge_on_key(
                [self._read(name, markets) for name in METRIC_TABLES]
            )
            return widen_money(wide.score_wide(metrics, suppliers, market_totals))

        with concurrent_partition_writers(self.card.spark):
            self._refresh_all(
                financial_prev_year=build_prev_year,
                market_customers=build_market_customers,
                **{name: partial(build_metric_table, name) for name in METRIC_TABLES},
            )
            self._refresh("score_wide", build_score_wide)

    def _rebuild_ratings(self) -> None:
        """Rebuild the rating tables, staging the wide table's few rated rows once for all steps."""
        rated_cache: dict[Markets, Callable[[], DataFrame]] = {}

        def read_input(name: str, markets: Markets) -> DataFrame:
            if name != "score_wide":
                return self._read(name, markets)
            return rated_cache.setdefault(
                markets, memoize(partial(self._rated_totals, markets))
            )()

        def make_builder(operator: Callable[..., DataFrame], *tables: str) -> Build:
            return lambda markets: operator(
                *(read_input(t, markets) for t in tables), self._rules
            )

        build_ratios = make_builder(
            scoring.supplier_ratios, "score_wide", "scoring_params", "market_yoy"
        )
        self._refresh_all(
            market_yoy=make_builder(scoring.market_yoy, "financial_metrics"),
            scoring_params=make_builder(scoring.scoring_params, "score_wide"),
            supplier_segmentation=make_builder(
                segmentation.supplier_segmentation, "score_wide"
            ),
        )
        self._refresh(
            "supplier_scoring",
            lambda markets: scoring.supplier_scoring(build_ratios(markets)),
        )
        build_master = make_builder(
            master.supplier_master, *TABLE_DEPENDENCIES["supplier_master"]
        )
        self._refresh("supplier_master", build_master)
        release_staged(*(get_totals() for get_totals in rated_cache.values()))

    def _rated_totals(self, markets: Markets) -> DataFrame:
        rated_df = self._read("score_wide", markets).filter(scoring.IS_RATED_TOTAL)
        return stage(
            rated_df.select(
                *SCORECARD_KEY, "supplier_name", *dict.fromkeys(RATING_INPUTS)
            ),
            "totals",
        )

    def _refresh_all(self, **builders: Build) -> None:
        """Run `_refresh` concurrently for tables that do not depend on each other."""
        run_concurrently(
            self.card.spark, *(partial(self._refresh, *job) for job in builders.items())
        )

    def _refresh(self, name: str, build: Build) -> None:
        """Overwrite the stale market partitions of table `name` with the output of `build`."""
        input_revisions = self._input_revisions(name)
        markets = self.stale_markets(name)
        if not markets and self.card.table(name).version():
            return
        log.info("building %s for %s", name, ", ".join(sorted(markets)))
        df = build(markets)
        schema = None
        is_sorted = False
        if isinstance(roll_up_slice := df, RollUpSlice):
            df = widen_money(roll_up_slice.rows, but=COMPACT_MONEY_TYPE)
            schema = widen_money(df).schema
            is_sorted = roll_up_slice.in_order
        table = self.card.market_table(name, df, TABLE_KEYS[name])
        conditions = _get_quality_conditions(df)
        if table.sort_by and _is_small_input(df):
            df = df.hint("rebalance", MARKET_COL, *table.sort_by)
            table.page_rows = SORTED_PAGE_ROWS
        else:
            table.in_order = is_sorted
        indexed_markets = list(enumerate(sorted(markets)))
        metric_exprs = {
            f"{metric}_{i}": f"count_if({MARKET_COL} = {quoted(market)} AND ({condition}))"
            for i, market in indexed_markets
            for metric, condition in conditions.items()
        }
        if conditions.keys() & SCORE_CHECKS:
            load = table.write(df, metric_exprs, schema)
            metric_values = load.figures
        else:
            # Observing a write adds a copy of every row, and the file metadata already has row counts.
            load = table.write(df, read_as=schema)
            count_exprs = (f"{expr} AS {alias}" for alias, expr in metric_exprs.items())
            metric_values = table.rows_of(load).selectExpr(*count_exprs).first()
        metadata = {}
        for i, market in indexed_markets:
            market_metrics = {
                metric: metric_values[f"{metric}_{i}"] for metric in conditions
            }
            metadata[_QUALITY_METRICS_PREFIX + market] = json.dumps(market_metrics)
            metadata[_LINEAGE_PREFIX + market] = self._origin(
                market, [load.revisions(), *input_revisions]
            )
            _log_quality_metrics(name, market, market_metrics)
        table.publish(load, markets.__contains__, metadata)

    def _roll_up(self, markets: Markets, names: Sequence[str]) -> RollUp:
        plan = self._metric_plan(markets, names)
        return roll_up_groups(plan.scope, plan.define_all(names), compact=True)

    def _metric_plan(self, markets: Markets, names: Sequence[str]) -> MetricPlan:
        """Return a metric plan over the stored facts that the tables in `names` depend on."""
        fact_plan = FactPlan(self.card.raw, self.card.settings, self.card.products)
        fact_plan.stored = {
            fact: self._read(fact, markets)
            for name in names
            for fact in TABLE_DEPENDENCIES[name]
        }
        return MetricPlan(fact_plan)

    def _read(self, name: str, markets: Markets) -> DataFrame:
        return self.card.table(name).read(
            lambda market, *subpartitions: market in markets
        )

    def _input_revisions(self, name: str) -> list[dict[str, str]]:
        return [
            self.card.table(table).revisions() for table in TABLE_DEPENDENCIES[name]
        ]

    def _origin(self, market: str, revisions: Sequence[Mapping[str, str]]) -> str:
        return self._rules.fingerprint(
            [table_revisions.get(market) for table_revisions in revisions]
        )


def _is_small_input(rows: DataFrame) -> bool:
    paths = (unquote(path).rpartition("/") for path in rows.inputFiles())
    sizes = (
        Folder(rows.sparkSession, folder).size_of(name) for folder, _, name in paths
    )
    return all(total < _SMALL_INPUT_BYTES for total in accumulate(sizes))


def _get_quality_conditions(rows: DataFrame) -> dict[str, str]:
    """Map each quality metric that applies to `rows` to the SQL condition for the rows it counts."""
    scores = [column for column in HEADLINE_SCORES if column in rows.columns]
    violations = {
        check: " OR ".join(f"{s} {predicate}" for s in scores)
        for check, predicate in SCORE_CHECKS.items()
    }
    return {"row_count": "true", **(violations if scores else {})}


def _log_quality_metrics(name: str, market: str, metrics: Mapping[str, int]) -> None:
    # Null scores are expected in the supplier master, which includes suppliers too small to score.
    allowed_nonzero = (
        {"row_count", "null_scores"} if name == "supplier_master" else {"row_count"}
    )
    has_violations = any(
        count for metric, count in metrics.items() if metric not in allowed_nonzero
    )
    summary = ", ".join(f"{metric} {count}" for metric, count in metrics.items())
    log.log(
        logging.WARNING if has_violations else logging.INFO,
        "%s, %s: %s",
        name,
        market,
        summary,
    )
