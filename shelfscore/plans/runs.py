"""End-to-end pipeline runs that persist every layer and can resume after an interruption."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from shelfscore.columns import SCORECARD_KEY, MARKET_COL, PRODUCT_WAREHOUSE_KEY
from shelfscore.operators import classic
from shelfscore.operators.relational import aggregate, union_all
from shelfscore.operators.rollup import roll_up_together
from shelfscore.plans import derived
from shelfscore.plans.facts import FACT_TABLES
from shelfscore.plans.loads import get_fact_table, reload_look_back
from shelfscore.plans.scorecard import Scorecard
from shelfscore.session import memoize, run_concurrently, tuned_session

log = logging.getLogger(__name__)

DAILY_TABLES = (
    "supplier_hierarchy",
    "product_master",
    *FACT_TABLES,
    *derived.TABLE_DEPENDENCIES,
)

_TABLE_KEYS = {
    **{name: layout.key for name, layout in FACT_TABLES.items()},
    **derived.TABLE_KEYS,
    "supplier_hierarchy": ("account_id",),
    "product_master": PRODUCT_WAREHOUSE_KEY,
    "operations_by_creator": (*SCORECARD_KEY, "created_by"),
}

TableBuilder = Callable[[], DataFrame]


def get_unique_key(table_name: str) -> tuple[str, ...]:
    """Return the unique key columns of a published table, or an empty tuple if it has none."""
    return _TABLE_KEYS.get(table_name, SCORECARD_KEY)


class PipelineRun:
    """Publishes tables under one run ID, skipping any that are already tagged with that ID.

    Downstream steps read the published table, never its query plan, so a resumed run sees exactly
    the same input as an uninterrupted one. Every unique key is validated before publishing.
    A run reads and writes only the selected markets; rows of other markets are left unchanged.
    """

    def __init__(self, scorecard: Scorecard, look_back_days: int | None = None) -> None:
        self.card = scorecard
        self.look_back_days = look_back_days
        self.id = scorecard.settings.fingerprint(scorecard.raw.folder, look_back_days)
        self.tables: dict[str, DataFrame] = {}

    def has_finished(self, name: str) -> bool:
        return self.card.table(name).mark("run") == self.id

    def store(self, name: str, builder: TableBuilder) -> DataFrame:
        """Return the table `name`, building and publishing it unless this run already has."""
        if self.has_finished(name):
            self.tables[name] = self.card.stored(name)
        else:
            log.info("building %s", name)
            self.tables[name] = self.card.publish(
                name, builder(), get_unique_key(name), self.id
            )
        return self.tables[name]

    def store_all(self, builders: Mapping[str, TableBuilder]) -> list[DataFrame]:
        """Call `store` concurrently for tables that do not depend on each other."""
        return run_concurrently(
            self.card.spark, *(partial(self.store, *item) for item in builders.items())
        )

    def store_fact(self, name: str) -> None:
        """Reload the look-back window of the fact table `name`, and full history for new markets."""
        if not self.has_finished(name):
            scorecard, metadata = self.card, {"run": self.id}
            table = get_fact_table(scorecard, name, checked=True)
            builder = partial(scorecard.facts.build, name)
            reload_look_back(scorecard, table, builder, self.look_back_days, metadata)

    def store_facts(self) -> None:
        """Publish the product master, then the order lines and nine monthly facts that depend on it."""
        scorecard = self.card
        scorecard.products.master = self.store(
            "product_master", scorecard.products.product_master
        )
        with tuned_session(scorecard.spark), scorecard.facts.sharing_lines():
            run_concurrently(
                scorecard.spark,
                *(partial(self.store_fact, name) for name in FACT_TABLES),
            )


def run_daily(scorecard: Scorecard, look_back_days: int | None = None) -> None:
    """Publish the 29 daily tables, from the supplier hierarchy to the supplier master.

    With `look_back_days`, a market's existing facts are reloaded only for the months in that
    window. Downstream tables are rebuilt wherever the facts have changed, so repeating the same
    run after a backfill refreshes only the affected tables.
    """
    run = PipelineRun(scorecard, look_back_days)
    scorecard.raw.check()

    def store_scorecard() -> None:
        run.store_facts()
        derived.DerivedTables(scorecard).rebuild()

    # The hierarchy's arrays grow quadratically with supplier group size, so no other table waits on it.
    store_hierarchy = partial(
        run.store, "supplier_hierarchy", scorecard.products.supplier_hierarchy
    )
    run_concurrently(scorecard.spark, store_hierarchy, store_scorecard)


def row_counts(scorecard: Scorecard) -> DataFrame:
    """Count the stored rows of each daily table per selected market."""
    combined_df = union_all(
        scorecard.stored(name).selectExpr(f"'{name}' AS table_name", MARKET_COL)
        for name in DAILY_TABLES
    )
    return aggregate(combined_df, ["table_name", MARKET_COL], "count(*) AS row_count")


def run_classic(scorecard: Scorecard) -> PipelineRun:
    """Publish the classic scorecard tables, ending with `score_overview`."""
    run = PipelineRun(scorecard)
    plan = scorecard.classic
    passthrough_tables = (
        "weighted_availability",
        "mover_classes",
        "compliance_fill_rate",
    )
    table_names = (
        "commercial_summary",
        *passthrough_tables,
        "price_index_metrics",
        "days_payable_metrics",
    )
    get_definitions = memoize(
        lambda: dict(zip(table_names, plan.define_all(table_names)))
    )
    get_rollup = memoize(
        lambda: roll_up_together(plan.scope, list(get_definitions().values()))
    )

    def extract_table(name: str) -> DataFrame:
        return get_definitions()[name].rows_of(get_rollup())

    def build_summary() -> DataFrame:
        return classic.commercial_summary(
            extract_table("commercial_summary"), plan.market_totals()
        )

    def build_scores() -> DataFrame:
        return classic.fixed_threshold_scores(
            get_rollup().filter(get_definitions()[table_names[0]].flag)
        )

    summary_df, *_ = run.store_all(
        {
            "commercial_summary": build_summary,
            "operations_by_creator": plan.operations_by_creator,
            **{name: partial(extract_table, name) for name in passthrough_tables},
        }
    )
    build_segments = partial(
        classic.basket_led_segmentation, summary_df, scorecard.settings
    )
    scores_df, segments_df = run.store_all(
        {
            "fixed_threshold_scores": build_scores,
            "basket_led_segmentation": build_segments,
        }
    )
    run.store(
        "score_overview",
        lambda: classic.score_overview(scores_df, segments_df, get_rollup()),
    )
    return run
