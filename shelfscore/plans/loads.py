"""Incremental load jobs for stored tables: window loads, refreshes, backfills and appends."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from itertools import starmap

from pyspark.sql import DataFrame

from shelfscore.columns import MARKET_COL
from shelfscore.functions.dates import MONTHLY, QUARTERLY, YTD, DateRange
from shelfscore.functions.text import is_in, quoted
from shelfscore.operators.relational import union_all
from shelfscore.plans.facts import FACT_TABLES
from shelfscore.plans.scorecard import Scorecard
from shelfscore.sources.scratch import stage
from shelfscore.sources.tables import Watermarks, StoredTable

log = logging.getLogger(__name__)

LOOK_BACK_DAYS = 90
CHUNK_MONTHS = 3

PARTITION_COLUMNS = (MARKET_COL, "partition_month")

# Metadata key prefix for a backfill checkpoint: the first and last day completed so far.
_BACKFILL_PREFIX = "backfill "

# Metadata key prefix for a market's watermark: the run date of its last look-back load.
_WATERMARK_PREFIX = "last load of "

_APPEND_KEY_EXPR = f"concat({MARKET_COL}, ' ', time_granularity)"


def get_fact_table(
    scorecard: Scorecard, name: str, checked: bool = False
) -> StoredTable:
    """Return the stored fact table `name`. If `checked`, it rejects loads with duplicate keys."""
    return scorecard.table(
        name, PARTITION_COLUMNS, FACT_TABLES[name].key if checked else ()
    )


def load_fact(
    scorecard: Scorecard,
    name: str,
    window: DateRange | None = None,
    load_tag: str | None = None,
    metadata: Watermarks | None = None,
) -> StoredTable:
    """Rebuild a fact table for the selected markets within `window`, by default all history.

    Partitions of other markets and months are left untouched. If given, `load_tag` is added to each
    row, for tables that track which load a row came from.
    """
    table = get_fact_table(scorecard, name)
    date_col = FACT_TABLES[name].dated_by
    window = window or scorecard.facts.history

    def should_overwrite(market: str, month: str) -> bool:
        return _overlaps_month(window, month) and scorecard.raw.selects(market)

    df = scorecard.facts.build(name, window)
    if load_tag is not None:
        df = df.selectExpr("*", f"{quoted(load_tag)} AS load_tag")
    if (
        table.version()
        and date_col != "month_start"
        and window != window.whole_months()
    ):
        df = union_all(
            [table.read(should_overwrite).filter(f"NOT {window.holds(date_col)}"), df]
        )
    table.replace_partitions(
        df,
        should_overwrite,
        {**_invalidate_backfills(table, [window]), **(metadata or {})},
    )
    return table


def get_watermarks(table: StoredTable) -> dict[str, date]:
    """Return the run date up to which each market has been loaded into `table`."""
    return {
        key.removeprefix(_WATERMARK_PREFIX): date.fromisoformat(value)
        for key, value in table.marks().items()
        if key.startswith(_WATERMARK_PREFIX)
    }


@dataclass(frozen=True)
class LookBackWindows:
    """The date ranges to reload: `windows` for known markets, and `others` as the default."""

    windows: Mapping[str, DateRange]
    others: DateRange

    @classmethod
    def of(
        cls, scorecard: Scorecard, table: StoredTable, days: int | None
    ) -> LookBackWindows:
        """Derive each market's window from its own watermark, whichever market selection set it.

        A market without a watermark gets a full load. If the watermark is older than the look-back
        period, the window extends back to it to avoid a gap. A market with no warehouses or stored
        rows cannot be discovered up front, so it gets the widest window.
        """
        run_date = scorecard.settings.run_date
        watermarks = get_watermarks(table)

        def get_window(market: str) -> DateRange:
            if market not in watermarks or days is None:
                return scorecard.facts.history
            return DateRange.look_back(
                run_date, max(days, (run_date - watermarks[market]).days)
            )

        known_markets = {
            *scorecard.raw.markets(),
            *filter(scorecard.raw.selects, table.revisions()),
        }
        windows = {market: get_window(market) for market in sorted(known_markets)}
        widest = min(windows.values(), key=lambda w: w.start or date.min, default=None)
        return cls(windows, widest or scorecard.facts.history)

    def window_of(self, market: str) -> DateRange:
        return self.windows.get(market, self.others)

    def parts(self) -> dict[DateRange, str]:
        """Map each distinct window to a SQL predicate that selects its markets."""
        overrides = {
            market: w for market, w in self.windows.items() if w != self.others
        }
        market_filters = {self.others: f"NOT {is_in(MARKET_COL, overrides)}"}
        for window in overrides.values():
            market_filters[window] = is_in(
                MARKET_COL, (m for m, w in overrides.items() if w == window)
            )
        return market_filters


def reload_look_back(
    scorecard: Scorecard,
    table: StoredTable,
    build: Callable[[DateRange, str], DataFrame],
    days: int | None,
    metadata: Watermarks | None = None,
) -> StoredTable:
    """Overwrite the recent month partitions of each selected market in a single commit.

    `table` must be partitioned by market and month. `build` returns the rows for a window and a SQL
    predicate on the market. If `days` is None, all history is overwritten.
    """
    look_back = LookBackWindows.of(scorecard, table, days)
    market_filters = look_back.parts()

    def should_overwrite(market: str, month: str) -> bool:
        return _overlaps_month(
            look_back.window_of(market), month
        ) and scorecard.raw.selects(market)

    log.info(
        "loading %s from %s", table.path, look_back.others.start or "the beginning"
    )
    load = table.write(union_all(starmap(build, market_filters.items())))
    watermark_keys = (
        _WATERMARK_PREFIX + market for market in (*look_back.windows, *load.revisions())
    )
    watermarks = dict.fromkeys(watermark_keys, scorecard.settings.run_date.isoformat())
    table.publish(
        load,
        should_overwrite,
        {
            **_invalidate_backfills(table, market_filters),
            **watermarks,
            **(metadata or {}),
        },
    )
    return table


def refresh_order_lines(
    scorecard: Scorecard, look_back_days: int = LOOK_BACK_DAYS, stamped: bool = False
) -> StoredTable:
    """Reload the months that overlap the look-back window from orders ingested by the run date.

    A market's first run is a full load. Late-arriving orders whose month is already outside the
    look-back window need a backfill. If `stamped`, the run date is added as a `loaded_on` column.
    """
    fact_plan = scorecard.facts.as_arrived()
    audit_cols = (
        [f"DATE'{scorecard.settings.run_date}' AS loaded_on"] if stamped else []
    )

    def build_lines(window: DateRange, market_filter: str) -> DataFrame:
        return fact_plan.build("order_lines", window, market_filter).selectExpr(
            "*", *audit_cols
        )

    return reload_look_back(
        scorecard, get_fact_table(scorecard, "order_lines"), build_lines, look_back_days
    )


def _overlaps_month(window: DateRange, partition_month: str) -> bool:
    """Compare by month, since an earlier run's open month uses that run date as its partition value."""
    return window.touches_month_of(date.fromisoformat(partition_month))


def _get_backfill_progress(table: StoredTable) -> dict[str, DateRange]:
    return {
        key: DateRange(*map(date.fromisoformat, value.split()))
        for key, value in table.marks().items()
        if key.startswith(_BACKFILL_PREFIX)
    }


def _invalidate_backfills(
    table: StoredTable, windows: Collection[DateRange]
) -> Watermarks:
    """Return updates that clear backfill checkpoints overlapping `windows`, so reruns start over."""
    stale_keys = (
        key
        for key, completed in _get_backfill_progress(table).items()
        if any(map(completed.overlaps, windows))
    )
    return dict.fromkeys(stale_keys)


def backfill(
    scorecard: Scorecard,
    name: str,
    start: date,
    end: date,
    chunk_months: int = CHUNK_MONTHS,
    load_tag: str | None = None,
) -> StoredTable:
    """Rebuild a fact table for the selected markets from the month of `start` to `end`.

    Each chunk is committed together with a progress checkpoint, so rerunning the same backfill
    resumes at the first unfinished chunk.
    """
    table = get_fact_table(scorecard, name)
    checkpoint_key = _BACKFILL_PREFIX + scorecard.settings.fingerprint(
        scorecard.raw.folder, start, end, load_tag
    )
    completed = _get_backfill_progress(table).get(checkpoint_key)
    chunks = (
        DateRange(start, end).through(scorecard.facts.history.end).chunks(chunk_months)
    )
    pending = [chunk for chunk in chunks if not (completed and completed.covers(chunk))]
    if len(pending) > 1 and FACT_TABLES[name].dated_by == "order_date":
        scorecard.raw.prepare_windows(
            "customer_orders", DateRange(pending[0].start, pending[-1].end)
        )
    for chunk in pending:
        log.info("back-filling %s from %s to %s", name, chunk.start, chunk.end)
        load_fact(
            scorecard,
            name,
            chunk,
            load_tag,
            {checkpoint_key: f"{chunks[0].start} {chunk.end}"},
        )
    return table


def append_financial_metrics(
    scorecard: Scorecard, granularities: Sequence[str] = (MONTHLY, QUARTERLY, YTD)
) -> StoredTable:
    """Append the selected markets' financial metrics to the stored table, creating it if needed.

    The append is idempotent per (market, granularity): pairs already written with the same settings
    are skipped with a warning, and pairs from another run date or attempt are overwritten.
    """
    fingerprint = replace(scorecard.settings, market_pattern=None).fingerprint(
        scorecard.raw.folder
    )
    scope = scorecard.metrics.scope
    calendar = replace(scope.calendar, granularities=tuple(granularities))
    metrics_df = scorecard.metrics.table(
        "financial_metrics", replace(scope, calendar=calendar)
    )
    table = scorecard.market_table("financial_metrics", metrics_df)
    existing = (
        _get_markets_by_append_key(table.read(scorecard.raw.selects))
        if table.version()
        else {}
    )
    if not existing:
        # Nothing to skip or overwrite, so write directly without staging the rows for comparison.
        load = table.write(metrics_df)
        if load.folders or not table.version():
            metadata = dict.fromkeys(
                _get_markets_by_append_key(table.rows_of(load)), fingerprint
            )
            table.publish(load, lambda market: False, metadata)
        return table

    df = stage(metrics_df, "added")
    incoming = _get_markets_by_append_key(df)
    if skipped_keys := sorted(
        key for key in incoming if key in existing and table.mark(key) == fingerprint
    ):
        log.warning(
            "already appended with these settings, so skipped: %s",
            ", ".join(skipped_keys),
        )
    upsert_keys = incoming.keys() - skipped_keys
    df = df.filter(is_in(_APPEND_KEY_EXPR, upsert_keys))
    if outdated_markets := {existing[key] for key in upsert_keys & existing.keys()}:
        log.warning("replacing earlier rows of %s", ", ".join(sorted(outdated_markets)))
        unchanged_df = table.read(outdated_markets.__contains__).filter(
            f"NOT {is_in(_APPEND_KEY_EXPR, upsert_keys)}"
        )
        df = union_all([unchanged_df, df])
    if upsert_keys:
        table.replace_partitions(
            df, outdated_markets.__contains__, dict.fromkeys(upsert_keys, fingerprint)
        )
    return table


def _get_markets_by_append_key(metrics_df: DataFrame) -> dict[str, str]:
    """Map each distinct (market, granularity) key in `metrics_df` to its market."""
    return dict(
        metrics_df.selectExpr(_APPEND_KEY_EXPR, MARKET_COL).distinct().collect()
    )
