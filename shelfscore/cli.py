"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
import tomllib
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from shelfscore.columns import MARKET_COL
from shelfscore.functions.dates import MONTHLY, QUARTERLY, YTD
from shelfscore.plans import countries, loads, runs
from shelfscore.plans.audit import (
    audit_published,
    check_freshness,
    check_scoring_inputs,
)
from shelfscore.plans.derived import DerivedTables
from shelfscore.plans.facts import FACT_TABLES
from shelfscore.plans.reach import refresh_reach, stored_reach
from shelfscore.plans.restatement import restate
from shelfscore.plans.scorecard import Scorecard
from shelfscore.queries import all_queries
from shelfscore.session import build_session
from shelfscore.settings import Settings
from shelfscore.streaming import orders as streams

STREAM_JOBS = {
    "order-lines": streams.stream_order_lines,
    "supplier-sales": streams.stream_supplier_sales,
    "market-customers": streams.stream_market_customers,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified by `argv`, which defaults to the process arguments."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfscore").setLevel(logging.INFO)
    settings = load_settings(options)
    options.job(
        Scorecard(build_session(options.master), options.data, settings), options
    )


def load_settings(options: argparse.Namespace) -> Settings:
    """Load the optional settings file and apply command-line overrides."""
    config = (
        tomllib.loads(options.settings.read_text(encoding="utf-8"))
        if options.settings
        else {}
    )
    overrides = {
        "run_date": options.run_date,
        "market_pattern": options.markets,
        "country_pattern": getattr(options, "countries", None),
        "only_arrived_orders": getattr(options, "only_arrived_orders", None),
        "output_dir": options.output,
        "attempt": options.attempt,
    }
    return Settings(
        **config
        | {name: value for name, value in overrides.items() if value is not None}
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfscore", description="Build the supplier scorecard."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, job) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        sub.set_defaults(job=job)
        sub.add_argument("--data", required=True, help="folder of the raw tables")
        sub.add_argument(
            "--output", required=name != "query", help="folder to publish tables in"
        )
        sub.add_argument(
            "--run-date", required=True, type=date.fromisoformat, help="YYYY-MM-DD"
        )
        sub.add_argument("--markets", help="regular expression that selects market ids")
        sub.add_argument("--settings", type=Path, help="TOML file of further settings")
        sub.add_argument("--attempt", help="a new label makes a job redo finished work")
        sub.add_argument("--master", help="Spark master, such as 'local[8]'")
        return sub

    daily = add_command("daily", _run_daily)
    daily.add_argument(
        "--look-back-days", type=int, help="reload only this much of stored facts"
    )
    daily.add_argument(
        "--only-arrived-orders",
        action="store_const",
        const=True,
        help="leave out orders that arrived after the run date",
    )

    add_command("classic", _run_classic)
    add_command("check", _run_checks)
    add_command("check-inputs", _run_input_checks)
    add_command("freshness", _report_freshness)
    add_command("status", _report_status)

    export = add_command("export", _export_tables)
    export.add_argument("tables", nargs="+", metavar="table")
    export.add_argument(
        "--to", required=True, help="folder for the copies, which must be new"
    )

    by_country = add_command("countries", _load_countries)
    by_country.add_argument(
        "--countries", help="regular expression that selects country codes"
    )

    refresh = add_command("refresh", _refresh)
    reach = add_command("reach", _refresh_reach)
    for subparser in (refresh, reach):
        subparser.add_argument(
            "--look-back-days", type=int, default=loads.LOOK_BACK_DAYS
        )

    backfill = add_command("backfill", _run_backfill)
    for range_parser in (backfill, add_command("restate", _run_restatement)):
        range_parser.add_argument("table", choices=FACT_TABLES)
        range_parser.add_argument("--start", required=True, type=date.fromisoformat)
        range_parser.add_argument("--end", required=True, type=date.fromisoformat)
        range_parser.add_argument(
            "--chunk-months", type=int, default=loads.CHUNK_MONTHS
        )
    backfill.add_argument("--load-tag", help="for a table that has a load_tag column")

    append = add_command("append", _append_markets)
    granularities = (MONTHLY, QUARTERLY, YTD)
    append.add_argument(
        "--granularities", nargs="+", choices=granularities, default=granularities
    )

    stream = add_command("stream", _run_stream)
    stream.add_argument("stream", choices=STREAM_JOBS)
    stream.add_argument(
        "--files-per-batch", type=int, default=streams.CATCH_UP_TRIGGER.files_per_batch
    )
    stream.add_argument(
        "--interval", help="keep watching for files, such as every '5 minutes'"
    )

    for partial_load_parser in (refresh, reach, backfill, append, stream, by_country):
        partial_load_parser.add_argument(
            "--stored-master",
            action="store_true",
            help="use the published product master",
        )

    query = add_command("query", _run_query)
    query.add_argument("query", choices=all_queries(), metavar="query")
    query.add_argument("--rows", type=int, default=20, help="how many rows to show")
    return parser


def _run_daily(card: Scorecard, options: argparse.Namespace) -> None:
    """Publish all tables from the supplier hierarchy to the supplier master."""
    runs.run_daily(card, options.look_back_days)


def _run_classic(card: Scorecard, options: argparse.Namespace) -> None:
    """Publish the tables of the classic scorecard."""
    card.raw.check()
    runs.run_classic(card)


def _run_checks(card: Scorecard, options: argparse.Namespace) -> None:
    """Check the published tables, and exit with an error if any check fails."""
    settings = card.settings
    report_df = audit_published(
        card.spark, settings.output_dir, settings.run_date, card.raw.markets()
    )
    failures = sorted(card.raw.selected(report_df).filter("NOT passed").collect())
    for table, market, check, checked_count, failed_count, _ in failures:
        print(f"{table}, {market}: {check} fails for {failed_count} of {checked_count}")
    if failures:
        raise SystemExit(f"{len(failures)} checks failed")


def _run_input_checks(card: Scorecard, options: argparse.Namespace) -> None:
    """Check that the published scores had their inputs, and exit with an error if not."""
    report_df = check_scoring_inputs(
        card.spark, card.settings.output_dir, card.raw.markets()
    )
    failures = sorted(card.raw.selected(report_df).filter("NOT passed").collect())
    for market, check, checked_count, valid_count, _ in failures:
        print(f"{market}: {check} holds for {valid_count} of {checked_count}")
    if failures:
        raise SystemExit(f"{len(failures)} checks failed")


def _report_freshness(card: Scorecard, options: argparse.Namespace) -> None:
    """Show fact tables missing months that had sales; exit with an error if any gap is this year."""
    report_df = check_freshness(
        card.spark, card.settings.output_dir, card.settings.run_date
    )
    stale_rows = sorted(
        card.raw.selected(report_df).filter("size(missing_months) > 0").collect()
    )
    for row in stale_rows:
        print(
            f"{row.table_name}, {row[MARKET_COL]}: lacks {', '.join(map(str, row.missing_months))}"
        )
    if incomplete_count := sum(not row.ytd_complete for row in stale_rows):
        raise SystemExit(
            f"{incomplete_count} facts leave a market's year to date incomplete"
        )


def _report_status(card: Scorecard, options: argparse.Namespace) -> None:
    """Show row counts, invalid scores and staleness for each derived table and market."""
    DerivedTables(card).figures().show(1000, truncate=False)


def _export_tables(card: Scorecard, options: argparse.Namespace) -> None:
    """Copy published tables to plain Parquet, for dashboards and other tools."""
    for table_name in options.tables:
        card.table(table_name).export(f"{options.to.rstrip('/')}/{table_name}.parquet")


def _load_countries(card: Scorecard, options: argparse.Namespace) -> None:
    """Load products, order lines, purchases and rebates for the selected countries."""
    _prepare_scorecard(card, options)
    countries.summarise_coverage(countries.load_countries(card)).show(
        1000, truncate=False
    )


def _refresh(card: Scorecard, options: argparse.Namespace) -> None:
    """Reload the recent months of the order lines, picking up late orders."""
    _prepare_scorecard(card, options)
    loads.refresh_order_lines(card, options.look_back_days)


def _refresh_reach(card: Scorecard, options: argparse.Namespace) -> None:
    """Refresh the monthly reach summaries, and publish the estimates derived from them."""
    _prepare_scorecard(card, options)
    refresh_reach(card, options.look_back_days)
    card.publish("reach_estimates", stored_reach(card))


def _run_backfill(card: Scorecard, options: argparse.Namespace) -> None:
    """Rebuild a range of dates of a fact table in restartable chunks."""
    _prepare_scorecard(card, options)
    loads.backfill(
        card,
        options.table,
        options.start,
        options.end,
        options.chunk_months,
        options.load_tag,
    )


def _run_restatement(card: Scorecard, options: argparse.Namespace) -> None:
    """Backfill a fact table, rebuild its downstream tables, and report rating changes."""
    card.raw.check()
    result = restate(
        card, options.table, options.start, options.end, options.chunk_months
    )
    result.rebuilt.show(1000, truncate=False)
    result.changes.groupBy(MARKET_COL, "change").count().orderBy(
        MARKET_COL, "change"
    ).show(1000)
    print(f"The whole report is the table {result.folder}/changes.")


def _append_markets(card: Scorecard, options: argparse.Namespace) -> None:
    """Add the selected markets to the stored financial metrics."""
    _prepare_scorecard(card, options)
    loads.append_financial_metrics(card, options.granularities)


def _run_stream(card: Scorecard, options: argparse.Namespace) -> None:
    """Keep a table current as order files arrive."""
    _prepare_scorecard(card, options)
    trigger = streams.TriggerConfig(options.files_per_batch, options.interval)
    STREAM_JOBS[options.stream](card, trigger).awaitTermination()


def _run_query(card: Scorecard, options: argparse.Namespace) -> None:
    """Run one of the predefined queries and show its first rows."""
    result_df = all_queries()[options.query](card.spark, options.data, card.settings)
    result_df.show(options.rows, truncate=False)


def _prepare_scorecard(card: Scorecard, options: argparse.Namespace) -> None:
    card.raw.check()
    if options.stored_master:
        card.use_stored_master()
