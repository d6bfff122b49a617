"""End-to-end runs on corrupted input data, compared table by table with the SQL definitions."""

import logging
import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shelfscore import Scorecard, Settings, cli
from shelfscore.columns import MARKET_COL
from shelfscore.operators import wide
from shelfscore.plans.derived import TABLE_DEPENDENCIES, DerivedTables
from shelfscore.plans.runs import PipelineRun
from shelfscore.plans.scorecard import MissingMarketsError
from shelfscore.queries.classic import score_overview
from shelfscore.queries.jobs import (
    scorecard_daily_run,
    scorecard_incremental_run,
)
from tests.damage import write_corrupted_copy
from tests.support import (
    SqlResults,
    with_run_date,
    count_scanned_rows,
)

PRICES_TABLE = "price_index_month_fact"
TABLES_USING_ALL_FACTS = ("score_wide", "supplier_segmentation", "supplier_master")

# Maps the dates in the SQL definitions to their equivalents for a run on 2026-02-20.
FEBRUARY_DATES = {
    "2026-04-20": "2026-02-20",
    "2026-04-30": "2026-02-28",
    "2024-04-01": "2024-02-01",
    "2026-03-31": "2026-01-31",
}


@pytest.fixture(scope="module")
def damaged(data_dir, tmp_path_factory):
    return write_corrupted_copy(data_dir, tmp_path_factory.mktemp("damaged"))


@pytest.fixture(scope="module")
def wanted(damaged):
    return SqlResults(damaged)


@pytest.fixture(scope="module")
def stopped(production_spark, damaged, tmp_path_factory):
    """Return a scorecard whose daily run was interrupted before building the wide table."""
    settings = Settings(output_dir=str(tmp_path_factory.mktemp("daily")))
    scorecard = Scorecard(production_spark, damaged, settings)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(wide, "score_wide", stop)
        scorecard_daily_run(scorecard.spark, damaged, settings)
    assert scorecard.table("financial_metrics").version() == 1
    assert scorecard.table("score_wide").version() == 0
    return scorecard


@pytest.fixture
def published(spark, stopped, tmp_path):
    """Return a scorecard backed by a copy of the completed daily run's output, safe to modify."""
    scorecard_daily_run(stopped.spark, stopped.raw.folder, stopped.settings)
    output_copy = shutil.copytree(stopped.settings.output_dir, tmp_path / "output")
    return Scorecard(spark, stopped.raw.folder, Settings(output_dir=str(output_copy)))


def get_table_versions(scorecard):
    table_dirs = Path(scorecard.settings.output_dir).iterdir()
    return {
        table_dir.name: scorecard.table(table_dir.name).version()
        for table_dir in table_dirs
    }


def stop(*arguments):
    raise InterruptedError


def run_cli(scorecard, *arguments):
    path_args = [
        "--data",
        scorecard.raw.folder,
        "--output",
        scorecard.settings.output_dir,
    ]
    cli.main([*arguments, *path_args, "--run-date", str(scorecard.settings.run_date)])


def test_period_filter_on_wide_table_skips_other_periods(production_spark, published):
    scorecard = Scorecard(production_spark, published.raw.folder, published.settings)
    market_df = scorecard.stored("score_wide").filter(f"{MARKET_COL} = 'KB_XA'")
    month_df = market_df.filter("time_period = '2026-02-01'").select(
        "entity_key", "net_sales_eur"
    )
    assert 0 < month_df.count() <= count_scanned_rows(month_df) < market_df.count() / 8


def test_restate_rejects_a_different_run_date(published):
    with pytest.raises(MissingMarketsError, match="not that of 2026-05-02"):
        later_scorecard = with_run_date(published, date(2026, 5, 2))
        run_cli(
            later_scorecard,
            "restate",
            PRICES_TABLE,
            "--start=2026-04-01",
            "--end=2026-04-30",
        )
    assert set(get_table_versions(published).values()) == {1}


def test_check_command_fails_on_missing_tables(card, capsys):
    with pytest.raises(SystemExit, match="31 checks failed"):
        run_cli(card, "check", "--markets", "ZP_XC")
    assert (
        "score_wide, ZP_XC: granularities fails for 3 of 3" in capsys.readouterr().out
    )


def test_stored_product_master_must_contain_selected_markets(published):
    published.table("product_master").drop_partitions(lambda market: market == "ZP_XC")
    published.varied(market_pattern="^KB").use_stored_master()
    with pytest.raises(MissingMarketsError, match="ZP_XC"):
        run_cli(published, "refresh", "--stored-master")


def test_settings_fingerprint_ignores_only_output_dir():
    settings = Settings()
    assert (
        replace(settings, output_dir="elsewhere").fingerprint()
        == settings.fingerprint()
    )
    for overrides in (
        {"attempt": "again"},
        {"market_pattern": "KB"},
        {"min_sales_eur": 1},
    ):
        assert replace(settings, **overrides).fingerprint() != settings.fingerprint()
