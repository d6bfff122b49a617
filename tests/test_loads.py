from datetime import date
from decimal import Decimal

import pyarrow.compute as pc
import pytest

from shelfscore import cli
from shelfscore.plans import countries, loads, scorecard
from shelfscore.plans.runs import PipelineRun
from tests.support import (
    assert_same_rows,
    list_partition_files,
    collect_as_dict,
    with_run_date,
    make_raw_table,
)

PURCHASES_TABLE = "purchase_order_month_fact"
PRICES_TABLE = "price_index_month_fact"


def test_refresh_closes_open_month_and_is_idempotent(card):
    table = loads.refresh_order_lines(with_run_date(card, date(2025, 12, 20)))
    assert max(table.partitions()) == "2025-12-20"

    later_card = with_run_date(card, date(2026, 1, 5))
    loads.refresh_order_lines(later_card, look_back_days=10)
    assert table.partitions(added_after=1) == {"2025-12-31", "2026-01-05"}
    assert "2025-12-20" not in table.partitions()

    before_df = table.read()
    assert_same_rows(
        loads.refresh_order_lines(later_card, look_back_days=10).read(), before_df
    )


def test_refresh_backfills_months_missed_since_last_run(card):
    loads.refresh_order_lines(with_run_date(card, date(2025, 12, 20)))
    table = loads.refresh_order_lines(card, look_back_days=1)
    expected_partitions = [
        "2025-12-31",
        "2026-01-31",
        "2026-02-28",
        "2026-03-31",
        "2026-04-20",
    ]
    assert sorted(table.partitions())[-5:] == expected_partitions


def test_look_back_uses_load_history_even_if_no_rows_were_loaded(card):
    card_before_first_order = with_run_date(
        card, date(2020, 3, 20), market_pattern="^KB"
    )
    assert loads.refresh_order_lines(card_before_first_order).read().isEmpty()

    def get_next_window_start(pattern):
        later_card = with_run_date(card, date(2020, 3, 21), market_pattern=pattern)
        return loads.LookBackWindows.of(
            later_card, card.table("order_lines"), 30
        ).others.start

    assert get_next_window_start("^KB") == date(2020, 2, 1)
    assert get_next_window_start("^ZP") is None


def test_look_back_window_is_tracked_per_market(card):
    def load_prices(run_date, pattern):
        PipelineRun(
            with_run_date(card, run_date, market_pattern=pattern), 30
        ).store_fact(PRICES_TABLE)

    load_prices(date(2025, 11, 5), "^KB")
    load_prices(date(2026, 4, 19), "XA")
    look_back = loads.LookBackWindows.of(
        card.varied(market_pattern="X[ABC]"), card.table(PRICES_TABLE), 30
    )
    assert {market: window.start for market, window in look_back.windows.items()} == {
        "KB_XA": date(2026, 3, 1),
        "KB_XB": date(2025, 11, 1),
        "ZP_XC": None,
    }


def test_single_market_run_overwrites_only_its_recent_partitions(card):
    february_card = with_run_date(card, date(2026, 2, 20), only_arrived_orders=True)
    PipelineRun(february_card, 90).store_fact("order_lines")
    table = card.table("order_lines")
    files_before = list_partition_files(table)
    PipelineRun(card.varied(market_pattern="KB_XA"), 90).store_fact("order_lines")

    def parse_partitions(files):
        return {
            tuple(segment.partition("=")[2] for segment in f.split("/")[-3:-1])
            for f in files
        }

    replaced = parse_partitions(files_before - list_partition_files(table))
    added = parse_partitions(list_partition_files(table) - files_before)
    assert replaced == {("KB_XA", "2026-01-31"), ("KB_XA", "2026-02-20")}
    assert added == {
        ("KB_XA", f"2026-{day}") for day in ("01-31", "02-28", "03-31", "04-20")
    }


def test_country_overwrite_preserves_other_countries_in_market(card, monkeypatch):
    table_name = "rebate_month_fact"
    monkeypatch.setattr(countries, "COUNTRY_TABLES", {table_name: ("partition_month",)})

    def load_rebates(pattern, rebates):
        filtered_card = card.varied(country_pattern=pattern)
        base_row = {"rebate_month": date(2026, 1, 1), "trading_term_type": "Volume"}
        lines = [
            {**base_row, "country_code": c, "rebate": Decimal(r)}
            for c, r in rebates.items()
        ]
        filtered_card.raw.given["rebate_lines"] = make_raw_table(
            card.spark, "rebate_lines", lines
        )
        return collect_as_dict(
            countries.load_countries(filtered_card)[table_name],
            "country_code",
            "rebate",
        )

    assert load_rebates(None, {"aa": 1, "bb": 1, "": 1, None: 1}) == {
        "aa": 1,
        "bb": 1,
        "": 1,
        None: 1,
    }
    table = card.table(f"{countries.OUTPUT_FOLDER}/{table_name}")
    files_before = list_partition_files(table, "M", "code-bb")
    assert load_rebates("^a*$", {"bb": 2, "": 2, None: 2}) == {"bb": 1, "": 2, None: 1}
    assert files_before and list_partition_files(table, "M", "code-bb") == files_before


def test_cli_passes_settings_to_job(card, tmp_path, monkeypatch):
    monkeypatch.setattr(scorecard, "ProductPlan", lambda raw, settings: card.products)
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text('planner_markets = []\nmarket_pattern = "overridden"\n')
    path_args = ["--data", card.raw.folder, "--output", card.settings.output_dir]
    date_args = "--run-date 2025-03-10 --start 2025-02-01 --end 2025-12-31".split()
    cli.main(
        [
            "backfill",
            PURCHASES_TABLE,
            *path_args,
            *date_args,
            "--markets=KB_XA",
            f"--settings={settings_path}",
        ]
    )

    table = card.table(PURCHASES_TABLE)
    assert table.partitions() == {"2025-02-28", "2025-03-10"}
    loaded_rows = (
        table.read().select("global_entity_id", "is_compliant").distinct().collect()
    )
    assert loaded_rows == [("KB_XA", True)]
