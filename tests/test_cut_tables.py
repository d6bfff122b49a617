"""Test extracting, writing and auditing metric tables from a shared rollup, on synthetic data."""

from dataclasses import replace
from datetime import date
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from shelfscore import Scorecard, Settings
from shelfscore.columns import SCORECARD_KEY, MARKET_COL, MARKET_PERIOD_KEY, MONEY_TYPE
from shelfscore.operators import relational, rollup, series, wide
from shelfscore.operators.measures import (
    Measures,
    MetricTable,
    zero_filled_money_columns,
)
from shelfscore.plans import derived
from shelfscore.plans.metrics import METRIC_TABLES, MetricPlan
from tests.support import assert_same_rows, make_df, get_physical_plan
from tests.test_rollup import (
    REFERENCE_AGGREGATES,
    SCHEMA,
    TWO_YEARS,
    index_by_key,
    reference_rollup_groups,
    generate_random_rows,
    make_metric_table,
)

SCOPE = series.Scope(TWO_YEARS)
ROWS = generate_random_rows(60, 16)

# One amount column per metric table, including the columns needed to compute the total margin.
AMOUNT_COLUMNS = dict(
    zip(METRIC_TABLES, ("net_sales_lc", "funding_lc", "rebate", "cogs_lc", *"abcde"))
)


@pytest.fixture
def blank_card(spark, tmp_path):
    return Scorecard(spark, tmp_path, Settings(output_dir=str(tmp_path / "output")))


def make_sum_metric_table(fact, name, amount_col):
    return MetricTable(
        name,
        Measures(fact, money={amount_col: "amount"}),
        zero_filled_money_columns(amount_col),
    )


def test_extracted_tables_are_written_in_period_order_without_sorting_keys(
    spark, blank_card, monkeypatch
):
    fact = make_df(spark, SCHEMA, ROWS)
    tables = derived.DerivedTables(blank_card)
    plans = {}
    suppliers = make_df(
        spark, f"{MARKET_COL} string, supplier_id string, supplier_name string", []
    )
    totals = spark.range(1).selectExpr(
        *(f"'M' AS {column}" for column in MARKET_PERIOD_KEY),
        "1 AS market_customers",
        "1 AS market_orders",
    )
    writer_cls = type(fact.write)
    original_refresh = tables._refresh
    original_write = writer_cls.parquet

    def capture_plan_and_write(self, path, **options):
        plans[path.split("/")[-3]] = get_physical_plan(self._df)
        original_write(self, path, **options)

    def fake_define(plan, name, *scope):
        return make_sum_metric_table(fact.coalesce(1), name, AMOUNT_COLUMNS[name])

    def refresh_extracted_tables(name, build):
        if name in (*AMOUNT_COLUMNS, "score_wide"):
            original_refresh(name, build)

    monkeypatch.setattr(derived, "_SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(writer_cls, "parquet", capture_plan_and_write)
    monkeypatch.setattr(MetricPlan, "define", fake_define)
    monkeypatch.setattr(tables, "stale_markets", lambda name: frozenset("MN"))
    monkeypatch.setattr(tables, "_read", lambda name, markets: totals)
    monkeypatch.setattr(tables, "_refresh", refresh_extracted_tables)
    blank_card.products = SimpleNamespace(
        lookup=SimpleNamespace(suppliers=lambda: suppliers)
    )
    tables._rebuild_metrics()

    groups = reference_rollup_groups(ROWS, SCOPE)
    expected = {
        key: (REFERENCE_AGGREGATES["amount"](group_rows) or 0,)
        for key, group_rows in groups.items()
    }
    for name in ("rebate_metrics", "score_wide"):
        stored_df = blank_card.stored(name)
        assert index_by_key(stored_df.select(*SCORECARD_KEY, "rebate")) == expected
        assert dict(stored_df.dtypes)["rebate"] == MONEY_TYPE
        for path in stored_df.inputFiles():
            periods = (
                pq.ParquetFile(urlparse(path).path).read()["time_period"].to_pylist()
            )
            assert periods == sorted(periods)
        assert "Sort " not in plans[name].partition("Generate inline")[0]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_extracted_table_contains_only_its_own_rows(spark):
    fact = make_df(spark, SCHEMA, ROWS).coalesce(1)
    tables = [
        make_metric_table(fact),
        make_sum_metric_table(fact.filter("quantity > 3"), "bulk", "bulk_amount"),
        replace(
            make_sum_metric_table(fact, "months", "monthly_amount"),
            covers="time_granularity = 'Monthly'",
        ),
    ]
    shared_rollup = rollup.roll_up_groups(SCOPE, tables)
    for table in tables:
        extracted_df = relational.unpack_structs(shared_rollup.by_period(table.name))
        assert_same_rows(extracted_df, table.rows_of(shared_rollup.rows()))


def test_monthly_totals_are_not_padded_with_measures_of_other_tables(
    spark, monkeypatch
):
    def raise_with_columns(self, monthly_df, *args):
        raise InterruptedError(monthly_df.columns)

    monkeypatch.setattr(series.DeduplicatedSeries, "total", raise_with_columns)
    fact = make_df(spark, SCHEMA, ROWS).coalesce(1)
    amounts = {name: {f"{name}_{n}": "amount" for n in range(10)} for name in "abc"}
    tables = [
        MetricTable(n, Measures(fact, money=a), zero_filled_money_columns(*a))
        for n, a in amounts.items()
    ]
    with pytest.raises(InterruptedError) as exc_info:
        rollup.roll_up_together(SCOPE, tables)
    assert len(exc_info.value.args[0]) < 30


def test_packed_and_flat_metrics_produce_same_wide_table(spark):
    amount_cols = list(AMOUNT_COLUMNS.values())
    keys = spark.range(1).selectExpr(
        *(f"'division' AS {column}" for column in SCORECARD_KEY)
    )
    metrics = keys.selectExpr(
        "*", *(f"{n}.25 AS {column}" for n, column in enumerate(amount_cols))
    )
    suppliers = keys.selectExpr(
        MARKET_COL, "brand_sup AS supplier_id", "'Farm' AS supplier_name"
    )
    totals = keys.selectExpr(
        *MARKET_PERIOD_KEY, "2 AS market_customers", "3 AS market_orders"
    )
    actual = wide.score_wide(
        metrics.selectExpr(*SCORECARD_KEY, relational.pack_struct(amount_cols)),
        suppliers,
        totals,
    )
    expected = wide.score_wide(metrics, suppliers, totals)
    assert (actual.dtypes, actual.collect()) == (expected.dtypes, expected.collect())
