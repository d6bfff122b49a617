"""Tests for shuffles, materialization and partition sizing of large tables, using synthetic data."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest

from shelfscore import Scorecard, Settings
from shelfscore.columns import DIMENSIONS, SCORECARD_KEY, MARKET_COL, MARKET_PERIOD_KEY
from shelfscore.operators import classic, orders, relational, rollup, series, wide
from shelfscore.operators.catalog import enrich_listings
from shelfscore.operators.measures import (
    Measures,
    MetricTable,
    passthrough_columns,
    zero_filled_money_columns,
)
from shelfscore.operators.products import ProductLookup
from shelfscore.operators.quality import grain_coverage
from shelfscore.operators.relational import aggregate
from shelfscore.operators.supply import delivery_cost_metrics, rebate_metrics
from shelfscore.plans import derived, loads, ratings
from shelfscore.queries import all_queries
from shelfscore.sources.scratch import stage
from tests.support import (
    make_df,
    collect_as_dict,
    get_physical_plan,
    make_raw_table,
    count_scanned_rows,
)
from tests.test_rollup import (
    SCHEMA,
    TWO_YEARS,
    index_by_key,
    reference_rollup_groups,
    generate_random_rows,
    make_metric_table,
)

SCOPE = series.Scope(TWO_YEARS)


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins disabled, so only explicit hints apply."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return new_session


@pytest.fixture
def blank_card(session, tmp_path):
    return Scorecard(session, tmp_path, Settings(output_dir=str(tmp_path / "output")))


def make_keyed_df(session):
    """Return six scorecard keys for a single market and period, split across two partitions."""
    key_exprs = (f"'M' AS {column}" for column in SCORECARD_KEY[:-1])
    return session.range(0, 6, 1, 2).selectExpr(*key_exprs, "string(id) AS entity_key")


def make_count_metric_table(session, name):
    fact_df = make_df(session, SCHEMA, generate_random_rows(200, 16))
    return MetricTable(
        name, Measures(fact_df, sums={name: "1"}), passthrough_columns(name)
    )


def write_orders(card):
    """Write three two-line orders, with the first duplicated both within and across files."""
    order_fields = {
        "is_dark_store": True,
        "is_successful": True,
        "order_created_date_lt": datetime(2026, 1, 5),
        "order_items": [{"sku": "x"}, {"sku": "y"}],
    }
    for order_ids in ([1, 2, 1], [1, 3]):
        orders_df = make_raw_table(
            card.spark,
            "customer_orders",
            [{"order_id": i, **order_fields} for i in order_ids],
        )
        orders_df.coalesce(1).write.parquet(
            f"{card.raw.folder}/customer_orders.parquet", "append"
        )


@pytest.fixture
def selling_card(blank_card):
    """Return a scorecard with three orders and a single-SKU product master."""
    write_orders(blank_card)
    columns = (MARKET_COL, "warehouse_id", *DIMENSIONS, "supplier_name", "mapping_type")
    blank_card.products.master = blank_card.spark.range(1).selectExpr(
        *(f"'M' AS {column}" for column in columns),
        "'x' AS sku",
        "date(NULL) AS updated_at",
    )
    return blank_card


@pytest.fixture
def stocked_card(selling_card):
    """Extend `selling_card` with a store stock record and a purchase order for its SKU."""
    day, item = date(2026, 1, 1), {"sku": "x"}
    tables = {
        "sku_store_months": {
            **item,
            "stock_month": day,
            "is_listed": True,
            "is_dark_store": True,
        },
        "purchase_orders": {
            "po_order_id": 1,
            "create_date": day,
            "products_purchased": [item],
        },
        "supplier_accounts": {"account_id": "a"},
    }
    for name, row in tables.items():
        df = make_raw_table(selling_card.spark, name, [row])
        df.write.parquet(f"{selling_card.raw.folder}/{name}.parquet")
    return selling_card


def assert_built_once(card, table_name):
    """Assert that the final step of the metric table's rollup does not rescan the raw tables."""
    df = card.metrics.table(table_name)
    assert not [path for path in df.inputFiles() if card.raw.folder in path]
    assert df.count() == 27 * 3


def count_tasks(df):
    return df.selectExpr("spark_partition_id()").distinct().count()


def test_publish_writes_one_file_per_input_partition(session, blank_card):
    stored_df = blank_card.publish("metrics", make_keyed_df(session), SCORECARD_KEY)
    assert (stored_df.count(), len(stored_df.inputFiles())) == (6, 2)


def test_read_once_wide_rollup_is_not_materialized(session):
    tables = [make_count_metric_table(session, name) for name in ("a", "b", "c")]
    rollup_df = rollup.roll_up_together(SCOPE, tables, read_once=True)
    assert not [path for path in rollup_df.inputFiles() if "shelfscore-values" in path]
    assert {row.a == row.b == row.c > 0 for row in rollup_df.collect()} == {True}


def test_keys_per_task_are_bounded_for_small_fact_tables(session, monkeypatch):
    monkeypatch.setattr(series, "KEYS_PER_TASK", 1000)
    rollup_df = rollup.roll_up(SCOPE, make_count_metric_table(session, "lines"))
    partition_counts_df = (
        rollup_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    sizes = [size for _, size in partition_counts_df.collect()]
    assert len(sizes) > 3 and max(sizes) < sum(sizes) / 2


def test_commercial_summary_broadcasts_market_totals(session):
    df = make_keyed_df(session).selectExpr(
        f"entity_key AS {MARKET_COL}", *SCORECARD_KEY[1:]
    )
    totals_df = aggregate(
        df, MARKET_PERIOD_KEY, "count(*) AS market_orders", "1 AS market_customers"
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        classic.commercial_summary(df, totals_df)
    )


def test_new_markets_are_appended_without_staging(session, blank_card, monkeypatch):
    monkeypatch.setattr(
        blank_card.metrics, "table", lambda name, scope: make_keyed_df(session)
    )
    monkeypatch.delattr(loads, "stage")
    table = loads.append_financial_metrics(blank_card)
    assert (table.read().count(), set(table.marks())) == (6, {"M M"})


def test_product_lookup_uses_single_join(session):
    key_schema = f"{MARKET_COL} string, sku string, warehouse_id string"
    master_df = make_df(
        session,
        f"{key_schema}, supplier_id string, mapping_type string, updated_at date",
        [
            ("M", "x", "a", "usual", "", date(2026, 1, 1)),
            ("M", "x", "b", "other", "", None),
        ],
    )
    fact_df = make_df(
        session,
        key_schema,
        [("M", "x", warehouse_id) for warehouse_id in ("a", "b", None)],
    )
    enriched_df = ProductLookup(master_df).at_warehouse(fact_df, ["supplier_id"])
    assert get_physical_plan(enriched_df).count("Join") == 1
    suppliers = collect_as_dict(enriched_df, "warehouse_id", "supplier_id")
    assert suppliers == {"a": "usual", "b": "other", None: "usual"}


def test_score_overview_shuffles_metrics_only_for_final_join(session):
    metric_cols = (
        "vendor_managed",
        "availability",
        "price_index",
        "payment_days",
        "doh",
        "dpo",
    )
    score_cols = ("operations_score", "commercial_score", "total_score")
    input_dfs = (
        make_keyed_df(session).selectExpr(
            "*", *(f"length(entity_key) AS {c}" for c in columns)
        )
        for columns in (score_cols, ["segment"], metric_cols)
    )
    final_join = get_physical_plan(classic.score_overview(*input_dfs)).partition(
        "Join"
    )[2]
    assert "entity_key" in final_join.splitlines()[0]


@pytest.mark.parametrize(
    "query",
    [
        "score_wide_predominant",
        "score_wide_sales_driven",
        "grain_coverage",
        "fixed_threshold_scores",
    ],
)
def test_single_pass_queries_request_read_once_rollup(
    spark, tmp_path, monkeypatch, query
):
    def raise_with_read_once(scope, tables, read_once=False):
        raise InterruptedError(f"read once: {read_once}")

    for module, plan in (("metrics", "MetricPlan"), ("classic", "ClassicPlan")):
        monkeypatch.setattr(
            f"shelfscore.plans.{module}.{plan}.define_all", lambda *_: []
        )
        monkeypatch.setattr(
            f"shelfscore.plans.{module}.roll_up_together", raise_with_read_once
        )
    patch_target = "shelfscore.plans.metrics.MetricPlan.market_customers"
    monkeypatch.setattr(patch_target, lambda plan: spark.range(1))
    with pytest.raises(InterruptedError, match="read once: True"):
        all_queries()[query](spark, tmp_path)


def test_partition_count_grows_with_column_count(session, monkeypatch):
    monkeypatch.setattr(series, "VALUES_PER_TASK", 400_000, raising=False)
    narrow_table = make_count_metric_table(session, "lines")
    wide_table = MetricTable(
        "broad", narrow_table.measures, {f"copy_{n}": "lines" for n in range(60)}
    )
    assert count_tasks(rollup.roll_up(SCOPE, wide_table)) > count_tasks(
        rollup.roll_up(SCOPE, narrow_table)
    )


def test_series_hash_collision_retries_with_new_seed(session, monkeypatch):
    original_hash, seeds = series._hash_of, []

    def collide_on_first_seed(columns, seed):
        if columns == ["cell_id"]:
            seeds.append(seed)
        return (
            "0L"
            if (columns, seed) == (["cell_id"], 0)
            else original_hash(columns, seed)
        )

    monkeypatch.setattr(series, "_hash_of", collide_on_first_seed)
    actual = index_by_key(
        rollup.roll_up(SCOPE, make_count_metric_table(session, "lines"))
    )
    groups = reference_rollup_groups(generate_random_rows(200, 16), SCOPE)
    assert actual == {key: (len(rows),) for key, rows in groups.items()}
    assert seeds == [0, 1]


def test_keyed_tables_use_large_pages_that_allow_pruning_by_period(session, blank_card):
    overrides = {"time_period": "string(id div 3000)", "entity_key": "string(id)"}
    key_exprs = (
        f"{overrides.get(column, repr('M'))} AS {column}" for column in SCORECARD_KEY
    )
    stored_df = blank_card.publish(
        "metrics", session.range(0, 30_000, 1, 1).selectExpr(*key_exprs)
    )
    assert count_scanned_rows(stored_df.filter("time_period = '0'")) == 5000


@pytest.mark.parametrize("is_ansi", [True, False])
def test_stored_decimals_are_narrowed_only_when_values_fit(
    session, blank_card, is_ansi
):
    session.conf.set("spark.sql.ansi.enabled", is_ansi)
    table = blank_card.table("amounts")
    amounts = [Decimal("-1.25"), Decimal("9" * 18 + ".99")]
    for amount in amounts:
        table.append(
            make_df(session, "amount decimal(20,2)", [(amount,)]).repartition(1)
        )
    stored_df = table.read()
    assert stored_df.dtypes == [("amount", "decimal(20,2)")]
    assert sorted(amount for (amount,) in stored_df.collect()) == amounts
    file_dtypes = {
        session.read.parquet(path).dtypes[0][1] for path in stored_df.inputFiles()
    }
    assert ("decimal(18,2)" in file_dtypes) == is_ansi


@pytest.mark.parametrize("are_few", [True, False])
def test_order_deduplication_avoids_shuffle_when_duplicates_are_few(
    blank_card, monkeypatch, are_few
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", int(are_few))
    write_orders(blank_card)
    lines_df = orders.build_order_lines(
        blank_card.facts.completed_orders(), from_files=True
    )
    assert ("hashpartitioning" not in get_physical_plan(lines_df)) == are_few
    actual = sorted(lines_df.select("order_id", "sku").collect())
    assert actual == [(order_id, sku) for order_id in (1, 2, 3) for sku in "xy"]


def test_merge_on_key_skips_partial_aggregation_before_shuffle(session):
    keys_df = make_keyed_df(session)
    first_df = keys_df.filter("entity_key < 2").selectExpr(
        "*", "1 AS a", "int(NULL) AS b"
    )
    second_df = keys_df.filter("entity_key IN (1, 2)").selectExpr("*", "2.5D AS c")
    merged_df = wide.merge_on_key([first_df, second_df])
    assert "Aggregate" not in get_physical_plan(merged_df).partition("Exchange")[2]
    assert merged_df.columns == [*SCORECARD_KEY, "a", "b", "c"]
    actual = collect_as_dict(merged_df, "entity_key", "struct(a, b, c)")
    assert actual == {"0": (1, None, None), "1": (1, None, 2.5), "2": (None, None, 2.5)}


def test_ratings_rebuild_reads_wide_table_once(session, blank_card, monkeypatch):
    columns = {"supplier_name", *ratings.RATING_INPUTS}
    totals_df = make_keyed_df(session).selectExpr(
        "*", *(f"1 AS {column}" for column in columns)
    )
    stored = {"score_wide": totals_df, "financial_metrics": totals_df}
    reads = []

    def fake_refresh(name, build):
        stored[name] = build(frozenset("M"))

    tables = derived.DerivedTables(blank_card)
    monkeypatch.setattr(
        tables, "_read", lambda name, markets: reads.append(name) or stored[name]
    )
    monkeypatch.setattr(tables, "_refresh", fake_refresh)
    tables._rebuild_ratings()
    assert "supplier_master" in stored and reads.count("score_wide") == 1


def test_partition_count_grows_with_id_count(session, monkeypatch):
    monkeypatch.setattr(series, "IDS_PER_TASK", 100, raising=False)
    table = make_metric_table(make_df(session, SCHEMA, generate_random_rows(200, 16)))
    assert count_tasks(rollup.roll_up(SCOPE, table)) >= 4


def test_ytd_reconciliation_does_not_shuffle_ids(session, selling_card, monkeypatch):
    monkeypatch.setattr("shelfscore.queries.quality.Scorecard", lambda *_: selling_card)
    monkeypatch.delattr(series.DeduplicatedSeries, "spread")
    report_df = all_queries()["ytd_reconciliation"](session, selling_card.raw.folder)
    assert report_df.selectExpr("sum(key_count)", "sum(window_mismatches)").first() == (
        54,
        0,
    )


def test_sales_without_baskets_are_not_shuffled_by_supplier(
    session, selling_card, monkeypatch
):
    monkeypatch.setattr(type(session.range(0)), "repartitionByRange", None)
    assert selling_card.facts.sales(TWO_YEARS.days, ["net_sales_eur"]).count() == 6


def test_listed_sku_fact_is_built_once(stocked_card):
    assert_built_once(stocked_card, "listed_sku_metrics")


def test_per_sku_totals_are_correct_when_large_cells_are_sharded(session, monkeypatch):
    monkeypatch.setattr(series, "SHARD_ROWS", 3)
    fact_df = make_df(session, SCHEMA, generate_random_rows(200, 16)).selectExpr(
        "*", "string(order_id) AS sku"
    )
    table = make_metric_table(fact_df)
    per_sku_table = replace(table, measures=replace(table.measures, per_sku=True))
    assert index_by_key(rollup.roll_up(SCOPE, per_sku_table)) == index_by_key(
        rollup.roll_up(SCOPE, table)
    )


def test_efficiency_fact_is_built_once(stocked_card):
    assert_built_once(stocked_card, "efficiency_metrics")


def test_grain_coverage_counts_duplicate_keys_without_full_key_shuffle(session):
    sales = [("a", 1), ("a", 2), ("a", None), ("b", 4), (None, 8), (None, None)]
    sales_df = make_df(session, "time_period string, net_sales_eur int", sales)
    key_exprs = (
        f"string(net_sales_eur <=> 99) AS {c}"
        for c in SCORECARD_KEY
        if c != "time_period"
    )
    coverage_df = grain_coverage(sales_df.selectExpr("*", *key_exprs))
    shuffles = [
        node
        for node in get_physical_plan(coverage_df).splitlines()
        if "hashpartitioning" in node
    ]
    assert not [
        node for node in shuffles if "time_period" in node and "brand_sup" in node
    ]
    assert [row[4:] for row in coverage_df.collect()] == [(6, 2, 1, "a", "b", 15, 2, 2)]


def test_financial_fact_for_rollup_does_not_shuffle_orders(selling_card):
    lines_df = selling_card.facts.rows("financial_month_fact", TWO_YEARS.days)
    assert "hashpartitioning(order_id" not in get_physical_plan(lines_df)
    assert lines_df.count() == 6


def test_sales_lines_are_exploded_without_shuffling_orders(selling_card):
    lines_df = selling_card.facts.sales_lines(TWO_YEARS.days, orders.LINE_AMOUNTS)
    assert "hashpartitioning(order_id" not in get_physical_plan(lines_df)
    assert lines_df.count() == 6


def test_purchase_order_fact_is_built_once(stocked_card):
    assert_built_once(stocked_card, "purchase_order_metrics")


def test_facts_for_owner_totals_are_staged_without_category_columns(
    session, stocked_card
):
    metrics = stocked_card.metrics
    table_names = ["financial_metrics", "purchase_order_metrics"]
    files = metrics.combined(metrics.rated_scope, table_names).inputFiles()
    assert files and not [
        f for f in files if "level_one" in session.read.parquet(f).columns
    ]


def test_product_versions_are_exploded_by_warehouse_after_final_shuffle(session):
    versions = [
        {
            "sku": "x",
            "chain_product_created_at_utc": datetime(2026, month, 1),
            "vendor_products": [
                {"warehouse_id": warehouse_id} for warehouse_id in warehouse_ids
            ],
        }
        for month, warehouse_ids in ((1, "ab"), (2, "bc"))
    ]
    catalog_df = make_raw_table(session, "catalog_products", versions)
    listings_df = enrich_listings(
        catalog_df, make_raw_table(session, "pim_products", [])
    )
    assert (
        "explode(warehouse_ids"
        in get_physical_plan(listings_df).partition("Exchange")[0]
    )
    assert collect_as_dict(listings_df, "warehouse_id", "month(updated_at)") == {
        "a": 1,
        "b": 2,
        "c": 2,
    }


@pytest.mark.parametrize(
    ("declare", "column"),
    [(rebate_metrics, "rebate"), (delivery_cost_metrics, "delivery_cost_lc")],
)
def test_monthly_amounts_roll_up_to_owners_in_one_shuffle(session, declare, column):
    rows = generate_random_rows(50, 16)
    scope = replace(SCOPE, levels=(series.TOTAL_LEVEL,))
    fact_df = make_df(session, SCHEMA, rows).selectExpr(
        "*", "customer AS sku", f"quantity AS {column}"
    )
    totals_df = rollup.roll_up(scope, declare(fact_df).only(column))
    assert get_physical_plan(totals_df).count("Exchange") == 1
    groups = reference_rollup_groups(rows, scope).items()
    assert index_by_key(totals_df) == {
        key: (sum(row["quantity"] for row in group),) for key, group in groups
    }


def test_shrinkage_fact_is_built_once(stocked_card):
    assert_built_once(stocked_card, "shrinkage_metrics")


def test_days_payable_fact_is_built_once(stocked_card):
    assert_built_once(stocked_card, "days_payable_metrics")


@pytest.mark.parametrize("own", [None, "9000"])
def test_rebuild_tunes_only_unset_spark_configs(session, blank_card, monkeypatch, own):
    conf_keys = (
        "spark.sql.codegen.hugeMethodLimit",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
    )
    for key in conf_keys:
        session.conf.unset(key)
        if own:
            session.conf.set(key, own)

    def raise_with_conf_values(tables):
        raise InterruptedError([session.conf.get(key) for key in conf_keys])

    monkeypatch.setattr(
        derived.DerivedTables, "_rebuild_metrics", raise_with_conf_values
    )
    with pytest.raises(InterruptedError) as exc_info:
        derived.DerivedTables(blank_card).rebuild()
    cores = session.sparkContext.defaultParallelism
    assert exc_info.value.args[0] == [own or "8000", own or str(cores)]
    assert [session.conf.get(key, None) for key in conf_keys] == [own, own]


def make_period_series(session, periods):
    """Return six series, each with one row per (granularity, label) pair in `periods`."""
    periods_df = make_df(
        session, "time_granularity string, time_period string", periods
    )
    return (
        make_keyed_df(session)
        .drop(*periods_df.columns)
        .crossJoin(periods_df.coalesce(1))
        .select(*SCORECARD_KEY)
    )


@pytest.mark.parametrize(
    ("amount", "kind"),
    [("-1.25", "decimal(18,2)"), ("20000000000000000.01", "decimal(20,2)")],
)
def test_combined_rollup_narrows_decimals_when_values_fit(session, amount, kind):
    fact_df = session.range(1).selectExpr(
        *(f"'M' AS {column}" for column in (MARKET_COL, *DIMENSIONS)),
        "DATE'2026-01-01' AS month_start",
        f"{amount} AS amount",
    )
    tables = [
        MetricTable(
            n, Measures(fact_df, money={n: "amount"}), zero_filled_money_columns(n)
        )
        for n in "abc"
    ]
    rollup_df = rollup.roll_up_together(SCOPE, tables, compact=True).select(*"abc")
    assert rollup_df.dtypes == [(name, kind) for name in "abc"]
    assert rollup_df.collect() == [(Decimal(amount),) * 3] * 27 * 3


@pytest.mark.parametrize("markets", [{"M"}, set()])
def test_row_counts_come_from_files_for_tables_without_scores(
    session, blank_card, monkeypatch, markets
):
    tables = derived.DerivedTables(blank_card)
    table_name = "listed_sku_metrics"
    monkeypatch.setattr(tables, "stale_markets", lambda name: frozenset(markets))
    monkeypatch.setattr(type(session.range(0)), "observe", None)
    tables._refresh(
        table_name,
        lambda stale_markets: make_keyed_df(session).limit(6 * len(stale_markets)),
    )
    assert collect_as_dict(
        tables.figures([table_name]), MARKET_COL, "row_count"
    ) == dict.fromkeys(markets, 6)


def test_product_master_does_not_broadcast_sku_warehouse_pairs(
    session, blank_card, monkeypatch
):
    session.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    monkeypatch.setattr(
        "shelfscore.plans.products.CANDIDATES_PER_TASK", 10, raising=False
    )
    warehouses = [{"warehouse_id": warehouse_id} for warehouse_id in "ab"]
    suppliers = [
        {"supplier_id": 1, "is_supplier_deleted": False, "warehouses": warehouses}
    ]
    tables = {
        "catalog_products": [
            {"sku": str(n), "vendor_products": warehouses} for n in range(40)
        ],
        "product_suppliers": [
            {"sku": str(n), "suppliers": suppliers} for n in range(40)
        ],
        "supplier_accounts": [{"account_id": "a", "supplier_id": "1"}],
        **dict.fromkeys(
            ["pim_products", "purchase_orders", "store_transfers", "warehouses"], []
        ),
    }
    for name, rows in tables.items():
        make_raw_table(session, name, rows).write.parquet(
            f"{blank_card.raw.folder}/{name}.parquet"
        )
    master_df = blank_card.products.master
    broadcast_joins = [
        node
        for node in get_physical_plan(master_df).splitlines()
        if "BroadcastHashJoin" in node
    ]
    assert broadcast_joins and not [
        node for node in broadcast_joins if "sku" in node and "warehouse_id" in node
    ]
    stored_df = blank_card.products.lookup.products
    assert (
        stored_df.filter("supplier_id = '1'").count() == 80
        and len(stored_df.inputFiles()) > 4
    )
