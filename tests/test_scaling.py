"""Tests for query plan properties whose absence would go unnoticed on small datasets."""

from datetime import date

import pytest

from shelfscore import Scorecard
from shelfscore.functions.dates import DateRange
from shelfscore.operators import orders
from shelfscore.operators.relational import aggregate, get_first_per_group, lookup
from shelfscore.plans.facts import FACT_TABLES
from shelfscore.plans.loads import load_fact, refresh_order_lines
from tests.support import with_run_date, get_physical_plan

# Lower the size thresholds so Spark plans kilobytes of test data as if they were gigabytes.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def as_if_large(spark):
    original_conf = {name: spark.conf.get(name) for name in LARGE_DATA_CONF}
    for name, value in LARGE_DATA_CONF.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share the same key."""
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS k", "id", "md5(string(id)) AS payload"
    )


def test_lookup_uses_skew_join_between_two_aggregations(skewed, as_if_large):
    counts_df = aggregate(skewed, ["k"], "count(*) AS size")
    result_df = aggregate(
        lookup(skewed, counts_df, ["k"]), ["k"], "max(payload)", "sum(size) AS squared"
    )
    assert max(row.squared for row in result_df.collect()) > 20_000**2
    assert "skew=true" in get_physical_plan(result_df)


def test_get_first_per_group_applies_group_limit_before_shuffle(skewed):
    pre_shuffle_plan = get_physical_plan(
        get_first_per_group(skewed, ["k"], "id")
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan and "Partial" in pre_shuffle_plan


def test_skewed_partition_is_written_by_multiple_tasks(card, skewed, as_if_large):
    table = card.table("hot", "part")
    table.replace(
        skewed.selectExpr("if(k = 0, 'hot', string(k % 2)) AS part", "payload")
    )
    assert len(table.read(lambda part: part == "hot").inputFiles()) > 1


def test_unused_item_fields_are_pruned_from_scan(card):
    order_lines_df = orders.build_order_lines(card.facts.completed_orders())
    scan = get_physical_plan(order_lines_df.select("sku", "net_sales_eur")).partition(
        "PushedFilters"
    )[2]
    assert "EqualTo(is_successful,true)" in scan
    assert "total_amt_paid_net_eur" in scan
    assert "unit_cost" not in scan and "value_lc" not in scan


def test_stored_fact_partitions_are_pruned_to_rollup_months(card):
    fact_name = "price_index_month_fact"
    card.facts.stored[fact_name] = load_fact(card, fact_name).read()
    plan = get_physical_plan(card.metrics.table("price_index_metrics"))
    assert ">= 2025-01-01" in plan.partition("PartitionFilters: [")[2].partition("]")[0]


@pytest.mark.parametrize("name", FACT_TABLES)
def test_fact_plans_avoid_broadcast_cartesian_single_partition_and_python_nodes(
    card, name, request
):
    fact_df = card.facts.build(name)
    request.getfixturevalue("as_if_large")
    plan = get_physical_plan(fact_df)
    assert not [
        node
        for node in ("Broadcast", "Cartesian", "SinglePartition", "Python")
        if node in plan
    ]


@pytest.fixture
def written(spark, monkeypatch):
    """Record every DataFrame written during the test."""
    written_dfs, df_class = [], type(spark.range(0))
    original_write = df_class.write
    write_spy = property(lambda df: written_dfs.append(df) or original_write.fget(df))
    monkeypatch.setattr(df_class, "write", write_spy)
    return written_dfs


def find_column_scans(dfs, column):
    """Return the scan nodes in the physical plans of `dfs` that read `column`."""
    leaves_per_plan = (
        df._jdf.queryExecution().sparkPlan().collectLeaves() for df in dfs
    )
    leaves = [
        plan_leaves.apply(i)
        for plan_leaves in leaves_per_plan
        for i in range(plan_leaves.size())
    ]
    return [leaf for leaf in leaves if column in leaf.schema().fieldNames()]


def count_scan_output_rows(scan):
    return (
        scan.executeColumnar().count() and scan.metrics().apply("numOutputRows").value()
    )


def test_refresh_reads_only_date_partitions_in_its_window(
    production_spark, card, tmp_path, request
):
    raw_df = card.raw.read("customer_orders")
    orders_df = raw_df.selectExpr("*", "date(order_created_date_lt) AS order_date")
    orders_df = orders_df.filter("order_date >= '2025-12-01'")
    orders_df.write.parquet(
        str(tmp_path / "raw" / "customer_orders.parquet"), partitionBy="order_date"
    )
    (tmp_path / "raw" / "warehouses.parquet").symlink_to(
        f"{card.raw.folder}/warehouses.parquet"
    )
    card = Scorecard(production_spark, tmp_path / "raw", card.settings, card.products)
    refresh_order_lines(with_run_date(card, date(2026, 4, 19)))

    written = request.getfixturevalue("written")
    refresh_order_lines(card, look_back_days=30)
    (scan,) = find_column_scans(written, "order_items")
    in_window_df = orders_df.filter("order_date BETWEEN '2026-03-01' AND '2026-04-20'")
    assert count_scan_output_rows(scan) == in_window_df.count() < orders_df.count() / 2


def test_chunk_of_prepared_range_scans_only_its_own_dates(production_spark, data_dir):
    raw_tables = Scorecard(production_spark, data_dir).raw
    raw_tables.prepare_windows(
        "customer_orders", DateRange(date(2026, 1, 1), date(2026, 2, 28))
    )
    january = DateRange(date(2026, 1, 1), date(2026, 1, 31))
    (scan,) = find_column_scans(
        [raw_tables.read("customer_orders", january)], "order_items"
    )
    all_orders_df = raw_tables.read("customer_orders")
    assert (
        count_scan_output_rows(scan)
        == all_orders_df.filter(january.holds("order_created_date_lt")).count()
        > 0
    )


def test_product_master_explodes_purchases_once(spark, data_dir, written):
    product_master_df = Scorecard(spark, data_dir).products.product_master()
    assert (
        len(find_column_scans([*written, product_master_df], "products_purchased")) == 1
    )


def test_financial_metrics_look_up_order_lines_once(card, written):
    dfs = [card.metrics.table("financial_metrics"), *written]
    assert (
        len(find_column_scans(dfs, "order_items"))
        == len(find_column_scans(dfs, "is_usual"))
        == 1
    )


def test_order_line_facts_can_share_exploded_order_items(card, written):
    with card.facts.sharing_lines():
        dfs = [
            *map(card.facts.build, ["order_lines", "financial_month_fact"]),
            *written,
        ]
        assert (
            len(find_column_scans(dfs, "order_items"))
            == len(find_column_scans(dfs, "is_usual"))
            == 1
        )
