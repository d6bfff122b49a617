"""Streaming results must match batch results despite out-of-order data, duplicates and restarts."""

import os
from datetime import date, datetime

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shelfscore import Scorecard, StoredTable
from shelfscore.sources.schemas import SCHEMAS
from shelfscore.sources.tables import SORTED_PAGE_ROWS
from shelfscore.streaming import orders as streams
from shelfscore.streaming import sinks
from tests.support import (
    SqlResults,
    assert_same_rows,
    list_partition_files,
    with_run_date,
    count_scanned_rows,
)

ONE_FILE_PER_BATCH = streams.TriggerConfig(files_per_batch=1)


@pytest.fixture
def inbox(data_dir, tmp_path):
    """Create a raw data directory with an empty orders table and symlinks to the other tables."""
    raw_dir = tmp_path / "raw"
    (raw_dir / "customer_orders.parquet").mkdir(parents=True)
    for table in SCHEMAS.keys() - {"customer_orders"}:
        (raw_dir / f"{table}.parquet").symlink_to(data_dir / f"{table}.parquet")
    return raw_dir


@pytest.fixture(scope="module")
def deliveries(data_dir):
    """Split the orders around New Year 2026 into three shuffled batches with duplicates."""
    created_at = pc.field("order_created_date_lt")
    date_filter = (created_at >= datetime(2025, 12, 20)) & (
        created_at < datetime(2026, 1, 10)
    )
    orders = pq.read_table(data_dir / "customer_orders.parquet", filters=date_filter)
    first, second, third = np.array_split(
        np.random.default_rng(2).permutation(len(orders)), 3
    )
    batch_indices = (
        first,
        [*second, *first[:20], *second[:5]],
        [*third, *first[10:30]],
    )
    return [orders.take(indices) for indices in batch_indices]


parametrize_streams = pytest.mark.parametrize(
    ("start", "table", "definition"),
    [
        (streams.stream_order_lines, streams.ORDER_LINES_TABLE, "order_lines_stream"),
        (
            streams.stream_supplier_sales,
            streams.SUPPLIER_SALES_TABLE,
            "supplier_sales_stream",
        ),
        (
            streams.stream_market_customers,
            streams.MARKET_CUSTOMERS_TABLE,
            "market_customers_stream",
        ),
    ],
)


def test_processing_time_trigger_counts_orders_placed_after_start(
    card, inbox, deliveries
):
    card = with_run_date(Scorecard(card.spark, inbox, card.settings), date(2025, 12, 1))
    query = streams.stream_market_customers(
        card, streams.TriggerConfig(interval="1 second")
    )
    try:
        pq.write_table(deliveries[0], inbox / "arriving.parquet")
        (inbox / "customer_orders.parquet" / "new.parquet").symlink_to(
            inbox / "arriving.parquet"
        )
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    totals_df = card.table(streams.MARKET_CUSTOMERS_TABLE).read()
    assert_same_rows(totals_df, SqlResults(inbox)["market_customers"])


def test_small_batches_prune_and_compact_partitions(
    card, inbox, deliveries, monkeypatch
):
    card = Scorecard(card.spark, inbox, card.settings, card.products)
    pq.write_table(deliveries[0], inbox / "customer_orders.parquet" / "history.parquet")
    streams.stream_market_customers(card).awaitTermination()

    completed = deliveries[1].filter(
        pc.field("is_dark_store") & pc.field("is_successful")
    )
    for i, order in enumerate(completed.slice(0, 5).to_pylist()):
        order["order_created_date_lt"] = datetime(2026, 1, 5, i)
        file = inbox / "customer_orders.parquet" / f"{i}.parquet"
        pq.write_table(completed.from_pylist([order], completed.schema), file)
    original_read, input_files = StoredTable.read, []

    def read_spy(table, *args, **kwargs):
        df = original_read(table, *args, **kwargs)
        input_files.extend(df.inputFiles())
        return df

    monkeypatch.setattr(sinks, "MAX_FOLDERS", 2)
    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "read", read_spy)
        streams.stream_market_customers(card, ONE_FILE_PER_BATCH).awaitTermination()

    scanned_partitions = {
        file.split("/")[-2] for file in input_files if "order_date=" in file
    }
    assert scanned_partitions == {"order_date=2026-01-05"}
    for suffix, partition in (("orders", "2026-01-05"), ("ledger", "YTD-2026")):
        df = card.table(f"{streams.MARKET_CUSTOMERS_TABLE}_{suffix}").read(
            partition.__eq__
        )
        assert len({os.path.dirname(file) for file in df.inputFiles()}) <= 2
    totals_df = card.table(streams.MARKET_CUSTOMERS_TABLE).read()
    assert_same_rows(totals_df, SqlResults(inbox)["market_customers"])


def test_large_batch_of_returning_customers_avoids_full_ytd_scan(
    spark, tmp_path, monkeypatch
):
    def make_orders(order_date, *range_args):
        return spark.range(*range_args).selectExpr(
            "'M' AS global_entity_id",
            f"DATE'{order_date}' AS order_date",
            "string(id) AS analytical_customer_id",
        )

    table = StoredTable(
        spark, tmp_path, "ledger", "time_period", sort_by=["customer_hash"]
    )
    dedup_table = sinks.DeduplicatedTable(
        table, ["global_entity_id", "time_period", "analytical_customer_id"]
    )
    returning_count = 5 * sinks.MAX_LOOKUP_KEYS
    total_count = 40_000
    history_df = make_orders("2026-01-05", total_count).union(
        make_orders("2026-04-01", returning_count)
    )
    streams._record_new_customers(dedup_table, history_df)

    original_candidates = sinks.DeduplicatedTable.candidates
    scanned_row_counts = []

    def candidates_spy(*args):
        candidates_df = original_candidates(*args)
        scanned_row_counts.append(count_scanned_rows(candidates_df))
        return candidates_df

    monkeypatch.setattr(sinks.DeduplicatedTable, "candidates", candidates_spy)
    # One customer is new this year and orders in two months; another last ordered in January.
    batch_df = make_orders("2026-04-30", -1, returning_count + 1).union(
        make_orders("2026-05-01", -1, 1)
    )
    streams._record_new_customers(dedup_table, batch_df)
    _, _, ytd_scanned_rows = scanned_row_counts
    max_scanned_rows = (
        2 * len(list_partition_files(table, "YTD-2026")) * SORTED_PAGE_ROWS
    )
    assert 0 < ytd_scanned_rows <= max_scanned_rows < total_count
    assert dict(table.read().groupBy("time_period").count().collect()) == {
        "2026-01-01": total_count,
        "2026-04-01": returning_count + 2,
        "2026-05-01": 2,
        "Q1-2026": total_count,
        "Q2-2026": returning_count + 2,
        "YTD-2026": total_count + 1,
    }


@pytest.mark.parametrize("size", [100_000, 600_000])
def test_small_batch_scan_is_bounded_regardless_of_table_size(
    production_spark, tmp_path, size
):
    def make_customers(*range_args):
        ids_df = production_spark.range(*range_args)
        return ids_df.selectExpr("'YTD-2026' AS period", "id", "xxhash64(id) AS hash")

    table = StoredTable(
        production_spark, tmp_path, "ledger", "period", sort_by=["hash"]
    )
    dedup_table = sinks.DeduplicatedTable(table, ["id"])
    dedup_table.append_unseen(make_customers(size))
    batch_df = make_customers(size - 15, size + 15)
    assert (
        count_scanned_rows(dedup_table.candidates(batch_df))
        <= 30 * len(table.read().inputFiles()) * 1000
    )
    assert (
        count_scanned_rows(dedup_table.candidates(make_customers(size - 2, size + 1)))
        < size / 10
    )

    dedup_table.append_unseen(batch_df)
    for batch_size in (sinks.MAX_LOOKUP_KEYS, sinks.MAX_LOOKUP_KEYS + 2):
        dedup_table.append_unseen(
            make_customers(size - batch_size // 2, size + batch_size // 2)
        )
        assert table.read().count() == size + batch_size // 2
