"""Streaming queries over incoming order files.

Each public function starts a query and returns it. By default the query processes the available
files and stops; with an `interval` it runs continuously. When restarted with the same output
folder, it resumes from its checkpoint.

An available-now query processes orders up to and including the run date, and buffers later ones
until a run whose date has reached them. A long-running query processes every order immediately.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfscore.columns import DIMENSIONS, MARKET_COL, MARKET_PERIOD_KEY, SUPPLIER_KEY
from shelfscore.functions.dates import (
    MONTHLY,
    QUARTERLY,
    YTD,
    DateRange,
    month_start_expr,
    explode_periods,
)
from shelfscore.functions.numbers import money_sum, safe_divide
from shelfscore.operators.orders import LINE_KEY, completed_orders
from shelfscore.operators.relational import aggregate, union_all
from shelfscore.plans.scorecard import Scorecard
from shelfscore.sources.scratch import release_staged, stage
from shelfscore.streaming.sinks import (
    DeduplicatedTable,
    RunningTotals,
    FutureOrderBuffer,
)

ORDER_LINES_TABLE = "live_order_lines"
SUPPLIER_SALES_TABLE = "live_supplier_sales"
MARKET_CUSTOMERS_TABLE = "live_market_customers"

_LINE_COLUMNS = (
    *LINE_KEY,
    "warehouse_id",
    "sku",
    "quantity_sold",
    "net_sales_eur",
    "cogs_eur",
    "net_sales_lc",
    "cogs_lc",
    *DIMENSIONS,
)
_CUSTOMER_ID_COLUMN = "analytical_customer_id"
_SALES_AMOUNT_COLUMNS = ("net_sales_eur", "cogs_eur", "funding_eur", "promo_sales_eur")

_MAX_DATE = date(9999, 12, 30)

# A small batch with late orders still writes to hundreds of partitions, so it needs several tasks.
_MICRO_BATCH_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}


@dataclass(frozen=True)
class TriggerConfig:
    """The maximum number of files per micro-batch and the trigger interval, e.g. '5 minutes'."""

    files_per_batch: int | None = 1000
    interval: str | None = None


CATCH_UP_TRIGGER = TriggerConfig()


def stream_order_lines(
    card: Scorecard, pace: TriggerConfig = CATCH_UP_TRIGGER
) -> StreamingQuery:
    """Append the enriched lines of every new order to a table partitioned by order date."""
    lines_table = DeduplicatedTable(
        card.table(ORDER_LINES_TABLE, "order_date"), ["order_id"]
    )

    def process_batch(orders_df: DataFrame) -> None:
        lines_df = card.facts.order_lines(orders_df).selectExpr(*_LINE_COLUMNS)
        lines_table.append_unseen(lines_df, arrivals=orders_df)
        lines_table.tidy()

    return _start_stream(
        card,
        ORDER_LINES_TABLE,
        _read_order_stream(card, None, pace),
        process_batch,
        pace,
    )


def stream_supplier_sales(
    card: Scorecard, pace: TriggerConfig = CATCH_UP_TRIGGER
) -> StreamingQuery:
    """Maintain monthly sales and margin per supplier, updating past months for late orders."""
    orders_table = DeduplicatedTable(
        card.table(f"{SUPPLIER_SALES_TABLE}_ledger", "order_date"), ["order_id"]
    )
    sales_totals = RunningTotals(
        card.table(SUPPLIER_SALES_TABLE, "month_start"),
        [orders_table],
        _aggregate_sales,
    )
    month_expr = f"{month_start_expr('order_date')} AS month_start"

    def process_batch(orders_df: DataFrame) -> None:
        order_totals_df = aggregate(
            card.facts.order_lines(orders_df),
            ["order_id", "order_date", *SUPPLIER_KEY, month_expr],
            "1L AS order_count",
            "count(*) AS line_count",
            *(f"{money_sum(column)} AS {column}" for column in _SALES_AMOUNT_COLUMNS),
        )
        orders_table.append_unseen(order_totals_df, arrivals=orders_df)
        sales_totals.catch_up()

    return _start_stream(
        card,
        SUPPLIER_SALES_TABLE,
        _read_order_stream(card, None, pace),
        process_batch,
        pace,
    )


def _aggregate_sales(rows: DataFrame) -> DataFrame:
    totals_df = aggregate(
        rows,
        [*SUPPLIER_KEY, "month_start"],
        "sum(order_count) AS order_count",
        "sum(line_count) AS line_count",
        *(f"{money_sum(column)} AS {column}" for column in _SALES_AMOUNT_COLUMNS),
    )
    margin_expr = safe_divide("net_sales_eur + funding_eur - cogs_eur", "net_sales_eur")
    return totals_df.selectExpr("*", f"{margin_expr} AS front_margin_eur")


def stream_market_customers(
    card: Scorecard, pace: TriggerConfig = CATCH_UP_TRIGGER
) -> StreamingQuery:
    """Maintain exact distinct customer and order counts per market by month, quarter and year."""
    orders_table = DeduplicatedTable(
        card.table(f"{MARKET_CUSTOMERS_TABLE}_orders", "order_date"),
        ["order_id"],
        lambda rows: rows.selectExpr(
            MARKET_COL, explode_periods("order_date"), "1L AS market_orders"
        ),
    )
    customers_table = DeduplicatedTable(
        card.table(
            f"{MARKET_CUSTOMERS_TABLE}_ledger", "time_period", sort_by=["customer_hash"]
        ),
        [MARKET_COL, "time_period", _CUSTOMER_ID_COLUMN],
        lambda rows: rows.selectExpr(*MARKET_PERIOD_KEY, "1L AS market_customers"),
    )
    totals_table = card.table(MARKET_CUSTOMERS_TABLE, "time_period")
    market_totals = RunningTotals(
        totals_table, [orders_table, customers_table], _aggregate_reach
    )

    def process_batch(orders_df: DataFrame) -> None:
        orders_table.append_unseen(orders_df.drop(_CUSTOMER_ID_COLUMN).distinct())
        _record_new_customers(customers_table, orders_df)
        market_totals.catch_up()

    orders_df = _read_order_stream(card, card.metrics.scope.calendar.first_month, pace)
    headers_df = orders_df.selectExpr(
        MARKET_COL, "order_date", "order_id", _CUSTOMER_ID_COLUMN
    )
    return _start_stream(card, MARKET_CUSTOMERS_TABLE, headers_df, process_batch, pace)


def _record_new_customers(
    customers_table: DeduplicatedTable, orders_df: DataFrame
) -> None:
    """Append each customer in `orders_df` to the periods in which they are not yet recorded.

    A customer's month, quarter and year rows are committed atomically, so a customer present in one
    period is also present in the enclosing ones. Only customers new to the month are therefore looked
    up in the quarter, and only those new to the quarter in the year, so regular customers never
    trigger a read of the yearly partition.
    """
    customer_month_key = [MARKET_COL, "month_start", _CUSTOMER_ID_COLUMN]
    identified_df = orders_df.filter(f"{_CUSTOMER_ID_COLUMN} IS NOT NULL")
    customers_df = identified_df.selectExpr(
        MARKET_COL,
        f"{month_start_expr('order_date')} AS month_start",
        _CUSTOMER_ID_COLUMN,
    )
    hash_expr = f"xxhash64({MARKET_COL}, {_CUSTOMER_ID_COLUMN}) AS customer_hash"
    customers_df = customers_df.distinct()
    new_customer_dfs = []
    for granularity in (MONTHLY, QUARTERLY, YTD):
        candidates_df = customers_df.selectExpr(
            *customer_month_key, explode_periods("month_start"), hash_expr
        )
        candidates_df = candidates_df.filter(f"time_granularity = '{granularity}'")
        customers_df = stage(customers_table.unseen(candidates_df), "newcomers")
        new_customer_dfs.append(customers_df)
    columns = (
        MARKET_COL,
        "time_granularity",
        "time_period",
        _CUSTOMER_ID_COLUMN,
        "customer_hash",
    )
    customers_table.table.append(
        union_all(new_customer_dfs).selectExpr(*columns).distinct()
    )
    release_staged(*new_customer_dfs)


def _aggregate_reach(rows: DataFrame) -> DataFrame:
    count_cols = ("market_customers", "market_orders")
    return aggregate(
        rows,
        MARKET_PERIOD_KEY,
        *(f"nvl(sum({name}), 0) AS {name}" for name in count_cols),
    )


def _read_order_stream(
    card: Scorecard, start_date: date | None, pace: TriggerConfig
) -> DataFrame:
    orders_df = card.raw.stream("customer_orders", pace.files_per_batch)
    return completed_orders(orders_df, DateRange(start_date, _MAX_DATE))


def _start_stream(
    card: Scorecard,
    name: str,
    orders_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    pace: TriggerConfig,
) -> StreamingQuery:
    cutoff_date = _MAX_DATE if pace.interval else card.settings.run_date
    order_buffer = FutureOrderBuffer(
        card.table(f"{name}_pending", "order_date"), cutoff_date, process_batch
    )
    order_buffer.admit_due()

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A streaming query runs in a cloned session, so these settings only affect this query.
        for key, value in _MICRO_BATCH_CONF.items():
            batch_df.sparkSession.conf.set(key, value)
        order_buffer.receive(batch_df)

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    return (
        orders_df.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", f"{card.table(name).path}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
