"""Tests that compare each rollup strategy with a row-by-row reference implementation."""

import random
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from shelfscore.columns import DIMENSIONS, SCORECARD_KEY
from shelfscore.functions.dates import Calendar, month_start
from shelfscore.operators import series as series_module
from shelfscore.operators.measures import (
    DistinctMeasures,
    Measures,
    MetricTable,
    money_columns,
    passthrough_columns,
)
from shelfscore.operators.rollup import roll_up, roll_up_together
from shelfscore.operators.series import (
    OWNER_COLUMNS,
    TOTAL_LEVEL,
    Scope,
    DeduplicatedSeries,
)
from tests.support import make_df, get_physical_plan

SCHEMA = f"""global_entity_id string, month_start date, {" string, ".join(DIMENSIONS)} string,
    creator string, customer string, order_id bigint, amount decimal(14,2), quantity int"""
TWO_YEARS = Calendar.two_years(date(2026, 4, 20))
SIX_YEARS = Calendar(date(2020, 11, 1), date(2026, 4, 1))

REFERENCE_AGGREGATES = {
    "quantity": lambda rows: sum(row["quantity"] for row in rows),
    "amount": lambda rows: (
        sum(get_non_null_values(rows, "amount"))
        if get_non_null_values(rows, "amount")
        else None
    ),
    "largest": lambda rows: max(row["quantity"] for row in rows),
    "customers": lambda rows: len(set(get_non_null_values(rows, "customer"))),
    "bulk_buyers": lambda rows: len(
        set(get_non_null_values([r for r in rows if r["quantity"] > 3], "customer"))
    ),
    "order_fees": lambda rows: Decimal(sum(set(get_non_null_values(rows, "order_id"))))
    / 100,
}


def get_non_null_values(rows, column):
    return [row[column] for row in rows if row[column] is not None]


def generate_random_rows(num_rows, num_months):
    rng = random.Random(num_rows)
    dimension_values = ["a", "A", "", "_unknown_"]
    cells = [
        {column: rng.choice(dimension_values) for column in DIMENSIONS}
        for _ in range(12)
    ]
    return [
        {
            **rng.choice(cells),
            "global_entity_id": rng.choice("MN"),
            "month_start": month_start(date(2026, 6, 1), -rng.randrange(num_months)),
            "creator": rng.choice(["planner", None]),
            "customer": rng.choice(["", "x", "y", "z", None]),
            "order_id": rng.randrange(-5, 40),
            "amount": rng.choice([None, Decimal(rng.randint(-999, 999)) / 100]),
            "quantity": rng.randint(0, 5),
        }
        for _ in range(num_rows)
    ]


def make_metric_table(fact_df, whole_years=False):
    measures = Measures(
        fact_df,
        sums=passthrough_columns("quantity"),
        money=passthrough_columns("amount"),
        maxima={"largest": "quantity"},
        distinct=[
            DistinctMeasures(
                "customer", {"customers": "true", "bulk_buyers": "quantity > 3"}
            ),
            DistinctMeasures("order_id", money={"order_fees": "order_id * 0.01"}),
        ],
        whole_years=whole_years,
    )
    return MetricTable(
        "sample",
        measures,
        passthrough_columns(*REFERENCE_AGGREGATES)
        | money_columns("amount", "order_fees"),
    )


def reference_rollup_groups(rows, scope, whole_years=False):
    groups = defaultdict(list)
    for row in rows:
        if row["month_start"] not in scope.calendar.months:
            continue
        for period in scope.calendar.periods_of(row["month_start"], whole_years):
            for owner, level in scope.pairs:
                owner_key = row[OWNER_COLUMNS[owner]]
                series_key = (
                    owner,
                    level,
                    owner_key,
                    owner_key if level == TOTAL_LEVEL else row[level],
                )
                split_values = (row[column] for column in scope.split_by)
                groups[
                    row["global_entity_id"], *period, *series_key, *split_values
                ].append(row)
    return groups


def index_by_key(df, key_length=len(SCORECARD_KEY)):
    rows = df.collect()
    assert len({row[:key_length] for row in rows}) == len(rows)
    return {row[:key_length]: row[key_length:] for row in rows}


@pytest.mark.parametrize(
    ("scope", "columns", "whole_years"),
    [
        pytest.param(Scope(TWO_YEARS), REFERENCE_AGGREGATES, False, id="shared series"),
        pytest.param(
            Scope(TWO_YEARS), ["quantity", "amount"], True, id="separate series"
        ),
        pytest.param(
            Scope(TWO_YEARS, levels=(TOTAL_LEVEL,)),
            REFERENCE_AGGREGATES,
            True,
            id="totals only",
        ),
        pytest.param(
            Scope(SIX_YEARS, ("division",), (TOTAL_LEVEL, "level_one"), ("creator",)),
            REFERENCE_AGGREGATES,
            False,
            id="more periods than bits, split by a nullable column",
        ),
    ],
)
def test_roll_up_matches_reference_implementation(spark, scope, columns, whole_years):
    rows = generate_random_rows(300, len(scope.calendar.months) + 4)
    expected = {
        key: tuple(REFERENCE_AGGREGATES[column](group) for column in columns)
        for key, group in reference_rollup_groups(rows, scope, whole_years).items()
    }
    table = make_metric_table(make_df(spark, SCHEMA, rows), whole_years).only(*columns)
    assert (
        index_by_key(roll_up(scope, table), len(SCORECARD_KEY) + len(scope.split_by))
        == expected
    )


def test_cells_are_rehashed_on_hash_collision(spark, monkeypatch):
    scope = Scope(TWO_YEARS)
    rows = generate_random_rows(60, 16)
    original_hash = series_module._hash_of

    def hash_with_initial_collisions(columns, seed):
        return (
            original_hash(columns, seed)
            if seed
            else f"pmod({original_hash(columns, seed)}, 5)"
        )

    monkeypatch.setattr(series_module, "_hash_of", hash_with_initial_collisions)
    table = make_metric_table(make_df(spark, SCHEMA, rows)).only("customers")
    groups = reference_rollup_groups(rows, scope)
    count_customers = REFERENCE_AGGREGATES["customers"]
    assert index_by_key(roll_up(scope, table)) == {
        key: (count_customers(group),) for key, group in groups.items()
    }


def test_cell_keys_distinguish_null_positions_without_a_join(spark):
    scope = Scope(TWO_YEARS, split_by=("creator", "customer"))
    (row,) = generate_random_rows(1, 16)
    rows = [
        row | {"creator": "x", "customer": None},
        row | {"creator": None, "customer": "x"},
    ]
    fact_df = make_df(spark, SCHEMA, rows)
    keyed_df = DeduplicatedSeries(scope, fact_df).locate(fact_df)
    assert len({row.cell_key for row in keyed_df.collect()}) == 2
    assert "Join" not in get_physical_plan(keyed_df)


def test_default_scope_has_27_owner_level_pairs():
    assert len(set(Scope(TWO_YEARS).pairs)) == 27


def test_roll_up_together_preserves_keys_of_each_table(spark):
    scope = Scope(TWO_YEARS, ("division",), (TOTAL_LEVEL, "level_one"))
    sales, stock, bonus = (generate_random_rows(count, 16) for count in (20, 21, 22))

    def make_count_measure(name, rows):
        return Measures(make_df(spark, SCHEMA, rows), sums={name: "1"})

    extra_measures = [make_count_measure("paid", bonus)]
    is_monthly = "time_granularity = 'Monthly'"
    tables = [
        MetricTable(
            "a",
            make_count_measure("sold", sales),
            passthrough_columns("sold", "paid"),
            extra_measures,
        ),
        MetricTable(
            "b",
            make_count_measure("held", stock),
            passthrough_columns("held"),
            covers=is_monthly,
        ),
    ]
    sold, held, paid = (
        {key: len(group) for key, group in reference_rollup_groups(rows, scope).items()}
        for rows in (sales, stock, bonus)
    )
    held = {key: count for key, count in held.items() if key[1] == "Monthly"}
    paid = {key: count for key, count in paid.items() if key in sold}
    assert index_by_key(roll_up_together(scope, tables)) == {
        key: (sold.get(key), paid.get(key), held.get(key), key in sold, key in held)
        for key in sold | held
    }


def test_empty_fact_produces_empty_rollup(spark):
    assert roll_up(
        Scope(TWO_YEARS), make_metric_table(make_df(spark, SCHEMA, []))
    ).isEmpty()


def test_sharding_large_owners_groups_and_cells_preserves_totals(spark, monkeypatch):
    monkeypatch.setattr(series_module, "SHARD_ROWS", 12)
    monkeypatch.setattr(series_module, "FACT_ROWS_PER_TASK", 50)
    scope = Scope(TWO_YEARS)
    rows = generate_random_rows(300, 18)
    expected = {
        key: tuple(agg_func(group) for agg_func in REFERENCE_AGGREGATES.values())
        for key, group in reference_rollup_groups(rows, scope).items()
    }
    assert (
        index_by_key(roll_up(scope, make_metric_table(make_df(spark, SCHEMA, rows))))
        == expected
    )


def test_ids_of_a_skewed_cell_are_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(series_module, "SHARD_ROWS", 10)
    monkeypatch.setattr(series_module, "FACT_ROWS_PER_TASK", 50)
    (row,) = generate_random_rows(1, 16)
    fact_df = make_df(
        spark, SCHEMA, [row | {"order_id": order_id} for order_id in range(400)]
    )
    series = DeduplicatedSeries(Scope(TWO_YEARS), fact_df)
    gathered_df = series.gather(fact_df, ["order_id"]).selectExpr(
        *series.lot, "order_id AS id"
    )
    for ids_df in (gathered_df, series.spread(gathered_df)):
        partition_ids = [
            partition_id
            for (partition_id,) in ids_df.selectExpr("spark_partition_id()").collect()
        ]
        assert (
            len(partition_ids) == 400
            and max(map(partition_ids.count, partition_ids)) < 200
        )
