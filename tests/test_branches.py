"""Test interval labels, subtree totals and unrooted account causes against naive traversals."""

import random
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from shelfscore.columns import MARKET_COL
from shelfscore.functions.dates import Calendar
from shelfscore.operators import branches
from shelfscore.operators.hierarchy import resolve_root_accounts
from shelfscore.operators.unrooted import unrooted_accounts
from shelfscore.queries import products
from shelfscore.sources.scratch import stage
from tests.support import make_df, collect_as_dict, make_raw_table


def make_accounts(spark, parents, markets=None, suppliers=None):
    rows = [
        {
            "account_id": account_id,
            "parent_account_id": parent,
            "supplier_id": (suppliers or {}).get(account_id),
            MARKET_COL: (markets or {}).get(account_id, "M"),
        }
        for account_id, parent in parents.items()
    ]
    return make_raw_table(spark, "supplier_accounts", rows)


def reference_branch_members(parents):
    members = {account_id: set() for account_id in parents}
    for account_id in parents:
        ancestor = account_id
        while ancestor is not None:
            members[ancestor].add(account_id)
            ancestor = parents[ancestor]
    return members


def assert_intervals_match_branches(rows):
    account_by_position = {
        (row.root_account_id, row.first_position): row.account_id for row in rows
    }
    members = reference_branch_members(
        {row.account_id: row.parent_account_id for row in rows}
    )
    depths = Counter(member for branch in members.values() for member in branch)
    assert len(account_by_position) == len(rows)
    for row in rows:
        interval = range(row.first_position, row.last_position + 1)
        assert {
            account_by_position[row.root_account_id, pos] for pos in interval
        } == members[row.account_id]
        assert row.depth == depths[row.account_id] - 1


def test_subtree_totals_match_reference_for_deep_wide_and_random_trees(
    spark, monkeypatch
):
    rng = random.Random(3)
    parents = {f"deep{i}": f"deep{i - 1}" if i else None for i in range(90)}
    parents |= {"hub": None, "": None, ">": "", "<": ">", "alone": None}
    parents |= {f"spoke{i}": "hub" for i in range(100)}
    for i in range(150):
        parents[f"a{i}"] = f"a{rng.randrange(i)}" if i % 60 else None
    monkeypatch.setattr(branches, "SIBLING_BUCKETS", 7)
    monkeypatch.setattr(branches, "BLOCK_POSITIONS", 16)

    tree = branches.label_subtree_ranges(
        resolve_root_accounts(make_accounts(spark, parents))
    )
    values_df = stage(
        tree.selectExpr("*", "bigint(hash(account_id)) AS value"), "valued"
    )
    rows = branches.compute_subtree_totals(values_df, ["value"]).collect()
    assert_intervals_match_branches(rows)
    values = {row.account_id: row.value for row in rows}
    expected = {
        account_id: sum(map(values.get, members))
        for account_id, members in reference_branch_members(parents).items()
    }
    assert {row.account_id: row.branch_value for row in rows} == expected


def test_branch_sales_counts_shared_supplier_once_and_null_amount_as_sale(spark):
    parents = {
        "root": None,
        "shell": "root",
        "b": "shell",
        "a": "root",
        "c": "b",
        "idle": "root",
    }
    accounts = make_accounts(
        spark, parents, suppliers={"a": "1", "b": "1", "c": "2", "idle": "3"}
    )
    fact = make_df(
        spark,
        f"{MARKET_COL} string, supplier_id string, month_start date, net_sales_eur decimal(14,2)",
        [
            ("M", "1", date(2025, 2, 1), Decimal("10.01")),
            ("M", "2", date(2025, 3, 1), Decimal("-3")),
            ("M", "2", date(2025, 6, 1), None),
            ("M", "no account", date(2025, 2, 1), Decimal(99)),
            ("other market", "3", date(2025, 2, 1), Decimal(99)),
        ],
    )
    tree = branches.label_subtree_ranges(resolve_root_accounts(accounts))
    sales = branches.branch_sales(tree, fact, Calendar.two_years(date(2026, 4, 20)))
    metrics_expr = "(branch_accounts, selling_accounts, double(own_sales_eur), double(branch_sales_eur))"
    actual = collect_as_dict(sales, "(time_period, account_id)", metrics_expr)
    assert {
        account_id: metrics
        for (period, account_id), metrics in actual.items()
        if period == "YTD-2025"
    } == {
        "root": (6, 2, 0, 7.01),
        "a": (1, 1, 10.01, 10.01),
        "shell": (3, 1, 0, -3),
        "b": (2, 1, 0, -3),
        "c": (1, 1, -3, -3),
    }
    assert actual["Q2-2025", "root"] == (6, 1, 0, 0) and ("Q2-2025", "a") not in actual


def reference_broken_link(start, parents, markets):
    path = [start]
    while (parent := parents[path[-1]]) is not None:
        if parent not in parents:
            return "missing_parent", path[-1], len(path) - 1
        if markets.get(parent) != markets.get(start):
            return "other_market", path[-1], len(path) - 1
        if parent in path:
            return "cycle", min(path[path.index(parent) :]), path.index(parent)
        path.append(parent)
    return None


def get_unrooted_accounts(spark, parents, markets, suppliers=None):
    accounts = make_accounts(spark, parents, markets, suppliers)
    return unrooted_accounts(accounts, resolve_root_accounts(accounts), accounts)


def test_unrooted_causes_match_reference_for_malformed_hierarchy(spark):
    rng = random.Random(11)
    parents = {f"ring{i}": f"ring{(i + 1) % 217}" for i in range(217)}
    parents |= {f"Tail{i}": f"Tail{i - 1}" if i else "ring100" for i in range(40)}
    parents |= {"self": "self", "blank": "", "here": "there", "there": "here"}
    parents |= {"￿": "\U0001f600", "\U0001f600": "￿"}
    parents |= {
        f"a{i}": f"a{rng.randrange(305)}" if i % 50 else None for i in range(300)
    }
    markets = dict.fromkeys(["there", *(f"a{i}" for i in range(7, 300, 70))], "N")

    broken_links = {
        account_id: link
        for account_id in parents
        if (link := reference_broken_link(account_id, parents, markets))
    }
    affected_counts = Counter(
        break_account_id for _, break_account_id, _ in broken_links.values()
    )
    columns = "(cause, break_account_id, links_to_break, affected_accounts)"
    actual = collect_as_dict(
        get_unrooted_accounts(spark, parents, markets), "account_id", columns
    )
    assert actual == {
        account_id: (*link, affected_counts[link[1]])
        for account_id, link in broken_links.items()
    }


@pytest.mark.parametrize(
    ("parents", "causes"),
    [
        ({}, {}),
        ({"a": "a"}, {"a": "cycle"}),
        ({"a": None, "b": "?"}, {"b": "missing_parent"}),
    ],
)
def test_unrooted_causes_for_minimal_inputs(spark, parents, causes):
    assert (
        collect_as_dict(
            get_unrooted_accounts(spark, parents, {}), "account_id", "cause"
        )
        == causes
    )


def test_flags_supplier_lost_only_without_rooted_account_in_same_market(spark):
    parents = {"sound": None, "twin": "?", "only": "?", "abroad": "?", "shell": "?"}
    suppliers = {"sound": "1", "twin": "1", "only": "2", "abroad": "1"}
    unrooted_df = get_unrooted_accounts(spark, parents, {"abroad": "N"}, suppliers)
    actual = collect_as_dict(unrooted_df, "account_id", "supplier_lost")
    assert actual == {"twin": False, "only": True, "abroad": True, "shell": False}
