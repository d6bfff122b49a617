import random

import pytest

from shelfscore.operators.hierarchy import (
    resolve_root_accounts,
    build_supplier_directory,
    supplier_hierarchy,
)
from tests.support import collect_as_dict, make_raw_table


def make_account(account_id, parent_id=None, **fields):
    return {"account_id": account_id, "parent_account_id": parent_id, **fields}


def reference_root(account, accounts_by_id):
    visited, current = set(), account
    while current["account_id"] not in visited:
        if current["parent_account_id"] is None:
            return current["account_id"]
        visited.add(current["account_id"])
        current = accounts_by_id.get(current["parent_account_id"])
        if (
            current is None
            or current["global_entity_id"] != account["global_entity_id"]
        ):
            return None
    return None


@pytest.mark.parametrize("length", [1, 6, 7, 37])
def test_chains_resolve_at_and_beyond_single_pass_depth(spark, length):
    chain = [make_account(f"a{i}", f"a{i - 1}" if i else None) for i in range(length)]
    resolved_df = resolve_root_accounts(
        make_raw_table(spark, "supplier_accounts", chain)
    )
    roots = collect_as_dict(resolved_df, "account_id", "root_account_id")
    assert roots == {f"a{i}": "a0" for i in range(length)}


def test_roots_match_reference_traversal_with_cycles_and_orphans(spark):
    rng = random.Random(7)
    rows = [make_account(f"deep{i}", f"deep{i - 1}" if i else None) for i in range(300)]
    rows += [make_account(f"ring{i}", f"ring{(i + 1) % 6}") for i in range(6)]
    rows += [
        make_account("self", "self"),
        make_account("below", "ring0"),
        make_account("orphan", "nobody"),
    ]
    rows = [{**row, "global_entity_id": "M"} for row in rows]
    for i in range(500):
        parent_id = f"a{rng.randrange(520)}" if rng.random() < 0.85 else None
        rows.append(
            make_account(
                f"a{i}", parent_id, global_entity_id=rng.choice("M" * 19 + "N")
            )
        )
    accounts_by_id = {row["account_id"]: row for row in rows}
    expected_roots = {
        account_id: root
        for account_id, row in accounts_by_id.items()
        if (root := reference_root(row, accounts_by_id))
    }

    resolved_df = resolve_root_accounts(
        make_raw_table(spark, "supplier_accounts", rows)
    )
    assert (
        collect_as_dict(resolved_df, "account_id", "root_account_id") == expected_roots
    )


@pytest.mark.parametrize("rows", [[], [make_account("a", "b"), make_account("b", "a")]])
def test_result_is_empty_without_root_account(spark, rows):
    assert resolve_root_accounts(
        make_raw_table(spark, "supplier_accounts", rows)
    ).isEmpty()


def test_hierarchy_resolves_descendants_and_principal_suppliers(spark):
    rows = [
        make_account("root", supplier_id="1", supplier_name="Holding"),
        make_account(
            "Twin", "root", supplier_id="1", supplier_name="First by code point"
        ),
        make_account("shell", "root"),
        make_account("leaf", "shell", supplier_id="2"),
        make_account("empty"),
    ]
    resolved_df = resolve_root_accounts(
        make_raw_table(spark, "supplier_accounts", rows)
    )
    hierarchy = {
        row.account_id: row for row in supplier_hierarchy(resolved_df).collect()
    }
    assert hierarchy["shell"].descendants == [
        ("Twin", "1"),
        ("leaf", "2"),
        ("root", "1"),
    ]
    assert hierarchy["empty"].descendants is None
    assert [
        hierarchy[account_id].is_principal for account_id in ("root", "Twin", "leaf")
    ] == [True, True, None]
    assert (
        hierarchy["leaf"].parent_supplier_id,
        hierarchy["leaf"].principal_supplier_id,
    ) == (None, "1")
    supplier_names = collect_as_dict(
        build_supplier_directory(resolved_df), "supplier_id", "supplier_name"
    )
    assert supplier_names == {"1": "First by code point", "2": None}
