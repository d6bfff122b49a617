"""Diagnose supplier accounts with no root and identify the parent link that needs fixing."""

from pyspark.sql import DataFrame

from shelfscore.columns import MARKET_COL, SUPPLIER_KEY
from shelfscore.operators.hierarchy import (
    POINTER_JUMPS_PER_PASS,
    run_pointer_jumping_pass,
    resolve_root_accounts,
)
from shelfscore.operators.relational import aggregate, lookup, union_all
from shelfscore.sources.scratch import stage


def unrooted_accounts(
    accounts: DataFrame, rooted_accounts: DataFrame, all_accounts: DataFrame
) -> DataFrame:
    """Return the `accounts` missing from `rooted_accounts`, each with the broken link responsible.

    The cause is a `missing_parent`, a parent that `all_accounts` lists in an `other_market`, or a
    `cycle`. Removing all broken links leaves a forest, so standard root resolution finds each
    account's break point and its distance from it.
    """
    unrooted = stage(
        accounts.join(rooted_accounts, "account_id", "left_anti"), "dropped"
    )
    broken_links = stage(
        union_all(
            [
                _find_orphan_accounts(unrooted, all_accounts),
                _find_cycle_members(unrooted),
            ]
        ),
        "breaks",
    )
    forest = lookup(unrooted, broken_links, ["account_id"]).selectExpr(
        "* EXCEPT (parent_account_id)",
        "if(cause IS NULL, parent_account_id, NULL) AS parent_account_id",
    )
    resolved = resolve_root_accounts(stage(forest, "mended"))
    causes_by_root = broken_links.withColumnRenamed("account_id", "root_account_id")
    account_causes = lookup(resolved, causes_by_root, ["root_account_id"]).selectExpr(
        "account_id", "cause", "break_account_id", "depth AS links_to_break"
    )
    affected_counts = aggregate(
        account_causes, ["break_account_id"], "count(*) AS affected_accounts"
    )
    diagnostics = unrooted.join(
        lookup(account_causes, affected_counts, ["break_account_id"]), "account_id"
    )
    rooted_suppliers = rooted_accounts.selectExpr(
        *SUPPLIER_KEY, "true AS survives"
    ).distinct()
    return lookup(diagnostics, rooted_suppliers, SUPPLIER_KEY).selectExpr(
        "account_id",
        *SUPPLIER_KEY,
        "supplier_name",
        "parent_account_id",
        "cause",
        "break_account_id",
        "links_to_break",
        "affected_accounts",
        "supplier_id IS NOT NULL AND survives IS NULL AS supplier_lost",
    )


def _find_orphan_accounts(unrooted: DataFrame, all_accounts: DataFrame) -> DataFrame:
    """Return accounts whose direct parent is missing or in another market."""
    parents = all_accounts.selectExpr(
        "account_id AS parent_account_id", f"{MARKET_COL} AS parent_market"
    )
    with_parent_market = lookup(unrooted, parents, ["parent_account_id"])
    return with_parent_market.filter(
        f"parent_market IS DISTINCT FROM {MARKET_COL}"
    ).selectExpr(
        "account_id",
        "if(parent_market IS NULL, 'missing_parent', 'other_market') AS cause",
        "account_id AS break_account_id",
    )


def _find_cycle_members(unrooted: DataFrame) -> DataFrame:
    """Return the accounts that are part of a cycle, each with the smallest ID in its cycle.

    After enough hops, every unterminated chain has entered and fully traversed a cycle, and each
    cycle member is the current ancestor of some account. Accounts that are not a current ancestor
    are pruned after every pass, so the number remaining is an upper bound on the hops needed.
    """
    links = unrooted.selectExpr(
        "account_id",
        MARKET_COL,
        "parent_account_id AS ancestor_id",
        "account_id AS smallest_id",
    )
    join_condition = (
        f"ancestor_id <=> next_account_id AND {MARKET_COL} <=> next_{MARKET_COL}"
    )
    min_id_expr = "least(smallest_id, next_smallest_id)"
    num_hops = 1
    while num_hops < links.count():
        next_links = run_pointer_jumping_pass(
            links,
            join_condition,
            ancestor_id="next_ancestor_id",
            smallest_id=min_id_expr,
        )
        next_links = stage(
            next_links.filter("ancestor_id IS NOT NULL"), "cycles", supersedes=links
        )
        links = stage(_filter_to_ancestors(next_links), "cycles", supersedes=next_links)
        num_hops *= POINTER_JUMPS_PER_PASS + 1
    return _filter_to_ancestors(links).selectExpr(
        "account_id", "'cycle' AS cause", "smallest_id AS break_account_id"
    )


def _filter_to_ancestors(links: DataFrame) -> DataFrame:
    ancestors = links.selectExpr("ancestor_id AS account_id", MARKET_COL).distinct()
    return links.join(ancestors, ancestors.columns, "left_semi")
