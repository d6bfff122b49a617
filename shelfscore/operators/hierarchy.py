"""Resolves each supplier account to the root of its account hierarchy (family)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfscore.columns import MARKET_COL, SUPPLIER_KEY
from shelfscore.operators.relational import aggregate, get_first_per_group, lookup
from shelfscore.sources.scratch import stage

# Each pass follows this many pointers from the previous pass, so the reachable depth grows 6x per pass.
POINTER_JUMPS_PER_PASS = 5

# Target number of `descendants` array elements per task when writing the hierarchy table.
ENTRIES_PER_TASK = 5_000_000

_ACCOUNT_COLUMNS = (
    "account_id",
    MARKET_COL,
    "supplier_id",
    "global_supplier_id",
    "supplier_name",
    "parent_account_id",
)


def resolve_root_accounts(accounts: DataFrame) -> DataFrame:
    """Return accounts whose parent chain ends at a root in the same market, with root and depth.

    Uses pointer jumping: each account points to its furthest known ancestor and then advances to
    that ancestor's pointer, so the number of passes is logarithmic in the longest chain. Tree depths
    are contiguous, so iteration stops once no resolved chain has the maximum reachable length. Any
    account still unresolved must lead to a cycle or a missing parent, and is dropped.
    """
    pointers = accounts.selectExpr(
        *_ACCOUNT_COLUMNS,
        "coalesce(parent_account_id, account_id) AS ancestor_id",
        "parent_account_id IS NULL AS is_resolved",
        "supplier_id AS principal_supplier_id",
        "1L AS chain_length",
    )
    for pass_number in count(1):
        updated_pointers = run_pointer_jumping_pass(
            pointers,
            f"ancestor_id <=> next_account_id AND {MARKET_COL} <=> next_{MARKET_COL}",
            ancestor_id="next_ancestor_id",
            is_resolved="next_is_resolved",
            principal_supplier_id="next_principal_supplier_id",
            chain_length="if(is_resolved, chain_length, chain_length + next_chain_length)",
        )
        pointers = stage(updated_pointers, "hierarchy", supersedes=pointers)
        max_chain_length = (POINTER_JUMPS_PER_PASS + 1) ** pass_number
        if pointers.filter(
            f"is_resolved AND chain_length = {max_chain_length}"
        ).isEmpty():
            break
    return pointers.filter("is_resolved").selectExpr(
        *_ACCOUNT_COLUMNS,
        "ancestor_id AS root_account_id",
        "principal_supplier_id",
        "int(chain_length - 1) AS depth",
    )


def run_pointer_jumping_pass(
    pointers: DataFrame, join_condition: str, **update_exprs: str
) -> DataFrame:
    """Run one pointer-jumping pass by repeatedly self-joining on the SQL `join_condition`.

    The right side of each join is a snapshot from before the pass, with columns prefixed `next_`.
    `update_exprs` maps each column to update to the SQL expression for its new value.
    """
    snapshot = pointers.selectExpr(
        *(f"{column} AS next_{column}" for column in pointers.columns)
    )
    select_exprs = [
        f"{update_exprs[c]} AS {c}" if c in update_exprs else c
        for c in pointers.columns
    ]
    for _ in range(POINTER_JUMPS_PER_PASS):
        pointers = pointers.join(snapshot, expr(join_condition), "left").selectExpr(
            *select_exprs
        )
    return pointers


def supplier_hierarchy(resolved_accounts: DataFrame) -> DataFrame:
    """Return each resolved account with its parent and root supplier IDs and its family's members.

    The `descendants` array is repeated on every member, so the output is inherently quadratic in
    family size. Nothing downstream reads the array; use `family_members` for large families.
    """
    parents = resolved_accounts.selectExpr(
        "account_id AS parent_account_id", "supplier_id AS parent_supplier_id"
    )
    families = aggregate(
        resolved_accounts.filter("supplier_id IS NOT NULL"),
        ["root_account_id"],
        "sort_array(collect_list(struct(account_id, supplier_id))) AS descendants",
    )
    # Repartition based on the output size before the join copies the array to every member.
    entry_counts = aggregate(
        resolved_accounts,
        ["root_account_id"],
        "count(*) * count(supplier_id) AS entries",
    )
    num_partitions = (
        1
        + entry_counts.selectExpr("nvl(sum(entries), 0)").first()[0] // ENTRIES_PER_TASK
    )
    members = lookup(resolved_accounts, parents, ["parent_account_id"]).repartition(
        num_partitions, "account_id"
    )
    return lookup(members, families, ["root_account_id"]).selectExpr(
        *_ACCOUNT_COLUMNS,
        "parent_supplier_id",
        "root_account_id",
        "principal_supplier_id",
        "CASE WHEN supplier_id = principal_supplier_id THEN true END AS is_principal",
        "descendants",
    )


def family_members(resolved_accounts: DataFrame) -> DataFrame:
    """Return one row per account that has a supplier ID, with the size of its family."""
    members = resolved_accounts.filter("supplier_id IS NOT NULL")
    family_sizes = aggregate(members, ["root_account_id"], "count(*) AS family_size")
    return lookup(members, family_sizes, ["root_account_id"]).selectExpr(
        MARKET_COL,
        "root_account_id",
        "principal_supplier_id",
        "account_id",
        "supplier_id",
        "family_size",
    )


def build_supplier_directory(resolved_accounts: DataFrame) -> DataFrame:
    """Return the name, global ID and principal per market and supplier, from its lowest `account_id`."""
    first_accounts = get_first_per_group(
        resolved_accounts.filter("supplier_id IS NOT NULL"), SUPPLIER_KEY, "account_id"
    )
    return first_accounts.selectExpr(
        *SUPPLIER_KEY, "supplier_name", "global_supplier_id", "principal_supplier_id"
    )
