"""Subtree totals for the supplier account hierarchy, in time and space linear in the account count.

The accounts of each tree are numbered in depth-first preorder. Every subtree (branch) is then a
contiguous range of positions, and its total is the difference of two prefix sums. This avoids
materialising the transitive closure of ancestor-descendant pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfscore.columns import MARKET_COL, SUPPLIER_KEY
from shelfscore.functions.dates import Calendar
from shelfscore.functions.numbers import money
from shelfscore.operators.hierarchy import run_pointer_jumping_pass
from shelfscore.operators.relational import aggregate, get_first_per_group, lookup
from shelfscore.sources.scratch import stage

# Siblings are sorted in hash buckets and prefix sums are computed in fixed-size blocks. This avoids
# skewed tasks even when a single parent or tree holds a third of all accounts.
SIBLING_BUCKETS = 1024
BLOCK_POSITIONS = 65536

_HIERARCHY_COLUMNS = (
    MARKET_COL,
    "supplier_id",
    "parent_account_id",
    "root_account_id",
    "depth",
)


def label_subtree_ranges(rooted_df: DataFrame) -> DataFrame:
    """Label each rooted account with the `first_position` and `last_position` of its subtree.

    Positions start at 1 in each tree, and an account's own position is the first in its subtree. An
    account is in a subtree if and only if it has the same root and its position is in that range.

    An Euler tour enters and exits each account once, and each step's predecessor can be derived
    from the account's neighbours alone. Pointer jumping then counts the entry steps up to each step
    (Tarjan and Vishkin, 1985), in a number of passes that is logarithmic in the tree size.
    """
    steps_df = stage(_steps(rooted_df), "steps")
    while not steps_df.filter("earlier IS NOT NULL").isEmpty():
        next_steps_df = run_pointer_jumping_pass(
            steps_df,
            # Join finished steps to themselves to avoid a skewed join key.
            "nvl(earlier, step) = next_step",
            earlier="if(earlier IS NULL, NULL, next_earlier)",
            entries="if(earlier IS NULL, entries, entries + next_entries)",
        )
        steps_df = stage(next_steps_df, "steps", supersedes=steps_df)
    positions_df = aggregate(
        steps_df,
        ["substr(step, 2) AS account_id"],
        "min(entries) AS first_position",
        "max(entries) AS last_position",
    )
    return rooted_df.selectExpr("account_id", *_HIERARCHY_COLUMNS).join(
        positions_df, "account_id"
    )


def compute_subtree_totals(tree_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `branch_<column>`, the subtree sum of each of `columns`, to the labelled accounts.

    `tree_df` must contain every account of each tree, and `columns` must hold non-null integers.
    """
    block_key = ("root_account_id", "block")
    accounts_df = tree_df.selectExpr(
        "*", f"first_position div {BLOCK_POSITIONS} AS block"
    )
    block_offsets_df = aggregate(
        accounts_df, block_key, *(f"sum({c}) AS {c}" for c in columns)
    ).selectExpr(
        *block_key,
        *(
            f"sum({c}) OVER (PARTITION BY root_account_id ORDER BY block) - {c} AS carried_{c}"
            for c in columns
        ),
    )
    block_window = "OVER (PARTITION BY root_account_id, block ORDER BY first_position)"
    prefix_sums_df = accounts_df.join(block_offsets_df, list(block_key)).selectExpr(
        *tree_df.columns,
        *(f"carried_{c} + sum({c}) {block_window} AS running_{c}" for c in columns),
    )
    prefix_sums_df = stage(prefix_sums_df, "running")
    range_end_sums_df = prefix_sums_df.selectExpr(
        "root_account_id",
        "first_position AS last_position",
        *(f"running_{c} AS closing_{c}" for c in columns),
    )
    return lookup(
        prefix_sums_df, range_end_sums_df, ["root_account_id", "last_position"]
    ).selectExpr(
        *tree_df.columns,
        *(f"closing_{c} - running_{c} + {c} AS branch_{c}" for c in columns),
    )


def branch_sales(
    tree_df: DataFrame, fact_df: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return each labelled account's own and subtree sales, for periods with sales in its subtree.

    A supplier's sales are attributed to its lowest `account_id` to avoid double counting.
    """
    supplier_sales_df = _pivot_sales_by_period(fact_df, calendar)
    measure_cols = [
        column for column in supplier_sales_df.columns if column not in SUPPLIER_KEY
    ]
    primary_accounts_df = get_first_per_group(
        tree_df.select("account_id", *SUPPLIER_KEY), SUPPLIER_KEY, "account_id"
    )
    account_sales_df = primary_accounts_df.join(
        supplier_sales_df, list(SUPPLIER_KEY)
    ).drop(*SUPPLIER_KEY)
    accounts_df = tree_df.join(account_sales_df, "account_id", "left").selectExpr(
        *tree_df.columns, *(f"nvl({name}, 0L) AS {name}" for name in measure_cols)
    )
    stack_args = ", ".join(
        f"'{granularity}', '{label}', cents_{n}, branch_cents_{n}, branch_sells_{n}"
        for n, (granularity, label) in enumerate(calendar.periods)
    )
    unpivoted_df = compute_subtree_totals(
        stage(accounts_df, "accounts"), measure_cols
    ).selectExpr(
        *tree_df.columns,
        f"""stack({len(calendar.periods)}, {stack_args})
            AS (time_granularity, time_period, own, branch, selling_accounts)""",
    )
    return unpivoted_df.filter("selling_accounts > 0").selectExpr(
        "account_id",
        "time_granularity",
        "time_period",
        *_HIERARCHY_COLUMNS,
        "last_position - first_position + 1 AS branch_accounts",
        "selling_accounts",
        f"{money('own * 0.01')} AS own_sales_eur",
        f"{money('branch * 0.01')} AS branch_sales_eur",
    )


def _steps(rooted_df: DataFrame) -> DataFrame:
    """Build each account's Euler tour entry ('>') and exit ('<') steps, with predecessor `earlier`."""
    bucket_key = ("parent_account_id", "bucket")
    accounts_df = rooted_df.selectExpr(
        "account_id",
        "parent_account_id",
        f"pmod(hash(account_id), {SIBLING_BUCKETS}) AS bucket",
    )
    buckets_df = aggregate(accounts_df, bucket_key, "max(account_id) AS last_id")
    prev_bucket_last_id = "lag(last_id) OVER (PARTITION BY parent_account_id ORDER BY bucket) AS preceding_id"
    prev_sibling_id = "lag(account_id) OVER (PARTITION BY parent_account_id, bucket ORDER BY account_id)"
    last_children_df = aggregate(
        buckets_df,
        ["parent_account_id AS account_id"],
        "max_by(last_id, bucket) AS last_child_id",
    )
    siblings_df = accounts_df.selectExpr("*", f"{prev_sibling_id} AS sibling_id")
    siblings_df = lookup(
        siblings_df, buckets_df.selectExpr(*bucket_key, prev_bucket_last_id), bucket_key
    )
    entry_predecessor = (
        "nvl('<' || nvl(sibling_id, preceding_id), '>' || parent_account_id)"
    )
    return lookup(siblings_df, last_children_df, ["account_id"]).selectExpr(f"""stack(2,
            '>' || account_id, if(parent_account_id IS NULL, NULL, {entry_predecessor}), 1L,
            '<' || account_id, nvl('<' || last_child_id, '>' || account_id), 0L)
            AS (step, earlier, entries)""")


def _pivot_sales_by_period(fact_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Pivot to one row per supplier, with sales in `cents_<n>` and a `sells_<n>` flag for period n."""
    monthly_sales_df = aggregate(
        fact_df.filter(calendar.days.holds("month_start")),
        [*SUPPLIER_KEY, "month_start"],
        "sum(bigint(net_sales_eur * 100)) AS cents",
    )
    agg_exprs = []
    for n, period in enumerate(calendar.periods):
        period_months = [
            month for month in calendar.months if period in calendar.periods_of(month)
        ]
        period_filter = f"FILTER (WHERE month_start BETWEEN DATE'{period_months[0]}' AND DATE'{period_months[-1]}')"
        agg_exprs += [
            f"sum(cents) {period_filter} AS cents_{n}",
            f"max(1L) {period_filter} AS sells_{n}",
        ]
    return aggregate(monthly_sales_df, SUPPLIER_KEY, *agg_exprs)
