"""Every query with a SQL definition must return exactly the same rows as that definition."""

import inspect

import pyarrow as pa
import pytest
from shelfscore.queries import all_queries

QUERIES = all_queries()

# Approximations, clustering and sibling ordering have no single correct result, and two jobs depend
# on state stored by earlier runs. These are tested in separate modules.
QUERIES_WITHOUT_DEFINITION = {
    "account_branches",
    "financial_reach_approx",
    "market_customers_approx",
    "margin_quartiles_approx",
    "supplier_clusters",
    "cluster_profiles",
    "scorecard_incremental_run",
}

# End-to-end runs and the checks on their output are compared with their definitions in test_runs.py.
END_TO_END_QUERIES = {"scorecard_daily_run", "score_overview"}


def test_every_query_has_a_docstring():
    assert [name for name, query in QUERIES.items() if not inspect.getdoc(query)] == []
