"""Ready-made queries: functions of a session and the folder of raw tables.

Each builds what it needs from the raw tables and takes optional `Settings`. A query that
"publishes" replaces the selected markets' rows of its table in `settings.output_dir`, and returns
them as stored.

Beside most queries lies a file of the same name with its definition in plain DuckDB SQL. The
definitions are written for reading rather than speed, and the tests hold the queries to them.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

from pyspark.sql import DataFrame

from shelfscore.queries import (
    analysis,
    classic,
    facts,
    jobs,
    metrics,
    products,
    quality,
    ratings,
)

QUERY_MODULES = (products, facts, metrics, ratings, classic, quality, analysis, jobs)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every query by its name."""
    return {
        name: function
        for area in QUERY_MODULES
        for name, function in vars(area).items()
        if inspect.isfunction(function) and function.__module__ == area.__name__
        if not name.startswith("_")
    }


@cache
def definitions() -> dict[str, str]:
    """Every SQL definition by its name. A definition may read others as if they were tables."""
    files = sorted(Path(__file__).parent.glob("*/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def resolve_dependencies(name: str) -> list[str]:
    """The definitions that `name` reads, directly or not, each after its own prerequisites."""
    reads, pending = {}, [name]
    while pending:
        current = pending.pop()
        tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", definitions()[current])
        reads[current] = sorted(set(tables) & definitions().keys())
        pending += [table for table in reads[current] if table not in reads]
    return [table for table in TopologicalSorter(reads).static_order() if table != name]


def build_standalone_sql(name: str) -> str:
    """The definition of `name` as one statement over the raw tables."""
    steps = [
        f"{n} AS MATERIALIZED (\n{definitions()[n]})"
        for n in (*resolve_dependencies(name), name)
    ]
    return "WITH " + ",\n".join(steps) + f"\nSELECT * FROM {name}"
