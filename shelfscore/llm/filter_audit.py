"""Measure what each document filter removes under every possible filter order.

Each text is read once, in full, to compute a bitmask of the filters it fails. Spark counts these
masks per corpus subset (the `part` column), leaving at most 2**n rows per subset regardless of its
size. The counts are loaded into a decision diagram, whose levels are swapped to enumerate all n!
orders. For each order, the path on which every filter passes gives the per-step statistics.

A null text or `part` is treated as an empty string. A row is a duplicate if a smaller `doc_id` in
any subset has the same text. Repeated rows are therefore not duplicates of each other, and a row
with a null id is never a duplicate and never makes another row one. Every row is counted. Extra
columns are ignored, and an empty input has no subsets and so produces no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfscore.llm.decision_diagram import (
    DecisionDiagram,
    Weight,
    generate_adjacent_swaps,
)
from shelfscore.llm.tasks import coalesce_text
from shelfscore.operators.relational import aggregate, lookup
from shelfscore.sources.scratch import stage

# Sentinel for the duplicate check, the only condition that cannot be evaluated on a single row.
IS_DUPLICATE = "is a copy"

# Salt the join key so that duplicates of one text are spread over this many keys, avoiding skew.
NUM_SALTS = 1024

_WORDS_EXPR = r"regexp_extract_all(text, r'[^\x20\x09-\x0D]+', 0) AS words"


def compute_failure_masks(
    docs: DataFrame, conditions: Sequence[str], part_col: str = "source"
) -> DataFrame:
    """Return `doc_id`, `part` and a `failures` bitmask with bit n set if the n-th condition is true.

    Each condition is either IS_DUPLICATE or a SQL predicate over `text` and its `words` array. A
    predicate that evaluates to null counts as a pass.
    """
    bit_conditions = {1 << n: condition for n, condition in enumerate(conditions)}
    duplicate_bits = sum(
        bit for bit, condition in bit_conditions.items() if condition == IS_DUPLICATE
    )
    mask_expr = " + ".join(
        [
            "0L",
            *(
                f"if({c}, {bit}, 0)"
                for bit, c in bit_conditions.items()
                if c != IS_DUPLICATE
            ),
        ]
    )
    part_name = coalesce(col(part_col).cast("string"), lit("")).alias("part")
    normalized_df = docs.select(
        col("doc_id").cast("long"), part_name, coalesce_text().alias("text")
    )
    masks_df = normalized_df.selectExpr("*", _WORDS_EXPR).selectExpr(
        "doc_id", "part", f"{mask_expr} AS failures", "unhex(sha2(text, 256)) AS digest"
    )
    if not duplicate_bits:
        return masks_df.drop("digest")
    return _with_min_doc_id(stage(masks_df, "failures")).selectExpr(
        "doc_id",
        "part",
        f"failures + if(doc_id > first_id, {duplicate_bits}, 0) AS failures",
    )


def audit_filters(
    masks: DataFrame, filter_names: Sequence[str], loss_conditions: Mapping[str, str]
) -> DataFrame:
    """Return one row per `part` of `masks`, permutation of `filter_names`, and step in that order.

    Each row has these document counts: `kept`, remaining after the step; `removed`, dropped by the
    step; `redundant`, failing its filter but already dropped; `unique_fails`, failing only that
    filter; and `shapley`, dropped by that filter, summed over all orders. Each entry of
    `loss_conditions` adds a column counting the removed documents that match its SQL predicate on
    `masks`.
    """
    count_exprs = ", ".join(
        [
            "count(*)",
            *(f"count_if({condition})" for condition in loss_conditions.values()),
        ]
    )
    mask_counts_df = aggregate(
        masks, ["part", "failures"], f"array({count_exprs}) AS weight"
    )
    parts_df = aggregate(
        mask_counts_df, ["part"], "collect_list(struct(failures, weight)) AS tally"
    )
    metric_cols = (
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        *loss_conditions,
        "shapley",
    )
    schema = StructType.fromDDL(
        f"part string, filter_order string, step int, {' long, '.join(metric_cols)} long, filter string"
    )
    arrow_schema = to_arrow_schema(schema)

    def audit_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                weights = {
                    entry["failures"]: tuple(entry["weight"]) for entry in row["tally"]
                }
                steps = [(row["part"], *step) for step in _steps(weights, filter_names)]
                yield pa.record_batch(list(zip(*steps)), schema=arrow_schema)

    # The input is small but each row expands to many, so do not let its size set the partition count.
    num_partitions = masks.sparkSession.sparkContext.defaultParallelism
    return parts_df.repartition(num_partitions, "part").mapInArrow(
        audit_batches, schema
    )


def _steps(
    weights: Mapping[int, Weight], filter_names: Sequence[str]
) -> Iterator[tuple]:
    diagram = DecisionDiagram(weights, len(filter_names))
    paths = [list(diagram.all_pass_path())]
    for level in generate_adjacent_swaps(len(filter_names)):
        diagram.swap(level)
        paths.append(list(diagram.all_pass_path()))

    # Applied first, a filter removes every document that fails it; last, those that fail no other.
    total_fails, unique_fails = (
        {path[pos][0]: path[pos][2][0] for path in paths} for pos in (0, -1)
    )
    shapley = Counter()
    for path in paths:
        shapley.update({filter_idx: removed for filter_idx, _, (removed, *_) in path})
    for path in paths:
        order = "".join(filter_names[filter_idx] for filter_idx, _, _ in path)
        for step, (filter_idx, (kept, *_), (removed, *losses)) in enumerate(path, 1):
            metrics = (
                kept,
                removed,
                total_fails[filter_idx] - removed,
                unique_fails[filter_idx],
                *losses,
                shapley[filter_idx],
            )
            yield order, step, *metrics, filter_names[filter_idx]


def _with_min_doc_id(df: DataFrame) -> DataFrame:
    """Add `first_id`, the minimum `doc_id` per `digest`, for digests that occur more than once."""
    salted_df = df.selectExpr("*", f"pmod(hash(doc_id), {NUM_SALTS}) AS salt")
    partial_agg_df = aggregate(
        salted_df, ["digest", "salt"], "min(doc_id) AS first_id", "count(*) AS size"
    )
    digest_stats_df = partial_agg_df.selectExpr(
        "digest",
        "salt",
        "min(first_id) OVER (PARTITION BY digest) AS first_id",
        "sum(size) OVER (PARTITION BY digest) AS size",
    )
    return lookup(salted_df, digest_stats_df.where("size > 1"), ["digest", "salt"])
