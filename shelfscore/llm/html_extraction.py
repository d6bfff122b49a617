"""Extract the main text of web pages using the site style tree of Yi, Liu and Li (2003).

A host's pages are merged into one tree, where elements with the same path share a node. Nodes whose
children or text vary across pages are important; the rest are the site's template. The tree is a
table that Spark aggregates by node, so no task has to hold all of a host's pages.

A null or empty `html` produces an empty text, and a page whose `url` has no host is cleaned using
only its own markup. Pages are read in full. Each input row produces one output row, even if its
`page_id` is null or duplicated. Extra columns are ignored, and an empty input produces no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    lower,
    regexp_extract,
    struct,
    xxhash64,
)

from shelfscore.llm.arrays import to_python_list
from shelfscore.llm.html_tree import Page, parse_html
from shelfscore.llm.page_cleaning import (
    MAX_DISTINCT_SIBLINGS,
    NodeImportance,
    features,
    get_main_text,
    compute_node_keys,
)
from shelfscore.llm.tasks import WorkerSingleton, map_slices, coalesce_text
from shelfscore.operators.relational import aggregate, lookup
from shelfscore.sources.scratch import release_staged, stage

# Text shared by all of a node's pages scores below this once the node has three or more pages.
IMPORTANCE_THRESHOLD = 0.35

# A block is boilerplate if it appears on at least this fraction and number of its node's distinct pages.
BOILERPLATE_PAGE_FRACTION = 0.9
MIN_BOILERPLATE_PAGES = 5

# Above this many nodes plus boilerplate blocks, the style tree is joined to the pages instead of
# broadcast. The result is the same.
MAX_BROADCAST_NODES = 300_000

# Pseudocount added to a node's page count for entropy, since two identical pages are weak evidence.
_UNSEEN_PAGES = 2

_HOST_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_OUTPUT_SCHEMA = "page_id long, url string, text string"

# Shared by the many nodes without boilerplate; one empty set each would double the tree's memory.
_EMPTY_SET: frozenset[int] = frozenset()


def build_style_tree(
    pages: DataFrame, max_siblings: int = MAX_DISTINCT_SIBLINGS
) -> DataFrame:
    """Return the `NodeImportance` fields for each `node` found on at least two distinct pages."""
    return _merged(_extract_node_features(_with_host(pages), max_siblings))


def extract_main_text(
    pages: DataFrame,
    threshold: float = IMPORTANCE_THRESHOLD,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
    max_siblings: int = MAX_DISTINCT_SIBLINGS,
) -> DataFrame:
    """Return each page's `page_id`, `url` and main `text`, one block per line in document order.

    Up to `max_siblings` unlabeled siblings with the same tag are distinguished by position; larger
    groups are treated as a list and share one node. Each page is parsed twice: once to build the
    tree and once to extract its text.
    """

    def clean_batch(
        batch: pa.RecordBatch, importance_maps: Iterable[Mapping[int, NodeImportance]]
    ) -> list:
        parsed = zip(_parse_pages(batch, max_siblings), importance_maps)
        texts = [
            get_main_text(page, keys, importance, threshold)
            for (page, keys), importance in parsed
        ]
        return [batch["page_id"], batch["url"], texts]

    pages = _with_host(pages)
    features_df = stage(_extract_node_features(pages, max_siblings), "seen")
    tree_df = stage(_merged(features_df), "style-tree")
    (num_entries,) = tree_df.selectExpr("nvl(sum(1 + size(fixed)), 0)").first()
    if num_entries > max_broadcast_nodes:
        return map_slices(
            _with_page_nodes(pages, features_df, tree_df),
            lambda batch: clean_batch(
                batch, map(_build_importance_map, batch["nodes"].to_pylist())
            ),
            _OUTPUT_SCHEMA,
            by="html",
        )
    shared_tree = WorkerSingleton(
        pages.sparkSession,
        partial(_build_importance_map, tree_df.toArrow().to_pylist()),
    )
    release_staged(features_df, tree_df)
    return map_slices(
        pages,
        lambda batch: clean_batch(batch, repeat(shared_tree.get())),
        _OUTPUT_SCHEMA,
        by="html",
    )


def _parse_pages(
    batch: pa.RecordBatch, max_siblings: int
) -> Iterator[tuple[Page, list[int]]]:
    for html, host in zip(to_python_list(batch["html"]), to_python_list(batch["host"])):
        page = parse_html(html)
        yield page, compute_node_keys(page, host, max_siblings)


def _extract_node_features(pages: DataFrame, max_siblings: int) -> DataFrame:
    def extract_batch(batch: pa.RecordBatch) -> np.ndarray:
        parsed = zip(batch["page"].to_pylist(), _parse_pages(batch, max_siblings))
        rows = [
            (page_hash, *row)
            for page_hash, page_and_keys in parsed
            for row in features(*page_and_keys)
        ]
        return np.array(rows, np.int64).reshape(-1, 5).T

    schema = "page long, node long, feature long, length long, article long"
    return map_slices(pages.filter("host <> ''"), extract_batch, schema, by="html")


def _merged(features_df: DataFrame) -> DataFrame:
    deduplicated_df = features_df.drop("page").distinct()
    feature_counts_df = aggregate(
        deduplicated_df, ["node", "feature", "length"], "count(*) AS pages"
    )
    feature_counts_df = stage(feature_counts_df, "features")
    nodes = aggregate(
        feature_counts_df,
        ["node"],
        "count_if(length = 0) AS styles",
        "sum(pages) FILTER (WHERE length = 0) AS all_pages",
        "sum(pages * ln(pages)) FILTER (WHERE length = 0) AS style_mass",
        "try_divide(sum(length * ln(pages)), sum(length)) AS text_entropy",
        "sum(length * pages) AS all_text",
    )
    nodes = stage(nodes.filter("all_pages > 1"), "nodes")
    return nodes.join(
        _find_boilerplate_blocks(feature_counts_df, nodes), "node", "left"
    ).selectExpr(
        "node",
        "styles",
        "1 - style_mass / (all_pages * ln(all_pages)) AS presentation",
        f"1 - nvl(text_entropy, 0) / ln(all_pages + {_UNSEEN_PAGES}) AS content",
        "nvl(fixed, array()) AS fixed",
    )


def _find_boilerplate_blocks(
    feature_counts_df: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return the blocks found on nearly all of each `node`'s pages, at most about one page's worth.

    If these blocks make up most of a node's text, its pages are treated as versions of one article
    and the node has no boilerplate.
    """
    recurring_df = feature_counts_df.filter(
        f"length > 0 AND pages >= {MIN_BOILERPLATE_PAGES}"
    )
    boilerplate_df = aggregate(
        lookup(recurring_df, nodes, ["node"], "inner").filter(
            f"pages >= {BOILERPLATE_PAGE_FRACTION} * all_pages"
        ),
        ["node"],
        "sort_array(collect_list(feature)) AS fixed",
        "sum(length * pages) / max(all_text) AS share",
    )
    return boilerplate_df.filter("share < 0.5").drop("share")


def _with_host(pages: DataFrame) -> DataFrame:
    host = lower(regexp_extract(coalesce_text("url"), _HOST_PATTERN, 1))
    normalized_df = pages.select(
        col("page_id").cast("long"),
        "url",
        host.alias("host"),
        coalesce_text("html").alias("html"),
    )
    return normalized_df.withColumn("page", xxhash64("page_id", "url", "html"))


def _with_page_nodes(
    pages: DataFrame, features_df: DataFrame, tree_df: DataFrame
) -> DataFrame:
    """Add a `nodes` column with the rows of `tree_df` to which each page contributed a style."""
    matched_df = lookup(
        features_df.filter("length = 0").select("page", "node"),
        tree_df,
        ["node"],
        "inner",
    )
    page_nodes_df = matched_df.groupBy("page").agg(
        collect_set(struct(*tree_df.columns)).alias("nodes")
    )
    return lookup(pages, page_nodes_df, ["page"])


def _build_importance_map(nodes: list[dict] | None) -> dict[int, NodeImportance]:
    return {
        row["node"]: NodeImportance(
            row["styles"],
            row["presentation"],
            row["content"],
            frozenset(row["fixed"]) or _EMPTY_SET,
        )
        for row in nodes or ()
    }
