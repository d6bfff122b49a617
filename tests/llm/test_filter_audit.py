import math
import random
import re
from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfscore.llm import filter_audit, queries
from shelfscore.llm.decision_diagram import DecisionDiagram, generate_adjacent_swaps
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    documents,
    generate_text,
)

LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)


def get_failed_filters(text, is_duplicate):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    failures = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": is_duplicate,
    }
    return {name for name, failed in failures.items() if failed}


def reference_filter_audit(data_dir):
    """Compute the expected audit rows by applying the filters directly to the documents in every order."""
    docs = pq.read_table(data_dir / "documents.parquet").to_pylist()
    labels = pq.read_table(data_dir / "labels.parquet").to_pylist()
    quality_ids, toxic_ids = (
        {row["doc_id"] for row in labels if row[col] == 1}
        for col in LABELS_SCHEMA.names[1:]
    )
    ids_by_text, docs_by_source, rows = {}, {}, []
    for doc in docs:
        ids_by_text.setdefault(doc["text"] or "", set()).add(doc["doc_id"])
    for doc in docs:
        text, doc_id = doc["text"] or "", doc["doc_id"]
        is_duplicate = doc_id is not None and doc_id > min(ids_by_text[text] - {None})
        docs_by_source.setdefault(doc["source"] or "", []).append(
            (doc_id, get_failed_filters(text, is_duplicate))
        )
    for source, doc_failures in docs_by_source.items():
        steps, shapley = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            remaining = doc_failures
            for step, name in enumerate(order, 1):
                removed = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if name not in failed
                ]
                prior_filters = set(order[: step - 1])
                redundant = sum(
                    name in failed and bool(failed & prior_filters)
                    for _, failed in doc_failures
                )
                exclusive = sum(failed == {name} for _, failed in doc_failures)
                label_counts = [
                    sum(doc_id in ids - {None} for doc_id in removed)
                    for ids in (quality_ids, toxic_ids)
                ]
                shapley[name] += len(removed)
                steps.append(
                    (
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        exclusive,
                        *label_counts,
                    )
                )
        rows += [(source, *s, shapley[s[0][s[1] - 1]], s[0][s[1] - 1]) for s in steps]
    return sorted(rows)


def write_corpus(output_dir, docs, labels):
    ids, texts = ([row[n] for row in docs] for n in (0, 1))
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    sources = [("web", None, "books", "")[n % 4] for n in range(len(docs))]
    extra_columns = (
        *CONFLICTING_COLUMNS,
        "words",
        "part",
        "failures",
        "digest",
        "salt",
        "quality",
        "source",
    )
    columns |= dict.fromkeys(extra_columns, pa.array(sources, pa.string()))
    pq.write_table(pa.table(columns), output_dir / "documents.parquet")
    rows = [dict(zip(LABELS_SCHEMA.names, label)) for label in labels]
    pq.write_table(
        pa.Table.from_pylist(rows, LABELS_SCHEMA), output_dir / "labels.parquet"
    )


@pytest.mark.parametrize("size", [1, 2, 3, 6])
def test_each_swap_yields_new_permutation_with_correct_path_counts(size):
    rng = random.Random(size)
    counts = {rng.randrange(2**size): (rng.randint(1, 3),) for _ in range(3 * size)}
    diagram = DecisionDiagram(counts, size)
    seen_orders = {tuple(diagram.order)}
    for level in generate_adjacent_swaps(size):
        diagram.swap(level)
        assert tuple(diagram.order) not in seen_orders
        seen_orders.add(tuple(diagram.order))
        remaining = counts
        for filter_index, passed, removed in diagram.all_pass_path():
            assert removed == (
                sum(n for mask, (n,) in remaining.items() if mask >> filter_index & 1),
            )
            remaining = {
                mask: weight
                for mask, weight in remaining.items()
                if not mask >> filter_index & 1
            }
            assert passed == (sum(n for (n,) in remaining.values()),)
    assert len(seen_orders) == math.factorial(size)


def test_identical_subdiagrams_remain_shared_after_swaps():
    diagram = DecisionDiagram({mask: (1 + mask.bit_count(),) for mask in range(64)}, 6)
    for level in generate_adjacent_swaps(6):
        diagram.swap(level)
    assert [len(nodes) for nodes in diagram.levels] == [2, 3, 4, 5, 6, 7]


def test_handles_edge_case_docs_boundary_texts_and_large_duplicate_group(
    spark, tmp_path
):
    distinct_words = [f"w{n}" for n in range(200)]
    boundary_texts = [
        " ".join(distinct_words),
        "\x0b".join(distinct_words[:199]) + "\xa0glued",
        " ".join(distinct_words[:100] * 2),
        " ".join(distinct_words[:100] * 2 + ["w0"]),
        "word Word WORD word",
        "A" + "\U0001f600" * 49,
        "A" + "\U0001f600" * 48,
        "\xc9" * 10,
        *"#$%&*|^",
    ]
    docs = [
        *EDGE_CASE_DOCS,
        *enumerate(boundary_texts, 100),
        (None, "one"),
        (-1, "Two WORDS"),
    ]
    docs += [(1000 - n, generate_text(2, 250)) for n in range(40)]
    labels = [(n, n % 2, n % 3 or None) for n in (*range(120), *range(970, 990))]
    write_corpus(tmp_path, docs, [*labels, (4, 1, 0), (4, 1, 0), (None, 1, 1)])
    result_df = queries.filter_interactions(spark, tmp_path)
    assert sorted(result_df.collect()) == reference_filter_audit(tmp_path)


def test_empty_table_returns_no_rows(spark, tmp_path):
    write_corpus(tmp_path, [], [])
    assert queries.filter_interactions(spark, tmp_path).collect() == []


def test_audit_supports_custom_conditions_and_grouping_column(spark):
    docs_df = documents(spark, [(1, "a b c"), (2, "a"), (3, "b"), (4, None)])
    masks_df = filter_audit.compute_failure_masks(
        docs_df, ["get(words, 0) = 'a'", "size(words) < 2"], "label"
    )
    assert sorted(
        filter_audit.audit_filters(masks_df, "XY", {"even": "doc_id % 2 = 0"}).collect()
    ) == [
        ("extra", "XY", 1, 2, 2, 0, 1, 1, 3, "X"),
        ("extra", "XY", 2, 0, 2, 1, 2, 1, 5, "Y"),
        ("extra", "YX", 1, 1, 3, 0, 2, 2, 5, "Y"),
        ("extra", "YX", 2, 0, 1, 1, 1, 0, 3, "X"),
    ]


def test_query_matches_brute_force(spark, data_dir):
    result_df = queries.filter_interactions(spark, data_dir)
    assert sorted(result_df.collect()) == reference_filter_audit(data_dir)
