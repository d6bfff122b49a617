"""Synthetic inputs and helpers shared by the corpus tests."""

import random
import string

import pyarrow as pa


def generate_text(seed: int, num_words: int, vocab_size: int = 3000) -> str:
    """Generate synthetic text with a long-tailed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(
        generate_word(int(vocab_size ** rng.random())) for _ in range(num_words)
    )


def generate_word(word_id: int) -> str:
    rng = random.Random(f"word {word_id}")
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))


# Synthetic texts covering common edge cases, some deliberately corrupted.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  It's  leading, doubled and trailing.  ",
    "line one\r\n\r\n  line two\n",
    "\xc9T\xc9 ét\xe9 Stra\xdfe İstanbul ΣΟΦΟΣ",
    "no\xa0 break   em　\n next\x85 line\x1c x",
    "日本語の文 \U0001f600\U00020bb7 \x00�",
    "▁marked ▁▁spaces <s> </s> <unk> <0x41> <|endoftext|> a<|endoftext|>.",
    "a" * 3001 + " " * 700 + "ab" * 900,
    generate_text(1, 30_000),
]

# The edge-case texts, plus a duplicate row, an ID with two different texts, and a null ID.
EDGE_CASE_DOCS = [
    *enumerate(EDGE_CASE_TEXTS),
    (50, "said twice"),
    (50, "said twice"),
    (4, "other"),
    (None, "x y"),
]

CONFLICTING_COLUMNS = (
    "ids start length offset count row rank bucket shard node parent word score label fingerprint "
    "component_id kind spans text_hash _doc_id key target redacted with.dot"
).split()


def documents(spark, rows, num_partitions: int = 3):
    """Create a DataFrame of (doc_id, text) `rows`, plus columns whose names clash with the operators'."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    columns |= {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns)).repartition(num_partitions)


def to_sorted_tuples(rows) -> list:
    """Return `rows` as tuples in a deterministic order, for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels = {node: node for node in nodes}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def has_python_operator(df) -> bool:
    """Return whether the physical plan of `df` contains an operator that calls Python."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "InArrow"))
