import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfscore.llm import queries, secrets
from shelfscore.llm.trigram_query import MATCH_ALL, TrigramQuery, build_trigram_query
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    has_python_operator,
    to_sorted_tuples,
)

# All credentials in this file are fake.
FAKE_SECRETS = [
    "PassWord = 'hunter22'",
    '"api_key":"' + "0a" * 16 + '"',
    "token=short",
    "token=token = abcdefgh",
    "AKIA" + "X" * 16,
    "AKIA" + "X" * 15,
    "f" * 24,
    "f" * 23,
    "ghp_" + "x" * 36,
    "xoxb-" + "0" * 12,
    "AIza" + "x" * 35,
    "sk_live_" + "x" * 20,
    "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "-----BEGIN FAKE PRIVATE KEY-----\nxxxx\n-----END",
    "https://nobody:made-up@example.com",
]


def generate_text_with_secrets(seed):
    rng = random.Random(seed)
    fillers = [
        "",
        " ",
        "\n",
        "\U0001f600",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        " İ\xe9 ",
        "x" * 1019,
    ]
    return "".join(
        rng.choice(fillers) + rng.choice(FAKE_SECRETS) for _ in range(rng.randint(1, 9))
    )


DOCS = [
    *EDGE_CASE_DOCS,
    *((100 + n, generate_text_with_secrets(n)) for n in range(80)),
    *((200 + n, " " * (1018 + n) + FAKE_SECRETS[0]) for n in range(8)),
    (300, "\xe9 token=abcdefgh " * 3000),
    (None, FAKE_SECRETS[0]),
    (50, FAKE_SECRETS[4]),
]


def reference_scan(text, rules=secrets.RULES, whole=()):
    matches = [
        (
            match.start(0 if rule in whole else rule.group),
            rule_index,
            rule.kind,
            match.end(rule.group),
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def matches_query(query, text):
    results = (
        matches_query(p, text) if isinstance(p, TrigramQuery) else p in text.lower()
        for p in query.parts
    )
    return all(results) if query.operator == "AND" else any(results)


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("AKIA[A-Z0-9]+", "(aki AND kia)"),
        ("abc|d[ef]g", "((abc) OR (deg) OR (dfg))"),
        ("abc.*xyz", "((abc) AND (xyz))"),
        ("(?:ab){2,}", "(aba AND bab)"),
    ],
)
def test_builds_trigram_query_from_pattern(pattern, expected):
    assert build_trigram_query(pattern).sql(str) == expected


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{24,}", "abc|d", "(abc)*", r"\p{L}+key", "[^a]bc"]
)
def test_patterns_without_required_trigrams_match_all(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


@settings(deadline=None, max_examples=150)
@given(st.data())
def test_trigram_query_has_no_false_negatives(data):
    atom = st.sampled_from(
        ["ab", "C", "[de]", "[a-z]", ".", "(fg|hij)", "(k|)", "\xe9"]
    )
    piece = st.tuples(
        atom, st.sampled_from(["", "", "", "?", "*", "+", "{2}", "{2,7}"])
    )
    pattern = "".join(
        f"(?:{a}){quantifier}"
        for a, quantifier in data.draw(st.lists(piece, max_size=7))
    )
    assert matches_query(
        build_trigram_query(pattern), data.draw(st.from_regex(pattern, fullmatch=True))
    )


def test_scan_matches_reference_implementation(spark):
    result_df = secrets.scan_secrets(
        documents(spark, DOCS).selectExpr("*", "'extra' AS secrets")
    )
    rows = [(row.doc_id, [*map(tuple, row.secrets)]) for row in result_df.collect()]
    assert to_sorted_tuples(rows) == to_sorted_tuples(
        (doc_id, reference_scan(text)) for doc_id, text in DOCS
    )
    assert {kind for _, spans in rows for kind, _, _ in spans} == {
        r.kind for r in secrets.RULES
    }
    assert not has_python_operator(result_df)


def test_scan_verifies_only_candidates_unless_rule_has_no_trigrams(spark):
    docs = documents(
        spark,
        [
            (1, f"{FAKE_SECRETS[0]} {FAKE_SECRETS[6]}"),
            (2, FAKE_SECRETS[0]),
            (3, "nothing"),
        ],
    )
    index = secrets.build_trigram_index(docs)
    queries_by_kind = {"assign": build_trigram_query(secrets.RULES[0].pattern)}
    assert {
        row.doc_id for row in secrets.candidates(index, queries_by_kind).collect()
    } == {1, 2}
    result_df = secrets.scan_secrets(docs, index=index.filter("doc_id <> 1")).select(
        "doc_id", "secrets.kind"
    )
    assert dict(result_df.collect()) == {1: ["hex"], 2: ["assign"], 3: []}


def test_redact_masks_exactly_the_detected_spans(spark):
    def reference_redact(text):
        masked = {
            pos for _, start, end in reference_scan(text) for pos in range(start, end)
        }
        chars = (
            c if n not in masked else "#" * (n - 1 not in masked)
            for n, c in enumerate(text)
        )
        return "".join(chars)

    docs = documents(spark, DOCS).selectExpr("*", "bigint(length(text)) AS n_chars")
    redacted_df = secrets.redact(docs, marker="#")
    assert redacted_df.dtypes == docs.dtypes
    texts = [(doc_id, text and reference_redact(text)) for doc_id, text in DOCS]
    expected = [
        (doc_id, text, None if text is None else len(text)) for doc_id, text in texts
    ]
    assert to_sorted_tuples(
        redacted_df.select("doc_id", "text", "n_chars").collect()
    ) == to_sorted_tuples(expected)


def test_scan_when_all_rules_require_full_scan(spark):
    result_df = secrets.scan_secrets(
        documents(spark, [(1, "a 123 b")]), [secrets.SecretRule("digits", r"\d+")]
    )
    assert [*map(tuple, result_df.first().secrets)] == [("digits", 2, 5)]


def test_empty_table(spark):
    assert secrets.redact(documents(spark, [])).count() == 0


def test_report_counts_and_digests_match_reference(spark, data_dir):
    def build_expected_row(doc):
        base_spans = reference_scan(
            doc["text"], secrets.BASE_RULES, whole=secrets.BASE_RULES
        )
        all_spans = reference_scan(doc["text"], whole=secrets.BASE_RULES)
        counts = [
            sum(span[0] == rule.kind for span in base_spans)
            for rule in secrets.BASE_RULES
        ]
        base_spans, all_spans = (
            ",".join(":".join(map(str, s)) for s in spans)
            for spans in (base_spans, all_spans)
        )
        return (
            doc["doc_id"],
            *counts,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            all_spans,
        )

    expected = map(
        build_expected_row, pq.read_table(data_dir / "documents.parquet").to_pylist()
    )
    assert to_sorted_tuples(
        queries.secret_report(spark, data_dir).collect()
    ) == to_sorted_tuples(expected)


def test_scan_overwrites_existing_secrets_column_and_preserves_others(spark):
    # The password is fake.
    docs = documents(spark, [(1, "password=made-up-1")])
    docs = docs.selectExpr("*", "7 AS kinds", "8 AS secrets")
    (row,) = secrets.scan_secrets(docs).collect()
    assert (row.kinds, row.secrets, len(row)) == (
        7,
        [("assign", 9, 18)],
        len(docs.columns),
    )


def test_report_spans_full_assignment_but_applies_min_length_to_value(spark, tmp_path):
    # The tokens are fake.
    text = "\U0001f600 token=short Token = '" + "a" * 24 + "'"
    documents(spark, [(1, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    (row,) = queries.secret_report(spark, tmp_path).collect()
    assert (row.n_assign, row.n_hex, row.spans) == (1, 1, "assign:14:47,hex:23:47")
    assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
