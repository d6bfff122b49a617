import math
from collections import Counter, defaultdict

import pytest
import regex
import xxhash
from pyspark.sql.functions import col, lit

from shelfscore.llm import imatch
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    has_python_operator,
    to_sorted_tuples,
)

ORIGINAL_TEXT = generate_text(100, 600)
DOCS = [
    *EDGE_CASE_DOCS,
    *((n, generate_text(n, 600)) for n in range(100, 130)),
    (200, " ".join(reversed(ORIGINAL_TEXT.upper().split())) + "!"),
    (201, ORIGINAL_TEXT + " brandnewword"),
]


def get_term_hashes(text):
    words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    return {xxhash.xxh64_intdigest(word.encode(), 42) >> 1 for word in words}


def chained_hash(terms):
    digest = 42
    for term in sorted(terms):
        digest = xxhash.xxh64_intdigest(term.to_bytes(8, "little"), digest)
    return digest


def reference_lexicon(min_idf, max_idf):
    doc_freqs = Counter(term for _, text in DOCS for term in get_term_hashes(text))
    return {
        term
        for term, count in doc_freqs.items()
        if min_idf <= math.log(len(DOCS) / count) <= max_idf
    }


def reference_fingerprint(text, lexicon):
    terms = get_term_hashes(text) & lexicon
    buckets = defaultdict(list)
    for term in sorted(terms):
        buckets[min(int(-12 * math.log((term + 1) / 2**63)), 127)].append(term)
    doc_hash = (
        chained_hash(terms)
        if terms
        else xxhash.xxh64_intdigest((text or "").encode(), 42)
    )
    bucket_hashes = (
        f"{bucket_id}:{chained_hash(bucket) >> 32:X}"
        for bucket_id, bucket in buckets.items()
    )
    return ",".join([f"all:{doc_hash:X}", *bucket_hashes])


@pytest.mark.parametrize("max_broadcast_terms", [0, 10**6])
def test_fingerprints_match_reference(spark, max_broadcast_terms):
    docs_df = documents(spark, DOCS)
    expected_lexicon = reference_lexicon(1, 3.5)
    lexicon_df = imatch.build_lexicon(docs_df, 1, 3.5)
    assert {row.term for row in lexicon_df.collect()} == expected_lexicon
    result_df = imatch.compute_fingerprints(
        docs_df, lexicon_df, ["doc_id"], ["word"], max_broadcast_terms
    )
    expected = {
        (doc_id, "extra", reference_fingerprint(text, expected_lexicon))
        for doc_id, text in DOCS
    }
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(expected)
    assert not has_python_operator(result_df)


def test_similarity_is_high_for_near_duplicates_and_low_for_unrelated_docs(spark):
    docs_df = documents(spark, DOCS)
    result_df = imatch.compute_fingerprints(docs_df, imatch.build_lexicon(docs_df))
    original = lit(reference_fingerprint(ORIGINAL_TEXT, reference_lexicon(1, 9)))
    scores = dict(
        result_df.select(
            "doc_id", imatch.fingerprint_similarity(col("fingerprint"), original)
        ).collect()
    )
    assert scores.pop(100) == scores.pop(200) == 1
    assert 0.9 < scores.pop(201) < 1
    assert max(scores.values()) < 0.15


def test_small_lexicon_lookup_needs_no_join_explode_or_extra_column(spark):
    docs_df = documents(spark, DOCS)
    result_df = imatch.compute_fingerprints(
        docs_df, imatch.build_lexicon(docs_df)
    ).filter("fingerprint LIKE 'all:1%'")
    plan = result_df._jdf.queryExecution().optimizedPlan().toString()
    assert not regex.search(r"Generate|Join|\b_table#", plan)
    assert plan.count("split(") == 1


@pytest.mark.parametrize("max_broadcast_terms", [-1, 0])
def test_empty_lexicon_falls_back_to_full_text_hash(spark, max_broadcast_terms):
    docs_df = documents(spark, DOCS)
    empty_lexicon_df = imatch.build_lexicon(docs_df, 98, 99)
    result_df = imatch.compute_fingerprints(
        docs_df, empty_lexicon_df, max_broadcast_terms=max_broadcast_terms
    )
    expected = {(doc_id, reference_fingerprint(text, set())) for doc_id, text in DOCS}
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(expected)


def test_empty_table(spark):
    docs_df = documents(spark, [])
    assert (
        imatch.compute_fingerprints(docs_df, imatch.build_lexicon(docs_df)).count() == 0
    )
