"""I-Match document fingerprints, implemented with built-in Spark SQL functions only.

The lexicon contains the terms whose inverse document frequency (IDF) is within a range, which
excludes both stop words and noise. A document's signature is the hash of its sorted distinct
lexicon terms (Chowdhury et al., 2002). Changing one term changes that signature, so the terms are
also hashed within many random subsets of the lexicon (Kolcz et al., 2004), most of which are
unaffected by an edit. Subset sizes decrease geometrically, so a text of any length has some subsets
with only a few terms.

A null text is treated as empty. A text with no lexicon terms is fingerprinted by its full-text
hash, so it matches only exact duplicates. Texts are read in full, extra columns are ignored, and an
empty input produces an empty lexicon and no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    array_union,
    col,
    expr,
    map_keys,
    split,
    str_to_map,
)

from shelfscore.operators.relational import aggregate
from shelfscore.sources.scratch import stage

# Larger lexicons use a shuffle join, where Spark splits the partitions skewed by frequent terms.
MAX_BROADCAST_TERMS = 2_000_000

# Target load factor of the hash table that holds a broadcast lexicon.
_TERMS_PER_BUCKET = 2

# Subset k contains a fraction of the lexicon proportional to exp(-k / SUBSET_DECAY).
NUM_SUBSETS = 128
SUBSET_DECAY = 12

_WORDS_EXPR = r"array_distinct(split(lower(nvl(text, '')), r'[^\p{L}\p{N}]+'))"
_TEXT_HASH_EXPR = "xxhash64(nvl(text, '')) AS _whole"

# A term is a word's hash. It is uniform over [0, 2**63), so it also assigns the random subset.
_TERM_HASH_EXPR = "shiftrightunsigned(xxhash64(_word), 1)"


def build_lexicon(
    docs: DataFrame, min_idf: float = 1.0, max_idf: float = 9.0
) -> DataFrame:
    """Return each `term` in `docs` whose `idf`, ln(document count / document frequency), is in range."""
    words_df = docs.selectExpr(f"explode({_WORDS_EXPR}) AS _word").filter("_word <> ''")
    terms_df = aggregate(
        words_df,
        [f"{_TERM_HASH_EXPR} AS term"],
        f"ln({docs.count()} / count(*)) AS idf",
    )
    return stage(terms_df.filter(col("idf").between(min_idf, max_idf)), "lexicon")


def compute_fingerprints(
    docs: DataFrame,
    lexicon: DataFrame,
    key_cols: Sequence[str] = ("doc_id",),
    passthrough_cols: Sequence[str] = (),
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Return `key_cols`, `passthrough_cols` and the `fingerprint` of `text` under `lexicon`.

    A fingerprint lists `subset:hash` for the full lexicon and for each subset in which the text has
    terms. Rows with the same keys (including nulls) and the same text are deduplicated.
    """
    lexicon_size = lexicon.count()
    if lexicon_size <= max_broadcast_terms:
        matched_df = _match_terms_by_lookup(
            docs,
            lexicon,
            lexicon_size // _TERMS_PER_BUCKET + 1,
            [*key_cols, *passthrough_cols],
        )
    else:
        matched_df = _match_terms_by_join(docs, lexicon, key_cols, passthrough_cols)
    # The subset index decreases as the term hash increases, so subsets are contiguous in sorted terms.
    subset_expr = (
        f"least(int(-{SUBSET_DECAY} * ln((term + 1D) / pow(2, 63))), {NUM_SUBSETS - 1})"
    )
    boundaries_expr = "filter(sequence(0, size(_terms)), n -> NOT get(_subsets, n) <=> get(_subsets, n - 1))"
    slice_expr = "slice(_terms, _cuts[n] + 1, stop - _cuts[n])"
    subset_signatures_expr = f"""transform(slice(_cuts, 2, size(_cuts)), (stop, n) ->
        concat(_subsets[stop - 1], ':', hex(shiftrightunsigned(xxhash64({slice_expr}), 32))))"""
    full_signature_expr = (
        "concat('all:', hex(if(size(_terms) = 0, _whole, xxhash64(_terms))))"
    )
    fingerprints_df = (
        matched_df.withColumn(
            "_subsets", expr(f"transform(_terms, term -> {subset_expr})")
        )
        .withColumn("_cuts", expr(boundaries_expr))
        .withColumn(
            "fingerprint",
            expr(f"concat_ws(',', {full_signature_expr}, {subset_signatures_expr})"),
        )
    )
    return aggregate(
        fingerprints_df,
        [*key_cols, "_whole"],
        *_max_exprs([*passthrough_cols, "fingerprint"]),
    ).drop("_whole")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of subsets with equal hashes, among those present in either fingerprint."""

    def get_subsets(fingerprint: Column) -> Column:
        return map_keys(str_to_map(fingerprint))

    matches = array_intersect(split(left, ","), split(right, ","))
    return array_size(matches) / array_size(
        array_union(get_subsets(left), get_subsets(right))
    )


def _build_hash_table(lexicon: DataFrame, num_buckets: int) -> Column:
    """Return `lexicon` as an array of buckets, in a scalar subquery that Spark ships with the tasks."""
    bucketed_df = lexicon.selectExpr(f"term % {num_buckets} AS bucket", "term")
    empty_buckets_df = lexicon.sparkSession.range(num_buckets).selectExpr(
        "id AS bucket", "bigint(NULL) AS term"
    )
    buckets_df = aggregate(
        bucketed_df.union(empty_buckets_df), ["bucket"], "collect_list(term) AS terms"
    )
    return buckets_df.selectExpr(
        "sort_array(collect_list(struct(bucket, terms))).terms"
    ).scalar()


def _match_terms_by_lookup(
    docs: DataFrame, lexicon: DataFrame, num_buckets: int, columns: Sequence[str]
) -> DataFrame:
    """Find each text's sorted lexicon `_terms` with a per-row lookup, avoiding a shuffle of words."""
    docs = docs.withColumn("_table", _build_hash_table(lexicon, num_buckets))
    # Reference `_table` only once so that Spark inlines it instead of copying it into every row.
    in_lexicon_expr = f"array_contains(_table[int(_term % {num_buckets})], _term)"
    terms_expr = f"filter(transform({_WORDS_EXPR}, _word -> {_TERM_HASH_EXPR}), _term -> {in_lexicon_expr})"
    return docs.selectExpr(
        *columns, _TEXT_HASH_EXPR, f"sort_array({terms_expr}) AS _terms"
    )


def _match_terms_by_join(
    docs: DataFrame,
    lexicon: DataFrame,
    key_cols: Sequence[str],
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Find each text's sorted lexicon `_terms` with a join, which scales to any lexicon size."""
    first_row_exprs = [
        f"if(_place = 0, {column}, NULL) AS {column}" for column in passthrough_cols
    ]
    matched_df = (
        docs.selectExpr(
            *key_cols, *passthrough_cols, _TEXT_HASH_EXPR, f"{_WORDS_EXPR} AS _words"
        )
        .selectExpr(
            *key_cols,
            *passthrough_cols,
            "_whole",
            "posexplode_outer(_words) AS (_place, _word)",
        )
        .join(
            lexicon.selectExpr("term AS _known"),
            expr(f"{_TERM_HASH_EXPR} = _known"),
            "left",
        )
        .filter("_known IS NOT NULL OR _place = 0")
        .selectExpr(*key_cols, "_whole", "_known", *first_row_exprs)
    )
    terms_expr = "sort_array(collect_set(_known)) AS _terms"
    return aggregate(
        matched_df, [*key_cols, "_whole"], terms_expr, *_max_exprs(passthrough_cols)
    )


def _max_exprs(columns: Sequence[str]) -> list[str]:
    return [f"max({column}) AS {column}" for column in columns]
