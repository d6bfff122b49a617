"""Detect and redact credentials with a trigram index, using only Spark SQL functions.

Each rule's pattern is compiled to a Boolean trigram query. Intersecting the posting lists of those
trigrams gives the rule's candidate documents, and only these are checked against the regex. A rule
with no required trigrams is checked against every document.

A null text has no secrets and stays null. Texts are scanned in full. Every row gets its own result,
even if its `doc_id` is null or duplicated. Other columns are preserved, and empty input produces
empty output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, inline, length, struct

from shelfscore.functions.text import quoted
from shelfscore.llm.trigram_query import MATCH_ALL, TrigramQuery, build_trigram_query
from shelfscore.operators.relational import aggregate, lookup
from shelfscore.sources.scratch import stage


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret as the leftmost non-overlapping matches of `pattern`.

    The pattern must behave the same in Java and Python. The secret is capture group `group`, which
    must end where the match ends. Secrets shorter than `min_length` characters are ignored.
    The reported span covers that group, or the entire match if `whole_match` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus the published formats of some widely used keys and tokens.
RULES = (
    *BASE_RULES,
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@]+)(?=@)", group=1),
)

# Reports span the whole assignment, including the name, whereas redaction masks only the value.
REPORT_RULES = tuple(replace(rule, whole_match=rule in BASE_RULES) for rule in RULES)

# Texts are exploded in windows of this many bytes to avoid building large arrays for long texts.
_WINDOW_SIZE = 1024


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build an inverted index from each three-byte `trigram` of the lowercased text to `doc_id`.

    Filters on `trigram` are pushed below the shuffle, so a scan builds only the postings it needs.
    """
    starts_expr = f"sequence(1, length(bytes) + 1, {_WINDOW_SIZE})"
    slices_expr = (
        f"transform({starts_expr}, at -> substr(bytes, at, {_WINDOW_SIZE + 2}))"
    )
    windows_expr = _let_expr("bytes", "binary(lower(text))", slices_expr)
    return (
        docs.selectExpr("doc_id", f"explode({windows_expr}) AS part")
        .filter("length(part) >= 3")
        .selectExpr("doc_id", "part", "explode(sequence(1, length(part) - 2)) AS at")
        .selectExpr("string(substr(part, at, 3)) AS trigram", "doc_id")
        .filter("is_valid_utf8(trigram)")
        .distinct()
    )


def candidates(index: DataFrame, queries: dict[str, TrigramQuery]) -> DataFrame:
    """Return each `doc_id` that matches any of `queries`, with the matching names in `kinds`."""
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    doc_trigrams = aggregate(
        index.filter(col("trigram").isin(query_trigrams)),
        ["doc_id"],
        "collect_set(trigram) AS held",
    )
    match_exprs = ", ".join(
        f"if({query.sql(lambda t: f'array_contains(held, {quoted(t)})')}, {quoted(kind)}, NULL)"
        for kind, query in queries.items()
    )
    kinds_expr = f"array_compact(cast(array({match_exprs}) AS array<string>))"
    return doc_trigrams.selectExpr("doc_id", f"{kinds_expr} AS kinds").filter(
        "size(kinds) > 0"
    )


def scan_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add a `secrets` array of (`kind`, `start`, `end`) structs, sorted by start, then rule order.

    Offsets are zero-based code points, and `end` is exclusive. To rescan a corpus with new rules,
    pass a stored copy of `build_trigram_index(docs)` as `index`. An existing `secrets` column, for
    example from an earlier scan, is replaced.
    """
    return _unpack_row(_with_secrets(docs, rules, index), secrets=col("secrets"))


def redact(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, marker: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret with `marker`, merging adjacent or overlapping secrets into one.

    If `docs` has an `n_chars` column, it is updated for the redacted texts.
    """

    def substring_expr(start: str, end: str) -> str:
        # UTF-32 is fixed-width, so indexing needs no scan. Prepend a BOM so that decoding does not
        # strip one that belongs to the text.
        bytes_expr = f"substr(wide, 4 * {start} + 1, 4 * ({end} - {start}))"
        return f"decode(concat(X'0000FEFF', {bytes_expr}), 'UTF-32')"

    prefix_expr = substring_expr("nvl(get(covered, n - 1), 0)", "found.start")
    segments_expr = f"""transform(secrets, (found, n) ->
        if(found.start <= get(covered, n - 1), '', concat({prefix_expr}, {quoted(marker)})))"""
    suffix_expr = substring_expr("element_at(covered, -1)", "length(row.text)")
    redacted_expr = _let_expr(
        "wide",
        "encode(row.text, 'UTF-32')",
        _let_expr(
            "covered",
            _prefix_scan_expr("greatest", "secrets.end"),
            f"array_join({segments_expr}, '') || {suffix_expr}",
        ),
    )
    overrides = {"text": coalesce("redacted", "row.text")}
    if "n_chars" in docs.columns:
        redacted_length = length("redacted").cast(docs.schema["n_chars"].dataType)
        overrides["n_chars"] = coalesce(redacted_length, "row.n_chars")
    redacted_col = expr(f"if(size(secrets) > 0, {redacted_expr}, NULL)")
    return _unpack_row(
        _with_secrets(docs, rules).withColumn("redacted", redacted_col), **overrides
    )


def _with_secrets(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None = None
) -> DataFrame:
    """Return each document as a `row` struct alongside its `secrets`."""
    queries = {rule.kind: build_trigram_query(rule.pattern) for rule in rules}
    if len(queries) != len(rules):
        raise ValueError("each rule needs a kind of its own")
    indexed_queries = {
        kind: query for kind, query in queries.items() if query != MATCH_ALL
    }
    # Staging gives Spark this table's size, so it can broadcast a small one and not shuffle text.
    candidate_docs = stage(
        candidates(
            build_trigram_index(docs) if index is None else index, indexed_queries
        ),
        "suspects",
    )
    match_exprs = ", ".join(
        _rule_matches_expr(rule, rule_index, rule.kind in indexed_queries)
        for rule_index, rule in enumerate(rules)
    )
    sorted_expr = f"array_sort(flatten(array_compact(array({match_exprs}))))"
    return lookup(
        docs.selectExpr("doc_id", "struct(*) AS row"), candidate_docs, ["doc_id"]
    ).selectExpr(
        "row",
        f"transform({sorted_expr}, s -> struct(s.kind, s.start, s.end)) AS secrets",
    )


def _rule_matches_expr(rule: SecretRule, rule_index: int, is_indexed: bool) -> str:
    """Build SQL that returns the rule's secrets in `row.text`, or null if nothing matches.

    Offsets are the cumulative lengths of the matches and the gaps between them.
    """
    pattern = quoted(rule.pattern)
    kind = quoted(rule.kind)
    lengths_expr = f"""zip_with(split(row.text, {pattern}), regexp_extract_all(row.text, {pattern}, 0),
        (gap, matched) -> length(gap) + length(matched))"""
    span_texts_expr = f"regexp_extract_all(row.text, {pattern}, {rule.group})"
    if rule.whole_match and rule.group:
        span_texts_expr = f"""zip_with({span_texts_expr}, regexp_extract_all(row.text, {pattern}, 0),
            (secret, matched) -> if(length(secret) >= {rule.min_length}, matched, NULL))"""
    spans_expr = f"""zip_with(
        {_prefix_scan_expr("try_add", lengths_expr)},
        {span_texts_expr},
        (stop, secret) ->
            struct(stop - length(secret) AS start, {rule_index} AS rule, {kind} AS kind, stop AS end))"""
    is_candidate_expr = (
        f"array_contains(kinds, {kind}) IS TRUE" if is_indexed else "true"
    )
    return f"""if({is_candidate_expr} AND row.text RLIKE {pattern},
        filter({spans_expr}, span -> span.end - span.start >= {rule.min_length}), NULL)"""


def _unpack_row(rows: DataFrame, **overrides: Column) -> DataFrame:
    """Expand the `row` struct into columns, adding or replacing those in `overrides`.

    The `inline` generator blocks predicate pushdown, so later filters do not repeat the scan.
    """
    columns = {
        name: col("row")[name] for name in rows.schema["row"].dataType.names
    } | overrides
    return rows.select(
        inline(array(struct(*(c.alias(name) for name, c in columns.items()))))
    )


def _prefix_scan_expr(combine_func: str, values: str) -> str:
    """Build SQL for the running sum or maximum of non-negative `values` (Hillis-Steele scan)."""
    bits_expr = "sequence(0, int(log2(size(items) + 1)))"
    scan_expr = f"""aggregate({bits_expr}, items, (so_far, bit) ->
        transform(so_far, (x, i) -> {combine_func}(x, nvl(get(so_far, i - shiftleft(1, bit)), 0))))"""
    return _let_expr("items", values, scan_expr)


def _let_expr(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"
