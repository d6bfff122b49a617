"""Convert a regular expression to a Boolean trigram query for prefiltering texts.

Based on Cox, "Regular expression matching with a trigram index" (2012). A query may produce false
positives, but never false negatives. Its trigrams are lowercase ASCII.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from re import _parser as syntax

# A subpattern is tracked as an exact set only while it matches at most this many strings.
MAX_EXACT_STRINGS = 32
MAX_CHAR_CLASS_SIZE = 6


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR of `parts`, each a trigram or a subquery. An empty AND matches every text."""

    operator: str
    parts: frozenset[str | TrigramQuery]

    def trigrams(self) -> set[str]:
        trigram_sets = (
            part.trigrams() if isinstance(part, TrigramQuery) else {part}
            for part in self.parts
        )
        return set().union(*trigram_sets)

    def sql(self, trigram_to_sql: Callable[[str], str]) -> str:
        """Render the query as SQL, using `trigram_to_sql` to build the predicate for each trigram."""
        predicates = sorted(
            p.sql(trigram_to_sql) if isinstance(p, TrigramQuery) else trigram_to_sql(p)
            for p in self.parts
        )
        return f"({f' {self.operator} '.join(predicates) or 'true'})"


MATCH_ALL = TrigramQuery("AND", frozenset())

# The exact set of strings a subpattern can match or, as a fallback, a query that matches them.
MatchInfo = set[str] | TrigramQuery


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Return the query for `pattern`, or MATCH_ALL if it has no required trigram or unsupported syntax."""
    try:
        return _as_query(_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def _analyze_sequence(items: Iterable[tuple]) -> MatchInfo:
    conjuncts: list[MatchInfo] = []
    exact_strings = {""}
    for match_info in map(_analyze_item, items):
        if isinstance(match_info, TrigramQuery):
            conjuncts += [exact_strings, match_info]
            exact_strings = {""}
        elif len(exact_strings) * len(
            match_info
        ) > MAX_EXACT_STRINGS or _is_unselective_expansion(match_info, exact_strings):
            conjuncts.append(exact_strings)
            exact_strings = match_info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in match_info
            }
    return (
        _combine_queries("AND", map(_as_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _is_unselective_expansion(known: set[str], prefixes: set[str]) -> bool:
    """Detect an optional subpattern after multiple prefixes, which grows the query but barely narrows it."""
    return "" in known and len(known) > 1 and len(prefixes) > 1


def _analyze_item(item: tuple) -> MatchInfo:
    match item:
        case syntax.LITERAL, code:
            return _characters([(syntax.LITERAL, code)])
        case syntax.IN, members:
            return _characters(members)
        case syntax.SUBPATTERN, (_, _, _, subpattern):
            return _analyze_sequence(subpattern)
        case syntax.BRANCH, (_, alternatives):
            return _merge_alternatives(
                [_analyze_sequence(alternative) for alternative in alternatives]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_count,
            max_count,
            subpattern,
        ):
            if (min_count, max_count) == (0, 1):
                return _merge_alternatives([{""}, _analyze_sequence(subpattern)])
            match_info = _analyze_sequence(list(subpattern) * min(min_count, 5))
            return match_info if min_count == max_count <= 5 else _as_query(match_info)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {""}
    return MATCH_ALL


def _characters(members: list[tuple]) -> MatchInfo:
    codes: list[int] = []
    for member in members:
        match member:
            case syntax.LITERAL, code if code < 128:
                codes.append(code)
            case syntax.RANGE, (first, last) if last < 128:
                codes += range(first, last + 1)
            case _:
                return MATCH_ALL
    characters = {chr(code).lower() for code in codes}
    return characters if len(characters) <= MAX_CHAR_CLASS_SIZE else MATCH_ALL


def _merge_alternatives(alternatives: list[MatchInfo]) -> MatchInfo:
    if any(isinstance(match_info, TrigramQuery) for match_info in alternatives):
        return _combine_queries("OR", map(_as_query, alternatives))
    return set().union(*alternatives)


def _as_query(known: MatchInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    trigram_sets = (
        frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )
    return _combine_queries(
        "OR", (TrigramQuery("AND", trigrams) for trigrams in trigram_sets)
    )


def _combine_queries(operator: str, queries: Iterable[TrigramQuery]) -> TrigramQuery:
    distinct = set(queries)
    if operator == "OR" and MATCH_ALL in distinct:
        return MATCH_ALL
    distinct.discard(MATCH_ALL)
    return (
        distinct.pop()
        if len(distinct) == 1
        else TrigramQuery(operator, frozenset(distinct))
    )
