"""SQL expression builders for strings: literals, value mappings and brand normalization."""

from collections.abc import Iterable, Mapping

from shelfscore.columns import UNKNOWN

# Characters ignored when matching different spellings of the same brand.
BRAND_PUNCTUATION = r"[ _\-&/\\()\[\].,+]"


def quoted(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(expr: str, choices: Iterable[str]) -> str:
    """Build an IN predicate for `expr`, or `false` if `choices` is empty."""
    literals = ", ".join(map(quoted, choices))
    return f"{expr} IN ({literals})" if literals else "false"


def translate(expr: str, mapping: Mapping[str, str], default: str) -> str:
    """Build a CASE expression that looks up `expr` in `mapping`, falling back to `default`."""
    if not mapping:
        return default
    when_clauses = " ".join(
        f"WHEN {quoted(key)} THEN {result}" for key, result in mapping.items()
    )
    return f"CASE {expr} {when_clauses} ELSE {default} END"


def coalesce_unknown(expr: str) -> str:
    """Replace null with the `UNKNOWN` placeholder so that `expr` can be used as a key."""
    return f"coalesce({expr}, '{UNKNOWN}')"


def fill_unknown(*columns: str) -> list[str]:
    """Return select expressions that fill nulls in `columns` with `UNKNOWN`, keeping their names."""
    return [f"{coalesce_unknown(column)} AS {column}" for column in columns]


def clean_brand(name: str) -> str:
    """Lowercase a brand or brand owner, mapping null and 'unbranded' to `UNKNOWN`."""
    return f"if(lower({name}) <> 'unbranded', lower({name}), '{UNKNOWN}')"


def brand_key(name: str) -> str:
    """Build a key for matching brand spellings: lowercase, without spaces or punctuation."""
    stripped = f"regexp_replace(lower({name}), {quoted(BRAND_PUNCTUATION)}, '')"
    return f"if(lower({name}) <> 'unbranded', {stripped}, '{UNKNOWN}')"
