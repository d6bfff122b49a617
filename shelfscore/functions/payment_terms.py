"""Parse the number of days from a coded or free-text payment term."""

from shelfscore.functions.text import quoted, translate

# The accounting system's payment term codes, keyed by days until payment.
CODES_BY_DAYS = {
    0: ("Pay immediately (Z000)",),
    1: ("Pay immediately w/o deduction (0001)", "0001"),
    7: ("0002", "0018", "0019"),
    10: ("0003", "0020", "0021", "0022"),
    14: ("0004", "Z114"),
    15: ("Z115",),
    20: ("Two equal instalments (A020)",),
    21: ("0032",),
    28: ("0034",),
    30: ("0005", "0023", "0025", "0026", "0028", "0030", "Z130"),
    45: ("0006", "0033"),
    60: ("0007", "0024", "0027", "0029", "0031", "0035"),
    90: ("0008",),
    120: ("0009",),
    150: ("0010",),
    180: ("0011",),
    210: ("0012",),
    240: ("0013",),
    270: ("0014",),
    300: ("0015",),
    330: ("0016",),
    365: ("0017",),
}

# Fallback (match regex, days extraction regex) pairs for other terms, in order of precedence.
TERM_PATTERNS = (
    ("days", "([0-9]+)"),
    ("End Of Month|from Invoice Date", "([0-9]+) Days"),
    (r"\ADays_[0-9]+_End_Of_Month\z", "([0-9]+)"),
    (r"\A[A-Z]{1,2}[0-9]+\z", "([0-9]+)"),
)


def payment_days(term: str) -> str:
    """Parse `term` into days until payment; null if no rule matches or the number is invalid."""
    days_by_code = {
        code: str(days) for days, codes in CODES_BY_DAYS.items() for code in codes
    }
    when_clauses = " ".join(
        f"WHEN {term} RLIKE {quoted(match_regex)} THEN regexp_extract({term}, {quoted(days_regex)})"
        for match_regex, days_regex in TERM_PATTERNS
    )
    return translate(term, days_by_code, f"try_cast(CASE {when_clauses} END AS int)")
