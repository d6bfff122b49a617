"""Normalization rules for the master category hierarchy."""

from shelfscore.columns import UNKNOWN
from shelfscore.functions.text import coalesce_unknown, quoted, translate

# Maps each top-level department to its level-one categories.
DEPARTMENTS = {
    "Fresh": ("Bread / Bakery", "Dairy / Chilled / Eggs"),
    "General Merchandise": ("General Merchandise",),
    "Impulse": ("Beverages", "Snacks"),
    "Non-Food Grocery": (
        "Home / Pet",
        "Personal Care / Baby / Health",
        "Smoking / Tobacco",
    ),
    "Packaged Food": ("Frozen", "Packaged Foods"),
    "Ultra Fresh": ("Meat / Seafood", "Produce", "Ready To Consume"),
}

# Canonical level-two names, keyed by prefix because their suffixes are spelled inconsistently.
SECOND_LEVEL_NAMES = {
    "Apparel / Footwear": "Apparel / Footwear / Sports Equipment",
    "Frozen Fruit / Vegetables": "Frozen Fruit / Vegetables / Potato",
    "Prepared F&V": "Prepared F&V / Fresh Herbs",
}


def normalize_category_levels(
    level_one: str, level_two: str, level_three: str
) -> list[str]:
    """Return select expressions for `level_zero` to `level_three` from the three raw levels."""
    department_by_category = {
        name: quoted(dept) for dept, names in DEPARTMENTS.items() for name in names
    }
    department_expr = translate(level_one, department_by_category, quoted(UNKNOWN))
    when_clauses = " ".join(
        f"WHEN startswith({level_two}, {quoted(prefix)}) THEN {quoted(name)}"
        for prefix, name in SECOND_LEVEL_NAMES.items()
    )
    return [
        f"if(lower({level_one}) = 'bws', 'BWS', {department_expr}) AS level_zero",
        f"if({level_one} IN ('', 'Bws'), 'BWS', {coalesce_unknown(level_one)}) AS level_one",
        f"CASE {when_clauses} WHEN {level_two} <> '' THEN {level_two} ELSE '{UNKNOWN}' END AS level_two",
        f"{coalesce_unknown(level_three)} AS level_three",
    ]
