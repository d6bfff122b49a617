"""Parser for the manually maintained distribution center cost sheet."""

from pyspark.sql import DataFrame

from shelfscore.functions.text import quoted

DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
NUMBER_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_cost_sheet(sheet_df: DataFrame) -> DataFrame:
    """Parse the sheet's string columns into dates and numbers.

    Malformed values become null and their rows are kept with `is_valid` set to false, so a typo
    is flagged without failing the load.
    """
    parsed_df = sheet_df.selectExpr(
        "cost_period",
        "trim(country) AS country_name",
        f"{_parse_date_sql('trim(cost_period)')} AS cost_month",
        f"{_parse_number_sql('trim(cost_local_currency)')} AS cost_lc",
        f"{_parse_number_sql('trim(cost_euro)')} AS cost_eur",
    )
    return parsed_df.selectExpr(
        "*",
        "cost_month IS NOT NULL AND cost_lc IS NOT NULL AND cost_eur IS NOT NULL AS is_valid",
    )


def _parse_date_sql(expr: str) -> str:
    iso_date_sql = f"array_join(reverse(split({expr}, '/')), '-')"
    return f"if({expr} RLIKE {quoted(DATE_PATTERN)}, try_cast({iso_date_sql} AS date), NULL)"


def _parse_number_sql(expr: str) -> str:
    # Validate with a regex because a cast alone would also accept 'NaN', 'Infinity' and '12d'.
    cleaned_sql = f"replace({expr}, ',', '')"
    return f"if({cleaned_sql} RLIKE {quoted(NUMBER_PATTERN)}, try_cast({cleaned_sql} AS double), NULL)"
