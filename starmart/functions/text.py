"""Missing-value handling for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"

# Field values that mean null in a CSV export: the default missing-value markers of pandas.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
_NULL_TOKEN_LIST = ", ".join(f"'{token}'" for token in NULL_TOKENS)


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, for column names that come from data."""
    return "`" + name.replace("`", "``") + "`"


def is_blank(column: str) -> Column:
    """Return true for null, empty or space-only strings."""
    return F.expr(f"coalesce(trim({column}), '') = ''")


def is_null_token(column: str) -> Column:
    """Return true where the untrimmed string exactly matches one of :data:`NULL_TOKENS`."""
    return F.expr(f"{column} IN ({_NULL_TOKEN_LIST})")


def null_if_token(column: str) -> Column:
    """Replace null tokens with null, leaving other values unchanged."""
    return F.expr(f"IF({column} IN ({_NULL_TOKEN_LIST}), NULL, {column})")


def null_if_empty(column: str) -> Column:
    return F.expr(f"nullif({column}, '')")


def coalesce_or_unknown(*columns: Column | str) -> Column:
    """Return the first non-null value, defaulting to ``unknown``."""
    return F.coalesce(*columns, F.lit(UNKNOWN))
