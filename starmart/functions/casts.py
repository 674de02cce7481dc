"""Parse typed values from staged string columns.

Spark's built-in casts are too lenient for financial data (``1e3``, ``2018-1-5``, time zone
suffixes), so a value is parsed only if it matches a pattern declared here, ignoring surrounding
spaces. Anything else becomes null, or fails the job when wrapped in :func:`strict`.

Every function takes a column name and returns one built-in expression.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import is_blank

INTEGER_PATTERN = "[+-]?[0-9]{1,9}"
NUMBER_PATTERN = INTEGER_PATTERN + "(?:[.][0-9]{1,6})?"
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = DATE_PATTERN + "(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?"

ColumnParser = Callable[[str], Column]


def _matches_pattern(column: str, pattern: str) -> str:
    return rf"{column} RLIKE r'^ *{pattern} *\z'"


def _cast_if_matches(column: str, pattern: str, cast_sql: str) -> Column:
    return F.expr(f"CASE WHEN {_matches_pattern(column, pattern)} THEN {cast_sql} END")


def is_integer(column: str) -> Column:
    """Return true where :func:`read_integer` succeeds, so a plain cast is safe."""
    return F.expr(_matches_pattern(column, INTEGER_PATTERN))


def read_integer(column: str) -> Column:
    """Parse a signed integer of up to nine digits: ``01`` becomes 1, ``8.0`` becomes null."""
    return _cast_if_matches(column, INTEGER_PATTERN, f"try_cast({column} AS int)")


def read_number(column: str) -> Column:
    """Parse an exact decimal with up to six decimal places."""
    return _cast_if_matches(
        column, NUMBER_PATTERN, f"try_cast({column} AS decimal(15, 6))"
    )


def read_rounded_integer(column: str) -> Column:
    """Parse a number as an integer, rounding half away from zero; a plain cast would truncate."""
    return _cast_if_matches(
        column, NUMBER_PATTERN, f"int(try_cast({column} AS decimal(10, 0)))"
    )


def read_money(column: str) -> Column:
    """Parse an amount to cents, rounding half away from zero; null at magnitude >= 100,000,000."""
    return _cast_if_matches(
        column, NUMBER_PATTERN, f"try_cast({column} AS decimal(10, 2))"
    )


def read_unrounded_money(column: str) -> Column:
    """Parse a valid amount at full precision, so reconciliation can detect rounding differences."""
    in_range = f"try_cast({column} AS decimal(10, 2)) IS NOT NULL"
    return _cast_if_matches(
        column,
        NUMBER_PATTERN,
        f"IF({in_range}, try_cast({column} AS decimal(15, 6)), NULL)",
    )


def read_time(column: str) -> Column:
    """Parse a valid date with an optional time of day as a timestamp without time zone."""
    return _cast_if_matches(
        column, TIMESTAMP_PATTERN, f"try_cast({column} AS timestamp_ntz)"
    )


def read_date(column: str) -> Column:
    """Parse a date or timestamp and return its date part."""
    return _cast_if_matches(
        column, TIMESTAMP_PATTERN, f"date(try_cast({column} AS timestamp_ntz))"
    )


def is_unparseable(parser: ColumnParser, column: str) -> Column:
    """Return true where the value is not blank but ``parser`` cannot parse it."""
    return parser(column).isNull() & ~is_blank(column)


def is_rounded(parser: ColumnParser, column: str) -> Column:
    """Return true where ``parser`` succeeds but loses precision through rounding."""
    scale = {read_money: 2, read_rounded_integer: 0}.get(parser)
    if scale is None:
        return F.lit(False)
    exceeds_scale = F.expr(f"{column} RLIKE '[.][0-9]{{{scale}}}0*[1-9]'")
    return exceeds_scale & parser(column).isNotNull()


def strict(parser: ColumnParser, column: str, allow_blank: bool = True) -> Column:
    """Apply ``parser``, failing the job with the column name and value on a parse error.

    With ``allow_blank=False``, empty or space-only strings fail too; null always stays null.
    """
    parsed = parser(column)
    is_missing = is_blank(column) if allow_blank else F.col(column).isNull()
    error_message = F.format_string(f"unreadable value in {column}: '%s'", column)
    return F.when(parsed.isNotNull() | is_missing, parsed).otherwise(
        F.raise_error(error_message)
    )
