"""Exact sums and ratios. Arguments are column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(20, 2)"
SHARE_TYPE = "decimal(5, 2)"


def total(amount: str, result_type: str = AMOUNT_TYPE) -> Column:
    """Sum ``amount``, returning 0 for empty or all-null input."""
    return F.expr(f"CAST(coalesce(sum({amount}), 0) AS {result_type})")


def rounded_ratio(
    numerator: str, denominator: str, result_type: str = AMOUNT_TYPE
) -> Column:
    """Divide to two decimal places, rounding half away from zero; null if the denominator is 0.

    Integer division rounds once. ``round(a / b, 2)`` would round twice, because Spark first reduces
    the quotient of high-precision decimals to a scale of six.
    """
    dividend = f"({numerator})"
    divisor = f"({denominator})"
    rounding_offset = f"IF({dividend} < 0, -abs({divisor}), abs({divisor}))"
    hundredths = f"(200 * {dividend} + {rounding_offset}) DIV nullif(2 * {divisor}, 0)"
    return F.expr(f"CAST(({hundredths}) * 0.01 AS {result_type})")


def percent(part: str, whole: str, result_type: str = AMOUNT_TYPE) -> Column:
    """Return ``part`` as a percentage of ``whole``, or null if ``whole`` is null or 0."""
    return rounded_ratio(f"100 * ({part})", whole, result_type)


def distinct_sketch(value: str) -> Column:
    """Build a mergeable HyperLogLog sketch of non-null values (at most 16 kB, 0.8% standard error).

    Values are hashed first, because the sketch would otherwise skip empty strings.
    """
    return F.expr(_hll_sketch_sql(value))


def distinct_estimate_sql(value: str) -> str:
    """Return SQL for the approximate non-null distinct count given by :func:`distinct_sketch`."""
    return f"hll_sketch_estimate({_hll_sketch_sql(value)})"


def _hll_sketch_sql(value: str) -> str:
    return f"hll_sketch_agg(IF({value} IS NULL, NULL, xxhash64({value})), 14)"
