"""Compare two tables by content."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starmart.operators.frames import named_columns

COPIES = "copies"


def compare_row_counts(
    left: DataFrame, right: DataFrame, exclude: Sequence[str] = ()
) -> DataFrame:
    """Return every distinct row of either table with its ``left_count`` and ``right_count``.

    The comparison is null-safe. An optional ``copies`` column gives each row's multiplicity. One
    aggregation covers both directions, whereas two ``EXCEPT`` queries would read and shuffle each
    table twice.
    """
    columns = [column for column in left.columns if column not in (*exclude, COPIES)]

    def with_side_counts(df: DataFrame, side: str, other_side: str) -> DataFrame:
        count_expr = COPIES if COPIES in df.columns else "1L"
        return df.selectExpr(*columns, f"{count_expr} AS {side}", f"0L AS {other_side}")

    combined = with_side_counts(left, "_left", "_right").unionByName(
        with_side_counts(right, "_right", "_left")
    )
    return combined.groupBy(*columns).agg(
        *named_columns(left_count="sum(_left)", right_count="sum(_right)")
    )


def symmetric_difference(
    left: DataFrame,
    right: DataFrame,
    sides: tuple[str, str] = ("left_only", "right_only"),
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct rows found in only one table, labelled with their ``side``."""
    return (
        compare_row_counts(left, right, exclude)
        .filter("left_count = 0 OR right_count = 0")
        .selectExpr(
            f"IF(right_count = 0, '{sides[0]}', '{sides[1]}') AS side",
            "* EXCEPT (left_count, right_count)",
        )
    )


def classify_changes(
    stored: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the change set from ``stored`` to ``wanted``. Both must have one row per key.

    Returns the ``wanted`` rows with an ``action``: inserted, updated, unchanged, or deleted for keys
    found only in ``stored``. Columns unique to ``stored``, such as a surrogate key, are preserved.
    """
    value_struct = f"struct({', '.join(column for column in wanted.columns if column not in keys)})"
    stored_only_cols = [
        column for column in stored.columns if column not in wanted.columns
    ]
    action = """
        CASE WHEN _stored IS NULL THEN 'inserted' WHEN _wanted IS NULL THEN 'deleted'
             WHEN _stored = _wanted THEN 'unchanged' ELSE 'updated' END AS action"""
    return (
        stored.selectExpr(*keys, *stored_only_cols, f"{value_struct} AS _stored")
        .join(
            wanted.selectExpr(*keys, f"{value_struct} AS _wanted"), list(keys), "full"
        )
        .selectExpr(*stored_only_cols, *keys, "_wanted.*", action)
    )
