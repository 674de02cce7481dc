"""Allocate an amount pro rata across lines so that the allocations sum exactly to the total."""

from pyspark.sql import DataFrame

from starmart.functions.measures import AMOUNT_TYPE, rounded_ratio
from starmart.operators.frames import named_columns

BLOCK_LINES = 65_536


def allocate(
    lines: DataFrame,
    amounts: DataFrame,
    key: str,
    sequence_col: str,
    lines_per_block: int = BLOCK_LINES,
) -> DataFrame:
    """Add ``allocated_value``: each line's share of its key's ``amount``, prorated by ``weight``.

    Cumulative amounts are rounded rather than individual allocations, so rounding errors cancel.
    If all of a key's weights are 0, its amount is split equally; a key without an amount gets 0.

    ``sequence_col`` is an integer column that is unique within a key. Running sums are computed
    within blocks of consecutive sequence numbers and carried across blocks, so no window partition
    exceeds ``lines_per_block`` lines, even for a hot key. ``lines`` is read twice.
    """
    blocked_lines = lines.selectExpr(
        "*", f"floor({sequence_col} / {lines_per_block}) AS _block"
    )
    block_shares = (
        _compute_block_shares(blocked_lines, key)
        .join(amounts, key, "left")
        .selectExpr("* EXCEPT (amount)", "coalesce(amount, 0) AS _amount")
    )
    running_window = f"OVER (PARTITION BY {key}, _block ORDER BY {sequence_col} ROWS UNBOUNDED PRECEDING)"
    cumulative_shares = (
        blocked_lines.join(block_shares, [key, "_block"])
        .selectExpr("*", "IF(_equally, 1, weight) AS _share")
        .selectExpr("*", f"_earlier_shares + sum(_share) {running_window} AS _reached")
    )
    running_total = rounded_ratio("_amount * _reached", "_all_shares")
    previous_total = rounded_ratio("_amount * (_reached - _share)", "_all_shares")
    allocation = (running_total - previous_total).cast(AMOUNT_TYPE)
    return cumulative_shares.select(*lines.columns, allocation.alias("allocated_value"))


def _compute_block_shares(blocked_lines: DataFrame, key: str) -> DataFrame:
    """Return each block's equal-split flag, preceding blocks' shares, and its key's total shares."""
    key_window = f"OVER (PARTITION BY {key})"
    running_window = (
        f"OVER (PARTITION BY {key} ORDER BY _block ROWS UNBOUNDED PRECEDING)"
    )
    return (
        blocked_lines.groupBy(key, "_block")
        .agg(*named_columns(_weight="sum(weight)", _lines="count(*)"))
        .selectExpr("*", f"sum(_weight) {key_window} = 0 AS _equally")
        .selectExpr(
            key, "_block", "_equally", "IF(_equally, _lines, _weight) AS _share"
        )
        .selectExpr(
            "* EXCEPT (_share)",
            f"sum(_share) {running_window} - _share AS _earlier_shares",
            f"sum(_share) {key_window} AS _all_shares",
        )
    )
