"""Global row numbers and running totals without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame

from starmart.operators.frames import create_literal_df, named_columns
from starmart.scratch import materialize

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION = f"(monotonically_increasing_id() & {2**33 - 1})"


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    running_totals: dict[str, str] | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Number all rows 1 to n by ``order_by``, optionally adding running totals.

    ``running_totals`` maps output column names to the measures to sum.

    Rows are sorted into range partitions ("blocks") and materialized, which keeps the numbering
    stable even if executors are lost later. One summary row per block then provides its starting
    offset. The blocks are written to ``folder``, which must exist as long as the result is used.
    """
    running_totals = running_totals or {}
    blocks = materialize(
        df.selectExpr("*", "spark_partition_id() AS _tie_break")
        .repartitionByRange(*order_by, "_tie_break")
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "* EXCEPT (_tie_break)",
            "spark_partition_id() AS _block",
            f"{_ROW_IN_PARTITION} + 1 AS _place",
        ),
        folder,
    )
    offsets = _compute_block_offsets(blocks, {output_col: "1", **running_totals})
    running_window = (
        "OVER (PARTITION BY _block ORDER BY _place ROWS UNBOUNDED PRECEDING)"
    )
    total_exprs = [
        f"_before_{total} + sum(coalesce({measure}, 0)) {running_window} AS {total}"
        for total, measure in running_totals.items()
    ]
    return blocks.join(offsets, "_block").selectExpr(
        f"_before_{output_col} + _place AS {output_col}",
        f"* EXCEPT (_place, {', '.join(offsets.columns)})",
        *total_exprs,
    )


def _compute_block_offsets(blocks: DataFrame, measures: dict[str, str]) -> DataFrame:
    """Sum each measure over the blocks before each ``_block`` (one row per shuffle partition)."""
    sum_exprs = {
        f"_before_{name}": f"coalesce(sum({measure}), 0)"
        for name, measure in measures.items()
    }
    summary = blocks.groupBy("_block").agg(*named_columns(**sum_exprs))
    block_ids, *block_totals = list(zip(*sorted(summary.collect()), strict=True)) or [
        ()
    ]
    prefix_sums = (
        accumulate(values[:-1], initial=0 * values[0]) for values in block_totals
    )
    offsets = list(zip(block_ids, *prefix_sums, strict=True))
    return create_literal_df(blocks.sparkSession, offsets, summary.schema)
