"""Per-key row history for streaming jobs, kept in Spark's state store.

Each batch fetches state only for the keys it contains. A stored table would require a full scan,
because late rows affect keys throughout the table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starmart.operators.frames import named_columns
from starmart.sources.store import TableStore, Transaction
from starmart.streaming.sinks import ApplyBatch, create_store_writer


def create_stateful_store_writer(
    stream: DataFrame,
    keys: Sequence[str],
    store: TableStore,
    job: str,
    process_batch: ApplyBatch,
) -> DataStreamWriter:
    """Like :func:`create_store_writer`, but each batch includes all earlier rows for its ``keys``.

    ``is_new`` marks rows from the current batch. Duplicates within a batch are removed, with
    partial aggregation before the shuffle. State never expires, so no row is dropped as late.
    """
    value_columns = ", ".join(column for column in stream.columns if column not in keys)
    history_df = (
        stream.selectExpr("*", "current_timestamp() AS _batch_time")
        .groupBy(*keys)
        .agg(*named_columns(_rows=f"collect_set(struct({value_columns}, _batch_time))"))
        .selectExpr(*keys, "inline(_rows)")
        .selectExpr(*stream.columns, "_batch_time = current_timestamp() AS is_new")
    )

    def materialize_and_process(txn: Transaction, batch_df: DataFrame) -> None:
        process_batch(txn, txn.pin(batch_df))

    return create_store_writer(
        history_df, store, job, materialize_and_process
    ).outputMode("update")
