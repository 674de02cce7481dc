"""An exactly-once table store sink, with helpers for upserts and running totals."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from starmart.operators.ranking import first_per_key, desc_nulls_last
from starmart.sources.store import Snapshot, TableStore, Transaction

BATCHES_PER_COMPACTION = 50

_QUERY_ID = "sql.streaming.queryId"
_VERSION = "_version"

ApplyBatch = Callable[[Transaction, DataFrame], object]


def create_store_writer(
    stream: DataFrame,
    store: TableStore,
    job: str,
    process_batch: ApplyBatch,
    compact: bool = False,
) -> DataStreamWriter:
    """Create a writer with one transaction per batch. Set a trigger and ``start()`` it.

    The batch id is committed with the tables. A batch that Spark replays after a crash is detected
    and skipped, so a restart neither loses nor duplicates rows. Jobs that append should set
    ``compact`` to compact their small files periodically.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_key = (
            f"last batch of {store.spark.sparkContext.getLocalProperty(_QUERY_ID)}"
        )
        with store.transaction() as txn:
            if batch_id <= txn.notes.get(last_batch_key, -1):
                # Stateful operators save their state only when the batch is consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            process_batch(txn, batch_df)
            txn.notes[last_batch_key] = batch_id
            if compact and (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
                for table in txn.tables:
                    txn.compact(table)

    checkpoint_path = f"{store.root}/_checkpoints/{job}"
    return stream.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", checkpoint_path
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, for upserts that are small relative to its size.

    Rows are deduplicated by ``order``, with ties going to the latest upsert. Existing rows are
    ranked alongside new ones, so a late or duplicate row never overwrites a higher-ranked one.

    Late rows affect keys throughout the table, so copy-on-write would rewrite nearly all of it on
    every batch. Instead, an upsert is merged only with the table's most recent parts, and
    :meth:`read` deduplicates keys that appear in multiple parts.
    """

    name: str
    keys: Sequence[str]
    order: Sequence[str] = ()

    def create(self, txn: Transaction, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        txn.create(self.name, StructType(list(schema)).add(_VERSION, "long"))

    def read(self, stored: Snapshot) -> DataFrame:
        """Return the current row for each key."""
        rows = stored.read(self.name)
        if len(stored.tables[self.name].paths) > 1:
            rows = self._winners(rows)
        return rows.drop(_VERSION)

    def upsert(self, txn: Transaction, rows: DataFrame) -> None:
        """Merge ``rows`` into the table.

        Two parts with the same number of upserts are compacted into one. After n upserts there are
        at most log2(n) + 1 parts, and each row has been written at most that many times.
        """
        self.create(txn, rows.schema)
        metadata_key = f"upserts per part of {self.name}"
        upsert_counts = list(txn.notes.get(metadata_key, ()))
        merged_count = 1
        while upsert_counts and upsert_counts[-1] == merged_count:
            merged_count += upsert_counts.pop()
        txn.notes[metadata_key] = [*upsert_counts, merged_count]
        updates_df = rows.selectExpr("*", f"{txn.version}L AS {_VERSION}")
        txn.rewrite_after(
            self.name,
            len(upsert_counts),
            lambda existing_df: self._winners(existing_df.unionByName(updates_df)),
        )

    def _winners(self, rows: DataFrame) -> DataFrame:
        return first_per_key(rows, self.keys, [*self.order, *desc_nulls_last(_VERSION)])


def update_running_totals(
    txn: Transaction, table: str, increments: DataFrame, key: str
) -> None:
    """Add ``increments`` to a stored table of running totals with one row per ``key``."""
    txn.create(table, increments.schema)
    sums = (
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in increments.dtypes
        if name != key
    )
    txn.replace(table, txn.read(table).unionByName(increments).groupBy(key).agg(*sums))
