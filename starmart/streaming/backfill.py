"""Backfill a new store by replaying historical tables through a streaming job."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starmart.concurrency import run_concurrently
from starmart.errors import SettingsError
from starmart.filesystem import FileSystem
from starmart.scratch import temporary_folder
from starmart.sources.staging import SOURCE_FILE
from starmart.sources.store import Snapshot, TableStore

DEFAULT_BATCH_COUNT = 3


def export_date(column: str = SOURCE_FILE) -> str:
    """Return SQL that extracts the date or month in an export's name or path as a sortable int."""
    return f"int(rpad(regexp_replace({column}, '[^0-9]+', ''), 8, '0'))"


def _with_batch_number(df: DataFrame, order_expr: str, batches: int) -> DataFrame:
    """Add a zero-based ``_batch`` that splits rows into roughly equal ranges of ``order_expr``."""
    positioned_df = df.selectExpr("*", f"{order_expr} AS _position")
    quantiles = [i / batches for i in range(1, batches + 1)]
    bounds = (
        positioned_df.agg(
            F.percentile_approx("_position", quantiles, accuracy=100)
        ).first()[0]
        or []
    )
    batch_expr = " + ".join(
        ["0", *(f"IF(_position > {bound}, 1, 0)" for bound in bounds[:-1])]
    )
    return positioned_df.selectExpr("* EXCEPT (_position)", f"{batch_expr} AS _batch")


def backfill(
    job: Callable[..., DataStreamWriter],
    tables: Sequence[DataFrame],
    store: TableStore,
    order_expr: str = export_date(),
    batches: int = DEFAULT_BATCH_COUNT,
) -> Snapshot:
    """Replay ``tables`` through ``job``, which takes one stream per table followed by the store.

    Rows are batched in order of ``order_expr``, a numeric SQL expression. The job runs like a
    scheduled stream: it processes the available files, stops, and resumes from its checkpoint
    when the next batch of files arrives.
    """
    if store.latest_version():
        raise SettingsError(
            f"{store.root} is in use; a backfill would deliver its rows twice"
        )
    spark = store.spark
    with temporary_folder(spark, "backfill") as folder:
        fs = FileSystem(spark, folder)

        def open_stream(table_index: int, df: DataFrame) -> DataFrame:
            batched_df = _with_batch_number(df, order_expr, batches)
            batched_df.write.parquet(
                f"{folder}/waiting/{table_index}", partitionBy="_batch"
            )
            fs.make_folder(f"{folder}/inbox/{table_index}")
            reader = spark.readStream.schema(df.schema).option(
                "recursiveFileLookup", True
            )
            return reader.parquet(f"{folder}/inbox/{table_index}")

        streams = run_concurrently(
            spark, [partial(open_stream, *args) for args in enumerate(tables)]
        )
        writer = job(*streams, store)
        for batch_number in range(batches):
            for table_index, df in enumerate(tables):
                pending_path = f"{folder}/waiting/{table_index}/_batch={batch_number}"
                inbox_path = f"{folder}/inbox/{table_index}/{batch_number}"
                if fs.exists(pending_path):
                    fs.rename(pending_path, inbox_path)
                else:
                    df.limit(0).write.parquet(inbox_path)
            writer.trigger(availableNow=True).start().awaitTermination()
    return store.snapshot()
