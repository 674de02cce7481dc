"""Working folders and intermediate tables in the cluster's shared checkpoint folder.

Intermediate results are written as Parquet rather than cached on executors, so they survive
executor loss and the planner has accurate size statistics when it picks a join strategy.
"""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starmart.errors import SettingsError
from starmart.filesystem import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# For tables that consist mostly of IDs, which compress poorly with Spark's default codec.
HIGH_COMPRESSION_CODEC = "zstd"

_LOCAL_MASTER = re.compile(r"local(\[.*\])?")

# Computes a DataFrame once and returns a scan of the result, like ``materialize``.
Materialiser = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    It must be configured, except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _LOCAL_MASTER.fullmatch(sc.master):
        raise SettingsError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
    return sc.getCheckpointDir()


def create_session_folder(spark: SparkSession, label: str) -> str:
    """Create a folder that is kept until application exit, for tables backing a returned result."""
    return FileSystem(spark, get_shared_folder(spark)).folder_until_exit(label)


def temporary_folder(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Create a folder that is removed when the ``with`` block exits."""
    return FileSystem(spark, get_shared_folder(spark)).folder_for_block(label)


def materialize(
    rows: DataFrame,
    folder: str | None = None,
    reader: SparkSession | None = None,
    codec: str | None = None,
) -> DataFrame:
    """Write ``rows`` to Parquet and read the result back, truncating its lineage.

    The result is read with the ``reader`` session, which defaults to the session of ``rows``.
    """
    spark = reader or rows.sparkSession
    path = f"{folder or create_session_folder(spark, 'rows')}/{uuid4().hex}"
    rows.write.parquet(path, compression=codec)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` within a ``with`` block, for data that is slow to encode as Parquet.

    Lineage is not truncated, so use this only for rows that can be recomputed from a scan after
    executor loss.
    """
    try:
        rows.persist().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()
