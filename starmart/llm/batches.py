"""Process document text on the executors in batches of bounded size."""

import ctypes
import sys
from collections.abc import Callable, Hashable, Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.llm import ragged
from starmart.tasks import Columns, to_pyarrow_schema, distribute_package

# Target size of a text batch, independent of Spark's Arrow batch size.
BATCH_BYTES = 2 * 2**20


@lru_cache(maxsize=1)
def resident[T](build: Callable[..., T], *arguments: Hashable) -> T:
    """Return ``build(*arguments)``, caching the latest result across tasks in a Python worker."""
    resource = build(*arguments)
    release_memory()
    return resource


def release_memory() -> None:
    """Return freed memory to the OS, since allocators retain it and workers outlive their tasks."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


@contextmanager
def releasing_memory() -> Iterator[None]:
    """Call :func:`release_memory` when the ``with`` block or decorated function exits."""
    try:
        yield
    finally:
        release_memory()


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return F.expr("coalesce(make_valid_utf8(text), '') AS text")


def slice_by_bytes(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Return slices that split ``texts`` into batches of about ``batch_bytes`` each."""
    return ragged.balanced_slices(pc.binary_length(texts).to_numpy(), batch_bytes)


def annotate(
    docs: DataFrame, annotate_batch: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns in ``schema``, computed by ``annotate_batch`` for each batch of texts.

    Only the text is sent to Python and only the new columns are returned. No shuffle is needed.
    """
    distribute_package(docs.sparkSession)
    arrow_schema = to_pyarrow_schema(schema)

    @F.arrow_udf(StructType.fromDDL(schema))
    def annotate_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_by_bytes(texts):
                yield pa.record_batch(
                    dict(annotate_batch(texts[chunk])), schema=arrow_schema
                ).to_struct_array()
            release_memory()

    # The inline() generator stops the optimiser from duplicating the UDF call in downstream filters.
    return docs.drop(*arrow_schema.names).select(
        "*", F.inline(F.array(annotate_udf(sanitized_text())))
    )


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about :data:`BATCH_BYTES` of ``text``."""
    for batch in batches:
        yield from (batch[chunk] for chunk in slice_by_bytes(batch["text"]))
        release_memory()


def filter_by_annotations(
    docs: DataFrame, annotator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter documents by ``condition`` on the columns that ``annotator`` derives from their text.

    The result has exactly the input columns, unchanged even if an annotation has the same name.
    """
    return (
        annotator(docs.select("text", F.struct("*").alias("row")))
        .filter(condition)
        .select("row.*")
    )
