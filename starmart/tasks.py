"""Run this package's Python on the executors, on Arrow batches."""

import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from threading import Lock
from typing import Any
from uuid import uuid4
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.filesystem import FileSystem
from starmart.scratch import create_session_folder

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, Any]

_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_package_lock = Lock()


def distribute_package(spark: SparkSession) -> None:
    """Send this package to the executors, once, so that it need not be installed on them."""
    package = Path(__file__).parent
    with _package_lock:
        if spark.sparkContext in _contexts_with_package or not package.is_dir():
            return
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zipped:
            for module in sorted(package.rglob("*.py")):
                zipped.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        path = (
            f"{create_session_folder(spark, 'code')}/{package.name}-{uuid4().hex}.zip"
        )
        files = FileSystem(spark, path)
        files.write_bytes(path, archive.getvalue())
        # Spark would let the copy shadow the package in this process too.
        search_path = list(sys.path)
        spark.sparkContext.addPyFile(files.qualified(path))
        sys.path[:] = search_path
        _contexts_with_package.add(spark.sparkContext)


def to_pyarrow_schema(schema: StructType | str) -> pa.Schema:
    """The Arrow form of a Spark schema. It must be made on the submitting side."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def map_batches(
    rows: DataFrame,
    work: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """``mapInArrow`` for a function that yields its columns by name, in any array type."""
    distribute_package(rows.sparkSession)
    fields = to_pyarrow_schema(schema)

    def typed(batches: Batches) -> Batches:
        for columns in work(batches):
            yield pa.record_batch(dict(columns), schema=fields)

    typed.__name__ = work.__name__
    return rows.mapInArrow(typed, schema)


def iter_rows(batches: Batches) -> Iterator[dict[str, Any]]:
    """The rows one by one, for rows that each stand for much work, such as files."""
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )
