"""File listings as DataFrames, with one row per file.

Spark's built-in readers skip empty files and names that start with ``_`` or ``.``. To avoid silently
dropping such exports, this module lists folders itself and tasks open the listed files directly.
"""

import logging
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.errors import SourceError
from starmart.filesystem import FileSystem
from starmart.operators.frames import create_literal_df
from starmart.scratch import materialize
from starmart.tasks import Batches, Columns, iter_rows, map_batches

log = logging.getLogger(__name__)

BYTES_PER_TASK = 128 * 2**20

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_LISTING_SCHEMA = "file_path string, size_bytes bigint, modified_at timestamp_ntz"
_MAX_REPORTED_PATHS = 10


def is_table(location: str) -> bool:
    """Return whether ``location`` is a Parquet table with one row per file, not a plain folder."""
    return location.rstrip("/").endswith(".parquet")


def resolve_files_location(spark: SparkSession, folder: str, table: str) -> str:
    """Return the path of ``table`` in ``folder`` if it exists, otherwise ``folder`` itself."""
    path = f"{folder}/{table}"
    return path if FileSystem(spark, folder).exists(path) else folder


@cache
def open_folder(uri: str) -> fs.FileSystem:
    """Return a PyArrow filesystem rooted at ``uri``, for use inside a task."""
    filesystem, root = fs.FileSystem.from_uri(uri)
    return fs.SubTreeFileSystem(root, filesystem)


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """Recursively list files in ``folder`` ending in ``suffix``, including empty and hidden ones.

    ``file_path`` is relative to ``folder_uri`` and ``modified_at`` is UTC. Subfolders are listed in
    parallel and only once, no file is opened, and the partition count scales with total file size.
    """
    filesystem = FileSystem(spark, folder)
    if not filesystem.exists(folder):
        raise SourceError(f"{folder} does not exist")
    uri = filesystem.arrow_uri(folder)

    def list_subfolders(batches: Batches) -> Iterator[Columns]:
        for row in iter_rows(batches):
            entries = open_folder(uri).get_file_info(fs.FileSelector(**row))
            files = [
                entry
                for entry in entries
                if entry.is_file and entry.path.endswith(suffix)
            ]
            yield {
                "file_path": [file.path for file in files],
                "size_bytes": [file.size for file in files],
                "modified_at": [file.mtime_ns // 10**6 * 1000 for file in files],
            }

    root_entries = open_folder(uri).get_file_info(fs.FileSelector(""))
    subfolders = [
        (entry.path, True)
        for entry in root_entries
        if entry.type == fs.FileType.Directory
    ]
    selectors = create_literal_df(
        spark, [("", False), *subfolders], "base_dir string, recursive boolean"
    )
    listing = materialize(map_batches(selectors, list_subfolders, _LISTING_SCHEMA))
    return repartition_by_size(listing).withColumn("folder_uri", F.lit(uri))


def repartition_by_size(listing: DataFrame) -> DataFrame:
    """Repartition a listing based on total ``size_bytes``, to at least the default parallelism."""
    total_bytes = listing.selectExpr("coalesce(sum(size_bytes), 0)").first()[0]
    min_partitions = listing.sparkSession.sparkContext.defaultParallelism
    return listing.repartition(max(min_partitions, total_bytes // BYTES_PER_TASK))


def file_content() -> Column:
    """Return a column that reads the binary content of each listed file."""

    @F.arrow_udf("binary")
    def read_file(folders: pa.Array, paths: pa.Array) -> pa.Array:
        contents = []
        for folder, path in zip(folders.to_pylist(), paths.to_pylist(), strict=True):
            with open_folder(folder).open_input_stream(path) as file:
                contents.append(file.read())
        return pa.array(contents, pa.binary())

    return read_file("folder_uri", "file_path")


def stream_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Return a streaming DataFrame of incoming files, with the same columns as :func:`list_files`.

    Files that Spark's file stream would skip are reported when the stream is set up. Hidden files
    raise an error; empty files only log a warning, since skipping them loses no data.
    """
    listing = list_files(spark, folder, suffix)
    if hidden_paths := _format_sample_paths(
        listing.filter("file_path RLIKE '(^|/)[_.]'")
    ):
        raise SourceError(
            f"a stream cannot read names that start with _ or .; rename {hidden_paths}"
        )
    if empty_paths := _format_sample_paths(listing.filter("size_bytes = 0")):
        log.warning("a stream passes over empty files: %s", empty_paths)

    filesystem = FileSystem(spark, folder)
    root = filesystem.qualified(folder).rstrip("/")
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    file_stream = reader.load(
        root, recursiveFileLookup=True, pathGlobFilter=f"*{suffix}"
    ).selectExpr(
        f"substr(path, {len(root) + 2}) AS file_path",
        "length AS size_bytes",
        "convert_timezone('UTC', modificationTime::timestamp_ntz) AS modified_at",
    )
    return file_stream.withColumn("folder_uri", F.lit(filesystem.arrow_uri(folder)))


def _format_sample_paths(listing: DataFrame) -> str:
    return ", ".join(
        row.file_path for row in listing.orderBy("file_path").take(_MAX_REPORTED_PATHS)
    )
