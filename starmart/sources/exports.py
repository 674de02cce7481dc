"""List CSV exports as one row per file and parse their records.

A file on disk is represented by its folder listing entry, while a row in a table of files holds the
``content`` inline. Either way, a task streams the file through one reader, regardless of size.

The dialect is that of Python's ``csv``: UTF-8 with an optional byte order mark, a header, commas,
LF or CRLF. A field that starts with a double quote is quoted, and may contain line breaks and
quotes escaped as ``""``. Other quotes and all backslashes are literal.

Spark's CSV reader is unsuitable: it applies one header to all files in a scan, while these exports
reorder, add and drop columns from file to file, and it skips hidden files. As with that reader's
multiline mode, a file is not split across tasks.
"""

import csv
import io
from collections.abc import Iterator, Mapping
from itertools import islice, tee

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starmart.errors import SourceError
from starmart.functions.text import null_if_token
from starmart.settings import dataset_name
from starmart.sources.files import (
    is_table,
    list_files,
    open_folder,
    resolve_files_location,
)
from starmart.sources.staging import SOURCE_FILE
from starmart.tasks import Batches, Columns, iter_rows, map_batches

EXPORTS_TABLE = "export_files.parquet"
EXPORTS_SCHEMA = "file_path string, content string"

# Approximate size, in characters, of each record batch that a task emits.
BATCH_CHARACTERS = 2**20

# A chunk of records in columnar form, and its size in characters.
_Chunk = tuple[list[list[str]], int]

_STEM_EXPR = (
    r"regexp_replace(substring_index(file_path, '/', -1), r'(_dataset)?\.csv\z', '')"
)


def read_exports(spark: SparkSession, location: str) -> DataFrame:
    """Read exports from a ``.parquet`` table of files, or list them recursively from a folder."""
    if is_table(location):
        return spark.read.schema(EXPORTS_SCHEMA).parquet(location)
    return list_files(spark, location, ".csv")


def read_exports_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's exports table if it exists, otherwise list the folder's CSV files."""
    return read_exports(spark, resolve_files_location(spark, folder, EXPORTS_TABLE))


def select_csv_files(exports: DataFrame) -> DataFrame:
    """Filter exports to CSV files, with ``size_bytes`` and columns derived from the file name.

    ``stem`` is the name without folder, ``.csv`` and a trailing ``_dataset``. ``source_name`` is
    the stem without the dataset prefix, and ``staging_table`` is the source name with that prefix.
    """
    prefix = f"{dataset_name(exports.sparkSession)}_"
    if "content" in exports.columns:
        exports = exports.withColumn(
            "size_bytes", F.expr("bigint(octet_length(content))")
        )
    return exports.filter("endswith(file_path, '.csv')").selectExpr(
        "*",
        f"{_STEM_EXPR} AS stem",
        f"regexp_replace({_STEM_EXPR}, '^{prefix}', '') AS source_name",
        f"'{prefix}' || source_name AS staging_table",
    )


def headers(files: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols`` and the ``header`` array for each file. It is empty for an empty file."""

    def read_headers(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            file_headers = [next(_read(file), []) for file in iter_rows(iter([batch]))]
            yield {name: batch[name] for name in keep_cols} | {"header": file_headers}

    schema = files.selectExpr(
        *keep_cols, "array(string(NULL)) AS header"
    ).schema.toNullable()
    return map_batches(_select_file_columns(files, *keep_cols), read_headers, schema)


def record_bytes(files: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols`` and ``record_bytes``, the size excluding the header, for each file."""

    def count_record_bytes(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            sizes = [
                file["size_bytes"] - _count_header_bytes(file)
                for file in iter_rows(iter([batch]))
            ]
            yield {name: batch[name] for name in keep_cols} | {"record_bytes": sizes}

    schema = files.selectExpr(
        *keep_cols, "size_bytes AS record_bytes"
    ).schema.toNullable()
    return map_batches(
        _select_file_columns(files, "size_bytes", *keep_cols),
        count_record_bytes,
        schema,
    )


def records(files: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Parse each file using its own header into string columns, plus the source file for lineage.

    ``column_mapping`` maps header names to column names. Null tokens, and fields missing from a
    file or a short record, become null. A record with more fields than its header fails the job.
    """
    header_names = list(column_mapping)
    raw_cols = [f"_text{i}" for i in range(len(header_names))]

    def read_records(batches: Batches) -> Iterator[Columns]:
        chunks = (
            chunk
            for file in iter_rows(batches)
            for chunk in _read_chunks(file, header_names)
        )
        for batch in _batch_chunks(chunks):
            yield dict(zip([*raw_cols, SOURCE_FILE], batch, strict=True))

    schema = StructType(
        [StructField(name, StringType()) for name in (*raw_cols, SOURCE_FILE)]
    )
    output_cols = (
        null_if_token(raw_cols[i]).alias(column)
        for i, column in enumerate(column_mapping.values())
    )
    return map_batches(_select_file_columns(files), read_records, schema).select(
        *output_cols, SOURCE_FILE
    )


def _select_file_columns(files: DataFrame, *keep_cols: str) -> DataFrame:
    source_col = "content" if "content" in files.columns else "folder_uri"
    return files.select(*dict.fromkeys(["file_path", source_col, *keep_cols]))


def _open_text_file(file: dict, encoding: str) -> io.TextIOWrapper:
    csv.field_size_limit(2**31 - 1)
    if "content" in file:
        stream = io.BytesIO((file["content"] or "").encode())
    else:
        stream = open_folder(file["folder_uri"]).open_input_stream(
            file["file_path"], None, 2**16
        )
    return io.TextIOWrapper(stream, encoding, newline="")


def _count_header_bytes(file: dict) -> int:
    """Count the header's bytes, including any byte order mark and leading empty lines."""
    with _open_text_file(file, "utf-8") as stream:
        lines_to_parse, lines_to_count = tee(stream)
        reader = csv.reader(line.removeprefix("\ufeff") for line in lines_to_parse)
        next(filter(None, reader), None)
        return sum(
            len(line.encode()) for line in islice(lines_to_count, reader.line_num)
        )


def _read(file: dict) -> Iterator[list[str]]:
    """Yield a file's header and records, skipping empty lines."""
    with _open_text_file(file, "utf-8-sig") as stream:
        try:
            yield from filter(None, csv.reader(stream))
        except (UnicodeError, csv.Error) as error:
            raise SourceError(f"{file['file_path']} cannot be read: {error}") from error


def _read_chunks(file: dict, header_names: list[str]) -> Iterator[_Chunk]:
    """Yield columnar chunks of ``header_names`` plus the file path. Missing fields are empty.

    Each chunk's fields are collected in one flat list, and each column is a strided slice of it.
    """
    rows, path = _read(file), file["file_path"]
    header = next(rows, [])
    num_cols = len(header)
    row_overhead = len(path) + len(header)
    col_indices = [
        header.index(name) if name in header else None for name in header_names
    ]
    while True:
        cells, char_count = [], 0
        for fields in rows:
            if len(fields) != num_cols:
                if len(fields) > num_cols:
                    mismatch = f"{len(fields)} fields, its header {num_cols}"
                    preview = ",".join(fields)[:1000]
                    raise SourceError(f"a record of {path} has {mismatch}: {preview}")
                fields += [""] * (num_cols - len(fields))
            cells += fields
            char_count += len("".join(fields)) + row_overhead
            if char_count >= BATCH_CHARACTERS:
                break
        if not cells:
            return
        row_count = len(cells) // num_cols
        columns = [
            [""] * row_count if i is None else cells[i::num_cols] for i in col_indices
        ]
        yield [*columns, [path] * row_count], char_count


def _batch_chunks(chunks: Iterator[_Chunk]) -> Iterator[list[list[str]]]:
    """Concatenate chunks from small files into batches of about ``BATCH_CHARACTERS``."""
    batch, char_count = [], 0
    for columns, chunk_size in chunks:
        if batch:
            for batch_column, chunk_column in zip(batch, columns, strict=True):
                batch_column.extend(chunk_column)
        else:
            batch = columns
        char_count += chunk_size
        if char_count >= BATCH_CHARACTERS:
            yield batch
            batch, char_count = [], 0
    if batch:
        yield batch
