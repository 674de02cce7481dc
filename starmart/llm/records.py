"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

A record set is a folder with three parts:

- ``data/``: files of frames in ascending ``doc_id`` order. A frame is the payload's length (8
  bytes), that length's masked CRC-32C (4), the payload and its masked CRC-32C (4), all
  little-endian, as in TFRecord files. A payload is the ``doc_id`` (8), its not-null flag (1),
  the bytes per token id (1), and the ids.
- ``index/``: Parquet, one row per record: ``doc_id, file, offset, size, start_in_file, n_tokens``.
- ``files/``: Parquet, one row per data file with its totals and ``first_token``. This manifest is
  written last, so a record set without it is incomplete and cannot be read.
"""

import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.filesystem import FileSystem
from starmart.llm import ragged
from starmart.llm.batches import (
    BATCH_BYTES,
    resident,
    rebatch_by_text_size,
    sanitized_text,
)
from starmart.llm.checksums import masked_crc32c
from starmart.llm.token_ids import ID_TYPE, DocumentEncoder
from starmart.operators.frames import named_columns
from starmart.operators.numbering import with_global_row_number
from starmart.scratch import temporary_folder
from starmart.sources.files import open_folder
from starmart.tasks import Batches, Columns, iter_rows, map_batches

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEADER = struct.Struct("<QI")
_DOCUMENT = struct.Struct("<q?B")

_INDEX_SCHEMA = """doc_id bigint, file string, offset bigint, size bigint, start_in_file bigint,
    n_tokens bigint"""
_FILES_SCHEMA = (
    "file string, n_records bigint, n_tokens bigint, size bigint, first_token bigint"
)
_RECORD_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


class CorruptRecord(ValueError):
    """Raised when a stored frame is truncated or fails checksum validation."""


def write_records(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> "RecordSet":
    """Tokenize each text, append ``end_id`` and write a record set to a new or empty ``folder``.

    A single shuffle range-partitions the texts by id, and each partition becomes a file. Files are
    renamed into place only when complete, and a retried task writes the same bytes to the same name.

    Every row produces a record; for null or empty text it contains only ``end_id``. Null ids sort
    first, and duplicate ids are ordered by text hash. Other columns are ignored.
    """
    spark = docs.sparkSession
    fs = FileSystem(spark, folder)
    if fs.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    fs.make_folder(f"{folder}/data")
    data_uri = fs.arrow_uri(f"{folder}/data")
    tokenizer_bytes = Path(tokenizer_path).read_bytes()

    def write_partition(batches: Batches) -> Iterator[Columns]:
        if (first := next(batches, None)) is not None:
            encoder = resident(DocumentEncoder, tokenizer_bytes, end_id)
            yield from _write_file(
                rebatch_by_text_size(chain([first], batches)), encoder, data_uri
            )

    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_docs = (
        docs.select(F.col("doc_id").cast("bigint"), sanitized_text())
        .withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
    )
    map_batches(sorted_docs, write_partition, _INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )

    record_set = RecordSet(spark, folder)
    totals = named_columns(
        n_records="count(*)", n_tokens="sum(n_tokens)", size="sum(size)"
    )
    file_stats = record_set.index().groupBy("file").agg(*totals)
    with temporary_folder(spark, "files") as scratch:
        numbered = with_global_row_number(
            file_stats, ["file"], "number", {"so_far": "n_tokens"}, scratch
        )
        first_token = "bigint(so_far - n_tokens) AS first_token"
        numbered.selectExpr(*file_stats.columns, first_token).write.parquet(
            f"{folder}/files"
        )
    return record_set


@dataclass(frozen=True)
class RecordSet:
    """A stored record set. Reads verify every checksum and raise :class:`CorruptRecord` on failure.

    Reads return ``doc_id``, ``start`` (the token count of all earlier records), ``n_tokens`` and
    ``ids``, packed as little-endian 32-bit integers.
    """

    spark: SparkSession
    folder: str

    def index(self) -> DataFrame:
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def files(self) -> DataFrame:
        return self.spark.read.schema(_FILES_SCHEMA).parquet(f"{self.folder}/files")

    def scan(self) -> DataFrame:
        """Read all records sequentially using their length prefixes, with one task per file."""
        data_uri, files = self._data_uri(), self.files()

        def scan_files(batches: Batches) -> Iterator[Columns]:
            fs = open_folder(data_uri)
            for file in iter_rows(batches):
                start = file["first_token"]
                with fs.open_input_stream(
                    file["file"], buffer_size=BATCH_BYTES
                ) as stream:
                    for frames in _iter_frame_batches(stream, file["size"]):
                        records = _decode_frames(frames)
                        starts = start + ragged.offsets_from_sizes(records["n_tokens"])
                        start = starts[-1]
                        yield {**records, "start": starts[:-1]}

        return map_batches(
            files.repartition(max(1, files.count())), scan_files, _RECORD_SCHEMA
        )

    def fetch(self, entries: DataFrame) -> DataFrame:
        """Read the records for the given :meth:`index` rows by byte offset."""
        return self._read_at(self._with_start(entries))

    def shuffled(self, seed: int) -> DataFrame:
        """Read all records, shuffled deterministically by ``seed``. Only the index is sorted."""
        sort_key = F.xxhash64(F.lit(seed), "start")
        return self._read_at(self._with_start(self.index()).orderBy(sort_key, "start"))

    def _with_start(self, entries: DataFrame) -> DataFrame:
        locations = entries.select("file", "offset", "size", "start_in_file")
        return locations.join(
            self.files().select("file", "first_token"), "file"
        ).selectExpr("file", "offset", "size", "first_token + start_in_file AS start")

    def _read_at(self, entries: DataFrame) -> DataFrame:
        data_uri = self._data_uri()

        def read_frames(batches: Batches) -> Iterator[Columns]:
            fs = open_folder(data_uri)
            for batch in batches:
                for row_slice in ragged.balanced_slices(
                    batch["size"].to_numpy(), BATCH_BYTES
                ):
                    batch_entries = batch[row_slice].to_pandas()
                    frames = [b""] * len(batch_entries)
                    for file_name, file_entries in batch_entries.groupby("file"):
                        with fs.open_input_file(file_name) as file:
                            for row, size, offset in file_entries[
                                ["size", "offset"]
                            ].itertuples():
                                frames[row] = file.read_at(size, offset)
                    yield {**_decode_frames(frames), "start": batch_entries["start"]}

        return map_batches(entries, read_frames, _RECORD_SCHEMA)

    def _data_uri(self) -> str:
        return FileSystem(self.spark, self.folder).arrow_uri(f"{self.folder}/data")


def _write_file(
    batches: Batches, encoder: DocumentEncoder, data_uri: str
) -> Iterator[Columns]:
    """Write one partition's documents and yield their index entries."""
    fs = open_folder(data_uri)
    temp_name = f".{uuid4().hex}"
    file_name = f"part-{TaskContext.get().partitionId():08d}.records"
    storage_dtype = np.dtype("<u2") if encoder.greatest_id < 2**16 else ID_TYPE
    bytes_written = tokens_written = 0
    with fs.open_output_stream(temp_name) as file:
        for batch in batches:
            ids, token_offsets = encoder(batch["text"])
            sequences = np.split(ids.astype(storage_dtype), token_offsets[1:-1])
            frames = _encode_frames(batch["doc_id"].to_pylist(), sequences)
            file.write(b"".join(frames))
            byte_offsets = bytes_written + ragged.offsets_from_sizes(
                list(map(len, frames))
            )
            yield {
                "doc_id": batch["doc_id"],
                "file": [file_name] * len(frames),
                "offset": byte_offsets[:-1],
                "size": np.diff(byte_offsets),
                "start_in_file": tokens_written + token_offsets[:-1],
                "n_tokens": np.diff(token_offsets),
            }
            bytes_written, tokens_written = (
                byte_offsets[-1],
                tokens_written + token_offsets[-1],
            )
    fs.move(temp_name, file_name)


def _encode_frames(
    doc_ids: Sequence[int | None], sequences: Sequence[np.ndarray]
) -> list[bytes]:
    payloads = [
        _DOCUMENT.pack(doc_id or 0, doc_id is not None, ids.itemsize) + ids.tobytes()
        for doc_id, ids in zip(doc_ids, sequences, strict=True)
    ]
    lengths = [_LENGTH.pack(len(payload)) for payload in payloads]
    parts = zip(
        lengths,
        _pack_checksums(lengths),
        payloads,
        _pack_checksums(payloads),
        strict=True,
    )
    return list(map(b"".join, parts))


def _decode_frames(frames: Sequence[bytes]) -> dict[str, list]:
    lengths = [frame[: _LENGTH.size] for frame in frames]
    payloads = [frame[_HEADER.size : -_CHECKSUM.size] for frame in frames]
    if _pack_checksums(lengths) != [
        frame[_LENGTH.size : _HEADER.size] for frame in frames
    ]:
        raise CorruptRecord("a record's length does not match its checksum")
    if _pack_checksums(payloads) != [frame[-_CHECKSUM.size :] for frame in frames]:
        raise CorruptRecord("a record does not match its checksum")
    records = {"doc_id": [], "n_tokens": [], "ids": []}
    for payload in payloads:
        doc_id, has_id, itemsize = _DOCUMENT.unpack_from(payload)
        ids = np.frombuffer(payload, f"<u{itemsize}", offset=_DOCUMENT.size)
        records["doc_id"].append(doc_id if has_id else None)
        records["n_tokens"].append(len(ids))
        records["ids"].append(ids.astype(ID_TYPE).tobytes())
    return records


def _pack_checksums(messages: Sequence[bytes]) -> list[bytes]:
    return list(map(_CHECKSUM.pack, masked_crc32c(messages).tolist()))


def _iter_frame_batches(
    stream: pa.NativeFile, remaining_bytes: int
) -> Iterator[list[bytes]]:
    """Yield batches of frames from a stream expected to contain ``remaining_bytes`` bytes."""

    def read_exact(n_bytes: int) -> bytes:
        nonlocal remaining_bytes
        if n_bytes > remaining_bytes or len(data := stream.read(n_bytes)) < n_bytes:
            raise CorruptRecord("a record reaches beyond the end of its file")
        remaining_bytes -= n_bytes
        return data

    while remaining_bytes:
        frames, stop = [], max(0, remaining_bytes - BATCH_BYTES)
        while remaining_bytes > stop:
            header = read_exact(_HEADER.size)
            frames.append(
                header + read_exact(_HEADER.unpack(header)[0] + _CHECKSUM.size)
            )
        yield frames
