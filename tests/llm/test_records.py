"""Tests for token record round trips (sequential and shuffled) and corruption detection."""

import struct
from itertools import accumulate
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PythonException

from starmart.llm.checksums import crc32c, masked_crc32c
from starmart.llm.records import write_records
from tests.llm.support import DOCUMENTS_SCHEMA, ids_of, edge_case_documents
from tests.support import sort_rows, collect_sorted_rows


def bitwise_crc32c(message: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in message:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def test_checksums_match_known_values_and_bitwise_reference():
    assert crc32c([b"123456789"]).tolist() == [0xE3069283]
    assert masked_crc32c([b"", b"123456789"]).tolist() == [0xA282EAD8, 0xC78AB0E5]
    messages = [Random(size).randbytes(size) for size in (*range(130), 1000, 20_001)]
    assert crc32c(messages).tolist() == list(map(bitwise_crc32c, messages))


def test_edge_case_documents_round_trip_through_all_readers(
    odd_docs, tmp_path, tokenizer_path, document_ids, many_partitions
):
    dataset = write_records(odd_docs, str(tmp_path / "a set"), tokenizer_path, end_id=2)
    scanned = sorted(dataset.scan().collect(), key=lambda record: record.start)
    assert dataset.files().count() > 4
    assert sort_rows((r.doc_id, ids_of(r.ids)) for r in scanned) == sort_rows(
        (doc_id, document_ids(text)) for doc_id, text in edge_case_documents()
    )
    assert [r.start for r in scanned] == [
        0,
        *accumulate(r.n_tokens for r in scanned[:-1]),
    ]
    non_null_ids = sorted(
        doc_id for doc_id, _ in edge_case_documents() if doc_id is not None
    )
    assert [r.doc_id for r in scanned] == [None, None, *non_null_ids]

    shuffled, same_seed, other_seed = (
        dataset.shuffled(seed).collect() for seed in (1, 1, 2)
    )
    assert shuffled == same_seed and scanned != shuffled != other_seed
    assert sorted(shuffled, key=lambda record: record.start) == scanned
    fetched = dataset.fetch(dataset.index().filter("doc_id = 4")).collect()
    assert fetched == [record for record in scanned if record.doc_id == 4]


def test_duplicate_rows_are_balanced_across_files(
    spark, tmp_path, tokenizer_path, many_partitions
):
    duplicates_df = spark.range(0, 400, numPartitions=4).selectExpr(
        "7 AS doc_id", "'same' AS text"
    )
    sizes_df = (
        write_records(duplicates_df, str(tmp_path), tokenizer_path, 2)
        .files()
        .select("n_records")
    )
    assert collect_sorted_rows(sizes_df) == [(100,)] * 4


def test_empty_input_produces_empty_dataset(no_docs, tmp_path, tokenizer_path):
    dataset = write_records(no_docs, str(tmp_path), tokenizer_path, end_id=2)
    assert dataset.scan().collect() == dataset.shuffled(1).collect() == []
    with pytest.raises(FileExistsError):
        write_records(no_docs, str(tmp_path), tokenizer_path, end_id=2)


def test_frame_matches_spec_and_corruption_is_detected(table, tmp_path, tokenizer_path):
    dataset = write_records(
        table(DOCUMENTS_SCHEMA, [(5, "a")]), str(tmp_path), tokenizer_path, 70_000
    )
    (file,) = Path(tmp_path, "data").iterdir()
    payload = struct.pack("<q?BII", 5, True, 4, 64, 70_000)
    length = struct.pack("<Q", len(payload))
    frame = b"".join(
        part + masked_crc32c([part]).tobytes() for part in (length, payload)
    )
    assert file.read_bytes() == frame

    # Deliberately corrupt the file: alter the length checksum, alter a token id, and truncate it.
    for corrupted in (
        frame[:9] + b"!" + frame[10:],
        frame[:23] + b"!" + frame[24:],
        frame[:-1],
    ):
        file.write_bytes(corrupted)
        with pytest.raises(PythonException, match="CorruptRecord"):
            dataset.scan().collect()
    with pytest.raises(PythonException, match="CorruptRecord"):
        dataset.shuffled(0).collect()
