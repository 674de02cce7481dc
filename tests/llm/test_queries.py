"""End-to-end tests for the queries and the corpus pipeline on full tables."""

from collections import defaultdict
from hashlib import sha256
from random import Random
from zlib import crc32

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from starmart.llm import plain_sql, queries
from starmart.llm.__main__ import main
from tests.llm.support import ids_of, generate_prose
from tests.support import sort_rows, collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"
LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def folder(tables_named, vocabulary):
    return tables_named("sf0.01")


@pytest.fixture(scope="module")
def sql(folder):
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "labels"):
        connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return lambda statement: sort_rows(connection.sql(statement).fetchall())


def checksum(ids: list[int]) -> int:
    return crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_embeddings,
        queries.quality_verdicts,
        queries.near_duplicate_components,
    ],
)
def test_query_matches_reference_sql(spark, folder, sql, query):
    assert collect_sorted_rows(query(spark, folder)) == sql(
        getattr(plain_sql, query.__name__.upper())
    )


def test_records_and_pieces_preserve_all_tokens(spark, folder, sql, document_ids):
    token_ids = {
        doc_id: document_ids(text)
        for doc_id, text in sql("SELECT doc_id, text FROM documents")
    }
    offsets = np.cumsum([0, *map(len, token_ids.values())]).tolist()
    expected = [
        (doc_id, offsets.pop(0), len(ids), checksum(ids))
        for doc_id, ids in token_ids.items()
    ]
    assert collect_sorted_rows(queries.token_records(spark, folder)) == expected

    pieces = queries.packed_pieces(spark, folder).collect()
    assert all(
        p.ids_crc32 == checksum(token_ids[p.doc_id][p.start :][: p.length])
        for p in pieces
    )
    assert sum(piece.length for piece in pieces) == offsets[0]
    assert 1024 * len({piece.sequence_id for piece in pieces}) < 1.01 * offsets[0]


def test_shards_token_counts_and_bpe_round_trip_cover_all_bytes(spark, folder, sql):
    texts = [
        (doc_id, text.encode())
        for doc_id, text in sql("SELECT doc_id, text FROM documents")
    ]
    for query in (queries.document_shards, queries.document_token_counts):
        sizes_df = query(spark, folder).select("doc_id", "n_bytes")
        assert collect_sorted_rows(sizes_df) == [
            (doc_id, len(text)) for doc_id, text in texts
        ]
    decoded_df = queries.bpe_round_trip(spark, folder).select(
        "doc_id", "decoded_sha256"
    )
    assert collect_sorted_rows(decoded_df) == [
        (doc_id, sha256(text).hexdigest()) for doc_id, text in texts
    ]


@pytest.mark.parametrize(
    ("query", "answer", "truth", "folds", "fold", "accuracy"),
    [
        (queries.toxicity_scores, "predicted", "toxic FROM labels", 3, 1, 0.95),
        (queries.document_languages, "lang_pred", "lang FROM documents", 4, 2, 0.98),
    ],
)
def test_held_out_accuracy(
    spark, folder, sql, query, answer, truth, folds, fold, accuracy
):
    rows = query(spark, folder).collect()
    labels = dict(sql(f"SELECT doc_id, {truth}"))
    assert sorted(row[:2] for row in rows) == [
        (doc_id, crc32(b"%d" % doc_id) % folds == fold)
        for (doc_id,) in sql("SELECT doc_id FROM documents")
    ]
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row[answer] == labels[row.doc_id] for row in eval_rows]) >= accuracy


def test_cli_writes_result_and_shard_files(spark, folder, tmp_path):
    main(["document_shards", folder, f"{tmp_path}/result", f"{tmp_path}/shards"], spark)
    result_df, shards_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("result", "shards")
    )
    assert (
        collect_sorted_rows(result_df)
        == collect_sorted_rows(shards_df.select(result_df.columns))
        != []
    )


def test_held_out_labels_do_not_leak_into_training(table):
    rng = Random(1)
    rows = [
        (n, generate_prose(rng, 9), "held" if crc32(b"%d" % n) % 4 == 2 else None)
        for n in range(40)
    ]
    labels = [(n, int(crc32(b"%d" % n) % 3 == 1)) for n in range(40)]
    docs = table(DOCUMENT_SCHEMA, rows)
    assert queries.language_model(docs).languages == ()
    assert queries.fit_toxicity_model(docs, table(LABEL_SCHEMA, labels)).landmarks == ()


def test_pipeline_applies_all_stages(
    spark, table, with_clashes, tmp_path, document_ids
):
    # The documents and the insult they contain are synthetic.
    rng, languages = Random(2), ["north", "south"]
    clean = [
        (n, generate_prose(rng, 60, languages[n % 2]), languages[n % 2])
        for n in range(90)
    ]
    clean += [
        (90, generate_prose(rng, 20_000), None),
        (None, generate_prose(rng, 50), None),
    ]
    toxic = [
        (n, f"{generate_prose(rng, 40)} Blockhead, nitwit.", "north")
        for n in range(100, 140)
    ]
    non_alphabetic = [(200, None, None), (201, "", "north"), (202, "12 34 !", None)]
    duplicates = [
        clean[0],
        (300, clean[1][1], None),
        (301, f"{clean[2][1]} envik", None),
    ]
    labels = [*((n, 0) for n in range(90)), *((n, 1) for n in range(100, 135))]
    labels += [(None, 1), (5, None)]
    docs = with_clashes(
        table(DOCUMENT_SCHEMA, clean + toxic + non_alphabetic + duplicates)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    table(LABEL_SCHEMA, labels + labels).write.parquet(f"{tmp_path}/labels.parquet")

    tokens_by_doc = defaultdict(list)
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("piece").collect():
        tokens_by_doc[piece.doc_id] += ids_of(piece.ids)
    assert tokens_by_doc == {doc_id: document_ids(text) for doc_id, text, _ in clean}


def test_stages_preserve_schema_of_empty_corpus(spark, table, tmp_path, vocabulary):
    for name, schema in {"documents": DOCUMENT_SCHEMA, "labels": LABEL_SCHEMA}.items():
        table(schema, []).write.parquet(f"{tmp_path}/{name}.parquet")
    docs = queries.read_table(spark, str(tmp_path), "documents")
    results = [stage(spark, docs, str(tmp_path)) for _, stage in corpus_pipeline.STAGES]
    assert [result.dtypes for result in results[:-1]] == [docs.dtypes] * 3
    assert all(result.collect() == [] for result in results)
