"""Queries that apply each operator to a corpus stored as a folder of Parquet tables.

The folder contains ``documents`` (``doc_id, text, lang``), ``labels`` (``doc_id, toxic``) and
``embeddings`` (``vec_id, embedding``). Vocabularies are loaded from ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    bit_sliced,
    bpe,
    jaccard,
    packing,
    quality_rules,
    sharding,
    toxicity,
)
from starmart.llm.language import LanguageModel, fit_language_model
from starmart.llm.records import write_records
from starmart.llm.sampling import join_sampled_labels
from starmart.llm.token_counts import count_tokens
from starmart.llm.token_ids import ID_TYPE, vocabulary_path
from starmart.operators.frames import named_columns, spread
from starmart.scratch import create_session_folder

TRAINING_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
CONTEXT_TOKENS = 4096


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by quantised inner product for each ``vec_id`` divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    index = bit_sliced.build_index(vectors)
    return bit_sliced.search(index, vectors.filter("vec_id % 20 = 0"), k=20)


def document_shards(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write documents to shards of at most 16 MiB of text and return their shard assignments."""
    assigned = sharding.assign_shards(read_table(spark, folder, "documents"))
    written = sharding.write_shards(
        assigned, target or f"{create_session_folder(spark, 'shards')}/all"
    )
    return written.select("doc_id", "shard", "depth", "n_bytes", "oversized")


def token_records(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write token ids as binary records, then read back each record's metadata and checksum."""
    docs = read_table(spark, folder, "documents")
    target = target or create_session_folder(spark, "records")
    record_set = write_records(
        docs, target, vocabulary_path(TRAINING_VOCABULARY), END_OF_DOCUMENT
    )
    return record_set.scan().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, folder, "documents")
    scored = fit_toxicity_model(docs, read_table(spark, folder, "labels")).score(
        spread(docs)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id", _is_holdout(3, 1), "score", predicted.alias("predicted")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic measures and whether it passes the quality rule cascade."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = quality_rules.apply_rule_cascade(
        _read_documents(spark, folder), report=measures
    )
    base_failed = quality_rules.TOO_SHORT.rejects(
        evaluated
    ) | quality_rules.REPETITIVE.rejects(evaluated)
    return evaluated.select(
        "doc_id", *measures, base_failed.alias("base_failed"), "kept"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document pieces into 1024-token training sequences and return their positions."""
    return packing.place(
        build_training_pieces(_read_documents(spark, folder)).drop("ids")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, folder, "documents")
    predicted = language_model(docs).predict(spread(docs))
    return predicted.select(
        "doc_id", _is_holdout(4, 2), "lang_pred", "score", "lang_share"
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return SHA-256 digests of each document's byte-level BPE ids and of the decoded bytes."""
    ranks_path = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    return bpe.round_trip(_read_documents(spark, folder), ranks_path).select(
        "doc_id",
        *named_columns(
            n_tokens=f"octet_length(ids) DIV {ID_TYPE.itemsize}",
            ids_sha256="sha2(ids, 256)",
            decoded_sha256="sha2(decoded, 256)",
        ),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents over the 4096-token context window."""
    counts = count_tokens(
        _read_documents(spark, folder), vocabulary_path("piece_bpe_32k.model")
    )
    over_limit = f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    return counts.selectExpr("doc_id", "n_bytes", "n_tokens", over_limit)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.8 on 5-word shingles."""
    return jaccard.components(read_table(spark, folder, "documents"))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Fit on the training split. A document counts as toxic if any of its labels is positive."""
    train_labels = labels.filter(~_is_holdout(3, 1)).filter("toxic IS NOT NULL")
    doc_labels = train_labels.groupBy("doc_id").agg(*named_columns(toxic="max(toxic)"))
    labelled = join_sampled_labels(
        docs, doc_labels, "toxic", per_label=toxicity.SAMPLE_TEXTS
    )
    return toxicity.fit_toxicity_model(labelled)


def language_model(docs: DataFrame) -> LanguageModel:
    """Fit a language identification model on the training split."""
    return fit_language_model(docs.filter(~_is_holdout(4, 2)))


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize and split documents into pieces, each with its token ``ids`` and their checksum."""
    pieces = packing.tokenize_and_split(
        docs, vocabulary_path(TRAINING_VOCABULARY), END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "documents").select("doc_id", "text"))


def _is_holdout(n_folds: int, fold: int) -> Column:
    """Flag documents in the holdout fold. A document with a null id is never held out."""
    return F.expr(f"crc32(string(doc_id)) % {n_folds} <=> {fold}").alias("held_out")
