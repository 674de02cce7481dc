"""Preprocess raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last filter ``documents`` without
modifying rows. ``sf_dir`` is the directory with the ``documents`` and ``labels`` Parquet tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import jaccard, packing
from starmart.llm.queries import (
    language_model,
    read_table,
    fit_toxicity_model,
    build_training_pieces,
)
from starmart.operators.frames import spread
from starmart.scratch import materialize, temporary_folder
from starmart.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more.

    Null and empty texts are kept. Nothing is dropped unless the labels contain both classes.
    """
    corpus, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return fit_toxicity_model(corpus, labels).keep(spread(docs))


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not confidently classified as one of the corpus's languages.

    Texts that are null or contain no letters are dropped. If no document has a language label,
    the model cannot be trained and all documents are kept.
    """
    model = language_model(read_table(spark, sf_dir, "documents"))
    return model.keep(spread(docs)) if model.languages else docs


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ``doc_id``, from each group of exact and near duplicates.

    Texts without words never match other documents.
    """
    return jaccard.deduplicate(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a sequence.

    A null or empty text yields a single-token chunk. Duplicate rows are all packed.
    """
    return packing.place(build_training_pieces(spread(docs)))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with temporary_folder(spark, "corpus") as temp_dir:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), temp_dir)
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("sf_dir")
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.sf_dir).write.parquet(options.output)
