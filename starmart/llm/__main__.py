"""Run one corpus query on a folder of tables and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starmart.llm import queries
from starmart.session import build_session

QUERIES = (
    queries.nearest_embeddings,
    queries.document_shards,
    queries.token_records,
    queries.toxicity_scores,
    queries.quality_verdicts,
    queries.packed_pieces,
    queries.document_languages,
    queries.bpe_round_trip,
    queries.document_token_counts,
    queries.near_duplicate_components,
)
FILE_WRITING_QUERIES = (queries.document_shards, queries.token_records)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m starmart.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.set_defaults(query=query)
        subparser.add_argument("folder")
        subparser.add_argument("output", help="a new folder for the result")
        if query in FILE_WRITING_QUERIES:
            subparser.add_argument("target", help="a new folder for the files")
    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    output = options.pop("output")
    query(spark or build_session(), **options).write.parquet(output)


if __name__ == "__main__":
    main()
