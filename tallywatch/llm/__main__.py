"""Run one corpus query over a source folder and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from tallywatch.llm import queries
from tallywatch.session import build_session

QUERIES = (
    queries.document_toxicity,
    queries.near_duplicate_documents,
    queries.near_duplicate_embeddings,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.document_token_counts,
    queries.document_pieces,
    queries.packed_token_stream,
    queries.document_shards,
    queries.archived_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected query."""
    parser = argparse.ArgumentParser(prog="tallywatch.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--source", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(f"tallywatch {args.query.__name__}")
    args.query(spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
