"""Run one training-data query from the command line: ``python -m loglocus.llm QUERY TABLES OUTPUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from loglocus.cli import add_spark_conf_argument, run_command
from loglocus.llm import queries
from loglocus.workspace import write_table

_QUERIES = (
    queries.page_main_text,
    queries.archived_pages,
    queries.quality_scores,
    queries.document_languages,
    queries.near_duplicate_classes,
    queries.deduplicated_passages,
    queries.benchmark_overlap,
    queries.nearest_embeddings,
    queries.packed_pieces,
    queries.balanced_shards,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a query and write its full result. The exit status is 1 for invalid input and 2 for a usage error."""
    parser = argparse.ArgumentParser(
        prog="loglocus.llm", description="Turn pages and documents into training data."
    )
    add_spark_conf_argument(parser)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "tables", help="folder of Parquet tables such as documents.parquet"
        )
        subparser.add_argument("output", help="new folder for the result, as Parquet")
        subparser.set_defaults(run=_write_result, query=query)
    return run_command(parser.parse_args(argv), spark)


def _write_result(spark: SparkSession, args: argparse.Namespace) -> None:
    write_table(args.query(spark, args.tables), args.output)


if __name__ == "__main__":
    raise SystemExit(main())
