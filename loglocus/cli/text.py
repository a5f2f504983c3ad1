"""Subcommands that process text files."""

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.functions import desc

from loglocus.cli import common
from loglocus.cli.common import make_argument
from loglocus.jobs import words
from loglocus.sources.text import read_lines
from loglocus.workspace import materialize, write_table

_TEXT = make_argument("text", "text file, folder of them, or glob pattern")

commands = common.CommandGroup()


@commands.declare(
    "word-count",
    _TEXT,
    make_argument("--output", "new folder for the counts of all words, as Parquet"),
    make_argument(
        "--show",
        "how many of the commonest words to print (default: %(default)s)",
        type=int,
        default=20,
    ),
)
def word_count(spark: SparkSession, args: Namespace) -> None:
    """Count how often each word occurs."""
    counts = words.count_words(read_lines(spark, args.text))
    counts = write_table(counts, args.output) if args.output else materialize(counts)
    counts.orderBy(desc("occurrences"), "word").show(args.show, truncate=False)
    print("distinct_words:", counts.count())


@commands.declare(
    "line-matches",
    _TEXT,
    make_argument(
        "--search", "texts to look for (default: a b)", nargs="+", default=["a", "b"]
    ),
)
def line_matches(spark: SparkSession, args: Namespace) -> None:
    """Count total lines and the lines containing each search string."""
    common.print_metrics(
        words.count_matching_lines(read_lines(spark, args.text), args.search)
    )
