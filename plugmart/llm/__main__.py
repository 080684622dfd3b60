"""CLI entry point: ``python -m plugmart.llm QUERY --data FOLDER [--output FOLDER]``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from plugmart.llm import queries
from plugmart.session import build_session
from plugmart.storage.scratch import tidied

QUERIES = dict(inspect.getmembers(queries, inspect.isfunction))


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query, reusing the active Spark session if there is one, and clean up its scratch tables."""
    parser = argparse.ArgumentParser(
        prog="python -m plugmart.llm", description=queries.__doc__
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        query_parser = subparsers.add_parser(name, help=query.__doc__)
        query_parser.add_argument("--data", required=True, help="the corpus folder")
        query_parser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; by default rows are printed",
        )
    arguments = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with tidied(spark):
        result_df = QUERIES[arguments.query](spark, arguments.data)
        if arguments.output:
            result_df.write.parquet(arguments.output)
        else:
            result_df.show()


if __name__ == "__main__":
    main()
