"""Command-line interface for the corpus queries: ``python -m saldo.llm QUERY DATA_DIR OUTPUT``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from saldo.llm import queries
from saldo.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="saldo.llm", description="Apply one corpus operator to a whole table."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__.splitlines()[0], description=query.__doc__
            )
            subparser.add_argument(
                "data_dir", help="folder of corpus tables, each NAME.parquet"
            )
            subparser.add_argument("output", help="new Parquet folder for the result")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
