"""Run one corpus query from the command line: ``python -m rxledger.llm NAME --tables in --output out``."""

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rxledger.llm.queries import QUERIES
from rxledger.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Write the result of the query named in ``argv`` as Parquet, and print its row count and output path."""
    parser = argparse.ArgumentParser(
        prog="rxledger.llm", description="Prepare training data for language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--tables", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="folder in which the query makes a new one for its result",
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    path = f"{args.output}/{args.query.__name__}"
    args.query(spark, args.tables).write.parquet(path)
    print(
        json.dumps(
            {"rows": spark.read.parquet(path).count(), "output_path": path}, indent=2
        )
    )


if __name__ == "__main__":
    main()
