"""``python -m clickwise.llm <query> <data_dir> <output>``: write a corpus query's result to a new Parquet table."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from clickwise.llm import plans


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="clickwise.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(metavar="query", required=True)
    for name, query in inspect.getmembers(plans, inspect.isfunction):
        if list(inspect.signature(query).parameters) == ["spark", "data_dir"]:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "data_dir", help="the folder that holds documents.parquet"
            )
            subparser.add_argument("output", help="a folder that does not exist yet")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(
        f"clickwise {args.query.__name__}"
    ).getOrCreate()
    args.query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
