"""Command-line interface for the corpus operators: ``python -m tillroll.llm QUERY DATA_DIR OUTPUT``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from tillroll.catalog import get_module_queries
from tillroll.session import get_spark


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query and write its full result as Parquet."""
    parser = ArgumentParser(
        prog="python -m tillroll.llm",
        description="Score, filter or pack a text corpus on Spark.",
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for name, query in get_module_queries("tillroll.llm.queries").items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "data_dir", help="folder with the input tables as NAME.parquet"
        )
        subparser.add_argument("output", help="new folder for the result, as Parquet")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(get_spark(args.master), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
