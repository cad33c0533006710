"""``python -m lodgestar.llm <query> --sources FOLDER --output FOLDER``, also under ``spark-submit``."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from lodgestar.llm import queries
from lodgestar.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Apply one corpus operator to a folder of tables and write its result as Parquet."""
    parser = ArgumentParser(prog="lodgestar.llm", description=main.__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(name, help=query.__doc__)
            subparser.add_argument(
                "--sources",
                required=True,
                help="folder with one <table>.parquet per table",
            )
            subparser.add_argument(
                "--output", required=True, help="new folder for the result"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(args.master), args.sources).write.parquet(args.output)


if __name__ == "__main__":
    main()
