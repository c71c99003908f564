"""Run one corpus query: ``python -m schoolrun.llm NAME --data FOLDER [--output FOLDER]``."""

import argparse
import inspect
from collections.abc import Sequence

from schoolrun.llm import queries
from schoolrun.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("schoolrun.llm", description="Corpus preparation.")
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
            subparser.set_defaults(query=query)
            subparser.add_argument(
                "--data", required=True, help="folder of the input tables"
            )
            subparser.add_argument(
                "--output", help="new Parquet folder (default: print some rows)"
            )
    args = parser.parse_args(argv)
    result_df = args.query(build_session(), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
