"""Run one of the corpus reports over a folder of tables and store it as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from tagtide.llm import queries
from tagtide.session import build_session
from tagtide.storage.workspace import scratch_scope

REPORTS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report specified on the command line."""
    parser = ArgumentParser(prog="python -m tagtide.llm", description=__doc__)
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument(
        "--tables", required=True, help="folder with documents.parquet and others"
    )
    parser.add_argument("--output", required=True, help="new folder for the report")
    args = parser.parse_args(argv)
    with scratch_scope():
        REPORTS[args.report](build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
