"""Run one of the corpus queries: ``python -m ledger_audit.llm near_duplicates --data-dir in --output out``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ledger_audit.llm import queries
from ledger_audit.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    functions = inspect.getmembers(queries, inspect.isfunction)
    registry = {
        name: query
        for name, query in functions
        if query.__module__ == queries.__name__ and name[0] != "_"
    }
    parser = argparse.ArgumentParser(
        description="Run a corpus query and write its result as Parquet."
    )
    parser.add_argument("name", choices=registry)
    parser.add_argument("--data-dir", required=True, metavar="PATH")
    parser.add_argument("--output", required=True, metavar="PATH")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    registry[args.name](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
