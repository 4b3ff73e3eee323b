"""The command line. Use ``python -m ledger_audit`` locally and ``spark-submit`` on a cluster."""

from __future__ import annotations

import argparse
import importlib
import inspect
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.plans import report, workbook_reports
from ledger_audit.plans.quarterly import QuarterlyReports
from ledger_audit.rules import (
    RULE_CHOICES,
    STANDARD_RULES,
    AuditRules,
    ExportFormat,
    LinkStyle,
    Period,
)
from ledger_audit.session import build_session
from ledger_audit.sources.ingest import LedgerStore
from ledger_audit.sources.returned_reviews import ReturnedReviews
from ledger_audit.sources.sinks import FORMATS, write_reports
from ledger_audit.sources.tables import read_ordered_parquet

_QUERY_PACKAGES = (
    "plans",
    "sources",
    "analysis",
    "upkeep",
    "streaming",
    "models",
    "operators",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of every ``queries`` module, by name."""
    modules = [
        importlib.import_module(f"ledger_audit.{package}.queries")
        for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _tables(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    return read_ordered_parquet(spark, *options.ledger), read_ordered_parquet(
        spark, *options.crosswalk
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """One period's report from Parquet tables."""
    period, rules = options.period, options.rules
    name = f"{period.year:04d}-{period.first_month:02d}"
    reviews = spark.read.parquet(options.reviews) if options.reviews else None
    lines = report.audit_report(*_tables(spark, options), period, rules, reviews)
    write_reports(
        lines.withColumn("report_id", F.lit(name)),
        {name: period},
        options.output,
        options.format,
        rules,
    )


def _workbook(spark: SparkSession, options: argparse.Namespace) -> None:
    """One period's report workbook from ledger and cross-walk workbooks."""
    job = (
        workbook_reports.report_each_workbook
        if options.each
        else workbook_reports.report_from_workbooks
    )
    job(
        options.ledger,
        options.crosswalk,
        options.output,
        options.period.year,
        options.period.months,
        options.rules,
    )


def _monthly(spark: SparkSession, options: argparse.Namespace) -> None:
    """A report workbook for each month of a year."""
    year = options.period.year
    delivered = workbook_reports.write_monthly_workbooks(
        *_tables(spark, options), options.output, year, options.rules
    )
    delivered.orderBy("file_name").show(truncate=False)


def _requested(spark: SparkSession, options: argparse.Namespace) -> None:
    """The report of every request in a table."""
    requests = spark.read.parquet(options.requests)
    report.run_requested_reports(
        *_tables(spark, options), requests, options.output, options.rules
    )


def _quarterly(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the quarters that have no report yet, or refresh all that have changed."""
    reports = QuarterlyReports(spark, options.output, options.rules)
    written = (reports.refresh if options.refresh else reports.publish)(
        *_tables(spark, options)
    )
    print("written:", ", ".join(written) or "nothing")


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load ledger workbooks into a stored table, skipping those that it already has."""
    store = LedgerStore(spark, options.output)
    store.load(options.ledger, options.export)
    store.register().groupBy("status").count().show()


def _returned(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the amounts and notes typed into returned report workbooks, skipping files that it already has."""
    store = ReturnedReviews(spark, options.output)
    store.load(options.workbooks)
    store.quarantine().show(truncate=False)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of tables, and write its result as Parquet."""
    discover_queries()[options.name](spark, options.data_dir).write.parquet(
        options.output
    )


def _build_ledger_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--ledger", nargs="+", required=True, metavar="PATH")
    repeated = {"action": "append", "default": []}
    parser.add_argument(
        "--alias",
        nargs=2,
        metavar=("HEADER", "COLUMN"),
        help="as in: Payee vendor_name",
        **repeated,
    )
    parser.add_argument(
        "--date-format",
        metavar="PATTERN",
        help="in place of M/d/yyyy, as in dd-MMM-yyyy",
        **repeated,
    )
    return parser


def _build_report_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False, parents=[_build_ledger_parser()])
    parser.add_argument("--crosswalk", nargs="+", required=True, metavar="PATH")
    parser.add_argument("--threshold", type=Decimal, default=STANDARD_RULES.threshold)
    parser.add_argument(
        "--exclude",
        nargs="*",
        default=STANDARD_RULES.excluded_prefixes,
        metavar="PREFIX",
    )
    for name, choices in RULE_CHOICES.items():
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            choices=choices,
            default=getattr(STANDARD_RULES, name),
        )
    for name, default in vars(STANDARD_RULES.links).items():
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            default=default,
            help="part of every link (%(default)s)",
        )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledger-audit", description="Sales-tax audit reports on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    shared = _build_report_parser()

    def command(
        job: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            job.__name__.lstrip("_"), parents=parents, help=job.__doc__
        )
        added.add_argument("--output", required=True, metavar="PATH")
        added.set_defaults(job=job)
        return added

    from_tables, from_workbooks, monthly = (
        command(job, shared) for job in (_report, _workbook, _monthly)
    )
    for dated in (from_tables, from_workbooks, monthly):
        dated.add_argument("--year", required=True)
    for dated in (from_tables, from_workbooks):
        dated.add_argument(
            "--months",
            required=True,
            help="month numbers with commas; the first names the report",
        )
    from_tables.add_argument("--format", choices=FORMATS, default="parquet")
    from_tables.add_argument(
        "--reviews", metavar="PATH", help="fill the review columns from this table"
    )
    from_workbooks.add_argument(
        "--each", action="store_true", help="report on each ledger workbook alone"
    )
    command(_requested, shared).add_argument(
        "--requests", required=True, metavar="PATH"
    )
    command(_quarterly, shared).add_argument("--refresh", action="store_true")
    command(_load, _build_ledger_parser())
    command(_returned).add_argument(
        "--workbooks", nargs="+", required=True, metavar="PATH"
    )
    query = command(_query)
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query.add_argument("--data-dir", required=True, metavar="PATH")
    return parser


def parse_options(arguments: Sequence[str] | None = None) -> argparse.Namespace:
    """Read and check the arguments, so that a mistake ends the run before Spark is started."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    try:
        if "year" in options:
            options.period = Period.parse(options.year, getattr(options, "months", "1"))
        if "alias" in options:
            options.export = ExportFormat(
                dict(options.alias), tuple(options.date_format)
            )
        if "threshold" in options:
            links = LinkStyle(
                **{name: getattr(options, name) for name in vars(STANDARD_RULES.links)}
            )
            choices = {
                name: getattr(options, name) for name in (*RULE_CHOICES, "export")
            }
            options.rules = AuditRules(
                options.threshold, tuple(options.exclude), links=links, **choices
            )
    except ValueError as mistake:
        parser.error(str(mistake))
    return options


def main(arguments: Sequence[str] | None = None) -> None:
    options = parse_options(arguments)
    options.job(SparkSession.getActiveSession() or build_session(), options)
    print(f"done: {options.output}")
