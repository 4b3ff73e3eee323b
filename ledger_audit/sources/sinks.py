"""Write finished reports as Parquet, CSV or Excel workbooks.

The numbering step leaves reports globally sorted, so Parquet and CSV files preserve the line order when read
in file name order, without another shuffle.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from ledger_audit.functions.labels import report_name
from ledger_audit.operators.columns import strip_timezones
from ledger_audit.operators.layout import (
    DATE_COLUMNS,
    POSITION_COLUMNS,
    get_display_headers,
    get_hidden_columns,
)
from ledger_audit.rules import STANDARD_RULES, AuditRules, Period
from ledger_audit.sources.published import PublishedTable
from ledger_audit.sources.workbook_sink import report_cells, write_workbooks
from ledger_audit.sources.xlsx_reader import MAX_SHEET_ROWS
from ledger_audit.workspace import create_literal_df

FORMATS = ("parquet", "csv", "xlsx")

# Escape quotes by doubling them and preserve whitespace. Null is an empty field; an empty string is "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def publish_reports(
    reports: DataFrame, report_ids: Iterable[object], output_path: str
) -> DataFrame:
    """Publish each given report to its own directory and read them back. Other reports are unchanged."""
    parts = [str(report_id) for report_id in report_ids]
    table = PublishedTable(reports.sparkSession, output_path)
    table.publish_each(reports, "report_id", parts, ["line_no"])
    return table.read(parts)


class PublishedCsv(PublishedTable):
    """A published table stored as CSV files with a header row."""

    def _load(self, reader: DataFrameReader, folders: list[str]) -> DataFrame:
        """Read with a random ``nullValue`` sentinel so that only unquoted empty fields become null.

        Spark treats any field equal to ``nullValue`` as null, even if it is quoted.
        """
        return reader.options(
            **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
        ).csv(folders)

    def _save(self, writer: DataFrameWriter, folder: str) -> None:
        writer.options(**_CSV_OPTIONS).csv(folder)


def write_csv(report: DataFrame, output_path: str) -> None:
    """Publish a report as CSV, replacing any previous version. It round-trips exactly through :func:`read_csv`."""
    PublishedCsv(report.sparkSession, output_path).replace(
        strip_timezones(report).sortWithinPartitions("line_no")
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of one or more reports published as CSV."""
    return PublishedCsv(spark, path).read()


def write_report_workbooks(
    reports: DataFrame,
    periods: Mapping[str, Period],
    output_dir: str,
    rules: AuditRules = STANDARD_RULES,
    file_names: Mapping[str, str] | None = None,
    max_rows: int = MAX_SHEET_ROWS,
    in_order: bool = False,
) -> DataFrame:
    """Write a workbook for each entry in ``periods``, keyed by ``report_id``, and return the written files.

    File names default to the period's standard report name unless ``file_names`` overrides them. An empty
    report produces a header-only workbook. Set ``in_order`` to skip the shuffle for reports that come directly
    from the numbering step.
    """
    if not file_names and len(
        {(period.year, period.first_month) for period in periods.values()}
    ) < len(periods):
        raise ValueError(
            "reports that begin with the same month would share a file; give file_names"
        )
    columns = [
        name for name in reports.columns if name not in (*POSITION_COLUMNS, "report_id")
    ]
    hidden_cols = get_hidden_columns(columns)
    column_flags = "".join(
        "h" if name in hidden_cols else "w" if name in DATE_COLUMNS else " "
        for name in columns
    )
    header_rows, file_map_args = [], []
    for report_id, period in periods.items():
        display_headers = get_display_headers(period, rules)
        header_rows.append(
            {
                "report_id": report_id,
                "cells": [display_headers.get(name, name) for name in columns],
            }
        )
        default_name = report_name(
            F.lit(period.year), F.lit(period.first_month), rules.report_title
        )
        file_map_args += [
            F.lit(report_id),
            F.lit(file_names[report_id]) if file_names else default_name,
        ]
    file_name = (
        F.create_map(file_map_args)
        .cast("map<string,string>")[F.col("report_id")]
        .alias("file_name")
    )

    sheets = create_literal_df(
        reports.sparkSession, header_rows, "report_id string, cells array<string>"
    )
    headers = sheets.select(file_name, "cells", F.lit(column_flags).alias("kinds"))
    cells, kinds = report_cells(reports, columns, rules.export.date_formats)
    lines = reports.select(
        file_name, "line_no", cells.alias("cells"), kinds.alias("kinds")
    )
    written_files = write_workbooks(
        lines, headers, output_dir, rules.sheet_name, max_rows, in_order
    )
    return sheets.select("report_id", file_name).join(written_files, "file_name")


def write_reports(
    reports: DataFrame,
    periods: Mapping[str, Period],
    output_path: str,
    file_format: str = "parquet",
    rules: AuditRules = STANDARD_RULES,
) -> None:
    """Write one output per ``report_id`` in one of ``FORMATS``, replacing any previous version."""
    if file_format == "parquet":
        publish_reports(reports, periods, output_path)
    elif file_format == "csv":
        table = PublishedCsv(reports.sparkSession, output_path)
        table.publish_each(strip_timezones(reports), "report_id", periods, ["line_no"])
    elif file_format == "xlsx":
        write_report_workbooks(reports, periods, output_path, rules)
    else:
        raise ValueError(f"the format must be one of {FORMATS}, not {file_format!r}")
