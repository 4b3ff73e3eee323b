"""Report jobs that read or write workbooks."""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit import schema
from ledger_audit.functions.labels import report_name
from ledger_audit.operators.columns import warn_of_missing_amounts
from ledger_audit.operators.layout import (
    DATE_COLUMNS,
    get_display_headers,
    add_exhibit_labels,
    add_image_links,
    add_period_columns,
)
from ledger_audit.operators.periods import (
    MonthIndex,
    periods_frame,
    select_spans,
    compute_spans_by_ledger,
)
from ledger_audit.plans import report
from ledger_audit.rules import STANDARD_RULES, AuditRules, Period
from ledger_audit.sources.crosswalk_workbooks import CrosswalkWorkbooks
from ledger_audit.sources.files import Location
from ledger_audit.sources.ledger_workbooks import (
    LedgerWorkbooks,
    has_column,
    with_report_columns,
)
from ledger_audit.sources.published import publish_table
from ledger_audit.sources.sinks import write_report_workbooks
from ledger_audit.sources.workbook_sink import report_cells, write_workbooks
from ledger_audit.sources.workbook_totals import compute_workbook_totals
from ledger_audit.sources.workbooks import as_workbooks
from ledger_audit.sources.xlsx_reader import MAX_SHEET_COLUMNS, MAX_SHEET_ROWS
from ledger_audit.workspace import create_literal_df, stage

WorkbookSource = DataFrame | str | Sequence[str]

# The columns that determine a line's position in a report. Its other cells are passed through unchanged.
_REPORT_INPUT_COLUMNS = (
    "row_id",
    "workbook_id",
    "sheet_row",
    *schema.CHARGE_KEY,
    "inv_ts",
)
_SOURCE_COLUMN_OFFSET = len(schema.SEQUENCE_HEADERS)

_log = logging.getLogger(__name__)


class WorkbookReport(NamedTuple):
    """A report's numbered ``lines``, the ``files`` written to ``folder``, and its source ``ledgers``."""

    lines: DataFrame
    files: DataFrame
    folder: str
    ledgers: LedgerWorkbooks


def report_from_workbooks(
    ledgers: WorkbookSource,
    crosswalks: WorkbookSource,
    output: str,
    year: int,
    months: Sequence[int],
    rules: AuditRules = STANDARD_RULES,
    max_rows: int = MAX_SHEET_ROWS,
) -> WorkbookReport:
    """Build one report from all ledger workbooks and write it as a workbook.

    Workbooks are given as DataFrames, or as file or folder paths. ``output`` is a file name ending in
    ``.xlsx``, or a folder in which the file gets its standard name. Rejected workbooks are listed in
    ``set_aside`` next to it. The threshold always applies, so a file without amounts adds nothing to a total.

    The report has the :attr:`LedgerWorkbooks.columns` of all files. Every cell keeps its value and type, except
    that an invoice date stored as text is converted to a date.
    """
    period = Period.requested(year, months)
    ledger_files = LedgerWorkbooks(as_workbooks(ledgers), rules.export)
    crosswalk_files = CrosswalkWorkbooks(as_workbooks(crosswalks))
    folder = output or "."
    file_name = report_name(
        F.lit(period.year), F.lit(period.first_month), rules.report_title
    )
    if (
        output.lower().endswith(".xlsx")
        and not Location(ledger_files.layouts.sparkSession, output).is_folder()
    ):
        folder = posixpath.dirname(output) or "."
        file_name = F.lit(posixpath.basename(output))
    _quarantine_rejected_workbooks(ledger_files, crosswalk_files, folder)
    headers = _build_source_layout_headers(
        _combined_layout(ledger_files), file_name, period, rules
    )
    source_headers = [column.title for column in ledger_files.columns]
    has_amounts = schema.LEDGER_HEADERS["gross_amt"] in source_headers
    if not has_amounts:
        warn_of_missing_amounts()

    lines = stage(ledger_files.lines().select(*_REPORT_INPUT_COLUMNS), "lines")
    numbered = add_exhibit_labels(
        stage(
            report.build_period_lines(lines, crosswalk_files.entries(), period, rules),
            "report",
        )
    )
    source_rows = ledger_files.aligned_lines().selectExpr(
        "row_id", "cells AS own_cells", "kinds AS own_kinds"
    )
    enriched = _with_date_cell(
        numbered.join(source_rows, "row_id"), source_headers
    ).withColumn("has_amounts", F.lit(has_amounts))
    rows = _build_source_layout_rows(add_image_links(enriched, rules.links), file_name)
    files = write_workbooks(rows, headers, folder, rules.sheet_name, max_rows)
    return WorkbookReport(numbered, files, folder, ledger_files)


def _combined_layout(ledgers: LedgerWorkbooks) -> DataFrame:
    source_layout = {
        "headers": [column.title for column in ledgers.columns],
        "own_hidden": [column.hidden for column in ledgers.columns],
    }
    layout = create_literal_df(
        ledgers.layouts.sparkSession,
        [source_layout],
        "headers array<string>, own_hidden array<boolean>",
    )
    hidden = F.expr(
        f"transform(report_columns, (name, offset) -> get(own_hidden, offset - {_SOURCE_COLUMN_OFFSET}))"
    )
    layout = with_report_columns(layout).withColumn("hidden", hidden)
    if (column_count := len(layout.first().report_columns)) > MAX_SHEET_COLUMNS:
        raise ValueError(
            f"the report would have {column_count} columns, more than a sheet holds; report on each file alone"
        )
    return layout


def _with_date_cell(lines: DataFrame, headers: list[str]) -> DataFrame:
    if schema.LEDGER_HEADERS["inv_date"] not in headers:
        return lines
    date_index = headers.index(schema.LEDGER_HEADERS["inv_date"])
    cells = f"transform(own_cells, (cell, offset) -> if(offset = {date_index}, coalesce(string(inv_ts), cell), cell))"
    cell_types = f"if(inv_ts IS NULL, own_kinds, overlay(own_kinds PLACING 'd' FROM {date_index + 1}))"
    return lines.withColumns(
        {"own_cells": F.expr(cells), "own_kinds": F.expr(cell_types)}
    )


def _quarantine_rejected_workbooks(
    ledgers: LedgerWorkbooks, crosswalks: CrosswalkWorkbooks, folder: str
) -> None:
    rejected = ledgers.rejected().withColumn("role", F.lit("ledger"))
    rejected = rejected.unionByName(
        crosswalks.rejected().withColumn("role", F.lit("crosswalk"))
    )
    if count := publish_table(
        rejected.hint("rebalance"), f"{folder}/set_aside"
    ).count():
        _log.warning(
            "%d workbooks cannot be used and are left out; see %s/set_aside",
            count,
            folder,
        )


def report_each_workbook(
    ledgers: WorkbookSource,
    crosswalks: WorkbookSource,
    output: str,
    year: int,
    months: Sequence[int],
    rules: AuditRules = STANDARD_RULES,
) -> DataFrame:
    """Build a separate report for each ledger workbook, all in the same passes, and return the numbered lines.

    Each report is written to ``{output}/{workbook_id}/`` with the source file's columns in their original order.
    ``{output}/set_aside`` lists rejected workbooks, and ``{output}/warnings`` those with no lines in the period.

    A missing key or date column is read as null on every line, so it has no effect on sorting or grouping.
    Only a missing amount column changes the rules: such a file has no totals and no threshold.
    """
    period = Period.requested(year, months)
    ledger_files = LedgerWorkbooks(as_workbooks(ledgers), rules.export)
    crosswalk_files = CrosswalkWorkbooks(as_workbooks(crosswalks))
    _quarantine_rejected_workbooks(ledger_files, crosswalk_files, output)
    source_rows = ledger_files.lines(
        has_column("gross_amt").alias("has_amounts"), "cells", "kinds"
    )
    lines = stage(source_rows.select(*_REPORT_INPUT_COLUMNS, "has_amounts"), "lines")

    spans = compute_spans_by_ledger(lines, period, "workbook_id")
    unmatched = ledger_files.accepted.join(
        spans.filter("first_month IS NOT NULL"), "workbook_id", "left_anti"
    )
    warning = F.lit(
        f"no line is dated in {period.year}, months {list(period.months)}"
    ).alias("warning")
    publish_table(unmatched.select("workbook_id", warning), f"{output}/warnings")

    selected = select_spans(lines, spans, period, rules)
    numbered = report.report_lines(
        selected, crosswalk_files.entries(), rules, "workbook_id", "has_amounts"
    )
    numbered = add_exhibit_labels(
        add_period_columns(stage(numbered, "reports"), period)
    )
    numbered = numbered.withColumn(
        "first_amt", F.when(F.col("has_amounts"), F.col("first_amt"))
    )

    column_counts = ledger_files.sheets.selectExpr(
        "workbook_id", "size(headers) AS width"
    )
    padded = source_rows.join(column_counts, "workbook_id").selectExpr(
        "row_id",
        "concat(cells, array_repeat(string(NULL), width - size(cells))) AS own_cells",
        "rpad(kinds, width, ' ') AS own_kinds",
    )
    standard_name = report_name(
        F.lit(period.year), F.lit(period.first_month), rules.report_title
    )
    file_name = F.format_string("%d/%s", "workbook_id", standard_name)
    rows = _build_source_layout_rows(
        add_image_links(numbered.join(padded, "row_id"), rules.links), file_name
    )
    write_workbooks(
        rows,
        _build_source_layout_headers(ledger_files.sheets, file_name, period, rules),
        output,
        rules.sheet_name,
    )
    return numbered


def _build_source_layout_rows(linked_lines: DataFrame, file_name: Column) -> DataFrame:
    """Build sheet rows that preserve the source cells. The empty review columns need no cells."""
    sequence = report_cells(linked_lines, list(schema.SEQUENCE_HEADERS))
    amounts = report_cells(linked_lines, list(schema.AMOUNT_HEADERS))
    images = report_cells(
        linked_lines,
        [*schema.IMAGE_COLUMNS, *schema.LINK_COLUMNS, *schema.EXHIBIT_HEADERS],
    )
    cells, cell_types = (
        F.concat(
            prefix,
            F.when(F.col("has_amounts"), F.concat(source_col, amount_col)).otherwise(
                F.col(source_col)
            ),
            suffix,
        )
        for prefix, source_col, amount_col, suffix in zip(
            sequence, ("own_cells", "own_kinds"), amounts, images
        )
    )
    return linked_lines.select(
        file_name.alias("file_name"),
        "line_no",
        cells.alias("cells"),
        cell_types.alias("kinds"),
    )


def _build_source_layout_headers(
    layouts: DataFrame, file_name: Column, period: Period, rules: AuditRules
) -> DataFrame:
    display_headers = get_display_headers(period, rules)
    header_map = F.map_from_arrays(
        F.lit(list(display_headers)), F.lit(list(display_headers.values()))
    )
    date_headers = [schema.LEDGER_HEADERS[name] for name in DATE_COLUMNS]

    def resolve_header(name: Column, offset: Column) -> Column:
        return F.when(
            offset.between(
                _SOURCE_COLUMN_OFFSET, F.size("headers") + _SOURCE_COLUMN_OFFSET - 1
            ),
            name,
        ).otherwise(header_map[name])

    def get_format_flag(name: Column, hidden: Column) -> Column:
        return F.when(hidden, "h").when(name.isin(date_headers), "w").otherwise(" ")

    return layouts.select(
        file_name.alias("file_name"),
        F.transform("report_columns", resolve_header).alias("cells"),
        F.array_join(F.zip_with("report_columns", "hidden", get_format_flag), "").alias(
            "kinds"
        ),
    )


def write_monthly_workbooks(
    ledger: DataFrame,
    crosswalk: DataFrame,
    output: str,
    year: int,
    rules: AuditRules = STANDARD_RULES,
    max_rows: int = MAX_SHEET_ROWS,
) -> DataFrame:
    """Write a workbook for each month of ``year`` that has ledger lines.

    Returns control totals per report, computed by reading the written files back.
    """
    month_index = MonthIndex(report.prepare_report_source(ledger, rules))
    periods = {
        str(month.first_month): month
        for month in month_index.months()
        if month.year == year
    }
    reports = report.build_reports_from_index(
        month_index, crosswalk, periods_frame(ledger.sparkSession, periods), rules
    )
    written_files = write_report_workbooks(
        reports, periods, output, rules, max_rows=max_rows, in_order=True
    )
    return compute_workbook_totals(written_files, output, reports.columns)
