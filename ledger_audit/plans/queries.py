"""Report jobs over the tables in ``data_dir``. Outputs are written to unique paths in the shared directory."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.operators import layout
from ledger_audit.operators.periods import MonthIndex, periods_frame
from ledger_audit.operators.requests import describe_requests
from ledger_audit.plans import report, workbook_reports
from ledger_audit.plans.cell_trace import trace_cells
from ledger_audit.plans.quarterly import QuarterlyReports
from ledger_audit.rules import (
    AUDIT_PERIOD,
    FUTURE_PERIOD,
    GAPPED_PERIOD,
    STANDARD_RULES,
    STRICT_RULES,
    AuditRules,
    LinkStyle,
    Period,
)
from ledger_audit.schema import IMAGE_COLUMNS, LINK_COLUMNS, REVIEW_HEADERS
from ledger_audit.sources.sinks import read_csv, write_csv, write_reports
from ledger_audit.sources.tables import Tables
from ledger_audit.workspace import make_unique_path

_SEQUENCE_COLUMNS = ("line_no", "seq_no")
_RESULT_COLUMNS = ("first_amt", "invoice_total", *IMAGE_COLUMNS, "exhibit_file")

FIRST_PUBLISHED_AT = datetime(2025, 2, 1, tzinfo=UTC)


def _run_report(
    tables: Tables,
    period: Period,
    rules: AuditRules = STANDARD_RULES,
    reviews: DataFrame | None = None,
) -> DataFrame:
    output_dir = make_unique_path(tables.ledger.sparkSession, "audit-report")
    return report.run_audit_report(
        tables.ledger,
        tables.crosswalk,
        output_dir,
        period.year,
        period.months,
        rules,
        reviews,
    )


def audit_report(
    spark: SparkSession, data_dir: str, period: Period = AUDIT_PERIOD
) -> DataFrame:
    """Write one period's numbered report of material invoices and return its main columns."""
    charge_cols = ("invoice_no", "vendor_name", "property", "billing_cat", "gross_amt")
    return _run_report(Tables(spark, data_dir), period).select(
        "row_id", *_SEQUENCE_COLUMNS, *charge_cols, *_RESULT_COLUMNS
    )


def audit_report_whole_ledger(
    spark: SparkSession, data_dir: str, period: Period = FUTURE_PERIOD
) -> DataFrame:
    """Write the report for an empty period, which falls back to numbering the entire ledger."""
    report_df = _run_report(Tables(spark, data_dir), period)
    return report_df.select(
        "row_id", *_SEQUENCE_COLUMNS, "seq_label", "invoice_no", *_RESULT_COLUMNS
    )


def audit_report_strict(
    spark: SparkSession, data_dir: str, period: Period = GAPPED_PERIOD
) -> DataFrame:
    """Write the report for the listed months only, with exactly one exhibit number per invoice."""
    report_df = _run_report(Tables(spark, data_dir), period, rules=STRICT_RULES)
    return report_df.select(
        "row_id", *_SEQUENCE_COLUMNS, "invoice_no", "vendor_name", *_RESULT_COLUMNS
    )


def report_with_reviews(
    spark: SparkSession, data_dir: str, period: Period = AUDIT_PERIOD
) -> DataFrame:
    """Regenerate the report, preserving the tax amounts and notes from existing reviews."""
    tables = Tables(spark, data_dir)
    report_df = _run_report(tables, period, reviews=tables.reviews)
    return report_df.select(
        "row_id", *_SEQUENCE_COLUMNS, "invoice_no", "review_id", *REVIEW_HEADERS
    )


def report_image_links(
    spark: SparkSession,
    data_dir: str,
    period: Period = AUDIT_PERIOD,
    link_style: LinkStyle = STANDARD_RULES.links,
) -> DataFrame:
    """Return the sixteen spreadsheet hyperlink columns for each report line."""
    tables = Tables(spark, data_dir)
    numbered_df = report.build_period_lines(
        tables.charge_lines(), tables.crosswalk, period
    )
    return layout.add_image_links(numbered_df, link_style).select(
        "row_id", "seq_no", *LINK_COLUMNS
    )


def full_report(
    spark: SparkSession, data_dir: str, period: Period = AUDIT_PERIOD
) -> DataFrame:
    """Return one period's report with all columns in output order."""
    tables = Tables(spark, data_dir)
    return report.audit_report(tables.ledger, tables.crosswalk, period)


def narrow_report(
    spark: SparkSession, data_dir: str, period: Period = AUDIT_PERIOD
) -> DataFrame:
    """Return one period's report without its hidden columns."""
    return layout.drop_hidden_columns(full_report(spark, data_dir, period))


def reviewer_csv_export(
    spark: SparkSession, data_dir: str, period: Period = AUDIT_PERIOD
) -> DataFrame:
    """Export the report's visible columns to CSV with dates formatted for display, and read it back."""
    export_df = layout.format_report_dates(narrow_report(spark, data_dir, period))
    output_dir = make_unique_path(spark, "report-csv")
    write_csv(export_df, output_dir)
    return read_csv(spark, output_dir).selectExpr(
        "line_no",
        "seq_label",
        "property",
        "billing_cat",
        "invoice_no",
        "inv_date AS inv_date_text",
        "acct_date AS acct_date_text",
        "gross_amt",
        "vendor_name",
        "entity_tax_paid",
        "first_amt",
        "invoice_total",
        "image_1",
        "exhibit_file",
    )


def report_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each user-entered request and derive its report file name, exhibit prefix and image folders."""
    return describe_requests(Tables(spark, data_dir).requests)


def audit_reports_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reports for all valid requests in a single run."""
    tables = Tables(spark, data_dir)
    output_dir = make_unique_path(spark, "requested-reports")
    reports_df = report.run_requested_reports(
        tables.ledger, tables.crosswalk, tables.requests, output_dir
    )
    return reports_df.select(
        F.col("report_id").alias("request_id"),
        "row_id",
        *_SEQUENCE_COLUMNS,
        "invoice_no",
        *_RESULT_COLUMNS,
    )


def _run_workbook_report(
    tables: Tables, period: Period
) -> workbook_reports.WorkbookReport:
    output_dir = make_unique_path(
        tables.ledger_workbooks.sparkSession, "report-workbook"
    )
    return workbook_reports.report_from_workbooks(
        tables.ledger_workbooks,
        tables.crosswalk_workbooks,
        output_dir,
        period.year,
        period.months,
    )


def audit_report_from_workbooks(
    spark: SparkSession, data_dir: str, period: Period = AUDIT_PERIOD
) -> DataFrame:
    """Write one report workbook with clickable hyperlinks from the ledger and crosswalk workbooks."""
    lines = _run_workbook_report(Tables(spark, data_dir), period).lines
    charge_cols = ("invoice_no", "vendor_name", "gross_amt")
    return lines.select(
        "workbook_id",
        "sheet_row",
        *_SEQUENCE_COLUMNS,
        "seq_label",
        *charge_cols,
        *_RESULT_COLUMNS,
    )


def report_cell_trace(
    spark: SparkSession, data_dir: str, period: Period = AUDIT_PERIOD
) -> DataFrame:
    """Write the report workbook and trace each pass-through ledger cell to the output files."""
    return trace_cells(_run_workbook_report(Tables(spark, data_dir), period))


def audit_report_per_workbook(
    spark: SparkSession, data_dir: str, period: Period = AUDIT_PERIOD
) -> DataFrame:
    """Write a separate report for each ledger workbook, adapting to its schema."""
    tables = Tables(spark, data_dir)
    output_dir = make_unique_path(spark, "workbook-reports")
    lines = workbook_reports.report_each_workbook(
        tables.ledger_workbooks,
        tables.crosswalk_workbooks,
        output_dir,
        period.year,
        period.months,
    )
    return lines.select(
        "workbook_id", "sheet_row", *_SEQUENCE_COLUMNS, "invoice_no", *_RESULT_COLUMNS
    )


def monthly_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a CSV report for each month in the ledger, one directory per month, and read them back."""
    tables = Tables(spark, data_dir)
    output_dir = make_unique_path(spark, "monthly-csv")
    month_index = MonthIndex(report.prepare_report_source(tables.ledger))
    months = {
        f"{month.year:04d}-{month.first_month:02d}": month
        for month in month_index.months()
    }
    reports_df = report.build_reports_from_index(
        month_index, tables.crosswalk, periods_frame(spark, months)
    )
    write_reports(reports_df, months, output_dir, "csv")
    return read_csv(spark, output_dir).select(
        "report_id", "row_id", *_SEQUENCE_COLUMNS, "memo", *_RESULT_COLUMNS
    )


def monthly_report_workbooks(
    spark: SparkSession, data_dir: str, year: int = AUDIT_PERIOD.year
) -> DataFrame:
    """Write a report workbook for each month of ``year`` and return a summary of the output files."""
    tables = Tables(spark, data_dir)
    output_dir = make_unique_path(spark, "monthly-workbooks")
    summary_df = workbook_reports.write_monthly_workbooks(
        tables.ledger, tables.crosswalk, output_dir, year
    )
    return summary_df.selectExpr(
        "int(report_id) AS report_month",
        "file_name AS report_name",
        "* EXCEPT (report_id, file_name)",
    )


def quarterly_reports_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all quarterly reports, simulating an interruption after the first batch and then resuming."""
    tables = Tables(spark, data_dir)
    output_dir = make_unique_path(spark, "quarterly-reports")
    next(
        QuarterlyReports(spark, output_dir).publish_in_steps(
            tables.ledger, tables.crosswalk
        ),
        None,
    )
    resumed_reports = QuarterlyReports(spark, output_dir)
    resumed_reports.publish(tables.ledger, tables.crosswalk)
    return resumed_reports.summary()


def quarterly_reports_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = FIRST_PUBLISHED_AT
) -> DataFrame:
    """Publish quarterly reports as of ``cutoff``, refresh them with late-arriving lines, and compare the totals."""
    tables = Tables(spark, data_dir)
    reports = QuarterlyReports(spark, make_unique_path(spark, "quarterly-reports"))
    reports.refresh(tables.ledger.filter(F.col("loaded_at") < cutoff), tables.crosswalk)
    old_df = reports.summary().selectExpr(
        "quarter", "line_count AS old_lines", "amount AS old_amount"
    )
    rewritten_ids = reports.refresh(tables.ledger, tables.crosswalk)
    new_df = reports.summary().selectExpr(
        "quarter", "line_count AS new_lines", "amount AS new_amount"
    )
    is_changed = F.col("quarter").isin(rewritten_ids) & F.expr(
        "old_lines + new_lines > 0"
    )
    joined_df = new_df.join(old_df, "quarter", "left").fillna(0)
    return joined_df.select(
        "quarter",
        "old_lines",
        "new_lines",
        "old_amount",
        "new_amount",
        is_changed.alias("changed"),
    )
