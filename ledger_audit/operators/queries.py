"""Queries that run individual report steps over the whole ledger in ``data_dir``.

Each shows the effect of a single rule, which helps debug why a line is included in or excluded from a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit import schema
from ledger_audit.functions import labels
from ledger_audit.functions.text import normalize_image_slots
from ledger_audit.operators import (
    columns,
    crosswalk,
    invoices,
    layout,
    periods,
    sequencing,
)
from ledger_audit.rules import (
    AUDIT_PERIOD,
    FUTURE_PERIOD,
    GAPPED_PERIOD,
    STANDARD_RULES,
    Period,
)
from ledger_audit.sources.tables import Tables


def _reportable_lines(tables: Tables) -> DataFrame:
    return invoices.filter_material(
        invoices.invoice_total(invoices.exclude_prefixes(tables.charge_lines()))
    )


def parsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's raw and parsed invoice date."""
    return (
        Tables(spark, data_dir)
        .charge_lines("inv_date")
        .select("row_id", "inv_date", "inv_ts")
    )


def lines_in_months(
    spark: SparkSession, data_dir: str, period: Period = GAPPED_PERIOD
) -> DataFrame:
    """Return the lines dated in the period's months."""
    return periods.filter_period(Tables(spark, data_dir).charge_lines(), period)


def lines_in_span(
    spark: SparkSession, data_dir: str, period: Period = GAPPED_PERIOD
) -> DataFrame:
    """Return all lines from the period's first to its last, plus one neighbouring line on each side."""
    return periods.period_span(Tables(spark, data_dir).charge_lines(), period)


def lines_of_empty_period(
    spark: SparkSession, data_dir: str, period: Period = FUTURE_PERIOD
) -> DataFrame:
    """Return the fallback input for a period with no matches: all lines, with a warning."""
    return periods.select_period(Tables(spark, data_dir).charge_lines(), period)


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the span bounds and selected line count for each requested period."""
    tables = Tables(spark, data_dir)
    return periods.compute_period_bounds(
        tables.charge_lines(), tables.periods
    ).withColumnRenamed("report_id", "request_id")


def duplicate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's duplicate flag and the row ID of its first occurrence."""
    flagged = invoices.flag_duplicates(Tables(spark, data_dir).charge_lines())
    return flagged.select("row_id", "first_row_id", "is_duplicate")


def first_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's contribution to its invoice total."""
    flagged = invoices.flag_duplicates(Tables(spark, data_dir).charge_lines())
    return invoices.with_first_occurrence_amount(flagged).select(
        "row_id", "gross_amt", "first_amt"
    )


def line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line with its invoice total."""
    return invoices.invoice_total(Tables(spark, data_dir).ledger).select(
        "row_id", "invoice_no", "invoice_total"
    )


def material_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of invoices that meet the materiality threshold."""
    return invoices.filter_material(line_totals(spark, data_dir))


def vendor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that are not journal or payroll entries."""
    return invoices.exclude_prefixes(Tables(spark, data_dir).ledger).select(
        "row_id", "invoice_no"
    )


def repeated_line_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger sorted by vendor and invoice, with duplicate flags and deduplicated invoice totals."""
    ordered = sequencing.order_lines(
        invoices.flag_and_total(Tables(spark, data_dir).charge_lines())
    )
    return invoices.with_first_occurrence_amount(ordered).selectExpr(
        "row_id",
        "line_pos",
        "first_row_id",
        "is_duplicate AS is_repeat",
        "first_amt",
        "invoice_total",
    )


def date_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's position when sorted by date."""
    return sequencing.order_by_date(
        Tables(spark, data_dir).charge_lines().select("row_id", "invoice_no", "inv_ts")
    )


def line_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's position when sorted by vendor and invoice."""
    return sequencing.order_lines(Tables(spark, data_dir).charge_lines()).select(
        "row_id", "line_pos"
    )


def report_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's position in report order, largest invoices first."""
    with_totals = invoices.invoice_total(Tables(spark, data_dir).charge_lines())
    return sequencing.order_report(with_totals).select(
        "row_id", "invoice_total", "line_no"
    )


def run_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the reportable lines that start a new exhibit."""
    flagged = sequencing.flag_run_starts(_reportable_lines(Tables(spark, data_dir)))
    return flagged.select("row_id", "invoice_no", "is_first")


def run_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reportable line's exhibit number, assigning one number per run."""
    numbered = sequencing.sequence_invoices(_reportable_lines(Tables(spark, data_dir)))
    return numbered.select("row_id", "invoice_no", "line_no", "seq_no", "is_first")


def invoice_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reportable line's exhibit number, assigning one number per invoice."""
    numbered = sequencing.rank_invoices(_reportable_lines(Tables(spark, data_dir)))
    return numbered.select("row_id", "invoice_no", "line_no", "seq_no", "is_first")


def sequence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reportable line's formatted exhibit number."""
    label = labels.sequence_label(F.col("seq_no"))
    return run_numbers(spark, data_dir).select(
        "row_id", "seq_no", label.alias("seq_label")
    )


def exhibit_files(
    spark: SparkSession, data_dir: str, period: Period = AUDIT_PERIOD
) -> DataFrame:
    """Return each reportable line's exhibit file name, treating the whole ledger as this period's report."""
    numbered = layout.add_period_columns(run_numbers(spark, data_dir), period)
    return layout.add_exhibit_labels(numbered).select("row_id", "exhibit_file")


def crosswalk_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the join key and four image columns that the report reads from each crosswalk entry."""
    return crosswalk.resolve_crosswalk(Tables(spark, data_dir).crosswalk)


def image_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crosswalk entry's image columns, normalized for the report."""
    slots = normalize_image_slots([F.col(name) for name in schema.IMAGE_COLUMNS])
    return Tables(spark, data_dir).crosswalk.select("row_id", *slots)


def image_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crosswalk deduplicated by invoice number."""
    return crosswalk.dedupe_crosswalk(Tables(spark, data_dir).crosswalk)


def line_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line with its invoice's four images."""
    tables = Tables(spark, data_dir)
    return crosswalk.attach_images(
        tables.ledger.select("row_id", "invoice_no"), tables.crosswalk
    )


def first_image_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a link to each entry's first image, in the scan folder for the quarter it was indexed."""
    entries = columns.strip_timezones(Tables(spark, data_dir).crosswalk)
    folder = labels.scan_folders(F.year("indexed_at"), F.month("indexed_at"))["cur"]
    link = labels.hyperlink(
        F.col("image_1"), F.lit(STANDARD_RULES.links.drive_root), folder
    )
    return entries.select("row_id", link.alias("link"))


def invoice_links(
    spark: SparkSession, data_dir: str, period: Period = AUDIT_PERIOD
) -> DataFrame:
    """Return the 16 image links that each crosswalk invoice would have in this period's report."""
    exhibits = layout.add_period_columns(
        image_lookup(spark, data_dir), period
    ).withColumn("is_first", F.lit(True))
    return layout.add_image_links(exhibits).select("invoice_no", *schema.LINK_COLUMNS)


def line_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current and next quarter whose scan folders each dated line's monthly report would link to."""
    quarters = labels.quarter_labels(F.year("inv_ts"), F.month("inv_ts"))
    dated_lines = Tables(spark, data_dir).charge_lines().filter("inv_ts IS NOT NULL")
    return dated_lines.select(
        "row_id",
        *(label.alias(f"{quarter}_quarter") for quarter, label in quarters.items()),
    )


def monthly_report_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's report file name and the number of lines dated in that month."""
    lines = Tables(spark, data_dir).charge_lines()
    counts = lines.groupBy(
        F.year("inv_ts").alias("year"), F.month("inv_ts").alias("month")
    ).count()
    filename = labels.report_name(F.col("year"), F.col("month"))
    return counts.filter("year IS NOT NULL").select(
        filename.alias("report_name"), F.col("count").alias("line_count")
    )


def clock_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's timestamps without time zones, as a spreadsheet stores them."""
    return columns.strip_timezones(Tables(spark, data_dir).ledger).select(
        "row_id", "acct_date", "loaded_at"
    )


def display_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's invoice and posting dates, formatted for the report."""
    return layout.format_report_dates(Tables(spark, data_dir).ledger).select(
        "row_id", *layout.DATE_COLUMNS
    )


def review_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line with the review columns, which are null unless the ledger supplies them."""
    return layout.add_review_columns(Tables(spark, data_dir).ledger).select(
        "row_id", *schema.REVIEW_HEADERS
    )
