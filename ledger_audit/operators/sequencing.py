"""Sort and number ledger lines. Nulls always sort last, and strings sort by code point.

All results are sorted. To avoid skew, no step requires all rows for an invoice, total or date in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.operators.columns import adapt_schema
from ledger_audit.operators.invoices import join_to_lines
from ledger_audit.operators.running import (
    RowNumber,
    RunNumber,
    StartsRun,
    with_global_row_number,
    with_running_measures,
)


def order_by_date(lines: DataFrame) -> DataFrame:
    """Sort by invoice date and position in the export, adding ``date_pos``."""
    return with_global_row_number(lines, adapt_schema(lines).date_order(), "date_pos")


def order_lines(lines: DataFrame) -> DataFrame:
    """Sort by vendor, invoice, property, category and descending amount, then by date, adding ``line_pos``."""
    return with_global_row_number(lines, adapt_schema(lines).line_order(), "line_pos")


def order_report(lines: DataFrame) -> DataFrame:
    """Sort by descending ``invoice_total`` (largest credit last), then as in :func:`order_lines`,
    adding ``line_no``.
    """
    return with_global_row_number(lines, adapt_schema(lines).report_order(), "line_no")


def flag_run_starts(lines: DataFrame, *by: str) -> DataFrame:
    """Add ``is_first``, true when the invoice number is null or differs from the previous line in report order."""
    return with_running_measures(
        lines,
        adapt_schema(lines).report_order(),
        by,
        is_first=StartsRun(F.col("invoice_no")),
    )


def sequence_invoices(lines: DataFrame, *by: str) -> DataFrame:
    """Assign a sequence number to each run of consecutive equal invoice numbers in report order.

    Adds ``line_no``, ``seq_no``, ``is_first`` and ``is_duplicate``. An invoice number shared by vendors gets
    multiple sequence numbers if another invoice with the same total sorts between them.
    """
    return _number(lines, adapt_schema(lines).report_order(), by)


def rank_invoices(lines: DataFrame, *by: str) -> DataFrame:
    """Like :func:`sequence_invoices`, but keep each invoice's lines contiguous under one sequence number.

    Ties on total are broken by ``first_vendor``, the invoice's minimum vendor name, then by invoice number.
    """
    if "vendor_name" not in lines.columns:
        return sequence_invoices(lines, *by)
    if "first_vendor" not in lines.columns:
        join_keys = [*by, "invoice_no"]
        agg_exprs = F.min("vendor_name").alias("first_vendor"), F.count("*").alias(
            "line_count"
        )
        lines = join_to_lines(
            lines, lines.groupBy(*join_keys).agg(*agg_exprs), join_keys
        )
    return _number(
        lines, adapt_schema(lines).report_order("first_vendor", "invoice_no"), by
    ).drop("first_vendor")


def _number(lines: DataFrame, order_by: list[Column], by: tuple[str, ...]) -> DataFrame:
    """Add line and sequence numbers, and flag run starts and duplicate charges.

    The sort makes duplicate charges adjacent, earliest first, so flagging them needs no extra shuffle.
    """
    invoice_no = F.col("invoice_no")
    numbered_df = with_running_measures(
        lines,
        order_by,
        by,
        line_no=RowNumber(),
        seq_no=RunNumber(invoice_no),
        is_first=StartsRun(invoice_no),
        starts_charge=StartsRun(F.struct(*adapt_schema(lines).charge_key)),
    )
    return numbered_df.withColumn("is_duplicate", ~F.col("starts_charge")).drop(
        "starts_charge"
    )
