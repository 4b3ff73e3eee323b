"""Queries that backfill each streaming job from the tables in ``data_dir`` and return its final output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledger_audit.schema import CHARGE_KEY
from ledger_audit.sources.tables import Tables
from ledger_audit.streaming.job import backfill
from ledger_audit.streaming.ledger_streams import (
    ChargeFeed,
    ImageStatus,
    LateLineMonitor,
    ReportableInvoices,
)
from ledger_audit.streaming.workbook_intake import WorkbookIntake
from ledger_audit.workspace import make_unique_path


def _ledger_feed(tables: Tables, *columns: str) -> tuple[DataFrame, str]:
    return tables.ledger.select(*columns, "loaded_at"), "loaded_at"


def stream_distinct_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed of distinct charges, deduplicated regardless of how late duplicates arrive."""
    job = ChargeFeed(spark, make_unique_path(spark, "charge-feed"))
    return backfill(job, [_ledger_feed(Tables(spark, data_dir), "row_id", *CHARGE_KEY)])


def stream_reportable_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of reportable invoices."""
    job = ReportableInvoices(spark, make_unique_path(spark, "reportable-invoices"))
    return backfill(job, [_ledger_feed(Tables(spark, data_dir), "row_id", *CHARGE_KEY)])


def stream_image_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crosswalk match status of each ledger invoice, including those still awaiting a scan."""
    tables = Tables(spark, data_dir)
    job = ImageStatus(spark, make_unique_path(spark, "image-status"))
    return backfill(
        job, [_ledger_feed(tables, "invoice_no"), (tables.crosswalk, "indexed_at")]
    )


def stream_late_line_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of loaded lines that are undated or belong to an earlier quarter."""
    job = LateLineMonitor(spark, make_unique_path(spark, "late-lines"))
    return backfill(job, [_ledger_feed(Tables(spark, data_dir), "inv_date", "net_amt")])


def stream_workbook_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion result for each distinct ledger workbook received."""
    job = WorkbookIntake(spark, make_unique_path(spark, "workbook-intake"))
    return backfill(job, [(Tables(spark, data_dir).ledger_workbooks, "received_at")])
