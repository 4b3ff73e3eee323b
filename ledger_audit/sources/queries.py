"""Queries that ingest and inspect the workbooks and the ledger in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.functions.dates import utc_clock
from ledger_audit.schema import COLUMN_OF_HEADER, IMAGE_COLUMNS
from ledger_audit.sources.ingest import (
    LedgerStore,
    load_crosswalk,
    store_by_invoice_month,
)
from ledger_audit.sources.ledger_workbooks import ledger_layouts, with_report_columns
from ledger_audit.sources.tables import Tables
from ledger_audit.workspace import make_unique_path


def ledger_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger workbooks into one typed table, and return its main columns."""
    store = LedgerStore(spark, make_unique_path(spark, "ledger-store"))
    store.load(Tables(spark, data_dir).ledger_workbooks)
    charge_cols = ("invoice_no", "vendor_name", "property", "billing_cat", "gross_amt")
    return store.lines().select(
        "workbook_id", "sheet_row", "owner", *charge_cols, "inv_ts", "memo"
    )


def crosswalk_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the crosswalk workbooks into one lookup table with four image names per invoice number."""
    lookup = load_crosswalk(
        Tables(spark, data_dir).crosswalk_workbooks,
        make_unique_path(spark, "crosswalk-store"),
    )
    return lookup.select("invoice_no", "workbook_id", "sheet_row", *IMAGE_COLUMNS)


def ledger_by_invoice_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger sorted by date and partitioned by invoice month, and return each line's sort position."""
    ledger = store_by_invoice_month(
        Tables(spark, data_dir).ledger, make_unique_path(spark, "ledger-by-month")
    )
    return ledger.select(
        "row_id",
        "inv_ts",
        "inv_month",
        "date_pos",
        utc_clock("loaded_at").alias("loaded_clock"),
    )
