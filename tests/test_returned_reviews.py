"""Tests for report workbooks completed by reviewers. The corrupt file and the typos are synthetic."""

import io
import zipfile
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledger_audit import schema
from ledger_audit.functions.text import parse_money
from tests import workbook_files
from tests.samples import create_df, values

HEADER = [
    "For Sequence #",
    *schema.EXHIBIT_HEADERS.values(),
    "Txn Invoice No",
    *schema.REVIEW_HEADERS.values(),
]


def _make_report_row(seq_no, exhibit, invoice_no, combined=None, notes=None):
    return [seq_no, exhibit, invoice_no, combined, *[None] * 5, 3, notes]


def test_parse_money_handles_manually_entered_amounts(spark):
    valid_cases = {
        "$1,234.50": "1234.5",
        "($1,234.50)": "-1234.5",
        " -$5 ": "-5",
        "$-.5": "-0.5",
        "0": "0",
        "2.005": "2.01",
    }
    invalid_inputs = [
        "1,23",
        "12,3456",
        "(5",
        "--5",
        "(-5)",
        "5%",
        "$",
        "1e3",
        "9" * 20,
    ]
    parsed_df = create_df(
        spark, "text string", zip([*valid_cases, *invalid_inputs])
    ).select(parse_money(F.col("text")).alias("amount"))
    assert values(parsed_df, "amount") == [
        *map(Decimal, valid_cases.values()),
        *[None] * len(invalid_inputs),
    ]


def _build_report_workbook(invoice_no, padding_bytes=0):
    """Build a single-row report workbook, padded with a dummy image to increase its file size."""
    buffer = io.BytesIO(
        workbook_files.build_workbook(
            {"Report": [HEADER, _make_report_row(1, "S202410-001.pdf", invoice_no, 5)]}
        )
    )
    with zipfile.ZipFile(buffer, "a") as archive:
        archive.writestr("xl/media/image1.bmp", bytes(padding_bytes))
    return buffer.getvalue()
