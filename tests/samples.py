"""A small sample ledger with hand-calculated expected results, and helpers for building test data."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from ledger_audit import Period
from ledger_audit.workspace import create_literal_df
from tests.comparing import collect_rows

PERIOD = Period(2024, (10, 12))
LEDGER_SCHEMA = (
    "row_id long, vendor_name string, invoice_no string, property string, billing_cat string, "
    "gross_amt decimal(18,2), inv_date string"
)
LEDGER = [
    (1, "Acme", "A-OLD", "P1", "LOE", "9000", "2024-09-01"),
    (2, "Acme", "A-PRE", "P1", "LOE", "2500", "2024-09-30"),
    (3, "Acme", "A-100", "P1", "LOE", "3000", "2024-10-03"),
    (4, "Acme", "A-100", "P1", "LOE", "3000", "2024-10-02"),
    (5, "Acme", "A-100", "P2", "LOE", "1500", "2024-10-04"),
    (6, "Bolt", "B-200", "P1", "LOE", "2000", "2024-11-05"),
    (7, "Bolt", "B-201", "P1", "LOE", "1999.99", "2024-10-06"),
    (8, "Bolt", "B-CR", "P1", "LOE", "-7000", "2024-10-07"),
    (9, "Core", "gj-1", "P1", "LOE", "8000", "2024-10-08"),
    (10, "Core", "PERM-7", "P1", "LOE", "8000", "2024-10-09"),
    (11, "Acme", "X-1", "P1", "LOE", "2000", "2024-10-10"),
    (12, "Core", "X-1", "P1", "LOE", "1000", "2024-10-11"),
    (13, "Bolt", "Y-1", "P1", "LOE", "3000", "2024-10-12"),
    (14, "Core", None, "P1", "LOE", "5000", "2024-10-13"),
    (15, None, "N-1", "P1", "LOE", "3000", "2024-12-14"),
    (16, "Acme", "A-100", "P2", "LOE", None, "2024-12-15"),
    (17, "Dyne", "D-POST", "P1", "LOE", "2200", "2025-01-02"),
    (18, "Dyne", "D-LATE", "P1", "LOE", "9000", "2025-02-01"),
    (19, "Dyne", "D-BAD", "P1", "LOE", "6000", "pending"),
]
CROSSWALK = [
    (1, "A-100", "a1.pdf", None),
    (2, "A-100", "late1.pdf", "late2.pdf"),
    (3, "X-1", None, "x2.pdf"),
    (4, "b-200", "b1.pdf", None),
    (5, "Z-9", "z1.pdf", None),
]
REPORTED_ROW_IDS = [4, 3, 5, 16, 11, 13, 12, 15, 2, 17, 6, 8]


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples. Decimal values may be given as strings or integers."""
    struct = StructType.fromDDL(schema)
    decimal_cols = {
        field.name for field in struct if isinstance(field.dataType, DecimalType)
    }
    typed_rows = (
        {
            name: (
                Decimal(value) if name in decimal_cols and value is not None else value
            )
            for name, value in pairs
        }
        for pairs in (zip(struct.names, row) for row in rows)
    )
    return create_literal_df(spark, typed_rows, struct)


def ledger(spark: SparkSession, rows: Iterable[tuple] = LEDGER) -> DataFrame:
    return create_df(spark, LEDGER_SCHEMA, rows)


def crosswalk(spark: SparkSession, rows: Iterable[tuple] = CROSSWALK) -> DataFrame:
    return create_df(
        spark, "row_id long, invoice_no string, image_1 string, image_2 string", rows
    )


def with_scan_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the same rows and an accumulator that counts scans, incremented each time ``row_id`` 1 is read."""
    scan_count = df.sparkSession.sparkContext.accumulator(0)

    @F.udf("boolean")
    def record_scan(row_id):
        scan_count.add(int(row_id == 1))
        return True

    return df.filter(record_scan.asNondeterministic()("row_id")), scan_count


def values(rows: DataFrame | list[dict], *columns: str) -> list:
    """Return the given columns in row order, as tuples, or as scalars for a single column."""
    records = (
        collect_rows(rows.select(*columns)) if isinstance(rows, DataFrame) else rows
    )
    return [
        (
            row[columns[0]]
            if len(columns) == 1
            else tuple(row[column] for column in columns)
        )
        for row in records
    ]
