"""Normalize a ledger's column names and types to the schema that the other operators expect."""

from __future__ import annotations

import warnings
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType, TimestampType

from ledger_audit.functions.dates import parse_invoice_date, utc_clock
from ledger_audit.rules import STANDARD_EXPORT, ExportFormat
from ledger_audit.schema import CHARGE_KEY, COLUMN_OF_HEADER, column


class NoAmountsWarning(UserWarning):
    """No export has an amount column, most likely because its header was not recognized."""


def warn_of_missing_amounts() -> None:
    warnings.warn(
        "no export has an amount column; give its header an alias",
        NoAmountsWarning,
        stacklevel=3,
    )


@dataclass(frozen=True)
class LedgerSchema:
    """Describes which optional columns a ledger has. Sort and deduplication keys omit any missing columns."""

    charge_key: tuple[str, ...]
    has_dates: bool

    @property
    def has_amounts(self) -> bool:
        return "gross_amt" in self.charge_key

    def date_order(self) -> list[Column]:
        """Return sort keys: invoice date (nulls last), then position in the export."""
        return [
            F.asc_nulls_last(name)
            for name in (("inv_ts", "row_id") if self.has_dates else ("row_id",))
        ]

    def line_order(self) -> list[Column]:
        """Return sort keys: vendor, invoice, well, category, amount (descending), then :meth:`date_order`."""
        keys = [
            (F.desc_nulls_last if name == "gross_amt" else F.asc_nulls_last)(name)
            for name in self.charge_key
        ]
        return keys + self.date_order()

    def report_order(self, *extra_sort_cols: str) -> list[Column]:
        """Return sort keys: signed invoice total (descending), the given columns, then :meth:`line_order`."""
        total_order = [F.desc_nulls_last("invoice_total")] if self.has_amounts else []
        return (
            total_order
            + [F.asc_nulls_last(name) for name in extra_sort_cols]
            + self.line_order()
        )


def adapt_schema(lines: DataFrame) -> LedgerSchema:
    """Infer a ledger's keys from its columns. Only the invoice number is required."""
    names = lines.columns
    if "invoice_no" not in names:
        raise ValueError(
            f"the ledger has no invoice column ('Txn Invoice No' or 'invoice_no') among {names}"
        )
    return LedgerSchema(
        tuple(name for name in CHARGE_KEY if name in names), "inv_ts" in names
    )


def normalize_columns(
    ledger: DataFrame, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename export headers to standard column names by exact match, preserving column order.

    ``aliases`` maps additional headers to column names, such as ``{"Supplier": "vendor_name"}``.
    """
    header_map = COLUMN_OF_HEADER | dict(aliases or {})
    names = [header_map.get(header, header) for header in ledger.columns]
    duplicates = [
        name
        for name, count in Counter(name.lower() for name in names).items()
        if count > 1
    ]
    if duplicates:
        raise ValueError(f"several ledger columns would be called {duplicates}")
    return ledger if names == ledger.columns else ledger.toDF(*names)


def as_timestamp_ntz(df: DataFrame, name: str, formats: Sequence[str] = ()) -> Column:
    """Convert a date column of any type to ``timestamp_ntz``. Unparseable values become null."""
    data_type = df.schema[name].dataType
    if isinstance(data_type, TimestampType):
        return utc_clock(column(name))
    if isinstance(data_type, TimestampNTZType | DateType):
        return column(name).cast("timestamp_ntz")
    return parse_invoice_date(column(name).cast("string"), formats)


def with_invoice_date(ledger: DataFrame, formats: Sequence[str] = ()) -> DataFrame:
    """Add ``inv_ts``, the parsed invoice date, unless it already exists or the ledger has no ``inv_date`` column."""
    if "inv_ts" in ledger.columns or "inv_date" not in ledger.columns:
        return ledger
    return ledger.withColumn("inv_ts", as_timestamp_ntz(ledger, "inv_date", formats))


def prepare_ledger(
    ledger: DataFrame, export_format: ExportFormat = STANDARD_EXPORT
) -> DataFrame:
    """Validate a ledger, normalize column names, cast amounts to decimal and parse dates. Triggers no Spark job."""
    lines = normalize_columns(ledger, export_format.aliases)
    ledger_schema = adapt_schema(lines)
    if "row_id" not in lines.columns:
        raise ValueError(
            "the ledger needs a unique 'row_id' that gives each line's position in the export"
        )
    if ledger_schema.has_amounts and not isinstance(
        lines.schema["gross_amt"].dataType, DecimalType
    ):
        lines = lines.withColumn(
            "gross_amt", F.col("gross_amt").try_cast("decimal(24,6)")
        )
    return with_invoice_date(lines, export_format.date_formats)


def strip_timezones(df: DataFrame) -> DataFrame:
    """Convert timezone-aware timestamps to naive UTC, since spreadsheets do not support time zones."""
    timestamp_cols = [
        field.name for field in df.schema if isinstance(field.dataType, TimestampType)
    ]
    return df.withColumns({name: utc_clock(column(name)) for name in timestamp_cols})
