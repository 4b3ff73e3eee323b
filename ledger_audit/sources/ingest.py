"""Ingest source data into published tables, quarantining invalid workbooks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.functions.dates import format_month, month_number
from ledger_audit.operators.columns import with_invoice_date
from ledger_audit.operators.sequencing import order_by_date
from ledger_audit.rules import STANDARD_EXPORT, ExportFormat
from ledger_audit.sources.crosswalk_workbooks import CrosswalkWorkbooks
from ledger_audit.sources.ledger_workbooks import LedgerWorkbooks
from ledger_audit.sources.published import PublishedTable, publish_table
from ledger_audit.sources.workbooks import as_workbooks


class LedgerStore:
    """Incrementally loaded ledger lines, plus a register of the processed workbooks.

    Each load writes its lines first and commits by writing its register entries. Only committed lines are
    visible, so a load that fails midway does not affect readers and is safe to retry. The register is
    compacted because every load reads it; the lines are written once and never moved.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._lines = PublishedTable(spark, f"{path}/lines")
        self._register = PublishedTable(spark, f"{path}/register")

    def load(
        self,
        source: DataFrame | str | Sequence[str],
        export: ExportFormat = STANDARD_EXPORT,
    ) -> None:
        """Load workbooks from a DataFrame, ``.xlsx`` files or directories, skipping any registered ``workbook_id``."""
        self._register.fold(list(self._register.parts))
        registered = self.register() if self._register.version else None
        workbooks = as_workbooks(source, registered)
        if registered is not None:
            workbooks = workbooks.join(registered, "workbook_id", "left_anti")
            if workbooks.isEmpty():
                return
        parsed_workbooks = LedgerWorkbooks(workbooks, export)
        load_id = str(self._finished_loads() + 1)
        self._lines.publish(parsed_workbooks.lines(), load_id)
        self._register.publish(parsed_workbooks.register(), load_id)

    def lines(self) -> DataFrame:
        return self._lines.read(map(str, range(1, self._finished_loads() + 1)))

    def register(self) -> DataFrame:
        """Return the ``workbook_id``, ``file_name``, ``status`` and ``reason`` of every processed workbook."""
        return self._register.read()

    def quarantine(self) -> DataFrame:
        """Return the register entries for rejected workbooks."""
        return self.register().filter(F.col("status") != "ok")

    def _finished_loads(self) -> int:
        return max(map(int, self._register.parts), default=0)


def load_crosswalk(
    source: DataFrame | str | Sequence[str], output_path: str
) -> DataFrame:
    """Build the image lookup table from crosswalk workbooks in a DataFrame, ``.xlsx`` files or directories.

    The table is published to ``{output_path}/lookup`` and returned. Unreadable files are listed in
    ``{output_path}/quarantine``.
    """
    parsed_workbooks = CrosswalkWorkbooks(as_workbooks(source))
    publish_table(parsed_workbooks.rejected(), f"{output_path}/quarantine")
    return publish_table(parsed_workbooks.lookup(), f"{output_path}/lookup")


def store_by_invoice_month(ledger: DataFrame, output_path: str) -> DataFrame:
    """Publish the ledger sorted by date and partitioned by ``inv_month``, and read it back.

    Replaces any previous version. Reports on this copy avoid date parsing, and their ``inv_ts`` filters skip
    files from other periods. The sort can split a month across Spark partitions, so a large month is written
    by many tasks.
    """
    month = F.coalesce(format_month(month_number("inv_ts")), F.lit("undated"))
    sorted_ledger = order_by_date(with_invoice_date(ledger)).withColumn(
        "inv_month", month
    )
    table = PublishedTable(ledger.sparkSession, output_path)
    table.publish_each(sorted_ledger, "inv_month", table.parts, ["date_pos"])
    return table.read()
