"""Crosswalk workbook source. The first sheet lists invoice numbers, with image names in the following columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.operators.crosswalk import KEY_HEADER, dedupe_crosswalk
from ledger_audit.operators.joins import look_up
from ledger_audit.schema import IMAGE_COLUMNS
from ledger_audit.sources.tables import row_id_in_file
from ledger_audit.sources.workbooks import read_workbook_files, sheet_rows
from ledger_audit.workspace import stage


class CrosswalkWorkbooks:
    """A set of crosswalk workbooks, parsed once and staged for reuse."""

    def __init__(self, workbooks: DataFrame):
        self._workbooks = workbooks
        first_sheets = sheet_rows(workbooks).filter("sheet_no = 1 OR error IS NOT NULL")
        self._rows = stage(
            first_sheets.select("workbook_id", "sheet_row", "cells", "error"),
            "crosswalk-sheets",
        )

    def rejected(self) -> DataFrame:
        """Return the unreadable files, with the error message in ``reason``."""
        error_rows = self._rows.filter("error IS NOT NULL")
        statuses = error_rows.selectExpr(
            "workbook_id", "'unreadable' AS status", "error AS reason"
        )
        return self._workbooks.select("workbook_id", "file_name").join(
            statuses, "workbook_id"
        )

    def entries(self) -> DataFrame:
        """Return all data rows, with a ``row_id`` that sorts by file and then by row.

        The key is the leftmost ``Invoice #`` column, falling back to the first column. The next four columns
        hold the image names.
        """
        key_offset = F.greatest(
            F.array_position("cells", KEY_HEADER).cast("int") - 1, F.lit(0)
        )
        key_offsets = self._rows.filter("sheet_row = 1").select(
            "workbook_id", key_offset.alias("key_offset")
        )
        return look_up(
            self._rows.filter("sheet_row > 1"), key_offsets, ["workbook_id"], "inner"
        ).select(
            row_id_in_file(F.col("workbook_id"), F.col("sheet_row")).alias("row_id"),
            "workbook_id",
            "sheet_row",
            *(
                F.get("cells", F.col("key_offset") + offset).alias(name)
                for offset, name in enumerate(("invoice_no", *IMAGE_COLUMNS))
            ),
        )

    def lookup(self) -> DataFrame:
        """Deduplicate entries by invoice number, keeping the first across all files."""
        return dedupe_crosswalk(self.entries(), "workbook_id", "sheet_row")


def read_crosswalk(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read crosswalk entries from ``.xlsx`` files or directories, for use as report input."""
    return CrosswalkWorkbooks(read_workbook_files(spark, paths)).entries()
