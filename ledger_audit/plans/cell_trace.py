"""Cell-level lineage for verifying that an output workbook preserves the ledger's original cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit import schema
from ledger_audit.operators.joins import look_up
from ledger_audit.plans.workbook_reports import WorkbookReport
from ledger_audit.sources.workbook_sink import read_delivered
from ledger_audit.sources.workbooks import TYPED_VALUE, hidden_positions, sheet_rows
from ledger_audit.workspace import stage

# Headers of the columns that the loader parses and returns. All other columns pass through unchanged.
_PARSED_HEADERS = {
    schema.LEDGER_HEADERS[name]
    for name in ("owner", *schema.CHARGE_KEY, "inv_date", "memo")
}


def trace_cells(report: WorkbookReport) -> DataFrame:
    """Return one row per pass-through source cell of each report line, with the corresponding output cell.

    Cell type, value and ``hidden`` are read from the output files, so a missing cell appears as a row with no type.
    """
    columns = report.ledgers.columns
    col_offset = len(schema.SEQUENCE_HEADERS)
    files_df = read_delivered(report.files, report.folder).withColumnRenamed(
        "part", "workbook_id"
    )
    sheets_df = files_df.select(
        "workbook_id", "first_line_no", hidden_positions("file_bytes").alias("hidden")
    )
    output_df = look_up(
        sheet_rows(files_df).filter("sheet_row > 1"),
        stage(sheets_df, "sheets"),
        ["workbook_id"],
    ).selectExpr(
        "first_line_no + sheet_row - 2 AS line_no",
        "hidden",
        "cells AS written",
        "kinds AS written_kinds",
    )
    source_df = report.lines.select("row_id", "line_no").join(
        report.ledgers.aligned_lines(), "row_id"
    )
    passthrough_indices = F.lit(
        [i for i, col in enumerate(columns) if col.title not in _PARSED_HEADERS]
    ).cast("array<int>")
    non_null_indices = F.filter(
        passthrough_indices, lambda i: F.col("cells")[i].isNotNull()
    )
    col_index = F.col("place")
    cells_df = (
        source_df.join(output_df, "line_no", "left")
        .withColumn("place", F.explode(non_null_indices))
        .withColumns(
            {
                "header": F.lit([col.header for col in columns]).cast("array<string>")[
                    col_index
                ],
                "occurrence": F.lit([col.occurrence for col in columns]).cast(
                    "array<int>"
                )[col_index],
                "position": col_index + col_offset + 1,
                "text": F.get("written", col_index + col_offset),
                "letter": F.substring("written_kinds", col_index + col_offset + 1, 1),
            }
        )
    )
    return cells_df.selectExpr(
        "workbook_id",
        "sheet_row",
        "offsets[place] + 1 AS sheet_col",
        "line_no",
        "header",
        "occurrence",
        "position",
        "array_contains(hidden, position) AS hidden",
        *TYPED_VALUE,
    )
