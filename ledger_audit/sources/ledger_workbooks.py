"""Ledger workbook source: detect each file's ledger sheet and header row, and parse its lines into typed columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit import schema
from ledger_audit.functions.dates import parse_invoice_date
from ledger_audit.functions.text import parse_number
from ledger_audit.operators.joins import look_up
from ledger_audit.operators.layout import DERIVED_COLUMNS, RESERVED_COLUMNS
from ledger_audit.rules import STANDARD_EXPORT, ExportFormat
from ledger_audit.sources.tables import row_id_in_file
from ledger_audit.sources.workbooks import (
    detect_header,
    read_workbook_files,
    select_sheet,
    sheet_rows,
)
from ledger_audit.workspace import stage

# Headers that the report rules depend on. A workbook is rejected only if the first one is missing.
REQUIRED_HEADERS = (
    "Txn Invoice No",
    "Txn Inv Date",
    "Txn Gross Amt",
    "Property",
    "Billing Cat",
)

_SPARK_TYPE_BY_CELL_KIND = {"n": "double", "d": "timestamp_ntz", "b": "boolean"}
_POSITION_COLUMNS = ("row_id", "workbook_id", "sheet_row")


class SheetColumn(NamedTuple):
    """A column in one or more workbooks. ``occurrence`` is its 1-based index among duplicate headers in a sheet."""

    header: str
    occurrence: int
    hidden: bool

    @property
    def title(self) -> str:
        return (
            self.header
            if self.occurrence == 1
            else f"{self.header}.{self.occurrence - 1}"
        )


def ledger_layouts(
    rows: DataFrame, export: ExportFormat = STANDARD_EXPORT
) -> DataFrame:
    """Return one row per workbook with its ledger sheet, header row, missing required headers and a ``status``
    of ``ok``, ``no_invoice_column`` or ``unreadable``. See :func:`with_headers` for column naming.
    """
    header_map = {
        header: schema.LEDGER_HEADERS[name]
        for header, name in export.column_of_header.items()
    }
    aliases = F.create_map(
        *(
            F.lit(text)
            for pair in header_map.items()
            if pair[0] != pair[1]
            for text in pair
        )
    )
    cells = F.col("header_cells")
    status = (
        F.when(F.col("error").isNotNull(), "unreadable")
        .when(F.array_position(cells, REQUIRED_HEADERS[0]) > 0, "ok")
        .otherwise("no_invoice_column")
    )
    missing = F.array_join(F.array_except(F.lit(list(REQUIRED_HEADERS)), cells), ",")
    sheets = select_sheet(detect_header(rows, header_map))
    sheets = sheets.withColumn(
        "header_cells", F.transform(cells, lambda cell: F.coalesce(aliases[cell], cell))
    )
    return with_headers(
        sheets.withColumns({"status": status, "missing_headers": missing}),
        "size(header_cells)",
    )


def with_headers(layouts: DataFrame, width_expr: str) -> DataFrame:
    """Assign names to the first ``width_expr`` columns of each sheet.

    ``columns`` holds each column's ``header`` and ``occurrence``; a missing header becomes ``Unnamed: {offset}``.
    In ``headers``, the leftmost ``X`` keeps its name and duplicates become ``X.1``, ``X.2`` and so on.
    """
    padded = f"concat(header_cells, array_repeat(string(NULL), {width_expr} - size(header_cells)))"
    names = F.expr(
        f"transform({padded}, (cell, offset) -> coalesce(cell, 'Unnamed: ' || offset))"
    )
    occurrence = "offset + 1 - size(array_remove(slice(headers, 1, offset), header))"
    columns = F.expr(
        f"transform(headers, (header, offset) -> (header AS header, {occurrence} AS occurrence))"
    )
    titles = F.expr(
        "transform(columns, own -> own.header || if(own.occurrence > 1, '.' || (own.occurrence - 1), ''))"
    )
    return (
        layouts.withColumn("headers", names)
        .withColumn("columns", columns)
        .withColumn("headers", titles)
    )


def has_column(name: str) -> Column:
    """Check whether a layout's ``headers`` include the given ledger column."""
    return F.array_contains("headers", schema.LEDGER_HEADERS[name])


class LedgerWorkbooks:
    """A set of ledger workbooks, parsed once and staged for reuse."""

    def __init__(self, workbooks: DataFrame, export: ExportFormat = STANDARD_EXPORT):
        self._workbooks, self._export = workbooks, export
        self._rows = stage(sheet_rows(workbooks), "ledger-sheets")
        self.layouts = stage(ledger_layouts(self._rows, export), "ledger-layouts")
        self.accepted = self.layouts.filter(F.col("status") == "ok")

    def register(self) -> DataFrame:
        """Return every workbook with its ``status`` and, if it was rejected, the ``reason``."""
        header_error = F.format_string(
            "sheet '%s' has no '%s' header", "sheet_name", F.lit(REQUIRED_HEADERS[0])
        )
        reason = F.when(F.col("status") != "ok", F.coalesce("error", header_error))
        statuses = self.layouts.select("workbook_id", "status", reason.alias("reason"))
        return self._workbooks.select("workbook_id", "file_name").join(
            statuses, "workbook_id"
        )

    def rejected(self) -> DataFrame:
        return self.register().filter(F.col("status") != "ok")

    @cached_property
    def sheets(self) -> DataFrame:
        """The accepted layouts, each padded to its widest data row, with :func:`with_report_columns` applied."""
        data_rows = self._below_headers(
            self.accepted.select("workbook_id", "sheet_no", "header_row")
        )
        widths = data_rows.groupBy("workbook_id").agg(
            F.max(F.length("kinds")).alias("width")
        )
        padded = with_headers(
            self.accepted.join(widths, "workbook_id", "left"),
            "greatest(width, size(header_cells))",
        )
        return stage(with_report_columns(padded), "ledger-layouts")

    @cached_property
    def columns(self) -> list[SheetColumn]:
        """The union of all sheets' columns, in order of first appearance.

        A column is hidden only if it is hidden in every sheet that contains it.
        """
        sheet_columns = self.sheets.selectExpr(
            "workbook_id", "hidden", "posexplode(columns) AS (offset, own)"
        )
        merged_columns = sheet_columns.groupBy("own.header", "own.occurrence").agg(
            F.expr(f"bool_and(hidden[offset + {len(schema.SEQUENCE_HEADERS)}])"),
            F.expr("min((workbook_id, offset))"),
        )
        return [
            SheetColumn(*row[:-1])
            for row in sorted(merged_columns.collect(), key=lambda row: row[-1])
        ]

    def lines(self, *extra_cols: Column | str) -> DataFrame:
        """Return the data rows of the accepted workbooks, with every ledger column and ``inv_ts``.

        Columns missing from a file are null. Cells with unmapped headers, and cells that cannot be cast to their
        column's type, are preserved in ``other_cells``. ``extra_cols`` may reference the raw ``cells`` and
        ``kinds`` and the file's ``headers``.
        """
        known_headers = F.lit(list(schema.LEDGER_HEADERS.values()))
        offsets = F.transform(
            known_headers,
            lambda header: F.array_position("headers", header).cast("int") - 1,
        )
        sheets = self.accepted.select(
            "workbook_id", "sheet_no", "header_row", "headers", offsets.alias("offsets")
        )
        typed = self._below_headers(sheets).withColumns(
            {
                name: self._typed(F.expr(f"get(cells, offsets[{index}])"), data_type)
                for index, (name, data_type, _) in enumerate(schema.LEDGER_COLUMNS)
            }
        )
        inv_ts = self._typed(F.col("inv_date"), "timestamp_ntz").alias("inv_ts")
        return typed.select(
            *_POSITION_COLUMNS,
            *schema.LEDGER_HEADERS,
            inv_ts,
            _unmapped_cells().alias("other_cells"),
            *extra_cols,
        )

    def aligned_lines(self) -> DataFrame:
        """Return each line's raw ``cells`` and ``kinds``, reordered to match :attr:`columns`.

        ``offsets`` holds each cell's column index in its source sheet, or -1 if the sheet has no such column.
        """
        target_keys = F.lit(
            [f"{column.occurrence} {column.header}" for column in self.columns]
        ).cast("array<string>")
        keyed = self.sheets.withColumn(
            "keys",
            F.expr("transform(columns, own -> own.occurrence || ' ' || own.header)"),
        )
        offsets = F.transform(
            target_keys, lambda key: F.array_position("keys", key).cast("int") - 1
        ).alias("offsets")
        return self._below_headers(
            keyed.select("workbook_id", "sheet_no", "header_row", offsets)
        ).selectExpr(
            *_POSITION_COLUMNS,
            "offsets",
            "transform(offsets, offset -> get(cells, offset)) AS cells",
            """array_join(transform(offsets, offset -> if(offset BETWEEN 0 AND size(cells) - 1,
                                                          substring(kinds, offset + 1, 1), ' ')), '') AS kinds""",
        )

    def ledger(self, column_types: Mapping[str, str] | None = None) -> DataFrame:
        """Return all lines as one flat DataFrame with all :attr:`columns`, for use as report input.

        The type of an unknown column is inferred if it holds only numbers, only dates or only booleans, unless
        ``column_types`` specifies one for its header. If any cell fails to cast, the column's raw text is
        preserved in an adjacent ``{header} (text)`` column.
        """
        lines, typed_cols = self.aligned_lines(), {}
        known_cols = {
            header: (name, data_type)
            for name, data_type, header in schema.LEDGER_COLUMNS
        }
        review_cols = {header: name for name, header in schema.REVIEW_HEADERS.items()}
        inferred = _infer_column_types(lines)
        for index, column in enumerate(self.columns):
            text = F.col("cells")[index]
            if column.title in known_cols:
                typed_cols[index] = self._typed(text, known_cols[column.title][1])
            else:
                typed_cols[index] = text.try_cast(
                    (column_types or {}).get(column.title)
                    or inferred.get(index, "string")
                )
        cast_error_indexes = _find_columns_with_cast_errors(lines, typed_cols)

        output_cols = {}
        reserved = [
            *_POSITION_COLUMNS,
            "inv_ts",
            *RESERVED_COLUMNS,
            *schema.LEDGER_HEADERS,
            *schema.REVIEW_HEADERS,
        ]
        for index, column in enumerate(self.columns):
            name = (
                known_cols[column.title][0]
                if column.title in known_cols
                else review_cols.get(column.title)
            )
            output_cols[
                name or _make_unique_name(column.title, [*reserved, *output_cols])
            ] = typed_cols[index]
            if index in cast_error_indexes:
                output_cols[
                    _make_unique_name(
                        f"{column.title} (text)", [*reserved, *output_cols]
                    )
                ] = F.col("cells")[index]
        if "inv_date" in output_cols:
            output_cols["inv_ts"] = self._typed(
                output_cols["inv_date"], "timestamp_ntz"
            )
        return lines.select(*_POSITION_COLUMNS, *schema.named(output_cols))

    def _below_headers(self, sheets: DataFrame) -> DataFrame:
        data_rows = look_up(
            self._rows, sheets, ["workbook_id", "sheet_no"], "inner"
        ).filter("sheet_row > header_row")
        return data_rows.withColumn(
            "row_id", row_id_in_file(F.col("workbook_id"), F.col("sheet_row"))
        )

    def _typed(self, text: Column, data_type: str) -> Column:
        if data_type == "timestamp_ntz":
            return parse_invoice_date(text, self._export.date_formats)
        return text if data_type == "string" else parse_number(text, data_type)


def _unmapped_cells() -> Column:
    mapped = ", ".join(
        f"if({name} IS NULL, -1, offsets[{index}])"
        for index, name in enumerate(schema.LEDGER_HEADERS)
    )
    non_null = "transform(cells, (cell, offset) -> if(cell IS NULL, -1, offset))"
    return F.expr(
        f"""transform(array_except({non_null}, array(-1, {mapped})), offset -> (
            offset + 1 AS sheet_col, coalesce(get(headers, offset), 'Unnamed: ' || offset) AS header,
            cells[offset] AS value, substring(kinds, offset + 1, 1) AS kind))"""
    )


def _infer_column_types(lines: DataFrame) -> dict[int, str]:
    """Map column index to Spark type for columns whose cells are all numbers, all dates or all booleans."""
    cell_kinds = (
        lines.select("kinds")
        .distinct()
        .selectExpr("posexplode(split(kinds, '')) AS (place, kind)")
    )
    col_kinds = (
        cell_kinds.filter("kind != ' '")
        .groupBy("place")
        .agg(F.concat_ws("", F.collect_set("kind")))
    )
    return {
        index: _SPARK_TYPE_BY_CELL_KIND[kind]
        for index, kind in col_kinds.collect()
        if kind in _SPARK_TYPE_BY_CELL_KIND
    }


def _find_columns_with_cast_errors(
    lines: DataFrame, typed_cols: Mapping[int, Column]
) -> set[int]:
    errors = (
        F.when(F.col("cells")[index].isNotNull() & value.isNull(), index)
        for index, value in typed_cols.items()
    )
    return {
        index
        for (index,) in lines.select(F.explode(F.array_compact(F.array(*errors))))
        .distinct()
        .collect()
    }


def _make_unique_name(name: str, existing_names: Iterable[str]) -> str:
    """Add a suffix to ``name`` until it is unique. The check is case-insensitive, like Spark column names."""
    lowercase_names = {existing.lower() for existing in existing_names}
    while name.lower() in lowercase_names:
        name += " (source)"
    return name


def read_ledger(
    spark: SparkSession,
    paths: str | Sequence[str],
    column_types: Mapping[str, str] | None = None,
    export: ExportFormat = STANDARD_EXPORT,
) -> DataFrame:
    """Read a ledger from ``.xlsx`` files or directories. See :meth:`LedgerWorkbooks.ledger`."""
    return LedgerWorkbooks(read_workbook_files(spark, paths), export).ledger(
        column_types
    )


def _added_columns() -> Column:
    """Return the names of the columns that a layout's report appends after the source columns."""
    omitted = F.when(
        ~has_column("gross_amt"), F.lit(list(schema.AMOUNT_HEADERS))
    ).otherwise(F.array())
    supplied = F.when(
        has_column("entity_tax_paid"), F.lit(["entity_tax_paid"])
    ).otherwise(F.array())
    return F.array_except(
        F.lit([*DERIVED_COLUMNS, *schema.REVIEW_HEADERS]), F.concat(omitted, supplied)
    )


def with_report_columns(layouts: DataFrame) -> DataFrame:
    """Add ``report_columns``, the column names of each workbook's report, and their ``hidden`` flags."""
    headers = F.col("headers")
    leading_cols = list(schema.SEQUENCE_HEADERS)

    def get_position(name: str) -> Column:
        return F.nullif(
            F.array_position(headers, schema.LEDGER_HEADERS[name]), F.lit(0)
        )

    spans = [
        F.when(start.isNotNull(), F.array(F.least(start, end), F.greatest(start, end)))
        for start, end in (map(get_position, bounds) for bounds in schema.HIDDEN_RANGES)
    ]
    spans.append(
        F.when(
            has_column("gross_amt"),
            F.array(get_position(schema.HIDDEN_BETWEEN[0]) + 1, F.size(headers)),
        )
    )
    names = F.concat(F.lit(leading_cols), headers, _added_columns())

    def mark_hidden(flags: Column, span: Column) -> Column:
        return F.transform(
            flags,
            lambda flag, index: flag
            | (index + 1 - len(leading_cols)).between(span[0], span[1]),
        )

    valid_spans = F.filter(F.array(*spans), lambda span: span[0].isNotNull())
    hidden = F.aggregate(
        valid_spans, F.array_repeat(F.lit(False), F.size("report_columns")), mark_hidden
    )
    return layouts.withColumn("report_columns", names).withColumn("hidden", hidden)
