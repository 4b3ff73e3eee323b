"""Build one report from the ledgers of multiple sites, each exported with its own headers and date formats."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledger_audit.functions.dates import month_number
from ledger_audit.operators.columns import warn_of_missing_amounts
from ledger_audit.operators.periods import MonthIndex
from ledger_audit.plans.report import (
    finalize_report,
    build_period_lines,
    prepare_report_source,
)
from ledger_audit.rules import (
    STANDARD_EXPORT,
    STANDARD_RULES,
    AuditRules,
    ExportFormat,
    Period,
)
from ledger_audit.schema import column
from ledger_audit.sources.ledger_workbooks import LedgerWorkbooks
from ledger_audit.sources.published import publish_table
from ledger_audit.sources.workbooks import as_workbooks
from ledger_audit.workspace import stage


class SiteExport(NamedTuple):
    """A site's ledger: a DataFrame of lines with a ``row_id``, a DataFrame of workbooks, or workbook paths."""

    site: str
    source: DataFrame | str | Sequence[str]
    format: ExportFormat = STANDARD_EXPORT

    def is_workbooks(self) -> bool:
        return (
            not isinstance(self.source, DataFrame)
            or "file_bytes" in self.source.columns
        )


def run_multi_site_report(
    exports: Sequence[SiteExport],
    crosswalk: DataFrame,
    output: str,
    year: int,
    months: Sequence[int],
    rules: AuditRules = STANDARD_RULES,
) -> DataFrame:
    """Build one report from all exports, publish it to ``output``, overwriting any previous report, and return it.

    Deduplication, totals and numbering apply across sites. The report also includes each line's ``site`` and
    ``inv_ts``, its date parsed with that site's format. Ties on date and ``row_id`` are broken by the order of
    ``exports``. Rejected workbooks are listed in ``{output}/set_aside/{site}``.
    """
    period = Period.requested(year, months)
    if not exports:
        raise ValueError("there is no export to report on")
    ledgers = [_load_site_lines(export, output) for export in exports]
    if not any("gross_amt" in ledger.columns for ledger in ledgers):
        warn_of_missing_amounts()
    source_id = F.col("row_id")
    interleaved = (
        ledger.withColumns(
            {
                "_own_row_id": source_id,
                "row_id": source_id.cast("decimal(32,0)") * len(ledgers) + site_index,
            }
        )
        for site_index, ledger in enumerate(_align_column_types(ledgers))
    )
    lines = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), interleaved
    )
    if "inv_ts" in lines.columns and rules.period_rule != "strict":
        lines = _stored_span(lines, period, len(ledgers))
    numbered = (
        build_period_lines(lines, crosswalk, period, rules)
        .drop("row_id")
        .withColumnRenamed("_own_row_id", "row_id")
    )
    return publish_table(
        finalize_report(numbered, lines.columns, rules, "site", "inv_ts"), output
    )


def _stored_span(lines: DataFrame, period: Period, site_count: int) -> DataFrame:
    """Materialize the period's span so later passes do not reparse dates. Return all lines if there is no span.

    The interleaved ``row_id`` is derived and does not allow file skipping, so its range is converted to source IDs.
    Dates are filtered by month, since Spark would parse them once for each bound of a range predicate.
    """
    span = MonthIndex(lines).span_months(period)
    if span is None:
        return lines
    if isinstance(lines.schema["_own_row_id"].dataType, NumericType):
        min_id, max_id = (int(row_id) // site_count for row_id in span.row_id_range())
        # Widen the range by one on each side, because fractional IDs were rounded.
        lines = lines.filter(
            F.col("_own_row_id").between(Decimal(min_id - 1), Decimal(max_id + 1))
        )
    in_span = month_number("inv_ts").isin([month.month for month in span.inside])
    return stage(
        lines.filter(in_span | F.col("row_id").isin(span.neighbours())), "site-lines"
    )


def _load_site_lines(export: SiteExport, output: str) -> DataFrame:
    ledger = export.source
    if export.is_workbooks():
        workbooks = LedgerWorkbooks(as_workbooks(export.source), export.format)
        publish_table(workbooks.rejected(), f"{output}/set_aside/{export.site}")
        ledger = workbooks.ledger()
    try:
        lines = prepare_report_source(ledger, AuditRules(export=export.format))
    except ValueError as error:
        raise ValueError(f"site {export.site!r}: {error}") from None
    return lines.withColumnRenamed("site", "site (source)").withColumn(
        "site", F.lit(export.site)
    )


def _align_column_types(ledgers: Sequence[DataFrame]) -> list[DataFrame]:
    """Cast a column to string if its type differs across sites, unless all of its types are numeric."""
    types_by_column: dict[str, set] = {}
    for field in (field for ledger in ledgers for field in ledger.schema):
        data_type = (
            NumericType
            if isinstance(field.dataType, NumericType)
            else type(field.dataType)
        )
        types_by_column.setdefault(field.name.lower(), set()).add(data_type)
    mismatched = {
        name for name, data_types in types_by_column.items() if len(data_types) > 1
    }
    return [
        ledger.withColumns(
            {
                name: column(name).cast("string")
                for name in ledger.columns
                if name.lower() in mismatched
            }
        )
        for ledger in ledgers
    ]
