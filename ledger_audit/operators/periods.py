"""Select the ledger lines of a reporting period.

In date order, a period's *span* runs from its first line to its last, including any unlisted months in between,
plus one neighbouring line on each side. To avoid a global sort, the ledger is aggregated to the first and
last line of each month, and spans are derived from that month index.

Multiple periods are passed as a DataFrame of ``report_id``, ``report_year`` and ``months``.
"""

from __future__ import annotations

import operator
import warnings
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledger_audit.functions.dates import UNDATED_MONTH, month_number, quarter_number
from ledger_audit.operators.columns import with_invoice_date
from ledger_audit.operators.joins import broadcast_if_small, look_up
from ledger_audit.rules import STANDARD_RULES, AuditRules, Period
from ledger_audit.schema import named
from ledger_audit.workspace import checkpoint, create_literal_df

REPORT_PERIOD_COLUMNS = ("report_id", "report_year", "report_month")


class EmptyPeriodWarning(UserWarning):
    """No ledger line is dated in the requested period."""


def _invoice_month_number() -> Column:
    return F.coalesce(month_number("inv_ts"), F.lit(UNDATED_MONTH))


def _month_numbers(period: Period) -> list[int]:
    return sorted({period.year * 12 + month - 1 for month in period.months})


def _timestamp_ntz_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def compute_month_stats(
    lines: DataFrame, *by: str, line_hash: Column | None = None
) -> DataFrame:
    """Aggregate lines by month into the :class:`MonthStats` fields. Checksums require a ``line_hash``."""
    agg_exprs = {
        "line_count": F.count("*"),
        "lowest": F.min("row_id"),
        "highest": F.max("row_id"),
    }
    checksums = {}
    if line_hash is not None:
        agg_exprs["hash"] = F.bit_xor(line_hash)
        ts_struct = F.struct("inv_ts", "line_count", "hash")
        checksums = {
            "checksum": F.bit_xor("hash"),
            "first_checksum": F.min(ts_struct),
            "last_checksum": F.max(ts_struct),
        }
    stats_by_ts = lines.groupBy(*by, "inv_ts").agg(*named(agg_exprs))
    return stats_by_ts.groupBy(*by, _invoice_month_number().alias("month")).agg(
        F.sum("line_count").alias("line_count"),
        F.min("inv_ts").alias("first_ts"),
        F.max("inv_ts").alias("last_ts"),
        F.min(F.struct("inv_ts", "lowest"))["lowest"].alias("first_row_id"),
        F.max(F.struct("inv_ts", "highest"))["highest"].alias("last_row_id"),
        F.array(F.min("lowest"), F.max("highest")).alias("row_id_range"),
        *named(checksums),
    )


class MonthStats(NamedTuple):
    """Statistics for one month: line count, first and last line in date order, and min and max ``row_id``.

    The checksums cover all lines, the lines at ``first_ts`` and the lines at ``last_ts``, respectively.
    """

    month: int
    line_count: int
    first_ts: datetime | None
    last_ts: datetime | None
    first_row_id: int
    last_row_id: int
    row_id_range: list[int]
    checksum: int | None = None
    first_checksum: dict | None = None
    last_checksum: dict | None = None


class SpanMonths(NamedTuple):
    """The months ``inside`` a span and the months of the neighbouring lines ``before`` and ``after`` it, if any."""

    before: list[MonthStats]
    inside: list[MonthStats]
    after: list[MonthStats]

    def neighbours(self) -> list[int]:
        return [month.last_row_id for month in self.before] + [
            month.first_row_id for month in self.after
        ]

    def row_id_range(self) -> tuple[int, int]:
        row_ids = [
            row_id for month in self.inside for row_id in month.row_id_range
        ] + self.neighbours()
        return min(row_ids), max(row_ids)


def _row_id_range_filter(row_ids: Sequence[int]) -> Column:
    """Build a range predicate covering ``row_ids``. Exports are roughly date-ordered, so scans can skip most files."""
    return (
        F.col("row_id").between(min(row_ids), max(row_ids)) if row_ids else F.lit(False)
    )


class MonthIndex:
    """Sorted monthly statistics for a ledger, built in one narrow scan. Four-digit years cap it at 120,001 entries.

    If ``line_hash`` is given, the same scan also computes the :meth:`checksums` for any period.
    """

    def __init__(self, lines: DataFrame, line_hash: Column | None = None):
        self.lines = lines
        self._months = sorted(
            MonthStats(**row)
            for row in compute_month_stats(lines, line_hash=line_hash)
            .toArrow()
            .to_pylist()
        )
        self.line_count = sum(month.line_count for month in self._months)

    def months(self) -> list[Period]:
        """Return the months that contain dated lines, oldest first."""
        month_numbers = [
            month.month for month in self._months if month.month != UNDATED_MONTH
        ]
        return [Period(number // 12, (number % 12 + 1,)) for number in month_numbers]

    def quarters(self) -> dict[str, Period]:
        """Return the quarters that contain dated lines, oldest first, keyed by labels like ``2024 Q4``."""
        return {
            f"{m.year:04d} Q{m.quarter}": Period.of_quarter(m.year, m.quarter)
            for m in self.months()
        }

    def span_months(self, period: Period) -> SpanMonths | None:
        """Return the months that contribute lines to a period's span, or None if no line matches."""
        requested_months = _month_numbers(period)
        indices = [
            index
            for index, month in enumerate(self._months)
            if month.month in requested_months
        ]
        if not indices:
            return None
        start, end = indices[0], indices[-1] + 1
        return SpanMonths(
            self._months[:start][-1:], self._months[start:end], self._months[end:][:1]
        )

    def span(self, period: Period) -> Column | None:
        """Return a period's span filter, built from literals for predicate pushdown, or None if no line matches."""
        months = self.span_months(period)
        if months is None:
            return None
        first_ts = _timestamp_ntz_literal(months.inside[0].first_ts)
        last_ts = _timestamp_ntz_literal(months.inside[-1].last_ts)
        in_date_range = F.col("inv_ts").between(first_ts, last_ts)
        return _row_id_range_filter(months.row_id_range()) & (
            in_date_range | F.col("row_id").isin(months.neighbours())
        )

    def checksums(
        self, period: Period, rules: AuditRules = STANDARD_RULES
    ) -> list[tuple]:
        """Return checksums that change when a line selected by the period is inserted, updated or deleted.

        A neighbouring line's checksum covers all lines with the same timestamp, so changes to those also affect it.
        """
        months = self.span_months(period)
        if months is None:
            return []
        checksums = [(month.line_count, month.checksum) for month in months.inside]
        if rules.period_rule != "strict":
            checksums += [
                (month.last_row_id, month.last_checksum) for month in months.before
            ]
            checksums += [
                (month.first_row_id, month.first_checksum) for month in months.after
            ]
        return checksums

    def _linked_months(self) -> DataFrame:
        """Return each month with the cumulative count of preceding lines and the lines just before and after it."""
        offsets = accumulate((month.line_count for month in self._months), initial=0)
        rows = [
            month._asdict() | {"lines_before": offset}
            for month, offset in zip(self._months, offsets)
        ]
        for prev_row, next_row in pairwise(rows):
            prev_row.update(
                after_month=next_row["month"], after_row_id=next_row["first_row_id"]
            )
            next_row.update(
                before_month=prev_row["month"], before_row_id=prev_row["last_row_id"]
            )
        row_id_type = self.lines.schema["row_id"].dataType.simpleString()
        return create_literal_df(
            self.lines.sparkSession,
            rows,
            "month int, line_count long, lines_before long, first_ts timestamp_ntz, last_ts timestamp_ntz, "
            f"before_month int, before_row_id {row_id_type}, after_month int, after_row_id {row_id_type}",
        )

    def bounds(self, periods: DataFrame) -> DataFrame:
        """Return the span bounds of each period that matches at least one line."""
        return (
            _explode_period_months(periods)
            .join(F.broadcast(self._linked_months()), "month")
            .groupBy(*REPORT_PERIOD_COLUMNS)
            .agg(
                F.sum("line_count").alias("match_count"),
                F.expr("max(lines_before + line_count) - min(lines_before)").alias(
                    "inside_count"
                ),
                F.min("month").alias("first_month"),
                F.max("month").alias("last_month"),
                *(
                    F.min_by(name, "month").alias(name)
                    for name in ("first_ts", "before_month", "before_row_id")
                ),
                *(
                    F.max_by(name, "month").alias(name)
                    for name in ("last_ts", "after_month", "after_row_id")
                ),
            )
        )

    def lines_by_period(
        self, periods: DataFrame, rules: AuditRules = STANDARD_RULES
    ) -> DataFrame:
        """Select the lines of all periods in one scan, adding ``report_id``, ``report_year`` and ``report_month``.

        A line appears once for each period that selects it.
        """
        coverage = broadcast_if_small(self._coverage(periods, rules))
        coverage_keys = set(coverage.select("_month", "_only_row").distinct().collect())
        full_month_bounds = [
            row_id
            for month in self._months
            if (month.month, None) in coverage_keys
            for row_id in month.row_id_range
        ]
        candidates = self.lines.filter(
            _row_id_range_filter(
                full_month_bounds
                + [row_id for _, row_id in coverage_keys if row_id is not None]
            )
        )
        join_conditions = [
            _invoice_month_number() == F.col("_month"),
            F.expr("_only_row IS NULL OR _only_row = row_id"),
        ]
        return candidates.join(coverage, join_conditions).drop("_month", "_only_row")

    def _coverage(self, periods: DataFrame, rules: AuditRules) -> DataFrame:
        """Explode periods into the months they cover, so lines can be equi-joined on month.

        A neighbouring line is represented by its month, with ``_only_row`` set to its ``row_id``.
        """
        null_only_row = f"CAST(NULL AS {self.lines.schema['row_id'].dataType.simpleString()}) AS _only_row"
        if rules.period_rule == "strict":
            return _explode_period_months(periods).selectExpr(
                *REPORT_PERIOD_COLUMNS, "month AS _month", null_only_row
            )
        return self.bounds(periods).selectExpr(
            *REPORT_PERIOD_COLUMNS,
            f"""inline(concat(
                transform(sequence(first_month, last_month), month -> (month AS _month, {null_only_row})),
                array((before_month AS _month, before_row_id AS _only_row)),
                array((after_month AS _month, after_row_id AS _only_row))))""",
        )


def _explode_period_months(periods: DataFrame) -> DataFrame:
    """Explode each period into one row per distinct ``month`` number."""
    month_numbers = F.expr(
        "transform(array_distinct(months), month -> report_year * 12 + month - 1)"
    )
    return periods.withColumns(
        {"report_month": F.col("months")[0], "month": F.explode(month_numbers)}
    )


def periods_frame(spark: SparkSession, periods: Mapping[str, Period]) -> DataFrame:
    """Convert named periods to the DataFrame that :class:`MonthIndex` expects."""
    rows = (
        {"report_id": name, "report_year": p.year, "months": p.months}
        for name, p in periods.items()
    )
    return create_literal_df(
        spark, rows, "report_id string, report_year int, months array<int>"
    )


def compute_period_bounds(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute each period's span bounds and selected line count. A period with no match selects all lines."""
    month_index = MonthIndex(lines)
    neighbour_count = F.expr(
        "int(before_row_id IS NOT NULL) + int(after_row_id IS NOT NULL)"
    )
    return periods.join(month_index.bounds(periods), "report_id", "left").select(
        "report_id",
        F.coalesce("match_count", F.lit(0)).alias("match_count"),
        "first_ts",
        "last_ts",
        "before_row_id",
        "after_row_id",
        F.coalesce(
            F.col("inside_count") + neighbour_count, F.lit(month_index.line_count)
        ).alias("selected_count"),
    )


def filter_period(lines: DataFrame, period: Period) -> DataFrame:
    """Keep the lines dated in the period's months. On a stored ``inv_ts`` the ranges are pushed down to the scan."""
    invoice_ts = F.col("inv_ts")
    month_starts = [
        _timestamp_ntz_literal(datetime(period.year, month, 1))
        for month in sorted(set(period.months))
    ]
    predicates = [
        (invoice_ts >= start) & (invoice_ts < start + F.expr("INTERVAL 1 MONTH"))
        for start in month_starts
    ]
    return lines.filter(reduce(operator.or_, predicates))


def period_span(lines: DataFrame, period: Period) -> DataFrame:
    """Return the period's span, including both neighbouring lines. Empty if no line is dated in the period."""
    span_filter = MonthIndex(lines).span(period)
    return lines.filter(F.lit(False) if span_filter is None else span_filter)


def handle_empty_period(
    lines: DataFrame, period: Period, on_empty: str = STANDARD_RULES.on_empty
) -> DataFrame:
    """Apply the ``on_empty`` policy: raise an error, or warn and return either all lines or none."""
    message = f"no ledger line is dated in {period.year}, months {list(period.months)}"
    if on_empty == "error":
        raise ValueError(message)
    keep_all = on_empty == "all"
    outcome = "reporting the whole ledger" if keep_all else "the report is empty"
    warnings.warn(f"{message}; {outcome}", EmptyPeriodWarning, stacklevel=2)
    return lines.filter(F.lit(keep_all))


def select_period(
    lines: DataFrame, period: Period, rules: AuditRules = STANDARD_RULES
) -> DataFrame:
    """Select the input lines for one report. A ledger without a date column is returned unfiltered."""
    if "inv_ts" not in lines.columns:
        return lines
    if rules.period_rule == "strict":
        period_lines = filter_period(lines, period)
        return (
            handle_empty_period(lines, period, rules.on_empty)
            if period_lines.isEmpty()
            else period_lines
        )
    span_filter = MonthIndex(lines).span(period)
    return (
        handle_empty_period(lines, period, rules.on_empty)
        if span_filter is None
        else lines.filter(span_filter)
    )


def compute_spans_by_ledger(
    lines: DataFrame, period: Period, ledger_id_col: str
) -> DataFrame:
    """Compute the period's span for each ledger. ``first_month`` is null where no line matches."""
    month = F.col("month")
    matched_month = F.when(month.isin(_month_numbers(period)), month)
    window = Window.partitionBy(ledger_id_col)
    month_stats = compute_month_stats(lines, ledger_id_col).withColumns(
        {
            "first_month": F.min(matched_month).over(window),
            "last_month": F.max(matched_month).over(window),
        }
    )
    return checkpoint(
        month_stats.groupBy(ledger_id_col, "first_month", "last_month").agg(
            F.max_by("last_row_id", F.when(month < F.col("first_month"), month)).alias(
                "before_row_id"
            ),
            F.min_by("first_row_id", F.when(month > F.col("last_month"), month)).alias(
                "after_row_id"
            ),
        )
    )


def select_spans(
    lines: DataFrame,
    spans: DataFrame,
    period: Period,
    rules: AuditRules = STANDARD_RULES,
) -> DataFrame:
    """Filter each ledger like :func:`select_period`, using ``spans`` from :func:`compute_spans_by_ledger`."""
    ledger_id_col, *span_cols = spans.columns
    is_unmatched = F.col("first_month").isNull()
    if rules.on_empty == "error" and not spans.filter(is_unmatched).isEmpty():
        raise ValueError(
            f"some ledgers have no line dated in {period.year}, months {list(period.months)}"
        )
    if rules.period_rule == "strict":
        is_selected = _invoice_month_number().isin(_month_numbers(period))
    else:
        in_month_range = _invoice_month_number().between(
            F.col("first_month"), F.col("last_month")
        )
        is_selected = in_month_range | F.expr("row_id IN (before_row_id, after_row_id)")
    predicate = F.when(is_unmatched, rules.on_empty == "all").otherwise(is_selected)
    return look_up(lines, spans, [ledger_id_col]).filter(predicate).drop(*span_cols)


def with_quarter(ledger: DataFrame) -> DataFrame:
    """Add ``inv_ts`` and ``quarter``, the line's calendar quarter number (null if undated)."""
    return with_invoice_date(ledger).withColumn("quarter", quarter_number("inv_ts"))


def select_dated_with_quarter(ledger: DataFrame) -> DataFrame:
    """Apply :func:`with_quarter` and drop undated lines."""
    return with_quarter(ledger).filter(F.col("inv_ts").isNotNull())
