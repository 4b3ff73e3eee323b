"""Compute a report's exhibits from aggregates, without building its lines.

Run boundaries depend only on invoice total, vendor and invoice number. Aggregating to one row per vendor and
invoice therefore yields the same sequence numbers while avoiding a line-level sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.operators.crosswalk import attach_images
from ledger_audit.operators.invoices import (
    exclude_prefixes,
    is_material,
    sum_or_zero,
    aggregate_lines_by_invoice,
)
from ledger_audit.operators.joins import broadcast_if_small, look_up, look_up_salted
from ledger_audit.operators.layout import add_exhibit_labels, add_period_columns
from ledger_audit.operators.periods import (
    REPORT_PERIOD_COLUMNS,
    MonthIndex,
    select_period,
)
from ledger_audit.operators.running import (
    Measure,
    RunningSum,
    RunNumber,
    StartsRun,
    with_running_measures,
)
from ledger_audit.rules import STANDARD_RULES, AuditRules, Period
from ledger_audit.schema import MONEY_SUM_TYPE, named
from ledger_audit.workspace import stage


def _has_amounts_expr(df: DataFrame) -> str:
    """Return a SQL predicate for whether a row's ledger has amounts, using ``has_amounts`` for mixed ledgers."""
    return (
        "has_amounts" if "has_amounts" in df.columns else str("gross_amt" in df.columns)
    )


def filter_eligible_lines(lines: DataFrame, rules: AuditRules) -> DataFrame:
    """Drop lines with an excluded invoice prefix.

    In ledgers with amounts, also drop lines with a null invoice number, since they cannot meet the threshold.
    """
    filtered_df = exclude_prefixes(lines, rules.excluded_prefixes)
    return filtered_df.filter(
        f"invoice_no IS NOT NULL OR NOT {_has_amounts_expr(lines)}"
    )


def select_reportable_invoices(
    charges: DataFrame, crosswalk: DataFrame | None, rules: AuditRules, *by: str
) -> DataFrame:
    """Return the reportable invoices with their ``invoice_total``, plus images if a crosswalk is provided.

    Ledgers without amounts have null totals and are exempt from the threshold.
    """
    has_amounts = F.expr(_has_amounts_expr(charges))
    amount, vendor = (
        F.col(name) if name in charges.columns else F.lit(0)
        for name in ("gross_amt", "vendor_name")
    )
    agg_exprs = {"invoice_total": F.when(has_amounts, sum_or_zero(amount))}
    if rules.numbering == "invoices":
        agg_exprs["first_vendor"] = F.min(vendor)
    invoices = charges.groupBy(*by, "invoice_no").agg(*named(agg_exprs))
    invoices = invoices.filter(
        ~has_amounts | is_material("invoice_total", rules.threshold)
    )
    return invoices if crosswalk is None else attach_images(invoices, crosswalk)


def number_groups(
    groups: DataFrame,
    invoices: DataFrame,
    order_by: Sequence[Column],
    by: Sequence[str],
    **measures: Measure,
) -> DataFrame:
    """Number materialized groups of ``line_count`` contiguous report lines and join their invoice columns.

    Ties on invoice total are broken by ``order_by``. ``seq_no`` and ``last_line_no`` refer to a group's last
    line, and ``starts_run`` indicates whether its first line starts an exhibit. ``last_position`` is cumulative
    across all ``by`` groups. Each line with a null invoice number counts as a separate run.
    """
    invoice_no = F.col("invoice_no")
    invoice_sort_cols = (
        ["first_vendor", "invoice_no"] if "first_vendor" in invoices.columns else []
    )
    run_key = F.when(invoice_no.isNotNull(), F.struct(*by, invoice_no))
    numbered_df = with_running_measures(
        look_up_salted(
            groups, invoices, [*by, "invoice_no"], "inner", spread_by=groups.columns
        ),
        [
            *by,
            F.desc("invoice_total"),
            *map(F.asc_nulls_last, invoice_sort_cols),
            *order_by,
        ],
        starts_run=StartsRun(run_key),
        seq_no=RunNumber(run_key),
        further_runs=RunningSum(F.when(invoice_no.isNull(), F.col("line_count") - 1)),
        last_position=RunningSum(F.col("line_count")),
        **measures,
    )
    numbered_df = numbered_df.withColumns(
        {
            "seq_no": F.expr("seq_no + further_runs"),
            "last_line_no": F.col("last_position"),
        }
    )
    if by:
        offsets_df = numbered_df.groupBy(*by).agg(
            F.expr("min(last_position - line_count) AS earlier_lines"),
            F.expr(
                "min(seq_no - if(invoice_no IS NULL, line_count, 1)) AS earlier_runs"
            ),
        )
        rebased_exprs = {
            "seq_no": F.expr("seq_no - earlier_runs"),
            "last_line_no": F.expr("last_position - earlier_lines"),
        }
        numbered_df = look_up(
            numbered_df, broadcast_if_small(offsets_df), by
        ).withColumns(rebased_exprs)
    return numbered_df.drop(
        "further_runs", "first_vendor", "earlier_lines", "earlier_runs"
    )


def number_exhibits(
    lines: DataFrame, crosswalk: DataFrame | None, rules: AuditRules, *by: str
) -> DataFrame:
    """Return one row per ``seq_no`` with ``invoice_no``, ``invoice_total`` and, if a crosswalk is provided, images."""
    totals_df = aggregate_lines_by_invoice(
        filter_eligible_lines(lines, rules), *by, "vendor_name"
    )
    vendor_invoices = stage(
        totals_df.selectExpr(
            *by, "vendor_name", "invoice_no", "total AS gross_amt", "line_count"
        ),
        "bills",
    )
    invoices = select_reportable_invoices(vendor_invoices, crosswalk, rules, *by)
    invoices = invoices.withColumn(
        "invoice_total", F.col("invoice_total").cast(MONEY_SUM_TYPE)
    )
    numbered_df = number_groups(
        vendor_invoices,
        invoices,
        [F.asc_nulls_last("vendor_name"), F.asc("invoice_no")],
        by,
    )
    run_starts_df = numbered_df.withColumnRenamed("starts_run", "is_first").filter(
        "is_first"
    )
    return run_starts_df.drop(
        "gross_amt", "line_count", "last_line_no", "last_position"
    )


def build_period_exhibits(
    lines: DataFrame,
    crosswalk: DataFrame,
    period: Period,
    rules: AuditRules = STANDARD_RULES,
) -> DataFrame:
    """Return the exhibits for a single period's report, each with its ``exhibit_file``."""
    return add_exhibit_labels(
        add_period_columns(
            number_exhibits(select_period(lines, period, rules), crosswalk, rules),
            period,
        )
    )


def build_exhibits_by_period(
    lines: DataFrame,
    crosswalk: DataFrame,
    periods: DataFrame,
    rules: AuditRules = STANDARD_RULES,
) -> DataFrame:
    """Return the exhibits for multiple periods, with each report identified by ``report_id``."""
    period_lines = MonthIndex(lines).lines_by_period(periods, rules)
    return add_exhibit_labels(
        number_exhibits(period_lines, crosswalk, rules, *REPORT_PERIOD_COLUMNS)
    )
