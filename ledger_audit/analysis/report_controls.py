"""Report controls: reconciliation to the ledger, overlap between reports and changes between runs.

``lines`` is a ledger with parsed dates, and ``periods`` a DataFrame of periods. Only the controls that return
sequence numbers require a sort; the others work on aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.functions.text import has_prefix
from ledger_audit.operators.invoices import (
    date_sort_key,
    dedupe_charges,
    exclude_prefixes,
    filter_material,
    is_material,
    sum_or_zero,
)
from ledger_audit.operators.joins import broadcast_if_small, look_up
from ledger_audit.operators.periods import MonthIndex, select_period
from ledger_audit.plans.exhibits import number_exhibits
from ledger_audit.plans.report import report_lines
from ledger_audit.rules import STANDARD_RULES, AuditRules, Period
from ledger_audit.schema import CHARGE_KEY, MONEY_SUM_TYPE
from ledger_audit.workspace import checkpoint


def reconcile(
    lines: DataFrame, periods: DataFrame, rules: AuditRules = STANDARD_RULES
) -> DataFrame:
    """Break down the ledger's lines, invoices and gross amount by outcome (``fate``) for each report.

    Figures outside a report's span are derived by subtracting from the ledger totals, which avoids replicating
    the ledger per report. An invoice counts as outside unless all its lines fall within the span.
    """
    ledger_invoice_totals = checkpoint(
        lines.groupBy("invoice_no").agg(
            F.count("*").alias("all_lines"), sum_or_zero("gross_amt").alias("all_gross")
        )
    )
    ledger_line_count, ledger_invoice_count, ledger_gross = ledger_invoice_totals.agg(
        sum_or_zero("all_lines"), F.count("invoice_no"), sum_or_zero("all_gross")
    ).first()
    report_invoice_totals = (
        dedupe_charges(MonthIndex(lines).lines_by_period(periods, rules), "report_id")
        .groupBy("report_id", "invoice_no")
        .agg(
            F.sum("line_count").alias("lines"),
            F.count("*").alias("charges"),
            sum_or_zero("gross_amt").alias("total"),
            sum_or_zero(
                (F.col("gross_amt") * F.col("line_count")).cast(MONEY_SUM_TYPE)
            ).alias("gross"),
        )
    )
    drop_reason = (
        F.when(F.col("invoice_no").isNull(), "no_invoice_no")
        .when(~is_material("total", rules.threshold), "below_threshold")
        .when(
            has_prefix(F.col("invoice_no"), rules.excluded_prefixes), "excluded_prefix"
        )
    )
    classified_invoices = look_up(
        report_invoice_totals, ledger_invoice_totals, ["invoice_no"]
    ).withColumns(
        {
            "dropped_as": drop_reason,
            "numbered": F.col("invoice_no").isNotNull().cast("int"),
        }
    )
    # A selected invoice is dropped entirely or split into first and duplicate lines; both reduce outside_span.
    contributions = classified_invoices.selectExpr(
        "report_id",
        """stack(4,
            dropped_as, lines, numbered, gross,
            if(dropped_as IS NULL, 'reported_first', NULL), charges, 1, CAST(total AS decimal(38,2)),
            if(dropped_as IS NULL, 'reported_repeat', NULL), lines - charges, int(lines > charges), gross - total,
            'outside_span', -lines, -numbered * int(lines = all_lines), -gross
        ) AS (fate, lines, invoices, gross)""",
    )

    def sum_contributions(col_name: str, ledger_total: object) -> Column:
        return F.sum(col_name) + F.when(
            F.col("fate") == "outside_span", ledger_total
        ).otherwise(0)

    outcome_totals = (
        contributions.filter("fate IS NOT NULL")
        .groupBy("report_id", "fate")
        .agg(
            sum_contributions("lines", ledger_line_count).alias("line_count"),
            sum_contributions("invoices", ledger_invoice_count).alias("invoice_count"),
            sum_contributions("gross", ledger_gross)
            .cast(MONEY_SUM_TYPE)
            .alias("gross_sum"),
        )
    )
    return outcome_totals.filter("line_count > 0")


def find_out_of_period_lines(
    lines: DataFrame, periods: DataFrame, rules: AuditRules = STANDARD_RULES
) -> DataFrame:
    """Return report lines not dated in a requested month, with the number of other reports that include them."""
    month_index = MonthIndex(lines)
    reported_lines = report_lines(
        month_index.lines_by_period(periods, rules), None, rules, "report_id"
    )
    bounds = periods.join(month_index.bounds(periods), "report_id").select(
        "report_id", "months", "first_ts", "last_ts"
    )
    reason = F.expr("""CASE WHEN inv_ts IS NULL THEN 'undated'
                WHEN inv_ts < first_ts THEN 'before'
                WHEN inv_ts > last_ts THEN 'after'
                WHEN NOT array_contains(months, month(inv_ts)) THEN 'gap_month' END""")
    classified_lines = look_up(
        reported_lines, broadcast_if_small(bounds), ["report_id"]
    ).withColumn("reason", reason)
    out_of_period_lines = classified_lines.filter("reason IS NOT NULL")
    overlap_counts = reported_lines.groupBy("row_id").agg(
        (F.count("*") - 1).alias("other_reports")
    )
    return out_of_period_lines.join(overlap_counts, "row_id").select(
        "report_id",
        "row_id",
        "invoice_no",
        "seq_no",
        "inv_ts",
        "reason",
        "first_amt",
        "other_reports",
    )


def build_spend_rollup(
    lines: DataFrame, periods: DataFrame, rules: AuditRules = STANDARD_RULES
) -> DataFrame:
    """Roll up each report's spend by cost type and category (``depth`` 2), by type (1) and overall (0).

    Lines are counted under their own type. A charge's amount is counted once, under the type of its first line.
    """
    invoice_key = ["report_id", "invoice_no"]
    category_cols = ["billing_cat_type", "billing_cat"]
    selected_lines = exclude_prefixes(
        MonthIndex(lines).lines_by_period(periods, rules), rules.excluded_prefixes
    )
    invoice_lines = selected_lines.filter("invoice_no IS NOT NULL")
    charges_by_type = checkpoint(
        dedupe_charges(
            invoice_lines,
            "report_id",
            "billing_cat_type",
            "inv_ts",
            row_id=F.min("row_id"),
        )
    )
    first_type = F.min_by("billing_cat_type", date_sort_key()).alias("billing_cat_type")
    charge_amounts = charges_by_type.groupBy("report_id", *CHARGE_KEY).agg(first_type)
    amount = F.col("gross_amt")
    category_totals = checkpoint(
        charges_by_type.select(*invoice_key, *category_cols, "line_count")
        .unionByName(
            charge_amounts.select(*invoice_key, *category_cols, "gross_amt"),
            allowMissingColumns=True,
        )
        .fillna("unknown", category_cols)
        .groupBy(*invoice_key, *category_cols)
        .agg(
            sum_or_zero("line_count").alias("lines"),
            sum_or_zero(F.when(amount > 0, amount)).alias("debits"),
            sum_or_zero(F.when(amount < 0, amount)).alias("credits"),
        )
    )
    invoice_totals = category_totals.groupBy(invoice_key).agg(
        F.expr("sum(debits + credits) AS invoice_total")
    )
    return (
        look_up(
            category_totals,
            filter_material(invoice_totals, rules.threshold),
            invoice_key,
            "left_semi",
        )
        .groupingSets(
            [["report_id", *category_cols[:depth]] for depth in range(3)],
            "report_id",
            *category_cols,
        )
        .agg(
            (2 - F.grouping(category_cols[0]) - F.grouping(category_cols[1]))
            .cast("int")
            .alias("depth"),
            F.sum("lines").alias("line_count"),
            F.count_distinct("invoice_no").alias("invoice_count"),
            F.sum("debits").cast(MONEY_SUM_TYPE).alias("debit_amt"),
            F.sum("credits").cast(MONEY_SUM_TYPE).alias("credit_amt"),
        )
        .fillna("all", category_cols)
        .select(
            "report_id",
            "depth",
            *category_cols,
            "line_count",
            "invoice_count",
            "debit_amt",
            "credit_amt",
        )
    )


def compare_exhibit_numbers(
    old_lines: DataFrame,
    new_lines: DataFrame,
    period: Period,
    rules: AuditRules = STANDARD_RULES,
) -> DataFrame:
    """Compare each invoice's exhibit number and total between reports built from two ledger snapshots."""
    old, new = (
        select_period(lines, period, rules).withColumn("is_new", F.lit(is_new))
        for is_new, lines in ((False, old_lines), (True, new_lines))
    )
    comparison = (
        number_exhibits(old.unionByName(new), None, rules, "is_new")
        .groupBy("invoice_no")
        .agg(
            F.expr("min(seq_no) FILTER (WHERE NOT is_new) AS old_seq_no"),
            F.expr("min(seq_no) FILTER (WHERE is_new) AS new_seq_no"),
            F.expr("min(invoice_total) FILTER (WHERE NOT is_new) AS old_total"),
            F.expr("min(invoice_total) FILTER (WHERE is_new) AS new_total"),
        )
    )
    change_type = F.expr("""CASE WHEN old_seq_no IS NULL THEN 'added'
                WHEN new_seq_no IS NULL THEN 'removed'
                WHEN old_total != new_total THEN 'amount'
                WHEN old_seq_no != new_seq_no THEN 'renumbered'
                ELSE 'same' END""")
    return comparison.withColumn("change", change_type)
