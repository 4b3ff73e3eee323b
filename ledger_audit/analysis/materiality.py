"""Identify invoices that meet the materiality threshold, and the effect of quarters, shared numbers and prefixes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_audit.functions.dates import format_quarter
from ledger_audit.functions.labels import sequence_label
from ledger_audit.functions.text import has_prefix, prefix_pattern
from ledger_audit.operators.crosswalk import with_has_image
from ledger_audit.operators.invoices import (
    dedupe_charges,
    exclude_prefixes,
    filter_material,
    is_material,
    filter_reportable,
    sum_or_zero,
    aggregate_charges_by_invoice,
    aggregate_lines_by_invoice,
)
from ledger_audit.operators.joins import look_up_salted
from ledger_audit.operators.periods import select_dated_with_quarter, with_quarter
from ledger_audit.operators.running import with_global_row_number
from ledger_audit.rules import STANDARD_RULES, AuditRules
from ledger_audit.schema import MONEY_SUM_TYPE
from ledger_audit.workspace import checkpoint

THRESHOLDS = (0, 500, 1000, 2000, 5000, 10000, 25000)


def reportable_invoices(
    ledger: DataFrame, rules: AuditRules = STANDARD_RULES
) -> DataFrame:
    """Return the reportable invoices across the full ledger, with the minimum vendor name as ``first_vendor``."""
    return filter_reportable(
        aggregate_lines_by_invoice(ledger, first_vendor=F.min("vendor_name")), rules
    )


def get_reportable_by_quarter(
    ledger: DataFrame, rules: AuditRules = STANDARD_RULES
) -> DataFrame:
    """Return each calendar quarter's reportable invoices, based only on that quarter's lines."""
    charges = dedupe_charges(
        select_dated_with_quarter(ledger), "quarter", first_ts=F.min("inv_ts")
    )
    invoices = filter_reportable(
        aggregate_charges_by_invoice(charges, "quarter", first_ts=F.min("first_ts")),
        rules,
    )
    return invoices.withColumn("quarter", format_quarter(F.col("quarter")))


def rank_reportable_invoices(
    ledger: DataFrame, rules: AuditRules = STANDARD_RULES
) -> DataFrame:
    """Assign exactly one sequence number to each reportable invoice, ordered by signed total descending."""
    order_by = [F.desc("total"), F.asc_nulls_last("first_vendor"), "invoice_no"]
    ranked = with_global_row_number(
        reportable_invoices(ledger, rules).drop("charge_count"), order_by, "seq_no"
    )
    label = sequence_label(F.col("seq_no")).alias("seq_label")
    return ranked.select(
        "invoice_no", "seq_no", label, "total", "first_vendor", "line_count"
    )


def find_cross_quarter_invoices(
    ledger: DataFrame, rules: AuditRules = STANDARD_RULES
) -> DataFrame:
    """Find invoices that span multiple quarters, so that a quarterly report includes only part of their total.

    Undated lines count as a separate quarter. ``flips`` is true when the quarter total and the overall total fall on
    opposite sides of the threshold. Each window partition has one row per quarter, regardless of invoice size.
    """
    totals = aggregate_lines_by_invoice(with_quarter(ledger), "quarter")
    quarter_totals = totals.selectExpr(
        "invoice_no", "quarter", "total AS quarter_total"
    )
    quarter_count = F.count("*").over(Window.partitionBy("invoice_no"))
    cross_quarter = quarter_totals.withColumn("quarter_count", quarter_count).filter(
        "quarter_count > 1"
    )
    return cross_quarter.join(aggregate_lines_by_invoice(ledger), "invoice_no").select(
        "invoice_no",
        F.coalesce(format_quarter(F.col("quarter")), F.lit("undated")).alias("quarter"),
        "quarter_total",
        F.col("total").alias("whole_total"),
        "quarter_count",
        (
            is_material("quarter_total", rules.threshold)
            != is_material("total", rules.threshold)
        ).alias("flips"),
    )


def find_shared_invoice_numbers(
    ledger: DataFrame, rules: AuditRules = STANDARD_RULES
) -> DataFrame:
    """Find vendors that share an invoice number, and flag where pooling their totals changes materiality."""
    totals = aggregate_lines_by_invoice(ledger, "vendor_name")
    vendor_totals = checkpoint(
        totals.selectExpr("invoice_no", "vendor_name", "total AS vendor_total")
    )
    pooled = vendor_totals.groupBy("invoice_no").agg(
        F.count("vendor_name").alias("vendor_count"),
        F.sum("vendor_total").cast(MONEY_SUM_TYPE).alias("pooled_total"),
    )
    vendor_material = is_material("vendor_total", rules.threshold)
    pooled_material = is_material("pooled_total", rules.threshold)
    effect = (
        F.when(vendor_material == pooled_material, "none")
        .when(pooled_material, "pulled_in")
        .otherwise("pushed_out")
    )
    vendors = vendor_totals.filter("vendor_name IS NOT NULL")
    shared_numbers = pooled.filter("vendor_count > 1")
    joined = look_up_salted(
        vendors, shared_numbers, ["invoice_no"], "inner", spread_by=["vendor_name"]
    )
    return joined.select(
        "invoice_no",
        "vendor_name",
        "vendor_count",
        "vendor_total",
        "pooled_total",
        effect.alias("effect"),
    )


def find_excluded_invoices(
    ledger: DataFrame, crosswalk: DataFrame, rules: AuditRules = STANDARD_RULES
) -> DataFrame:
    """Find material invoices excluded from the report by their prefix.

    ``suspect`` flags a possible real vendor invoice: the prefix is followed by a letter, or the invoice has a scan.
    """
    invoice_no = F.col("invoice_no")
    prefix_regex = prefix_pattern(rules.excluded_prefixes)
    excluded = aggregate_lines_by_invoice(
        ledger.filter(has_prefix(invoice_no, rules.excluded_prefixes))
    )
    letter_follows = invoice_no.rlike(prefix_regex + "[A-Za-z]")
    entries = crosswalk.filter(has_prefix(invoice_no, rules.excluded_prefixes))
    return with_has_image(
        filter_material(excluded, rules.threshold, "total"), entries
    ).select(
        "invoice_no",
        F.upper(F.regexp_extract(invoice_no, prefix_regex, 1)).alias("prefix"),
        "total",
        letter_follows.alias("letter_follows"),
        "has_image",
        (letter_follows | F.col("has_image")).alias("suspect"),
    )


def compute_threshold_coverage(
    ledger: DataFrame,
    thresholds: Sequence[int] = THRESHOLDS,
    rules: AuditRules = STANDARD_RULES,
) -> DataFrame:
    """Compute the invoice count, line count and amount that each quarter's review would cover at each threshold."""
    invoices = aggregate_lines_by_invoice(
        select_dated_with_quarter(exclude_prefixes(ledger, rules.excluded_prefixes)),
        "quarter",
    )
    abs_total = F.abs("total")
    is_covered = abs_total >= F.col("threshold")
    return (
        invoices.withColumn("threshold", F.explode(F.lit(list(thresholds))))
        .groupBy("quarter", "threshold")
        .agg(
            F.count_if(is_covered).alias("invoice_count"),
            sum_or_zero(F.when(is_covered, F.col("line_count"))).alias("line_count"),
            sum_or_zero(F.when(is_covered, abs_total))
            .cast(MONEY_SUM_TYPE)
            .alias("abs_amount"),
            F.try_divide(
                sum_or_zero(F.when(is_covered, abs_total)).cast("double"),
                F.sum(abs_total),
            ).alias("coverage"),
        )
        .withColumn("quarter", format_quarter(F.col("quarter")))
    )


def get_top_vendors(
    ledger: DataFrame, top_n: int = 10, rules: AuditRules = STANDARD_RULES
) -> DataFrame:
    """Return each quarter's top vendors by total reportable invoice amount.

    Spark also applies the rank limit before the shuffle, so a quarter's task reads ``top_n`` rows per partition.
    """
    keys = ["quarter", "invoice_no"]
    lines = select_dated_with_quarter(exclude_prefixes(ledger, rules.excluded_prefixes))
    invoices = checkpoint(
        aggregate_lines_by_invoice(lines, "quarter", "vendor_name").select(
            *keys, "vendor_name", "total"
        )
    )
    reportable = filter_material(
        invoices.groupBy(keys).agg(F.sum("total").alias("total")),
        rules.threshold,
        "total",
    )
    vendor_totals = checkpoint(
        look_up_salted(
            invoices,
            reportable.select(keys),
            keys,
            "left_semi",
            spread_by=["vendor_name"],
        )
        .groupBy("quarter", "vendor_name")
        .agg(
            F.sum("total").cast(MONEY_SUM_TYPE).alias("amount"),
            F.count("*").alias("invoice_count"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("quarter").orderBy(F.desc("amount"), "vendor_name")
    )
    top_vendors = (
        vendor_totals.dropna(subset="vendor_name")
        .withColumn("vendor_rank", rank)
        .filter(F.col("vendor_rank") <= top_n)
    )
    quarter_totals = vendor_totals.groupBy("quarter").agg(
        F.sum("amount").alias("quarter_amount")
    )
    return top_vendors.join(quarter_totals, "quarter").select(
        format_quarter(F.col("quarter")).alias("quarter"),
        "vendor_rank",
        "vendor_name",
        "amount",
        "invoice_count",
        F.try_divide(F.col("amount").cast("double"), "quarter_amount").alias("share"),
    )
