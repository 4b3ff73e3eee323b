"""Detect billing anomalies that distort a claim: duplicate invoices, split purchases, reversals and outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_audit.operators.columns import with_invoice_date
from ledger_audit.operators.invoices import (
    date_sort_key,
    dedupe_charges,
    exclude_prefixes,
    join_to_lines,
    aggregate_charges_by_invoice,
)
from ledger_audit.operators.joins import broadcast_if_small, look_up
from ledger_audit.operators.running import (
    Previous,
    RowNumber,
    RunningSum,
    with_running_measures,
)
from ledger_audit.rules import STANDARD_RULES, AuditRules
from ledger_audit.schema import CHARGE_KEY, MONEY_SUM_TYPE
from ledger_audit.workspace import checkpoint


def _aggregate_vendor_invoices(
    ledger: DataFrame, rules: AuditRules, **measures: Column
) -> DataFrame:
    """Return one row per vendor and invoice number with a positive total. ``bill_day`` is its earliest date."""
    lines = with_invoice_date(exclude_prefixes(ledger, rules.excluded_prefixes)).filter(
        "vendor_name IS NOT NULL"
    )
    charges = dedupe_charges(lines, first_ts=F.min("inv_ts"))
    invoices = aggregate_charges_by_invoice(
        charges, "vendor_name", bill_day=F.min("first_ts").cast("date"), **measures
    )
    return invoices.filter("total > 0 AND bill_day IS NOT NULL")


def find_duplicate_invoices(
    ledger: DataFrame, within_days: int = 30, rules: AuditRules = STANDARD_RULES
) -> DataFrame:
    """Find invoices dated up to ``within_days`` after one with the same vendor and total but a different number.

    Each invoice is compared only with the previous one, which avoids a self-join over a vendor's equal totals.
    """
    invoices = _aggregate_vendor_invoices(ledger, rules).select(
        "vendor_name", "invoice_no", "bill_day", "total"
    )
    with_previous = with_running_measures(
        invoices,
        ["bill_day", "invoice_no"],
        by=["vendor_name", "total"],
        earlier_invoice_no=Previous(F.col("invoice_no")),
        earlier_day=Previous(F.col("bill_day")),
    )
    with_gap = with_previous.withColumn(
        "days_apart", F.datediff("bill_day", "earlier_day")
    ).drop("earlier_day")
    return with_gap.filter(F.col("days_apart") <= within_days)


def find_split_purchases(
    ledger: DataFrame, days: int = 7, rules: AuditRules = STANDARD_RULES
) -> DataFrame:
    """Find windows of ``days`` days where a vendor's below-threshold invoices for one well total the threshold or more.

    Invoices are pre-aggregated by day, so the sliding window has at most one row per day regardless of invoice count.
    """
    invoices = _aggregate_vendor_invoices(
        ledger, rules, property=F.min("property"), last_property=F.max("property")
    )
    daily_totals = (
        invoices.filter(
            (F.col("total") < rules.threshold)
            & (F.col("property") == F.col("last_property"))
        )
        .groupBy("vendor_name", "property", F.col("bill_day").alias("end_day"))
        .agg(F.count("*").alias("bills"), F.sum("total").alias("amount"))
    )
    window = (
        Window.partitionBy("vendor_name", "property")
        .orderBy(F.unix_date("end_day"))
        .rangeBetween(1 - days, 0)
    )
    return daily_totals.select(
        "vendor_name",
        "property",
        "end_day",
        F.min("end_day").over(window).alias("start_day"),
        F.sum("bills").over(window).alias("bill_count"),
        F.sum("amount").over(window).cast(MONEY_SUM_TYPE).alias("week_total"),
    ).filter(F.col("week_total") >= rules.threshold)


def match_credits(ledger: DataFrame) -> DataFrame:
    """Match each credit to a charge that it may reverse.

    Within each vendor, well and absolute amount, the k-th credit matches the k-th debit in date order. Joining
    on the row number uses each debit at most once and avoids a many-to-many join.
    """
    keys = ["vendor_name", "property", "size"]
    lines = with_invoice_date(ledger).filter(
        "vendor_name IS NOT NULL AND property IS NOT NULL AND gross_amt != 0"
    )
    lines = lines.withColumn("size", F.abs("gross_amt"))
    group_stats = lines.groupBy(keys).agg(
        F.count("*").alias("line_count"), F.min("gross_amt").alias("lowest")
    )
    candidate_lines = join_to_lines(
        lines, group_stats, keys, "left_semi", only="lowest < 0"
    )
    charges = dedupe_charges(candidate_lines, "size", first=F.min(date_sort_key()))
    numbered = with_running_measures(
        charges.select(*keys, "gross_amt", "invoice_no", "first.*"),
        ["undated", "inv_ts", "row_id"],
        by=["vendor_name", "property", "gross_amt"],
        turn=RowNumber(),
    )

    def select_side(prefix: str, comparison_op: str) -> DataFrame:
        fields = (
            f"{field} AS {prefix}_{field}"
            for field in ("row_id", "invoice_no", "inv_ts")
        )
        return numbered.filter(f"gross_amt {comparison_op} 0").selectExpr(
            *keys, "turn", *fields
        )

    return (
        select_side("credit", "<")
        .join(select_side("debit", ">"), [*keys, "turn"], "left")
        .selectExpr(
            "credit_row_id",
            "credit_invoice_no",
            "-size AS gross_amt",
            "debit_row_id",
            "debit_invoice_no",
            "datediff(date(credit_inv_ts), date(debit_inv_ts)) AS days_after",
        )
    )


def find_amount_outliers(ledger: DataFrame, factor: int = 20) -> DataFrame:
    """Find charges above ``factor`` times their category's exact median (the lower median for even counts).

    The median comes from a cumulative count over distinct amounts, so no single task has to hold them all.
    """
    lines = ledger.filter("billing_cat IS NOT NULL AND gross_amt > 0")
    charges = checkpoint(
        dedupe_charges(lines, min_row_id=F.min("row_id")).drop("property", "line_count")
    )
    counts = charges.groupBy("billing_cat", "gross_amt").count()
    cumulative = with_running_measures(
        counts, ["gross_amt"], by=["billing_cat"], up_to=RunningSum(F.col("count"))
    )
    category_sizes = cumulative.groupBy("billing_cat").agg(F.max("up_to").alias("size"))
    upper_half = look_up(
        cumulative, broadcast_if_small(category_sizes), ["billing_cat"]
    ).filter("2 * up_to >= size")
    medians = upper_half.groupBy("billing_cat").agg(
        F.min("gross_amt").alias("median_amt")
    )
    with_median = look_up(charges, broadcast_if_small(medians), ["billing_cat"])
    return with_median.filter(
        F.col("gross_amt") > factor * F.col("median_amt")
    ).selectExpr(
        "min_row_id",
        "invoice_no",
        "vendor_name",
        "billing_cat",
        "gross_amt",
        "median_amt",
        "double(gross_amt) / double(median_amt) AS ratio",
    )


def find_recurring_charges(ledger: DataFrame) -> DataFrame:
    """Find charges billed on multiple days that deduplication counts only once, with the amount it excludes."""
    lines = with_invoice_date(ledger).filter(
        "invoice_no IS NOT NULL AND gross_amt != 0"
    )
    daily = dedupe_charges(
        lines.withColumn("day", F.col("inv_ts").cast("date")),
        "day",
        min_row_id=F.min("row_id"),
    )
    charges = daily.groupBy(*CHARGE_KEY).agg(
        F.min("min_row_id").alias("min_row_id"),
        F.sum("line_count").alias("line_count"),
        F.count("day").alias("day_count"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    zeroed_amt = (
        (F.col("gross_amt") * (F.col("day_count").cast("int") - 1))
        .cast(MONEY_SUM_TYPE)
        .alias("zeroed_amt")
    )
    return charges.filter("day_count > 1").select(
        "min_row_id",
        "invoice_no",
        "gross_amt",
        "line_count",
        "day_count",
        "first_day",
        "last_day",
        zeroed_amt,
    )
