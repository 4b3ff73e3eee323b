"""Build a refund claim schedule from tax reviews and flag implausible tax amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.analysis.relations import get_rebill_parents
from ledger_audit.functions.dates import format_quarter
from ledger_audit.operators.crosswalk import referenced_images
from ledger_audit.operators.invoices import (
    filter_reportable,
    aggregate_lines_by_invoice,
)
from ledger_audit.operators.periods import select_dated_with_quarter
from ledger_audit.operators.reviews import current_reviews
from ledger_audit.operators.running import RunningSum, with_running_measures
from ledger_audit.rules import STANDARD_RULES, AuditRules, Period
from ledger_audit.schema import MONEY_SUM_TYPE
from ledger_audit.workspace import checkpoint


def build_claim_schedule(
    exhibits: DataFrame,
    ledger: DataFrame,
    reviews: DataFrame,
    period: Period,
    rules: AuditRules = STANDARD_RULES,
) -> DataFrame:
    """Return one row per invoice in the period's report, in exhibit order, with its tax and claim status.

    ``status`` is the first matching hold reason below, or ``claimed`` if none applies:

    1. ``unreviewed``, ``unfinished`` or ``untaxed``: there is no review, ``tax_sum`` is null, or ``tax_sum`` is 0.
    2. ``other_period``: the tax belongs to another period's claim. An invoice can appear in several reports, but its
       tax is assigned to the month of its earliest line in the reviewed quarter, falling back to its earliest line.
    3. ``rebilled``: the invoice was reissued under another number.
    4. ``implausible``: the tax fails the checks in :func:`find_implausible_rates`.
    5. ``no_scan``: no image supports the tax. Negative tax on a credit reduces the claim even without an image.

    ``claimed_so_far`` is a running total whose last value is the total claim amount.
    """
    has_image = (F.size(referenced_images()) > 0).alias("has_image")
    first_exhibit = F.min(
        F.struct("seq_no", "exhibit_file", "invoice_total", has_image)
    ).alias("first")
    invoices = exhibits.groupBy("invoice_no").agg(first_exhibit)
    rebilled = (
        get_rebill_parents(ledger)
        .filter("parent != node")
        .selectExpr("parent AS invoice_no", "true AS replaced")
    )
    latest_reviews = checkpoint(current_reviews(reviews, "report_quarter", "tax_sum"))
    tax = F.col("tax_sum")
    claimed_on = F.col("claimed_on")
    in_period = (F.year(claimed_on) == period.year) & F.month(claimed_on).isin(
        *period.months
    )
    status = (
        F.when(F.isnull("review_id"), "unreviewed")
        .when(tax.isNull(), "unfinished")
        .when(tax == 0, "untaxed")
        .when(~in_period.eqNullSafe(True), "other_period")
        .when(F.col("replaced"), "rebilled")
        .when(_classify_rate_error(rules).isNotNull(), "implausible")
        .when((tax > 0) & ~F.col("first.has_image"), "no_scan")
        .otherwise("claimed")
    )
    with_status = checkpoint(
        invoices.join(aggregate_lines_by_invoice(ledger), "invoice_no")
        .join(latest_reviews, "invoice_no", "left")
        .join(_get_claim_dates(ledger, latest_reviews), "invoice_no", "left")
        .join(rebilled.distinct(), "invoice_no", "left")
        .select(
            "first.seq_no",
            "first.exhibit_file",
            "invoice_no",
            "first.invoice_total",
            tax,
            status.alias("status"),
        )
    )
    running_total = RunningSum(F.when(F.col("status") == "claimed", F.col("tax_sum")))
    schedule = with_running_measures(
        with_status, ["seq_no"], claimed_so_far=running_total
    )
    return schedule.withColumn(
        "claimed_so_far", F.col("claimed_so_far").cast(MONEY_SUM_TYPE)
    )


def _get_claim_dates(ledger: DataFrame, latest_reviews: DataFrame) -> DataFrame:
    quarters = (
        select_dated_with_quarter(ledger)
        .groupBy("invoice_no", "quarter")
        .agg(F.min("inv_ts").alias("inv_ts"))
    )
    reviewed_quarter_ts = F.when(
        format_quarter(F.col("quarter")) == F.col("report_quarter"), F.col("inv_ts")
    )
    claimed_on = F.coalesce(F.min(reviewed_quarter_ts), F.min("inv_ts")).alias(
        "claimed_on"
    )
    return (
        quarters.join(latest_reviews, "invoice_no")
        .groupBy("invoice_no")
        .agg(claimed_on)
    )


def _classify_rate_error(rules: AuditRules) -> Column:
    tax, total = F.col("tax_sum"), F.col("total")
    exceeds_max_rate = F.abs(tax) > F.abs(total) * rules.max_tax_rate
    return F.when(F.signum(tax) * F.signum(total) < 0, "wrong_sign").when(
        exceeds_max_rate, "too_high"
    )


def find_implausible_rates(
    ledger: DataFrame, reviews: DataFrame, rules: AuditRules = STANDARD_RULES
) -> DataFrame:
    """Find reportable invoices whose reviewed tax has the ``wrong_sign`` or is ``too_high`` relative to the total.

    This indicates a typo, tax copied from another invoice, or later credits that reduced the amount paid.
    """
    invoices = filter_reportable(aggregate_lines_by_invoice(ledger), rules)
    tax = F.col("tax_sum")
    total = F.col("total")
    rate_error = _classify_rate_error(rules)
    rate = F.try_divide(tax.cast("double"), total)
    flagged = invoices.join(current_reviews(reviews, "tax_sum"), "invoice_no").filter(
        rate_error.isNotNull()
    )
    return flagged.select(
        "invoice_no",
        "review_id",
        total,
        tax,
        rate.alias("rate"),
        rate_error.alias("problem"),
    )
