"""Statutory minimum and maximum tax per invoice, based on the rates in effect at its properties (wells)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.operators.columns import with_invoice_date
from ledger_audit.operators.invoices import (
    dedupe_charges,
    sum_or_zero,
    aggregate_charges_by_invoice,
)
from ledger_audit.operators.reviews import current_reviews
from ledger_audit.operators.running import Previous, RunningSum, with_running_measures
from ledger_audit.rules import STANDARD_RULES, AuditRules
from ledger_audit.schema import MONEY_SUM_TYPE

# Vendors round tax per line, so an invoice's tax may be off by a few cents.
TOLERANCE = Decimal("0.05")


def with_effective_rate(charges: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the ``rate`` for each charge's ``property`` as of its ``inv_ts``, or null if none is known.

    Joining on ``property`` would fan out each charge to all of that property's rates. Instead, rate deltas are
    unioned with the charges and ordered by time, so their running sum gives the rate in effect.
    """
    total_rate_sql = (
        "zeroifnull(state_rate) + zeroifnull(county_rate) + zeroifnull(local_rate)"
    )
    deduped_rates = (
        rates.filter("property IS NOT NULL AND valid_from IS NOT NULL")
        .groupBy("property", F.col("valid_from").alias("inv_ts"))
        .agg(F.expr(f"max_by(CAST({total_rate_sql} AS decimal(6,4)), rate_id) AS rate"))
    )
    lagged_rates = with_running_measures(
        deduped_rates, ["inv_ts"], ["property"], before=Previous(F.col("rate"))
    )
    rate_deltas = lagged_rates.selectExpr(
        "property", "inv_ts", "rate - zeroifnull(before) AS change"
    )
    events = charges.unionByName(rate_deltas, allowMissingColumns=True)
    order_by = [
        F.asc_nulls_first("inv_ts"),
        F.asc_nulls_last("change"),
        *charges.drop("property", "inv_ts").columns,
    ]
    is_change = F.col("change").isNotNull()
    running_totals = with_running_measures(
        events,
        order_by,
        ["property"],
        rate=RunningSum(F.col("change")),
        changes=RunningSum(is_change.cast("int")),
    )
    rate = F.when(F.col("changes") > 0, F.col("rate")).cast("decimal(6,4)")
    return running_totals.filter(~is_change).select(
        *charges.columns, rate.alias("rate")
    )


def check_tax_limits(
    ledger: DataFrame,
    rates: DataFrame,
    reviews: DataFrame,
    rules: AuditRules = STANDARD_RULES,
) -> DataFrame:
    """Return each invoice's tax limits and a ``verdict`` on whether its reviewed tax falls within them.

    Any charge may be exempt, so the maximum is the tax on all debits and the minimum is the tax on all credits.
    Charges without a known rate fall back to the highest plausible rate, ``rules.max_tax_rate``.
    """
    lines = with_invoice_date(ledger).filter("invoice_no IS NOT NULL")
    charges_with_rate = with_effective_rate(
        dedupe_charges(lines, inv_ts=F.min("inv_ts")), rates
    )
    amount = F.col("gross_amt")
    tax = amount * F.coalesce("rate", F.lit(rules.max_tax_rate))
    invoices = aggregate_charges_by_invoice(
        charges_with_rate,
        unrated_count=F.count_if(F.isnull("rate")),
        min_tax=sum_or_zero(F.when(amount < 0, tax)).cast(MONEY_SUM_TYPE),
        max_tax=sum_or_zero(F.when(amount > 0, tax)).cast(MONEY_SUM_TYPE),
    )
    reviewed_tax = F.col("tax_sum")
    verdict = (
        F.when(reviewed_tax.isNull(), "unchecked")
        .when(reviewed_tax > F.col("max_tax") + TOLERANCE, "too_high")
        .when(reviewed_tax < F.col("min_tax") - TOLERANCE, "too_low")
        .otherwise("fits")
    )
    return invoices.join(
        current_reviews(reviews, "tax_sum"), "invoice_no", "left"
    ).select(
        "invoice_no",
        "charge_count",
        "unrated_count",
        "min_tax",
        "max_tax",
        "tax_sum",
        verdict.alias("verdict"),
    )
