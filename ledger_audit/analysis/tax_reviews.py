"""Tax review analysis: validation, review backlog, quarterly summaries and tax allocation to owners."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.operators.crosswalk import with_has_image
from ledger_audit.operators.invoices import (
    dedupe_charges,
    filter_reportable,
    sum_or_zero,
    aggregate_charges_by_invoice,
    aggregate_lines_by_invoice,
)
from ledger_audit.operators.joins import broadcast_if_small, look_up, look_up_salted
from ledger_audit.operators.reviews import current_reviews
from ledger_audit.operators.running import (
    RowNumber,
    with_global_row_number,
    with_running_measures,
)
from ledger_audit.rules import STANDARD_RULES, AuditRules
from ledger_audit.schema import CHARGE_KEY, MONEY_TYPE, MONEY_SUM_TYPE
from ledger_audit.workspace import checkpoint


def find_review_errors(reviews: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return one row per review (superseded included) and error: unknown invoice, missing sum or mismatched sum."""
    review_diffs = reviews.selectExpr(
        "review_id",
        "invoice_no",
        "reviewer",
        "tax_sum IS NOT NULL AS finished",
        "zeroifnull(combined_tax) - zeroifnull(state_tax) - zeroifnull(county_tax) AS combined_gap",
        "tax_sum - zeroifnull(state_tax) - zeroifnull(county_tax) - zeroifnull(other_local_tax) AS sum_gap",
    )
    invoices = (
        ledger.filter("invoice_no IS NOT NULL")
        .selectExpr("invoice_no", "true AS known")
        .distinct()
    )
    checks = look_up_salted(
        review_diffs, invoices, ["invoice_no"], spread_by=["review_id"]
    ).selectExpr(
        "*",
        f"""stack(4,
            'unknown_invoice', known IS NULL, NULL,
            'unfinished', NOT finished, NULL,
            'combined_mismatch', finished AND combined_gap != 0, CAST(combined_gap AS {MONEY_SUM_TYPE}),
            'sum_mismatch', sum_gap != 0, CAST(sum_gap AS {MONEY_SUM_TYPE})
        ) AS (problem, applies, difference)""",
    )
    return (
        checks.filter("applies")
        .select("review_id", "problem", "invoice_no", "reviewer", "difference")
        .distinct()
    )


def get_review_backlog(
    ledger: DataFrame, reviews: DataFrame, rules: AuditRules = STANDARD_RULES
) -> DataFrame:
    """Return reportable invoices whose review is missing, unfinished or stale (a new charge was loaded after it)."""
    charges = dedupe_charges(ledger, arrived_at=F.min("loaded_at"))
    invoices = filter_reportable(
        aggregate_charges_by_invoice(charges, last_charge_at=F.max("arrived_at")), rules
    )
    reason = F.expr("""CASE WHEN review_id IS NULL THEN 'unreviewed'
                WHEN tax_sum IS NULL THEN 'unfinished'
                WHEN last_charge_at > reviewed_at THEN 'stale' END AS reason""")
    invoices_with_reviews = invoices.join(
        current_reviews(reviews, "tax_sum"), "invoice_no", "left"
    )
    backlog = invoices_with_reviews.select(
        "invoice_no", "total", reason, "review_id"
    ).filter("reason IS NOT NULL")
    return with_global_row_number(
        backlog, [F.abs("total").desc(), "invoice_no"], "priority"
    )


def summarize_tax_by_quarter(
    ledger: DataFrame,
    reviews: DataFrame,
    crosswalk: DataFrame,
    rules: AuditRules = STANDARD_RULES,
) -> DataFrame:
    """Aggregate reviewed tax on reportable invoices by report quarter, with a subtotal for invoices lacking a scan."""
    tax_columns = ("state_tax", "county_tax", "other_local_tax", "tax_sum")
    finished_reviews = current_reviews(reviews, "report_quarter", *tax_columns).filter(
        "tax_sum IS NOT NULL"
    )
    reviewed = filter_reportable(aggregate_lines_by_invoice(ledger), rules).join(
        finished_reviews, "invoice_no"
    )
    return (
        with_has_image(reviewed, crosswalk)
        .fillna({"report_quarter": "unknown"})
        .groupBy("report_quarter")
        .agg(
            F.count("*").alias("invoice_count"),
            F.count_if(F.col("tax_sum") != 0).alias("taxed_count"),
            F.sum("total").cast(MONEY_SUM_TYPE).alias("invoice_amount"),
            *(sum_or_zero(name).alias(name) for name in tax_columns),
            sum_or_zero(F.when(~F.col("has_image"), F.col("tax_sum"))).alias(
                "undocumented_tax"
            ),
        )
    )


def allocate_tax(ledger: DataFrame, reviews: DataFrame) -> DataFrame:
    """Allocate each invoice's tax to its owners in proportion to their net amounts, exact to the cent.

    Uses the largest remainder method: integer division truncates each share to whole cents, and the leftover
    cents go to the owners with the largest remainders.
    """
    key = ["invoice_no"]
    taxed = (
        current_reviews(reviews, "tax_sum")
        .filter("tax_sum > 0")
        .selectExpr(*key, "bigint(tax_sum * 100) AS tax")
    )
    shares = (
        ledger.filter("owner IS NOT NULL AND net_amt != 0")
        .select("owner", *CHARGE_KEY, "net_amt")
        .distinct()
    )
    owner_totals = (
        shares.groupBy(*key, "owner")
        .agg(F.sum("net_amt").alias("weight"))
        .filter("weight > 0")
    )
    weight_cents = (F.col("weight") * 100).cast("decimal(30,0)")
    salted_join = partial(look_up_salted, keys=key, how="inner", spread_by=["owner"])
    weights = checkpoint(
        salted_join(checkpoint(owner_totals), taxed).withColumn("part", weight_cents)
    )
    total_weights = weights.groupBy(key).agg(F.sum("part").alias("whole"))
    base_allocations = salted_join(weights, total_weights).selectExpr(
        *key,
        "owner",
        "weight",
        "tax",
        "(tax * part) div whole AS cents",
        "(tax * part) % whole AS remainder",
    )
    ranked = with_running_measures(
        base_allocations, [F.desc("remainder"), "owner"], by=key, turn=RowNumber()
    )
    leftover_cents = ranked.groupBy(key).agg(
        (F.max("tax") - F.sum("cents")).alias("spare_cents")
    )
    allocated_tax = (
        F.expr("(cents + int(turn <= spare_cents)) * 0.01")
        .cast(MONEY_TYPE)
        .alias("allocated_tax")
    )
    return salted_join(ranked, leftover_cents).select(
        *key, "owner", "weight", allocated_tax
    )


def find_unusually_taxed_invoices(
    ledger: DataFrame, reviews: DataFrame, max_taxed_share: float = 0.25
) -> DataFrame:
    """Return taxed invoices whose main billing category is rarely taxed, as the top candidates for a refund claim."""
    finished_reviews = (
        current_reviews(reviews, "tax_sum")
        .filter("tax_sum IS NOT NULL")
        .select("invoice_no", "tax_sum")
    )
    main_categories = (
        dedupe_charges(
            ledger.filter("invoice_no IS NOT NULL AND billing_cat IS NOT NULL")
        )
        .groupBy("invoice_no", "billing_cat")
        .agg((-sum_or_zero(F.abs("gross_amt"))).alias("negated_size"))
        .groupBy("invoice_no")
        .agg(
            F.min(F.struct("negated_size", "billing_cat"))["billing_cat"].alias(
                "main_cat"
            )
        )
    )
    reviewed = checkpoint(main_categories.join(finished_reviews, "invoice_no"))
    rarely_taxed_categories = (
        reviewed.groupBy("main_cat")
        .agg(
            F.count("*").alias("reviewed_count"),
            F.count_if(F.col("tax_sum") != 0).alias("taxed_count"),
        )
        .filter(F.col("taxed_count") <= max_taxed_share * F.col("reviewed_count"))
    )
    return look_up(
        reviewed.filter("tax_sum > 0"),
        broadcast_if_small(rarely_taxed_categories),
        ["main_cat"],
        "inner",
    )
