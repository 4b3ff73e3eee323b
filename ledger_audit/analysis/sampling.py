"""Deterministic audit samples that an external auditor can reproduce from the ledger alone, without a seed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.operators.invoices import (
    exclude_prefixes,
    sum_or_zero,
    aggregate_lines_by_invoice,
)
from ledger_audit.operators.joins import broadcast_if_small, look_up
from ledger_audit.operators.reviews import current_reviews
from ledger_audit.operators.running import RowNumber, RunningSum, with_running_measures
from ledger_audit.rules import STANDARD_RULES, AuditRules
from ledger_audit.schema import MONEY_SUM_TYPE

# Critical value for a two-sided 95% confidence interval.
_Z_SCORE_95 = 1.96


def _get_population(ledger: DataFrame, rules: AuditRules) -> DataFrame:
    invoices = aggregate_lines_by_invoice(
        exclude_prefixes(ledger, rules.excluded_prefixes)
    )
    return invoices.filter("total > 0").select("invoice_no", "total")


def sample_monetary_units(
    ledger: DataFrame,
    interval: int = 100_000,
    start: int = 50_000,
    rules: AuditRules = STANDARD_RULES,
) -> DataFrame:
    """Sample the invoices at dollar ``start`` of the running total and every ``interval`` dollars after it."""
    if not 0 < start <= interval:
        raise ValueError(
            f"the start must lie in the first interval, got {start} and {interval}"
        )

    def count_sampling_points(amount_expr: str) -> Column:
        return F.expr(f"({amount_expr} + {interval - start}) div {interval}")

    running_totals = with_running_measures(
        _get_population(ledger, rules),
        ["invoice_no"],
        running_total=RunningSum(F.col("total")),
    )
    hits = count_sampling_points("running_total") - count_sampling_points(
        "running_total - total"
    )
    sample = running_totals.withColumn("hits", hits).filter("hits > 0")
    return sample.withColumn(
        "running_total", F.col("running_total").cast(MONEY_SUM_TYPE)
    )


def sample_below_threshold(
    ledger: DataFrame,
    percent: int = 5,
    stratum_width: int = 500,
    rules: AuditRules = STANDARD_RULES,
) -> DataFrame:
    """From each size band under the threshold, draw the invoices whose numbers have the lowest SHA-256.

    ``weight`` is how many invoices of its band each drawn one stands for.
    """
    below_threshold = _get_population(ledger, rules).filter(
        F.col("total") < rules.threshold
    )
    stratum = F.expr(f"int(total div {stratum_width})")
    stratified = below_threshold.withColumns(
        {"stratum": stratum, "digest": F.unhex(F.sha2("invoice_no", 256))}
    )
    ranked = with_running_measures(
        stratified, ["digest", "invoice_no"], by=["stratum"], draw_no=RowNumber()
    )
    strata = ranked.groupBy("stratum").agg(
        F.count("*").alias("stratum_size"),
        F.expr(f"(count(*) * {percent} + 99) div 100 AS drawn"),
    )
    sample = look_up(ranked, broadcast_if_small(strata), ["stratum"]).filter(
        "draw_no <= drawn"
    )
    weight = F.expr("stratum_size / drawn AS weight")
    return sample.select(
        "invoice_no", "total", "stratum", "stratum_size", "draw_no", weight
    )


def project_tax(sample: DataFrame, reviews: DataFrame) -> DataFrame:
    """Estimate total tax for the population of :func:`sample_below_threshold`, per stratum and overall (``all``).

    Uses the standard stratified estimator with finite population correction. Sampled invoices without a
    completed review are excluded. Estimates with too few reviews are null, which propagates to the overall row.
    """
    sample_with_reviews = sample.join(
        current_reviews(reviews, "tax_sum"), "invoice_no", "left"
    )
    stratum_size = F.col("stratum_size")
    reviewed_count = F.count("tax_sum")
    variance = F.try_divide(
        stratum_size.cast("double")
        * (stratum_size - reviewed_count)
        * F.var_samp("tax_sum"),
        reviewed_count,
    )
    strata = sample_with_reviews.groupBy("stratum", "stratum_size").agg(
        F.count("*").alias("drawn_count"),
        reviewed_count.alias("reviewed_count"),
        sum_or_zero("tax_sum").alias("sample_tax"),
        F.try_divide(
            stratum_size * F.sum("tax_sum").cast("double"), reviewed_count
        ).alias("projected_tax"),
        F.when(reviewed_count == stratum_size, 0.0)
        .otherwise(variance)
        .alias("variance"),
    )

    def sum_unless_any_null(col_name: str) -> Column:
        return F.when(F.count(col_name) == F.count("*"), F.sum(col_name))

    projections = (
        strata.withColumn("stratum", F.expr("explode(array(string(stratum), 'all'))"))
        .groupBy("stratum")
        .agg(
            *(
                F.sum(col_name).alias(col_name)
                for col_name in ("stratum_size", "drawn_count", "reviewed_count")
            ),
            F.sum("sample_tax").cast(MONEY_SUM_TYPE).alias("sample_tax"),
            sum_unless_any_null("projected_tax").alias("projected_tax"),
            F.sqrt(sum_unless_any_null("variance")).alias("std_error"),
        )
    )
    estimate = F.col("projected_tax")
    margin = _Z_SCORE_95 * F.col("std_error")
    return projections.withColumns(
        {"ci_low": estimate - margin, "ci_high": estimate + margin}
    )
