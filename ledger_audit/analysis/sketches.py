"""Approximate statistics for sizing an audit, computed from mergeable sketches of bounded size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.functions.dates import format_month, month_number, format_quarter
from ledger_audit.operators.columns import with_invoice_date
from ledger_audit.operators.invoices import exclude_prefixes, aggregate_lines_by_invoice
from ledger_audit.operators.joins import broadcast_if_small, look_up
from ledger_audit.operators.periods import select_dated_with_quarter
from ledger_audit.rules import STANDARD_RULES, AuditRules
from ledger_audit.workspace import checkpoint

# 2 ** 14 HyperLogLog (HLL) registers take 8 KB and have a standard error of 0.8%.
_SKETCH_BITS = 14
PERCENTILES = (25, 50, 75, 90, 99)


def monthly_summaries(ledger: DataFrame) -> DataFrame:
    """Return the line count and HLL sketches of invoices and vendors per invoice ``month`` (null if undated).

    Summaries of incremental loads can be appended. Values are hashed first because sketches ignore empty strings.
    """

    def build_hll_sketch(col_name: str) -> Column:
        return F.hll_sketch_agg(
            F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name)), _SKETCH_BITS
        )

    return (
        with_invoice_date(ledger)
        .groupBy(month_number("inv_ts").alias("month"))
        .agg(
            F.count("*").alias("line_count"),
            build_hll_sketch("invoice_no").alias("invoices"),
            build_hll_sketch("vendor_name").alias("vendors"),
        )
    )


def estimate_period_counts(summaries: DataFrame) -> DataFrame:
    """Count lines and estimate distinct invoices and vendors per month, quarter, year and overall."""
    month = F.col("month")
    month_label = format_month(month)
    period_labels = F.array(
        month_label,
        format_quarter((month / 3).cast("int")),
        F.substring_index(month_label, "-", 1),
    )
    periods = F.array_append(
        F.when(month.isNull(), F.lit(["undated"])).otherwise(period_labels), "all"
    )
    return (
        summaries.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("invoices")).alias(
                "invoice_estimate"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("vendors")).alias("vendor_estimate"),
        )
    )


def estimate_total_percentiles(
    ledger: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
    rules: AuditRules = STANDARD_RULES,
) -> DataFrame:
    """Estimate percentiles of absolute invoice totals per quarter, accurate to within ``rank_error`` in rank.

    The sketch uses floating point, so each result is joined back to an invoice to recover the exact amount.
    """
    invoices = aggregate_lines_by_invoice(
        select_dated_with_quarter(exclude_prefixes(ledger, rules.excluded_prefixes)),
        "quarter",
    )
    abs_totals = checkpoint(
        invoices.selectExpr(
            "quarter", "abs(total) AS amount", "double(abs(total)) AS size"
        )
    )
    fractions = [percentile / 100 for percentile in percentiles]
    quarterly_stats = abs_totals.groupBy("quarter").agg(
        F.count("*").alias("invoice_count"),
        F.percentile_approx("size", fractions, math.ceil(1 / rank_error)).alias(
            "sizes"
        ),
    )
    exploded_percentiles = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "sizes")
    ).alias("pct", "size")
    percentile_values = broadcast_if_small(
        quarterly_stats.select("quarter", "invoice_count", exploded_percentiles)
    )
    return (
        look_up(abs_totals, percentile_values, ["quarter", "size"], "inner")
        .groupBy(
            format_quarter(F.col("quarter")).alias("quarter"), "pct", "invoice_count"
        )
        .agg(F.min("amount").alias("amount"))
    )


def find_frequent_values(
    ledger: DataFrame,
    columns: Sequence[str] = ("invoice_no", "vendor_name"),
    min_share: float = 0.005,
) -> DataFrame:
    """Find values in at least ``min_share`` of a column's non-null rows, in one scan without shuffling keys.

    The count error is less than ``min_share / 10`` of those rows, and the cutoff is lowered by that margin to
    avoid false negatives. Partial sketches are merged in a two-level tree aggregation, so each task merges
    only about sqrt(n) of the n sketches.
    """
    max_error = min_share / 10
    top_k = math.ceil(1 / (min_share - 2 * max_error))
    max_items_tracked = math.ceil(4 / max_error)
    num_groups = math.isqrt(ledger.select(*columns).rdd.getNumPartitions()) + 1
    unpivoted = ledger.unpivot([], list(columns), "column_name", "value").filter(
        "value IS NOT NULL"
    )
    sketches = (
        unpivoted.withColumn("group", F.spark_partition_id() % num_groups)
        .groupBy("column_name", "group")
        .agg(
            F.count("*").alias("lines"),
            F.expr(f"approx_top_k_accumulate(value, {max_items_tracked}) AS sketch"),
        )
    )
    top_k_by_column = sketches.groupBy("column_name").agg(
        F.sum("lines").alias("total_lines"),
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k}) AS leaders"
        ),
    )
    value_counts = top_k_by_column.selectExpr(
        "column_name", "inline(leaders) AS (key_value, line_estimate)", "total_lines"
    )
    return value_counts.filter(
        F.col("line_estimate") >= (min_share - max_error) * F.col("total_lines")
    )
