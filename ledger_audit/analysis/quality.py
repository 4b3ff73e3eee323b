"""Data quality checks for a ledger export: text column profiling, owner share reconciliation and completeness."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.functions.dates import (
    format_month,
    month_number,
    quarter_last_day,
    format_quarter,
    utc_day,
)
from ledger_audit.functions.text import is_blank, is_padded
from ledger_audit.operators.invoices import dedupe_charges, sum_or_zero
from ledger_audit.operators.periods import select_dated_with_quarter
from ledger_audit.schema import CHARGE_KEY, MONEY_SUM_TYPE

PROFILED_COLUMNS = ("vendor_name", "invoice_no", "property", "billing_cat", "inv_date")
ARRIVAL_LAG_DAYS = (0, 15, 30, 60, 90, 180)


def profile_text_columns(
    ledger: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Profile each column by load month: null, blank, padded and distinct counts, and the most frequent value.

    Value counts are computed in a single scan, so the string checks run once per distinct value instead of per row.
    """
    with_month = ledger.select(
        month_number(utc_day("loaded_at")).alias("load_month"), *columns
    )
    unpivoted = with_month.unpivot("load_month", list(columns), "column_name", "value")
    value_counts = unpivoted.groupBy(unpivoted.columns).count()
    value, count = F.col("value"), F.col("count")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("rarity"), "value"))
    )
    profile = value_counts.groupBy("load_month", "column_name").agg(
        F.sum(count).alias("line_count"),
        sum_or_zero(F.when(value.isNull(), count)).alias("null_count"),
        sum_or_zero(F.when(is_blank(value), count)).alias("blank_count"),
        sum_or_zero(F.when(is_padded(value), count)).alias("padded_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        F.coalesce(-most_frequent["rarity"], F.lit(0)).alias("top_count"),
    )
    return profile.withColumn("load_month", format_month(F.col("load_month")))


def find_owner_share_mismatches(
    ledger: DataFrame, tolerance: Decimal = Decimal("0.05")
) -> DataFrame:
    """Find charges whose summed owner shares differ from the gross amount by more than the rounding tolerance.

    Only each owner's first line is used, so re-exported duplicate lines do not affect the result.
    """
    lines = ledger.filter(
        "invoice_no IS NOT NULL AND property IS NOT NULL AND gross_amt IS NOT NULL"
    )
    shares = dedupe_charges(
        lines,
        "owner",
        min_row_id=F.min("row_id"),
        net_amt=F.min_by("net_amt", "row_id"),
        interest=F.min_by("interest", "row_id"),
    )
    charges = shares.groupBy(*CHARGE_KEY).agg(
        F.min("min_row_id").alias("min_row_id"),
        F.count("*").alias("owner_count"),
        sum_or_zero("net_amt").alias("net_sum"),
        sum_or_zero("interest").alias("interest_sum"),
    )
    gap = (F.col("gross_amt") - F.col("net_sum")).cast(MONEY_SUM_TYPE)
    return charges.filter(F.abs(gap) > tolerance).select(
        "min_row_id",
        "invoice_no",
        "property",
        "gross_amt",
        "owner_count",
        "net_sum",
        "interest_sum",
        gap.alias("gap"),
    )


def compute_arrival_curve(
    ledger: DataFrame, lag_days: Sequence[int] = ARRIVAL_LAG_DAYS
) -> DataFrame:
    """Compute how many of each quarter's charges were loaded by each ``lag_days`` offset from quarter end."""
    charges = dedupe_charges(
        select_dated_with_quarter(ledger), "quarter", arrived_at=F.min("loaded_at")
    )
    delay = F.datediff(utc_day("arrived_at"), quarter_last_day(F.col("quarter")))
    totals_by_delay = charges.groupBy("quarter", delay.alias("delay")).agg(
        F.count("*").alias("charges"), F.sum(F.abs("gross_amt")).alias("amount")
    )
    has_arrived = F.col("delay") <= F.col("wait_days")
    charge_count = sum_or_zero(F.when(has_arrived, F.col("charges")))
    return (
        totals_by_delay.withColumn("wait_days", F.explode(F.lit(list(lag_days))))
        .groupBy("quarter", "wait_days")
        .agg(
            charge_count.alias("charge_count"),
            sum_or_zero(F.when(has_arrived, F.col("amount")))
            .cast(MONEY_SUM_TYPE)
            .alias("abs_amount"),
            (charge_count / F.sum("charges")).alias("arrived_share"),
        )
        .withColumn("quarter", format_quarter(F.col("quarter")))
    )
