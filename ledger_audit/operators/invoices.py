"""Charge deduplication and invoice totals.

The ledger repeats a charge's gross amount on the line of every owner who shares it, so charges must be
deduplicated before they are summed. Totals use groupBy rather than window functions to handle skew: even an
invoice with a third of all lines is partially aggregated within each task before the shuffle.

``by`` specifies additional grouping columns that separate ledgers, such as a report or a quarter.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.functions.text import has_prefix
from ledger_audit.operators.columns import adapt_schema
from ledger_audit.operators.joins import look_up_salted
from ledger_audit.rules import STANDARD_RULES, AuditRules
from ledger_audit.schema import named
from ledger_audit.workspace import stage


def sum_or_zero(amount: Column | str) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0))


def date_sort_key() -> Column:
    """Return a struct of ``undated``, ``inv_ts`` and ``row_id`` that sorts lines by date, nulls last."""
    return F.struct(F.isnull("inv_ts").alias("undated"), "inv_ts", "row_id")


def dedupe_charges(lines: DataFrame, *by: str, **agg_exprs: Column) -> DataFrame:
    """Deduplicate lines to one row per charge, with its ``line_count`` and the given aggregations."""
    grouped = lines.groupBy(*dict.fromkeys((*by, *adapt_schema(lines).charge_key)))
    return grouped.agg(*named({"line_count": F.count("*")} | agg_exprs))


def aggregate_charges_by_invoice(
    charges: DataFrame, *by: str, **agg_exprs: Column
) -> DataFrame:
    """Compute ``total``, ``line_count``, ``charge_count`` and the given aggregations per non-null invoice
    number. Vendors that share an invoice number are grouped together unless ``by`` separates them.
    """
    default_aggs = {
        "total": sum_or_zero("gross_amt"),
        "line_count": F.sum("line_count"),
        "charge_count": F.count("*"),
    }
    invoiced_charges = charges.filter(F.col("invoice_no").isNotNull())
    return invoiced_charges.groupBy(*by, "invoice_no").agg(
        *named(default_aggs | agg_exprs)
    )


def aggregate_lines_by_invoice(
    lines: DataFrame, *by: str, **agg_exprs: Column
) -> DataFrame:
    """Deduplicate ledger lines into charges, then apply :func:`aggregate_charges_by_invoice`."""
    return aggregate_charges_by_invoice(dedupe_charges(lines, *by), *by, **agg_exprs)


def is_material(
    total: Column | str, threshold: Decimal | int = STANDARD_RULES.threshold
) -> Column:
    """Return whether the absolute total meets the materiality threshold, so credits also qualify."""
    return F.abs(total) >= threshold


def filter_material(
    df: DataFrame,
    threshold: Decimal | int = STANDARD_RULES.threshold,
    total_col: str = "invoice_total",
) -> DataFrame:
    """Keep the rows of material invoices. A null total is not material."""
    return df.filter(is_material(total_col, threshold))


def exclude_prefixes(
    df: DataFrame, prefixes: Sequence[str] = STANDARD_RULES.excluded_prefixes
) -> DataFrame:
    """Drop journal and payroll entries by prefix. ``PERM-7`` also matches; ``" GJ1"`` and nulls are kept."""
    return df.filter(~has_prefix(F.col("invoice_no"), prefixes))


def filter_reportable(
    invoices: DataFrame, rules: AuditRules = STANDARD_RULES
) -> DataFrame:
    """Filter aggregated invoices to those that are material and have no excluded prefix."""
    return filter_material(
        exclude_prefixes(invoices, rules.excluded_prefixes), rules.threshold, "total"
    )


def join_to_lines(
    lines: DataFrame,
    aggregates: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    only: Column | str = "true",
) -> DataFrame:
    """Join the group aggregates matching ``only`` back to their lines. ``aggregates`` must have a ``line_count``.

    The aggregates are staged first so Spark knows their actual size. If it is under the broadcast threshold,
    the lines are not shuffled. Otherwise large groups are salted, including those that ``only`` filters out.
    """
    staged = stage(aggregates, "line-groups")
    filtered = staged.filter(only).drop("line_count")
    return look_up_salted(
        lines,
        filtered,
        join_keys,
        how,
        spread_by=["row_id"],
        size="line_count",
        sizes=staged,
    )


def get_first_charge_lines(lines: DataFrame, *by: str) -> DataFrame:
    """Apply :func:`dedupe_charges`, adding ``first_row_id``, the charge's first line in date order."""
    first_row_id = (
        F.min(date_sort_key())["row_id"]
        if adapt_schema(lines).has_dates
        else F.min("row_id")
    )
    return dedupe_charges(lines, *by, first_row_id=first_row_id)


def flag_duplicates(lines: DataFrame, *by: str) -> DataFrame:
    """Add ``first_row_id``, the charge's first line in date order, and flag its other lines as ``is_duplicate``."""
    joined = join_to_lines(
        lines,
        get_first_charge_lines(lines, *by),
        [*by, *adapt_schema(lines).charge_key],
    )
    return joined.withColumn("is_duplicate", F.expr("first_row_id != row_id"))


def flag_and_total(lines: DataFrame) -> DataFrame:
    """Combine :func:`flag_duplicates` and :func:`invoice_total` using a single join back to the lines."""
    charge_key = adapt_schema(lines).charge_key
    charges = stage(get_first_charge_lines(lines), "charges")
    invoices = stage(
        _compute_invoice_totals(charges, charge_count=F.count("*")), "invoices"
    )
    with_totals = look_up_salted(
        charges, invoices, ["invoice_no"], spread_by=charge_key, size="charge_count"
    )
    charge_lookup = with_totals.select(*charge_key, "first_row_id", "invoice_total")
    joined = look_up_salted(
        lines,
        charge_lookup,
        charge_key,
        spread_by=["row_id"],
        size="line_count",
        sizes=charges,
    )
    return joined.withColumn("is_duplicate", F.expr("first_row_id != row_id"))


def with_first_occurrence_amount(lines: DataFrame) -> DataFrame:
    """Add ``first_amt``: the gross amount, even if null, on a charge's first line and 0 on its duplicates."""
    zero = F.lit(0).cast(lines.schema["gross_amt"].dataType)
    return lines.withColumn(
        "first_amt", F.when(F.col("is_duplicate"), zero).otherwise(F.col("gross_amt"))
    )


def invoice_total(lines: DataFrame, *by: str) -> DataFrame:
    """Add ``invoice_total`` to each line: 0 if all amounts are null, null if the invoice number is null."""
    totals = _compute_invoice_totals(
        dedupe_charges(lines, *by), *by, line_count=F.sum("line_count")
    )
    return join_to_lines(lines, totals, ["invoice_no", *by])


def _compute_invoice_totals(
    charges: DataFrame, *by: str, **agg_exprs: Column
) -> DataFrame:
    """Sum charges by invoice. The null invoice number also gets a row, since it can be a skewed key too."""
    total = F.when(F.col("invoice_no").isNotNull(), sum_or_zero("gross_amt"))
    return charges.groupBy(*by, "invoice_no").agg(
        total.alias("invoice_total"), *named(agg_exprs)
    )
