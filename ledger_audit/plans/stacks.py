"""Split a report's lines into *line groups*: bounded sets of contiguous report lines, numbered as a unit.

A vendor invoice (one vendor's lines for one invoice number) is usually a single group. If one is oversized, all
vendor invoices with that number are split by charge key, date and a short ``row_id`` range to mitigate skew. The
resulting groups stay small even if a single charge accounts for a third of the ledger.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledger_audit.operators.columns import adapt_schema
from ledger_audit.operators.invoices import dedupe_charges, sum_or_zero
from ledger_audit.operators.running import StartsRun
from ledger_audit.plans.exhibits import number_groups, select_reportable_invoices
from ledger_audit.rules import AuditRules
from ledger_audit.workspace import get_shuffle_partitions, stage


class LineGroups(NamedTuple):
    """All ``lines``, the ``numbered`` groups of the reportable ones, and the join ``key`` between the two."""

    lines: DataFrame
    numbered: DataFrame
    key: list[str]


def build_line_groups(
    lines: DataFrame,
    crosswalk: DataFrame | None,
    rules: AuditRules,
    by: Sequence[str],
    max_rows: int,
) -> LineGroups:
    """Build line groups with the :func:`number_groups` columns and ``starts_charge``. ``max_rows`` is the skew threshold."""
    ledger_schema, lines = adapt_schema(lines), lines.withColumn(
        "row_range", _row_id_bucket(lines, max_rows)
    )
    # Sorting is fastest when the leading key has high cardinality.
    group_key = [
        *(
            name
            for name in ("invoice_no", "vendor_name")
            if name in ledger_schema.charge_key
        ),
        *by,
    ]
    split_key = [
        name
        for name in (*ledger_schema.charge_key, "inv_ts", "row_range")
        if name in lines.columns and name not in group_key
    ]

    charges = dedupe_charges(lines, *by)
    sum_columns = ["line_count", *(["gross_amt"] if ledger_schema.has_amounts else [])]
    vendor_invoices = stage(
        charges.groupBy(group_key).agg(
            *(F.sum(name).alias(name) for name in sum_columns)
        ),
        "bills",
    )
    invoices = select_reportable_invoices(vendor_invoices, crosswalk, rules, *by)
    if ledger_schema.has_amounts:
        (total_field,) = charges.select(sum_or_zero("gross_amt")).schema
        invoices = invoices.withColumn(
            "invoice_total", F.col("invoice_total").cast(total_field.dataType)
        )

    is_skewed = _is_skewed_invoice(vendor_invoices, max_rows)
    split_groups = (
        lines.filter(is_skewed)
        .groupBy(*group_key, *split_key)
        .agg(F.count("*").alias("line_count"))
    )
    unsplit_groups = vendor_invoices.filter(~is_skewed).select(*group_key, "line_count")
    groups = unsplit_groups.unionByName(
        stage(split_groups, "bill-pieces"), allowMissingColumns=True
    )

    order_by = [*ledger_schema.line_order()[:-1], F.asc("row_range")]
    numbered = number_groups(
        groups,
        invoices,
        order_by,
        by,
        starts_charge=StartsRun(F.struct(*by, *ledger_schema.charge_key)),
    )
    split_id = F.when(
        is_skewed,
        F.struct(*split_key).cast(lines.select(split_key).schema.toNullable()),
    )
    keyed_lines = lines.withColumn("_piece", split_id).drop("row_range")
    return LineGroups(
        keyed_lines,
        numbered.withColumn("_piece", split_id).drop(*split_key),
        [*group_key, "_piece"],
    )


def _is_skewed_invoice(vendor_invoices: DataFrame, max_rows: int) -> Column:
    """Build a predicate for skewed invoice numbers, using literals so other rows are filtered out during the scan.

    Only the largest vendor invoices qualify, four per shuffle partition. Any other has at most a quarter of an
    average partition's lines. A hash collision splits an extra invoice number, which does not affect the result.
    """
    oversized = vendor_invoices.filter(F.col("line_count") > max_rows).orderBy(
        F.desc("line_count")
    )
    hashes = oversized.select(F.xxhash64("invoice_no")).take(
        4 * get_shuffle_partitions(vendor_invoices.sparkSession)
    )
    hash_literals = ", ".join(f"{value}L" for (value,) in sorted(set(hashes)))
    return F.expr(f"xxhash64(invoice_no) IN ({hash_literals})" if hashes else "false")


def _row_id_bucket(lines: DataFrame, bucket_size: int) -> Column:
    is_numeric = isinstance(lines.schema["row_id"].dataType, NumericType)
    return F.expr(f"row_id - pmod(row_id, {bucket_size})" if is_numeric else "row_id")
