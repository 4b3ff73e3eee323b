"""Graph analyses of transitively linked records: vendor aliases, shared scans and rebilled invoices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.functions.text import blank_to_null, is_blank
from ledger_audit.operators.crosswalk import explode_invoice_images
from ledger_audit.operators.graphs import find_chain_roots, group_by_shared_tokens
from ledger_audit.operators.joins import look_up, look_up_salted
from ledger_audit.schema import named
from ledger_audit.workspace import checkpoint

REBILL_MEMO_PREFIX = "REBILL OF "


def group_vendor_aliases(ledger: DataFrame) -> DataFrame:
    """Group vendor names that refer to the same business.

    Names are linked if they share a vendor code or match after lowercasing and removing non-alphanumerics.
    """
    accounts = checkpoint(
        ledger.groupBy(F.col("vendor_name").alias("member"), "vendor_code")
        .agg(F.count("*").alias("lines"))
        .filter(~is_blank(F.col("member")))
        .withColumn("vendor_code", blank_to_null(F.col("vendor_code")))
    )
    normalized_name = F.nullif(
        F.regexp_replace(F.lower("member"), r"[^\p{L}\p{Nd}]+", ""), F.lit("")
    )
    tokens = F.array(
        F.concat(F.lit("code:"), "vendor_code"),
        F.concat(F.lit("name:"), normalized_name),
    )
    member_tokens = accounts.select("member", F.explode(tokens).alias("token")).filter(
        "token IS NOT NULL"
    )
    vendor_groups = _summarize_groups(
        accounts,
        group_by_shared_tokens(member_tokens),
        code_count=F.count_distinct("vendor_code"),
        line_count=F.sum("lines"),
    )
    return vendor_groups.withColumnsRenamed(
        {"member": "vendor_name", "leader": "group_name", "members": "name_count"}
    )


def group_invoices_by_shared_scans(crosswalk: DataFrame) -> DataFrame:
    """Group invoices that share scans, directly or transitively."""
    member_tokens = checkpoint(
        explode_invoice_images(crosswalk).toDF("member", "token")
    )
    invoice_groups = _summarize_groups(
        member_tokens,
        group_by_shared_tokens(member_tokens),
        image_count=F.count_distinct("token"),
    )
    return invoice_groups.withColumnsRenamed(
        {"member": "invoice_no", "leader": "bundle_id", "members": "invoice_count"}
    )


def _summarize_groups(
    df: DataFrame, group_assignments: DataFrame, **measures: Column
) -> DataFrame:
    """Return each ``member`` with its group's ID (``leader``), size (``members``) and aggregated ``measures``."""
    assigned_rows = checkpoint(
        look_up(df, group_assignments, ["member"]).withColumn(
            "leader", F.coalesce("leader", "member")
        )
    )
    group_stats = assigned_rows.groupBy("leader").agg(
        F.count_distinct("member").alias("members"), *named(measures)
    )
    return look_up_salted(
        assigned_rows.select("member", "leader").distinct(),
        group_stats,
        ["leader"],
        spread_by=["member"],
    )


def get_rebill_parents(ledger: DataFrame) -> DataFrame:
    """Map each rebill (``node``) to the invoice it replaces (``parent``), according to its first rebill memo."""
    rebills = ledger.filter(
        F.col("memo").startswith(REBILL_MEMO_PREFIX)
        & (F.col("memo") != REBILL_MEMO_PREFIX)
    )
    parent = F.min_by(
        F.substr("memo", F.lit(len(REBILL_MEMO_PREFIX) + 1)), "row_id"
    ).alias("parent")
    return (
        rebills.filter("invoice_no IS NOT NULL")
        .groupBy(F.col("invoice_no").alias("node"))
        .agg(parent)
    )


def trace_rebills(ledger: DataFrame) -> DataFrame:
    """Trace each rebill back to its original invoice."""
    invoices = ledger.selectExpr("invoice_no AS root", "true AS in_ledger").distinct()
    return look_up_salted(
        find_chain_roots(get_rebill_parents(ledger)),
        invoices,
        ["root"],
        spread_by=["node"],
    ).selectExpr(
        "node AS invoice_no",
        "parent AS parent_invoice_no",
        "root AS root_invoice_no",
        "depth",
        "CASE WHEN root IS NULL THEN 'loop' WHEN in_ledger THEN 'traced' ELSE 'unknown_root' END AS status",
    )
