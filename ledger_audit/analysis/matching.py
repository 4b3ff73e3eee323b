"""Fuzzy matching for crosswalk entries whose manually entered invoice numbers fail the exact lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.functions.text import is_blank
from ledger_audit.operators.joins import look_up
from ledger_audit.workspace import checkpoint


def _union_invoice_numbers(ledger: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return each distinct invoice number in either table, with ``in_ledger`` and its lowest ``crosswalk_row_id``."""
    ledger_numbers = ledger.selectExpr(
        "invoice_no", "true AS in_ledger", "NULL AS row_id"
    )
    crosswalk_numbers = crosswalk.selectExpr(
        "invoice_no", "false AS in_ledger", "row_id"
    )
    return checkpoint(
        ledger_numbers.union(crosswalk_numbers)
        .filter("invoice_no IS NOT NULL")
        .groupBy("invoice_no")
        .agg(
            F.bool_or("in_ledger").alias("in_ledger"),
            F.min("row_id").alias("crosswalk_row_id"),
        )
    )


def match_key(invoice_no: Column) -> Column:
    """Normalize an invoice number to uppercase ASCII letters and digits, without leading zeros."""
    return F.ltrim(
        F.upper(F.regexp_replace(invoice_no, "[^A-Za-z0-9]+", "")), F.lit("0")
    )


def find_normalized_matches(ledger: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Find unmatched invoices with a crosswalk entry that differs only in case, spaces, punctuation or leading zeros.

    Suggests the entry with the lowest row id. ``taken`` is true if it exactly matches another ledger invoice.
    """
    numbers = _union_invoice_numbers(ledger, crosswalk).withColumn(
        "match_key", match_key(F.col("invoice_no"))
    )
    first_entry = F.min(F.struct("crosswalk_row_id", "invoice_no", "in_ledger")).alias(
        "first"
    )
    crosswalk_numbers = numbers.filter("crosswalk_row_id IS NOT NULL")
    candidates = crosswalk_numbers.groupBy("match_key").agg(
        first_entry, F.count("*").alias("candidate_count")
    )
    unmatched = numbers.filter("crosswalk_row_id IS NULL AND match_key != ''").select(
        "invoice_no", "match_key"
    )
    return look_up(unmatched, candidates, ["match_key"], "inner").selectExpr(
        "invoice_no",
        "match_key",
        "first.crosswalk_row_id",
        "first.invoice_no AS crosswalk_invoice_no",
        "candidate_count",
        "first.in_ledger AS taken",
    )


def _wildcard_hashes(col_name: str) -> Column:
    """Explode a string into hashed patterns with one wildcard, replacing each character or inserted at each position.

    Two different strings share a pattern if and only if their edit distance is 1.
    """
    return F.expr(f"""explode(concat(
            transform(sequence(1, length({col_name})), i -> xxhash64(i, overlay({col_name}, '', i, 1))),
            transform(sequence(1, length({col_name}) + 1), i -> xxhash64(i, {col_name}))
        )) AS pattern""")


def find_typo_matches(ledger: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Find all pairs of an unmatched invoice and an unused crosswalk entry whose numbers have edit distance 1.

    Using wildcard patterns as the join key avoids a cross join, so cost scales with the input size plus the
    number of matches. The Levenshtein filter only guards against hash collisions.
    """
    numbers = _union_invoice_numbers(ledger, crosswalk).filter(
        ~is_blank(F.col("invoice_no"))
    )
    unmatched = numbers.filter("crosswalk_row_id IS NULL").select(
        "invoice_no", _wildcard_hashes("invoice_no")
    )
    unused_entries = numbers.filter("NOT in_ledger").select(
        F.col("invoice_no").alias("crosswalk_invoice_no"),
        "crosswalk_row_id",
        _wildcard_hashes("invoice_no"),
    )
    candidates = unmatched.join(unused_entries, "pattern").drop("pattern").distinct()
    pairs = checkpoint(
        candidates.filter("levenshtein(invoice_no, crosswalk_invoice_no) = 1")
    )
    with_counts = pairs
    for key in ("invoice_no", "crosswalk_invoice_no"):
        with_counts = look_up(
            with_counts,
            pairs.groupBy(key).agg(F.count("*").alias(f"{key}_pairs")),
            [key],
        )
    return with_counts.selectExpr(
        "invoice_no",
        "crosswalk_invoice_no",
        "crosswalk_row_id",
        "decode(length(crosswalk_invoice_no) - length(invoice_no), 1, 'inserted', -1, 'deleted', 'replaced') AS edit",
        "invoice_no_pairs = 1 AND crosswalk_invoice_no_pairs = 1 AS unambiguous",
    )
