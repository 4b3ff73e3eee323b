"""Tax reviews: the amounts that the tax team recorded from each scanned invoice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.operators.joins import look_up
from ledger_audit.schema import REVIEW_HEADERS, named


def current_reviews(reviews: DataFrame, *fields: str, **agg_exprs: Column) -> DataFrame:
    """Return ``review_id``, ``reviewed_at`` and the given fields, all from each invoice's latest review.

    Ties are broken by the highest ``review_id``. ``agg_exprs`` are computed over all of the invoice's reviews.
    """
    latest_review = F.max(F.struct("reviewed_at", "review_id", *fields)).alias(
        "current"
    )
    return (
        reviews.filter(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(latest_review, *named(agg_exprs))
        .select(
            "invoice_no",
            *(f"current.{name}" for name in ("review_id", "reviewed_at", *fields)),
            *agg_exprs,
        )
    )


def join_reviews(report_lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join each invoice's latest review to its first report line only, to avoid double counting.

    Review columns that the ledger supplies keep the ledger's values.
    """
    missing_cols = [name for name in REVIEW_HEADERS if name not in report_lines.columns]
    first_lines = (
        report_lines.filter("is_first")
        .groupBy("invoice_no")
        .agg(F.min("line_no").alias("line_no"))
    )
    reviews_by_line = first_lines.join(
        current_reviews(reviews, *missing_cols), "invoice_no"
    ).drop("invoice_no", "reviewed_at")
    return look_up(report_lines, reviews_by_line, ["line_no"])
