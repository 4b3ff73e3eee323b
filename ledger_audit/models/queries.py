"""Queries that train and apply each model on the tables in ``data_dir`` and save it to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledger_audit.models import categories, tax, vendors
from ledger_audit.sources.tables import Tables
from ledger_audit.workspace import make_unique_path


def taxed_invoice_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each invoice includes sales tax, so the most likely ones are reviewed first."""
    tables = Tables(spark, data_dir)
    return tax.classify_taxed(
        tables.ledger, tables.reviews, make_unique_path(spark, "taxed-classifier")
    )


def invoice_tax_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tax on every reportable invoice, to size the claim before the review ends."""
    tables = Tables(spark, data_dir)
    return tax.estimate_tax(
        tables.ledger, tables.reviews, make_unique_path(spark, "tax-estimate")
    )


def billing_cat_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a cost category for every charge."""
    return categories.suggest_categories(
        Tables(spark, data_dir).ledger, make_unique_path(spark, "category-model")
    )


def vendor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vendors by billing category, so that similar vendors get the same tax treatment."""
    return vendors.segment_vendors(
        Tables(spark, data_dir).ledger, make_unique_path(spark, "segment-profiles")
    )


def unusual_invoice_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank invoices by their deviation from the vendor's baseline."""
    return vendors.rank_unusual_invoices(
        Tables(spark, data_dir).ledger, make_unique_path(spark, "vendor-habits")
    )
