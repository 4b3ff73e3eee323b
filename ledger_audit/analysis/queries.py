"""Query entry points that run the audit controls and worklists on the tables in ``data_dir``."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.analysis import (
    anomalies,
    claims,
    matching,
    materiality,
    quality,
    relations,
    report_controls,
    sampling,
    scans,
    sketches,
    statutory,
    tax_reviews,
)
from ledger_audit.plans.exhibits import build_exhibits_by_period, build_period_exhibits
from ledger_audit.rules import AUDIT_PERIOD, Period
from ledger_audit.sources.published import publish_table
from ledger_audit.sources.tables import Tables
from ledger_audit.workspace import make_unique_path

HANDOVER_CUTOFF = datetime(2025, 1, 15, tzinfo=UTC)


def _with_request_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("report_id", "request_id")


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each requested report to the ledger, showing the lines and amounts each rule kept or dropped."""
    tables = Tables(spark, data_dir)
    return _with_request_id(
        report_controls.reconcile(tables.charge_lines(), tables.periods)
    )


def out_of_period_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find report lines dated outside their requested period, which could be claimed twice."""
    tables = Tables(spark, data_dir)
    return _with_request_id(
        report_controls.find_out_of_period_lines(tables.charge_lines(), tables.periods)
    )


def reported_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each requested report by cost type and category, with subtotals."""
    tables = Tables(spark, data_dir)
    return _with_request_id(
        report_controls.build_spend_rollup(
            tables.charge_lines("billing_cat_type"), tables.periods
        )
    )


def exhibit_renumbering(
    spark: SparkSession,
    data_dir: str,
    period: Period = AUDIT_PERIOD,
    cutoff: datetime = HANDOVER_CUTOFF,
) -> DataFrame:
    """Map the exhibit numbers in the report delivered at ``cutoff`` to the current exhibit numbers."""
    lines = Tables(spark, data_dir).charge_lines("loaded_at")
    return report_controls.compare_exhibit_numbers(
        lines.filter(F.col("loaded_at") < cutoff), lines, period
    )


def material_invoices_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each calendar quarter's reportable invoices."""
    return materiality.get_reportable_by_quarter(Tables(spark, data_dir).ledger)


def invoice_dense_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one sequence number per reportable invoice across the full ledger, largest first."""
    return materiality.rank_reportable_invoices(Tables(spark, data_dir).ledger)


def period_cutoff_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose lines span multiple quarters."""
    return materiality.find_cross_quarter_invoices(Tables(spark, data_dir).ledger)


def shared_invoice_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice numbers used by multiple vendors, and flag where pooling changes which vendors are reported."""
    return materiality.find_shared_invoice_numbers(Tables(spark, data_dir).ledger)


def excluded_invoice_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find material invoices excluded from the report by the journal and payroll prefixes."""
    tables = Tables(spark, data_dir)
    return materiality.find_excluded_invoices(tables.ledger, tables.crosswalk)


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quarter's review coverage at alternative thresholds."""
    return materiality.compute_threshold_coverage(Tables(spark, data_dir).ledger)


def top_vendors_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarter's top ten vendors by reportable amount."""
    return materiality.get_top_vendors(Tables(spark, data_dir).ledger)


def double_billed_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected duplicate invoices that a vendor billed again under a new number."""
    return anomalies.find_duplicate_invoices(Tables(spark, data_dir).ledger)


def split_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find below-threshold invoices for one well whose combined total reaches the threshold within a week."""
    return anomalies.find_split_purchases(Tables(spark, data_dir).ledger)


def credit_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each credit to a charge that it may reverse."""
    return anomalies.match_credits(Tables(spark, data_dir).ledger)


def charge_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges far above their category's median."""
    return anomalies.find_amount_outliers(Tables(spark, data_dir).ledger)


def recurring_charges_zeroed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges that deduplication zeroes out even though they were billed on different days."""
    return anomalies.find_recurring_charges(Tables(spark, data_dir).ledger)


def ledger_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the text columns that the report depends on, by load month."""
    return quality.profile_text_columns(Tables(spark, data_dir).ledger)


def owner_share_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges whose owner shares do not sum to the gross amount."""
    return quality.find_owner_share_mismatches(Tables(spark, data_dir).ledger)


def quarter_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each quarter's data completeness at several lags after quarter end."""
    return quality.compute_arrival_curve(Tables(spark, data_dir).ledger)


def missing_image_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List reportable invoices without a scanned image, so that copies can be requested."""
    tables = Tables(spark, data_dir)
    return scans.find_invoices_without_images(tables.ledger, tables.crosswalk)


def crosswalk_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find images that the lookup drops because they are in a later crosswalk entry or the fifth slot."""
    return scans.find_dropped_images(Tables(spark, data_dir).crosswalk)


def link_target_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each link in the requested reports to the scan folder that contains the file."""
    tables = Tables(spark, data_dir)
    exhibits = build_exhibits_by_period(
        tables.charge_lines(), tables.crosswalk, tables.periods
    )
    return _with_request_id(
        scans.resolve_link_targets(exhibits, tables.image_files, "report_id")
    )


def exhibit_manifest(
    spark: SparkSession, data_dir: str, period: Period = AUDIT_PERIOD
) -> DataFrame:
    """Publish the manifest of source files and pages to merge into each exhibit."""
    tables = Tables(spark, data_dir)
    manifest = scans.build_exhibit_manifest(
        build_period_exhibits(tables.charge_lines(), tables.crosswalk, period),
        tables.image_files,
    )
    return publish_table(manifest, make_unique_path(spark, "exhibit-manifest"))


def unreferenced_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scanned files that no crosswalk entry references."""
    tables = Tables(spark, data_dir)
    return scans.find_unreferenced_files(tables.image_files, tables.crosswalk)


def duplicate_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate documents stored under different file names for different invoices."""
    tables = Tables(spark, data_dir)
    return scans.find_duplicate_scans(tables.crosswalk, tables.image_files)


def crosswalk_normalized_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crosswalk entries that the lookup misses because of case, spaces, punctuation or leading zeros."""
    tables = Tables(spark, data_dir)
    return matching.find_normalized_matches(tables.ledger, tables.crosswalk)


def crosswalk_typo_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crosswalk entries at edit distance 1 from an unmatched invoice number."""
    tables = Tables(spark, data_dir)
    return matching.find_typo_matches(tables.ledger, tables.crosswalk)


def review_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews that are incomplete, have inconsistent totals or match no ledger invoice."""
    tables = Tables(spark, data_dir)
    return tax_reviews.find_review_errors(tables.reviews, tables.ledger)


def review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List reportable invoices that need a review or re-review, largest first."""
    tables = Tables(spark, data_dir)
    return tax_reviews.get_review_backlog(tables.ledger, tables.reviews)


def reviewed_tax_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reviewed tax on reportable invoices by quarter, including the portion without a scan."""
    tables = Tables(spark, data_dir)
    return tax_reviews.summarize_tax_by_quarter(
        tables.ledger, tables.reviews, tables.crosswalk
    )


def tax_allocation_to_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each invoice's tax to the owners who paid it."""
    tables = Tables(spark, data_dir)
    return tax_reviews.allocate_tax(tables.ledger, tables.reviews)


def overcharged_tax_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find taxed invoices in cost categories that are rarely taxed."""
    tables = Tables(spark, data_dir)
    return tax_reviews.find_unusually_taxed_invoices(tables.ledger, tables.reviews)


def refund_claim_schedule(
    spark: SparkSession, data_dir: str, period: Period = AUDIT_PERIOD
) -> DataFrame:
    """Return the claimable tax for each exhibit in a report, with the hold reason for any unclaimed tax."""
    tables = Tables(spark, data_dir)
    exhibits = build_period_exhibits(tables.charge_lines(), tables.crosswalk, period)
    return claims.build_claim_schedule(exhibits, tables.ledger, tables.reviews, period)


def implausible_tax_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose reviewed tax is implausible for their total."""
    tables = Tables(spark, data_dir)
    return claims.find_implausible_rates(tables.ledger, tables.reviews)


def statutory_tax_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each invoice's reviewed tax with the minimum and maximum tax at its wells' statutory rates."""
    tables = Tables(spark, data_dir)
    return statutory.check_tax_limits(tables.ledger, tables.tax_rates, tables.reviews)


def monetary_unit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample invoices with probability proportional to their amount."""
    return sampling.sample_monetary_units(Tables(spark, data_dir).ledger)


def small_invoice_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stratified, weighted sample of the invoices under the threshold."""
    return sampling.sample_below_threshold(Tables(spark, data_dir).ledger)


def small_invoice_tax_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tax on all invoices under the threshold, projected from the sample with a 95% confidence interval."""
    return sampling.project_tax(
        small_invoice_sample(spark, data_dir), Tables(spark, data_dir).sample_reviews
    )


def approx_invoice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly summaries and use them to estimate distinct invoice and vendor counts per period."""
    summaries = sketches.monthly_summaries(Tables(spark, data_dir).ledger)
    return sketches.estimate_period_counts(
        publish_table(summaries, make_unique_path(spark, "monthly-summaries"))
    )


def approx_invoice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of invoice totals for each quarter."""
    return sketches.estimate_total_percentiles(Tables(spark, data_dir).ledger)


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: catch-all invoice numbers and high-frequency vendors."""
    return sketches.find_frequent_values(Tables(spark, data_dir).ledger)


def vendor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve vendor names to business entities using spelling variants, name changes and shared codes."""
    return relations.group_vendor_aliases(Tables(spark, data_dir).ledger)


def shared_scan_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group invoices connected by shared scans, so that each group can be assigned to one reviewer."""
    return relations.group_invoices_by_shared_scans(Tables(spark, data_dir).crosswalk)


def rebill_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each rebilled invoice back to its original."""
    return relations.trace_rebills(Tables(spark, data_dir).ledger)
