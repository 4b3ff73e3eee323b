"""Checks for invoice scans that are missing, dropped by the lookup, misfiled, unreferenced or duplicated.

File names are compared case-insensitively to match the file systems that store them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_audit.analysis.materiality import reportable_invoices
from ledger_audit.functions.labels import scan_folders
from ledger_audit.functions.text import names_image
from ledger_audit.operators.crosswalk import (
    dedupe_crosswalk,
    explode_invoice_images,
    referenced_images,
)
from ledger_audit.operators.joins import broadcast_if_small, look_up, look_up_salted
from ledger_audit.rules import STANDARD_RULES, AuditRules
from ledger_audit.schema import IMAGE_COLUMNS, IMAGE_SLOTS
from ledger_audit.workspace import checkpoint

# A crosswalk entry has one more image slot than a report shows.
CROSSWALK_IMAGE_COLUMNS = (*IMAGE_COLUMNS, "image_5")


def find_invoices_without_images(
    ledger: DataFrame, crosswalk: DataFrame, rules: AuditRules = STANDARD_RULES
) -> DataFrame:
    """Return reportable invoices for which the lookup finds no image, with the ``reason``."""
    first_entries = crosswalk.groupBy("invoice_no").agg(
        F.min("row_id").alias("first_entry"),
        F.min(F.when(F.size(referenced_images()) > 0, F.col("row_id"))).alias(
            "first_with_image"
        ),
    )
    reason = F.expr(
        """CASE WHEN first_entry IS NULL THEN 'not_listed'
                WHEN first_with_image IS NULL THEN 'empty_slots'
                WHEN first_with_image > first_entry THEN 'in_later_row' END AS reason"""
    )
    invoices = reportable_invoices(ledger, rules).join(
        first_entries, "invoice_no", "left"
    )
    return invoices.select("invoice_no", "total", "first_vendor", reason).filter(
        "reason IS NOT NULL"
    )


def find_dropped_images(crosswalk: DataFrame) -> DataFrame:
    """Return images that the lookup drops because it reads only four slots of an invoice's first entry."""
    image_refs = (
        crosswalk.select(
            "invoice_no",
            "row_id",
            F.explode(referenced_images(CROSSWALK_IMAGE_COLUMNS)).alias("image"),
        )
        .groupBy("invoice_no", "image")
        .agg(F.min("row_id").alias("found_row_id"))
    )
    first_entries = dedupe_crosswalk(crosswalk, listed=F.count("*")).select(
        "invoice_no",
        "listed",
        F.col("row_id").alias("kept_row_id"),
        F.array_distinct(referenced_images()).alias("kept"),
    )
    comparison = look_up_salted(
        image_refs,
        checkpoint(first_entries),
        ["invoice_no"],
        "inner",
        spread_by=["image"],
        size="listed",
    )
    return comparison.filter("NOT array_contains(kept, image)").selectExpr(
        "invoice_no",
        "image",
        "kept_row_id",
        "found_row_id",
        "if(found_row_id = kept_row_id, 'fifth_slot', 'later_row') AS cause",
        "size(kept) AS kept_count",
    )


def _explode_exhibit_slots(exhibits: DataFrame) -> DataFrame:
    """Return one row per exhibit and image, with both linked folders; ``slot`` is null if there are no images."""
    slots = F.array(
        *(
            F.struct(F.lit(slot).alias("slot"), F.col(f"image_{slot}").alias("image"))
            for slot in IMAGE_SLOTS
        )
    )
    folders = scan_folders(F.col("report_year"), F.col("report_month"))
    populated_slots = F.filter(slots, lambda slot: names_image(slot["image"]))
    exploded = exhibits.select("*", F.inline_outer(populated_slots))
    return exploded.withColumns(
        {"name": F.lower("image")}
        | {f"{quarter}_folder": folder for quarter, folder in folders.items()}
    )


def resolve_link_targets(
    exhibits: DataFrame, files: DataFrame, *group_cols: str
) -> DataFrame:
    """Check each exhibit image link against the file listing and report where the file was found."""
    file_locations = checkpoint(
        files.select(F.lower("file_name").alias("name"), "folder").distinct()
    )
    links = _explode_exhibit_slots(exhibits).filter("slot IS NOT NULL")
    join_keys = ["name", "cur_folder", "next_folder"]
    folder_counts = file_locations.groupBy("name").agg(
        F.count("*").alias("folder_count")
    )
    targets = look_up(
        links.groupBy(join_keys).agg(F.count("*").alias("links")),
        folder_counts,
        ["name"],
    )
    for quarter in ("cur", "next"):
        folder_lookup = file_locations.selectExpr(
            "name", f"folder AS {quarter}_folder", f"true AS in_{quarter}"
        )
        targets = look_up(targets, folder_lookup, ["name", f"{quarter}_folder"])
    return look_up_salted(
        links, checkpoint(targets), join_keys, spread_by=["seq_no"], size="links"
    ).selectExpr(
        *group_cols,
        "seq_no",
        "slot",
        "invoice_no",
        "image",
        """CASE WHEN in_cur AND in_next THEN 'both'
                WHEN in_cur THEN 'current'
                WHEN in_next THEN 'next'
                WHEN folder_count > 0 THEN 'elsewhere'
                ELSE 'missing' END AS found_in""",
        "coalesce(folder_count, 0) AS folder_count",
    )


def build_exhibit_manifest(exhibits: DataFrame, files: DataFrame) -> DataFrame:
    """List the files and pages that make up each exhibit of a single report, ordered by exhibit and slot.

    An image's source is its latest listing in the report's own folder, falling back to the next quarter's.
    An exhibit without images has one row with slot 0.
    """
    slots = _explode_exhibit_slots(exhibits)
    folders = slots.selectExpr(
        "stack(2, cur_folder, true, next_folder, false) AS (folder, preferred)"
    ).distinct()
    listing = F.struct("preferred", "modified_at", "size_bytes", "page_count", "folder")
    sources = (
        look_up(files, broadcast_if_small(folders), ["folder"], "inner")
        .groupBy(F.lower("file_name").alias("name"))
        .agg(F.max(listing).alias("source"))
        .select("name", "source.folder", "source.size_bytes", "source.page_count")
    )
    cumulative_pages = F.sum("page_count").over(
        Window.partitionBy("seq_no").orderBy("slot")
    )
    return (
        look_up_salted(slots, sources, ["name"], spread_by=["seq_no"])
        .fillna({"slot": 0})
        .repartitionByRange("seq_no")
        .withColumn("first_page", cumulative_pages - F.col("page_count") + 1)
        .sortWithinPartitions("seq_no", "slot")
        .select(
            "exhibit_file",
            "slot",
            "invoice_no",
            "image",
            "folder",
            "size_bytes",
            "page_count",
            "first_page",
        )
    )


def find_unreferenced_files(files: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return files not referenced in the crosswalk; ``is_copy`` flags a checksum match with a referenced file."""
    latest_version = F.max(F.struct("modified_at", "size_bytes", "checksum")).alias(
        "newest"
    )
    latest_files = (
        files.groupBy("folder", "file_name")
        .agg(latest_version)
        .select(
            "folder",
            "file_name",
            "newest.size_bytes",
            "newest.checksum",
            F.lower("file_name").alias("name"),
        )
    )
    image_refs = crosswalk.select(
        F.explode(F.array(*CROSSWALK_IMAGE_COLUMNS)).alias("image")
    ).filter("image IS NOT NULL")
    referenced_names = image_refs.selectExpr(
        "lower(image) AS name", "true AS named"
    ).distinct()
    flagged_files = checkpoint(look_up(latest_files, referenced_names, ["name"]))
    referenced_checksums = (
        flagged_files.filter("named AND checksum IS NOT NULL")
        .selectExpr("checksum", "true AS is_copy")
        .distinct()
    )
    unreferenced_files = look_up_salted(
        flagged_files.filter("named IS NULL"),
        referenced_checksums,
        ["checksum"],
        spread_by=["folder", "name"],
    )
    return unreferenced_files.fillna({"is_copy": False}).drop("name", "named")


def find_duplicate_scans(crosswalk: DataFrame, files: DataFrame) -> DataFrame:
    """Return invoices whose scans share a checksum under different file names, a sign of double billing.

    Checksums with only one file name are filtered out before joining to invoices. This avoids join fan-out
    when every invoice references a cover sheet that has multiple versions.
    """
    image_refs = checkpoint(
        explode_invoice_images(crosswalk).select(
            "invoice_no", F.lower("image").alias("name")
        )
    )
    file_checksums = (
        files.filter("checksum IS NOT NULL")
        .select(F.lower("file_name").alias("name"), "checksum")
        .distinct()
    )
    referenced_names = image_refs.select("name").distinct()
    referenced_files = checkpoint(
        look_up_salted(
            file_checksums,
            referenced_names,
            ["name"],
            "left_semi",
            spread_by=["checksum"],
        )
    )
    duplicate_checksums = (
        referenced_files.groupBy("checksum")
        .agg(F.count("*").alias("name_count"))
        .filter("name_count > 1")
    )
    duplicate_files = look_up_salted(
        referenced_files,
        duplicate_checksums,
        ["checksum"],
        "inner",
        spread_by=["name"],
        size="name_count",
    )
    candidates = look_up_salted(
        image_refs, duplicate_files, ["name"], "inner", spread_by=["invoice_no"]
    )
    invoice_checksums = checkpoint(candidates.drop("name").distinct())
    shared_checksums = (
        invoice_checksums.groupBy("checksum")
        .agg(
            F.min("invoice_no").alias("first_invoice_no"),
            F.count("*").alias("invoice_count"),
        )
        .filter("invoice_count > 1")
    )
    duplicates = look_up_salted(
        invoice_checksums,
        shared_checksums,
        ["checksum"],
        "inner",
        spread_by=["invoice_no"],
        size="invoice_count",
    )
    return duplicates.select(
        "checksum", "invoice_no", "first_invoice_no", "invoice_count", "name_count"
    )
