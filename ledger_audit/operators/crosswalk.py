"""Operators for the crosswalk, a manually maintained mapping from invoices to their scanned images."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.functions.text import names_image, normalize_image_slots
from ledger_audit.operators.joins import look_up, look_up_salted
from ledger_audit.schema import IMAGE_COLUMNS, PLACEHOLDER, column, named

KEY_HEADER = "Invoice #"

# Metadata columns added when a crosswalk is loaded; never treated as key or image columns.
_METADATA_COLUMNS = ("row_id", "indexed_at", "workbook_id", "sheet_row", "entry_count")


def resolve_crosswalk(df: DataFrame, key_col: str = KEY_HEADER) -> DataFrame:
    """Resolve crosswalk columns by position, returning ``row_id``, ``invoice_no`` and ``image_1`` to ``image_4``.

    The key is ``key_col`` or ``invoice_no``, falling back to the first column. Up to four columns after it are
    used as the images, regardless of their names.
    """
    names = [name for name in df.columns if name not in _METADATA_COLUMNS]
    if "row_id" not in df.columns or not names:
        raise ValueError(
            "the cross-walk needs a key column and a unique 'row_id' that gives its order"
        )
    key_index = next(
        (names.index(name) for name in (key_col, "invoice_no") if name in names), 0
    )
    values = [column(name) for name in names[key_index:]] + [F.lit(None)] * len(
        IMAGE_COLUMNS
    )
    output_names = ("invoice_no", *IMAGE_COLUMNS)
    return df.select(
        "row_id",
        *(
            value.cast("string").alias(name)
            for name, value in zip(output_names, values)
        ),
    )


def dedupe_crosswalk(
    entries: DataFrame, *extra_cols: str, **aggregates: Column
) -> DataFrame:
    """Keep the first entry for each invoice number. Its missing values are never filled from later entries.

    ``extra_cols`` are also kept from that entry; ``aggregates`` are computed over all of the invoice's entries.
    """
    first_entry = F.min(F.struct("row_id", *extra_cols, *IMAGE_COLUMNS)).alias("first")
    deduped = (
        entries.filter(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(first_entry, *named(aggregates))
        .select("invoice_no", "first.*", *aggregates)
    )
    images = normalize_image_slots([F.col(name) for name in IMAGE_COLUMNS])
    return deduped.select("invoice_no", "row_id", *extra_cols, *images, *aggregates)


def attach_images(df: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Add the four image columns by exact string match on invoice number. Unmatched rows get placeholders.

    Ledger lines, identified by a ``row_id`` column, use a salted join. Other tables should have few rows per invoice.
    """
    lookup = dedupe_crosswalk(resolve_crosswalk(crosswalk))
    lookup = lookup.select(F.col("invoice_no").alias("_invoice_text"), *IMAGE_COLUMNS)
    keyed = df.withColumn("_invoice_text", F.col("invoice_no").cast("string"))
    filled_images = {
        name: F.coalesce(name, F.lit(PLACEHOLDER)) for name in IMAGE_COLUMNS
    }
    join_fn = (
        partial(look_up_salted, spread_by=["row_id"])
        if "row_id" in df.columns
        else look_up
    )
    return (
        join_fn(keyed, lookup, ["_invoice_text"])
        .withColumns(filled_images)
        .drop("_invoice_text")
    )


def referenced_images(image_cols: Sequence[str] = IMAGE_COLUMNS) -> Column:
    """Return an array of the file names referenced in a row's image columns."""
    return F.filter(F.array(*image_cols), names_image)


def explode_invoice_images(entries: DataFrame) -> DataFrame:
    """Return one row per distinct ``invoice_no`` and ``image`` pair in the deduplicated crosswalk."""
    images = F.explode(F.array_distinct(referenced_images())).alias("image")
    return dedupe_crosswalk(entries).select("invoice_no", images)


def with_has_image(invoices: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``has_image`` to a table with one row per invoice."""
    image_flags = dedupe_crosswalk(entries).select(
        "invoice_no", (F.size(referenced_images()) > 0).alias("has_image")
    )
    return invoices.join(image_flags, "invoice_no", "left").fillna({"has_image": False})
