"""Build report, exhibit and scan folder names, and hyperlinks to scanned images.

``year`` and ``month`` always refer to the report (its first listed month), never to an individual line's date.
They are columns so that one job can label multiple reports.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledger_audit.functions.dates import format_quarter
from ledger_audit.functions.text import names_image
from ledger_audit.rules import STANDARD_RULES, LinkStyle
from ledger_audit.schema import PLACEHOLDER


def sequence_label(number: Column) -> Column:
    """Zero-pad the number to at least three digits without truncating: ``007``, ``1000``."""
    digits = number.cast("string")
    return F.when(number >= 100, digits).otherwise(F.lpad(digits, 3, "0"))


def exhibit_prefix(year: Column, month: Column) -> Column:
    """Return the exhibit prefix, e.g. ``S202410-`` for October 2024.

    The tax authority's format always starts with ``S20``.
    """
    return F.format_string("S20%02d%02d-", year % 100, month)


def exhibit_filename(
    label: Column, is_first: Column, year: Column, month: Column
) -> Column:
    """Return the exhibit's file name for its first line and the placeholder for all other lines."""
    filename = F.concat(exhibit_prefix(year, month), label, F.lit(".pdf"))
    return F.when(is_first, filename).otherwise(PLACEHOLDER)


def report_name(
    year: Column, month: Column, title: str = STANDARD_RULES.report_title
) -> Column:
    """Return the standard file name of a report workbook."""
    return F.format_string("%04d %02d %s.xlsx", year, month, F.lit(title))


def quarter_labels(year: Column, month: Column) -> dict[str, Column]:
    """Return labels like ``2024 Q4`` for the month's quarter (``cur``) and the following quarter (``next``)."""
    current_quarter = year * 4 + ((month - 1) / 3).cast("int")
    return {
        "cur": format_quarter(current_quarter),
        "next": format_quarter(current_quarter + 1),
    }


def scan_folders(year: Column, month: Column) -> dict[str, Column]:
    """Return the two folders to search for a report's scans, since late invoices are scanned a quarter later."""
    return {
        key: F.concat(label, F.lit(" Invoices"))
        for key, label in quarter_labels(year, month).items()
    }


def hyperlink(
    image: Column, root: Column, folder: Column, style: LinkStyle = STANDARD_RULES.links
) -> Column:
    """Return a spreadsheet formula linking to the image, or the placeholder if the slot has no file name.

    Double quotes are escaped to prevent formula injection through file names.
    """
    path = F.concat_ws(style.separator, root, F.lit(style.image_folder), folder, image)
    formula = F.format_string(
        '=HYPERLINK("%1$s", "%1$s")', F.replace(path, F.lit('"'), F.lit('""'))
    )
    return F.when(names_image(image), formula).otherwise(PLACEHOLDER)
