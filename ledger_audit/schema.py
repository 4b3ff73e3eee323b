"""Column names, types and display headers shared by all jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
MONEY_SUM_TYPE = "decimal(28,2)"

# The columns of a ledger export, in their usual order: name, type and report header.
LEDGER_COLUMNS = (
    ("owner", "string", "Owner"),
    ("billing_cat_type", "string", "Billing Cat Type"),
    ("property", "string", "Property"),
    ("billing_cat", "string", "Billing Cat"),
    ("invoice_no", "string", "Txn Invoice No"),
    ("inv_date", "string", "Txn Inv Date"),
    ("acct_date", "timestamp_ntz", "Txn Acct Date"),
    ("gross_amt", MONEY_TYPE, "Txn Gross Amt"),
    ("net_amt", MONEY_TYPE, "Txn Net Amt"),
    ("interest", "double", "Interest"),
    ("property_hid", "string", "Property Hid"),
    ("vendor_code", "string", "Vendor Code"),
    ("vendor_name", "string", "Vendor Name"),
    ("addr_1", "string", "Addr 1"),
    ("entity_tax_paid", MONEY_TYPE, "Entity Tax Pd Amt"),
    ("billing_date", "timestamp_ntz", "Billing Date"),
    ("color_code", "string", "Color Code"),
    ("memo", "string", "Memo"),
)
# Alternative headers used by some exports, mapped to the standard ones.
HEADER_ALIASES = {"Name 1": "Vendor Name"}
LEDGER_HEADERS = {name: header for name, _, header in LEDGER_COLUMNS}
COLUMN_OF_HEADER = {header: name for name, header in LEDGER_HEADERS.items()}
COLUMN_OF_HEADER |= {
    alias: COLUMN_OF_HEADER[header] for alias, header in HEADER_ALIASES.items()
}

# Deduplication key. A charge is billed once to each owner of the well; lines sharing this key are one charge.
CHARGE_KEY = ("vendor_name", "invoice_no", "property", "billing_cat", "gross_amt")

# Shown in a report in place of a missing image, link or exhibit name.
PLACEHOLDER = "0"

IMAGE_SLOTS = (1, 2, 3, 4)
IMAGE_COLUMNS = tuple(f"image_{slot}" for slot in IMAGE_SLOTS)
SEQUENCE_HEADERS = {"seq_no": "For Sequence #", "seq_label": "Sequence #"}
AMOUNT_HEADERS = {
    "first_amt": "Gross amount of first occurrence",
    "invoice_total": "Gross Amount of 100% of Invoice",
}
IMAGE_HEADERS = {f"image_{slot}": f"Image {slot} from Look-up" for slot in IMAGE_SLOTS}
EXHIBIT_HEADERS = {"exhibit_file": "Filename of Image for the UT Tax Comm."}

# Each image is linked in two storage locations, under both the current and the next quarter's folder.
STORE_TITLES = {"dropbox": "www.dropbox.com", "drive": "F drive"}
LINK_COLUMNS = {
    f"{store}_{slot}_{quarter}": (store, slot, quarter)
    for store in STORE_TITLES
    for slot in IMAGE_SLOTS
    for quarter in ("cur", "next")
}

# The columns that the tax team fills in from the scanned invoice, with their headers.
REVIEW_HEADERS = {
    "combined_tax": "UT + SJ Combined Sales Tax",
    "state_tax": "Utah State Sales Tax",
    "county_tax": "San Juan County Sales Tax",
    "other_local_tax": "Other local Utah tax",
    "other_entity_tax": "Other entity collecting tax",
    "tax_sum": "Sum of UT Tx Excl Chrgd by Entity",
    "entity_tax_paid": "Entity Tax Pd Amt",
    "notes": "Team Notes",
}

# Inclusive (first, last) ranges of ledger columns to hide, as the tax team does not need them.
HIDDEN_RANGES = (
    ("owner", "billing_cat_type"),
    ("net_amt", "interest"),
    ("property_hid", "vendor_code"),
    ("addr_1", "addr_1"),
    ("billing_date", "color_code"),
)
# Columns strictly between these two are also hidden.
HIDDEN_BETWEEN = ("color_code", "first_amt")


def column(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return F.col(quoted(name))


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column expression with its key, for use in ``select`` and ``agg``."""
    return [expr.alias(name) for name, expr in columns.items()]


def quoted(name: str) -> str:
    """Quote a column name so that ``select`` treats dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"
