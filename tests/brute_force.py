"""Pure-Python reference implementation of the report rules, written for clarity rather than speed."""

from __future__ import annotations

import re
from datetime import datetime
from decimal import Decimal

from ledger_audit import Period

CHARGE_KEY = ("vendor_name", "invoice_no", "property", "billing_cat", "gross_amt")
_DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
    r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d": "%Y-%m-%d %H:%M:%S",
    r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
}


def parse_date(text: str | None) -> datetime | None:
    trimmed = (text or "").strip(" ")
    for pattern, date_format in _DATE_FORMATS.items():
        if re.fullmatch(pattern, trimmed, re.ASCII):
            try:
                return datetime.strptime(trimmed, date_format)
            except ValueError:
                return None
    return None


def _nulls_last(*values: object) -> list:
    return [(1, 0) if value is None else (0, value) for value in values]


def report(lines: list[dict], period: Period, has_amounts: bool = True) -> list[dict]:
    """Return the sorted, numbered report lines. Input lines need ``row_id``, ``inv_ts`` and the charge key columns."""
    sorted_lines = sorted(
        lines, key=lambda line: _nulls_last(line["inv_ts"], line["row_id"])
    )
    year_months = [
        line["inv_ts"] and (line["inv_ts"].year, line["inv_ts"].month)
        for line in sorted_lines
    ]
    in_period = [
        year_month in {(period.year, month) for month in period.months}
        for year_month in year_months
    ]
    selected_lines = [
        line
        for index, line in enumerate(sorted_lines)
        if not any(in_period)
        or (any(in_period[: index + 2]) and any(in_period[max(index - 1, 0) :]))
    ]
    charges = [tuple(line[column] for column in CHARGE_KEY) for line in selected_lines]
    report_lines = []
    for index, line in enumerate(selected_lines):
        invoice_no = line["invoice_no"]
        total = sum(
            (charge[-1] or 0 for charge in set(charges) if charge[1] == invoice_no),
            Decimal(0),
        )
        first_amt = (
            line["gross_amt"] if charges.index(charges[index]) == index else Decimal(0)
        )
        if (invoice_no or "").upper().startswith(("GJ", "PE")):
            continue
        if not has_amounts:
            report_lines.append(line | {"first_amt": None, "invoice_total": None})
        elif invoice_no is not None and abs(total) >= 2000:
            report_lines.append(line | {"first_amt": first_amt, "invoice_total": total})

    def get_sort_key(line: dict) -> list:
        total, amount = (
            line[column] and -line[column] for column in ("invoice_total", "gross_amt")
        )
        return _nulls_last(total, *(line[column] for column in CHARGE_KEY[:-1]), amount)

    report_lines.sort(key=get_sort_key)
    seq_no, previous_invoice_no = 0, None
    for line_no, line in enumerate(report_lines, start=1):
        is_new_invoice = (
            previous_invoice_no is None or line["invoice_no"] != previous_invoice_no
        )
        seq_no = seq_no + is_new_invoice
        previous_invoice_no = line["invoice_no"]
        file_name = (
            f"S20{period.year % 100:02d}{period.first_month:02d}-{seq_no:03d}.pdf"
        )
        line.update(
            line_no=line_no,
            seq_no=seq_no,
            exhibit_file=file_name if is_new_invoice else "0",
        )
    return report_lines
