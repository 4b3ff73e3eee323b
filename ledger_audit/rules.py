"""Report configuration: the period a report covers and the rules it applies."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal

from ledger_audit.schema import COLUMN_OF_HEADER, LEDGER_HEADERS

# User input formats: a four-digit year and comma-separated months from 1 to 12. Spaces are allowed.
YEAR_PATTERN = r" *[0-9]{4} *"
MONTHS_PATTERN = r" *(?:1[0-2]|0?[1-9]) *(?:, *(?:1[0-2]|0?[1-9]) *)*+"


@dataclass(frozen=True)
class Period:
    """A year and a subset of its months. The first month *listed* is used in report and exhibit names."""

    year: int
    months: tuple[int, ...]

    def __post_init__(self) -> None:
        object.__setattr__(self, "months", tuple(self.months))
        if not isinstance(self.year, int) or not 1 <= self.year <= 9999:
            raise ValueError(f"the year must lie between 1 and 9999, not {self.year!r}")
        if not self.months or not all(
            isinstance(month, int) and 1 <= month <= 12 for month in self.months
        ):
            raise ValueError(
                f"months must be one or more numbers from 1 to 12, not {self.months!r}"
            )

    @classmethod
    def parse(cls, year_text: str, months_text: str) -> Period:
        """Parse a period from user input, such as ``"2024"`` and ``"10, 11, 12"``."""
        if not re.fullmatch(YEAR_PATTERN, year_text):
            raise ValueError(f"the year must have four digits, not {year_text!r}")
        if not re.fullmatch(MONTHS_PATTERN, months_text):
            raise ValueError(
                f"months must be numbers from 1 to 12 with commas, not {months_text!r}"
            )
        return cls(
            int(year_text), tuple(int(month) for month in months_text.split(","))
        )

    @classmethod
    def requested(cls, year: int | str, months: Sequence[int]) -> Period:
        """Build a period from job arguments. A year like ``24`` is rejected, as it would match no lines."""
        return cls.parse(str(year), ",".join(map(str, months)))

    @classmethod
    def of_quarter(cls, year: int, quarter: int) -> Period:
        return cls(year, tuple(range(3 * quarter - 2, 3 * quarter + 1)))

    @property
    def first_month(self) -> int:
        return self.months[0]

    @property
    def quarter(self) -> int:
        return (self.first_month + 2) // 3


@dataclass(frozen=True)
class LinkStyle:
    """Paths to scanned invoices in two storage locations: ``{root}/{image_folder}/{quarter folder}/{image}``.

    The defaults are for Windows. On Linux, pass e.g. ``drive_root="/mnt/scans", separator="/"``.
    """

    dropbox_root: str = "www.dropbox.com"
    drive_root: str = "F:"
    image_folder: str = "Images MP-BC-AP R4Q2"
    separator: str = "\\"

    @property
    def roots(self) -> dict[str, str]:
        return {"dropbox": self.dropbox_root, "drive": self.drive_root}


@dataclass(frozen=True)
class ExportFormat:
    """Site-specific overrides of the standard ledger export format.

    :param aliases: maps the site's headers to ledger column names, such as ``{"Payee": "vendor_name"}``.
    :param date_formats: Spark datetime patterns, such as ``dd-MMM-yyyy``. They replace ``M/d/yyyy``
        to avoid day/month ambiguity. ISO dates are always accepted.
    """

    aliases: Mapping[str, str] = field(default_factory=dict)
    date_formats: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if unknown_columns := sorted(set(self.aliases.values()) - set(LEDGER_HEADERS)):
            raise ValueError(
                f"{unknown_columns} are not among the ledger columns {list(LEDGER_HEADERS)}"
            )

    @property
    def column_of_header(self) -> dict[str, str]:
        return COLUMN_OF_HEADER | dict(self.aliases)


STANDARD_EXPORT = ExportFormat()


@dataclass(frozen=True)
class AuditRules:
    """Rules for selecting and numbering report lines.

    :param threshold: an invoice is material if its total reaches this amount, as a charge or a credit.
    :param excluded_prefixes: case-insensitive invoice number prefixes that mark journal or payroll entries.
    :param period_rule: ``"span"`` selects everything from the period's first line to its last, plus one
        line on each side; ``"strict"`` selects the listed months only.
    :param on_empty: if the period has no lines, report ``"all"`` lines, return an ``"empty"`` report, or
        raise an ``"error"``.
    :param numbering: ``"runs"`` numbers each run of consecutive lines of one invoice; ``"invoices"``
        keeps an invoice's lines together under exactly one number.
    :param headers: overrides of the standard workbook display headers, keyed by column name.
    :param max_tax_rate: tax above this fraction of an invoice's total is treated as an error.
    :param export: the headers and date formats of the ledger.
    """

    threshold: Decimal | int = 2000
    excluded_prefixes: tuple[str, ...] = ("GJ", "PE")
    period_rule: str = "span"
    on_empty: str = "all"
    numbering: str = "runs"
    links: LinkStyle = LinkStyle()
    report_title: str = "Sales Tax - ENTITY PY d1-4-4"
    sheet_name: str = "sales tax by invoice"
    headers: Mapping[str, str] = field(default_factory=dict)
    max_tax_rate: Decimal = Decimal("0.1")
    export: ExportFormat = STANDARD_EXPORT

    def __post_init__(self) -> None:
        if self.threshold < 0:
            raise ValueError(f"the threshold cannot be negative, got {self.threshold}")
        for name, allowed in RULE_CHOICES.items():
            if getattr(self, name) not in allowed:
                raise ValueError(
                    f"{name} must be one of {allowed}, not {getattr(self, name)!r}"
                )


RULE_CHOICES = {
    "period_rule": ("span", "strict"),
    "on_empty": ("all", "empty", "error"),
    "numbering": ("runs", "invoices"),
}
STANDARD_RULES = AuditRules()
STRICT_RULES = AuditRules(period_rule="strict", on_empty="empty", numbering="invoices")

# Default periods for the built-in queries: the quarter under audit,
# that quarter without its middle month, and a future month with no ledger lines yet.
AUDIT_PERIOD = Period(2024, (10, 11, 12))
GAPPED_PERIOD = Period(2024, (10, 12))
FUTURE_PERIOD = Period(2030, (1,))
