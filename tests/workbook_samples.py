"""Edge-case sample workbooks and a plain-Python reference implementation of their expected load results.

The corrupt files are synthetic test data.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests import brute_force, workbook_files
from tests.workbook_files import RawCell, build_workbook

HEADERS = {
    *(
        "Owner",
        "Billing Cat Type",
        "Property",
        "Billing Cat",
        "Txn Invoice No",
        "Txn Inv Date",
        "Txn Acct Date",
    ),
    *(
        "Txn Gross Amt",
        "Txn Net Amt",
        "Interest",
        "Property Hid",
        "Vendor Code",
        "Name 1",
        "Vendor Name",
    ),
    *("Addr 1", "Entity Tax Pd Amt", "Billing Date", "Color Code", "Memo"),
}
MESSY_LEDGER = build_workbook(
    {
        "JIB Pivot": [["Txn Invoice No"], ["not this sheet"]],
        "empty": [],
        "my jib": [
            ["Owner"],
            [],
            [
                "Memo",
                "Name 1",
                None,
                "Txn Invoice No",
                "Txn Gross Amt",
                "Txn Inv Date",
                "Memo",
                "Ok.?",
                "Color Code",
            ],
            [
                "=1+1",
                " Acme ",
                7,
                123,
                2100.005,
                datetime(2024, 10, 3, 13, 30),
                "second",
                True,
            ],
            [],
            [
                "N/A",
                "Acme",
                8,
                "123",
                "-0.125",
                " 10/4/2024 ",
                None,
                False,
                None,
                "stray",
            ],
            [2.5, "Bolt", None, "00123", "3,000", 45296],
            [None, "Bolt", None, "B-1", 5000, "pending"],
            ["NULL", None, None, RawCell('t="e"', "<v>#REF!</v>")],
        ],
        "JIB later": [["Txn Invoice No"], ["nor this one"]],
    }
)
NO_AMOUNT_COLUMNS = build_workbook(
    {
        "Data": [
            ["Txn Invoice No", "Owner"],
            [None, "O1"],
            ["B-1"],
            [None, "O2"],
            ["gj1"],
            ["B-1"],
        ]
    }
)
HEADER_ONLY = build_workbook(
    {
        "Pivot JIB": [
            ["Interest", "Txn Invoice No", "Txn Net Amt", "Entity Tax Pd Amt"]
        ],
        "Data": [],
    }
)
NO_INVOICE_COLUMN = build_workbook({"JIB": [["Owner", "txn invoice no"], ["O1", "A"]]})
HEADER_BEYOND_SCAN_LIMIT = build_workbook(
    {"JIB": [*[[]] * 50, ["Txn Invoice No"], ["A"]]}
)
MALFORMED_LAST_SHEET = build_workbook(
    {"JIB": [["Txn Invoice No"], ["A"]], "Notes": [[RawCell("", "<v>")]]}
)
INVALID_LEDGERS = [
    NO_INVOICE_COLUMN,
    HEADER_BEYOND_SCAN_LIMIT,
    MALFORMED_LAST_SHEET,
    MESSY_LEDGER[:200],
    b"",
]
LEDGERS = [MESSY_LEDGER, NO_AMOUNT_COLUMNS, HEADER_ONLY, *INVALID_LEDGERS]
CROSSWALK_WORKBOOK = build_workbook(
    {
        "Any": [
            ["Box", "Invoice #", "x"],
            [1, 123, 'a "1".pdf', " ", "nan", 4, "fifth"],
            [2, "123", "late"],
            [3],
        ],
        "Stale": [["Invoice #"], ["B-1", "stale.pdf"]],
    }
)
CROSSWALKS = [
    CROSSWALK_WORKBOOK,
    build_workbook({"Sheet": [[], ["B-1", None, "b.pdf"], [123, "later file"]]}),
    b"not a workbook",
]


def write_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the source workbook tables, adding the edge-case workbooks (including one duplicate) with the lowest IDs."""
    for table_name, workbooks in (
        ("ledger_workbooks", [*LEDGERS, NO_AMOUNT_COLUMNS]),
        ("crosswalk_workbooks", CROSSWALKS),
    ):
        source_table = pq.read_table(source_dir / f"{table_name}.parquet")
        sample_rows = [
            {
                "workbook_id": index - 100,
                "file_name": "odd.xlsx",
                "received_at": datetime(2025 - index // 4, 1, 1, tzinfo=UTC),
                "file_bytes": content,
            }
            for index, content in enumerate(workbooks)
        ]
        pq.write_table(
            pa.concat_tables(
                [source_table, pa.Table.from_pylist(sample_rows, source_table.schema)]
            ),
            target_dir / f"{table_name}.parquet",
        )


def read_workbook_bytes(data_dir: str, table_name: str) -> dict[int, bytes]:
    rows = (
        pq.read_table(Path(data_dir, f"{table_name}.parquet"))
        .sort_by("workbook_id")
        .to_pylist()
    )
    return {row["workbook_id"]: row["file_bytes"] for row in rows}


def as_text(value: object) -> str | None:
    if isinstance(value, float):
        return str(int(value)) if value.is_integer() else str(value)
    return value


def _parse_amount(value: object) -> Decimal | None:
    if isinstance(value, float) or (
        isinstance(value, str) and re.fullmatch(r"-?\d+(\.\d+)?", value)
    ):
        return Decimal(str(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return None


@dataclass
class LedgerFile:
    workbook_id: int
    sheets: dict[str, list[list]]

    def __post_init__(self) -> None:
        jib_sheet_names = [
            name
            for name in self.sheets
            if "JIB" in name.upper() and "PIVOT" not in name.upper()
        ]
        self.by_fallback, self.sheet_name = (
            not jib_sheet_names,
            [*jib_sheet_names, *self.sheets][0],
        )
        self.rows = self.sheets[self.sheet_name] or [[]]
        header_match_counts = [len(HEADERS.intersection(row)) for row in self.rows[:50]]
        self.known_headers = max(header_match_counts)
        self.header_row = header_match_counts.index(self.known_headers) + 1
        self.header = [
            "Vendor Name" if cell == "Name 1" else cell
            for cell in self.rows[self.header_row - 1]
        ]
        self.accepted = "Txn Invoice No" in self.header

    def lines(self) -> list[dict]:
        lines = []
        for sheet_row, row in enumerate(self.rows if self.accepted else [], start=1):
            cells = dict(
                reversed(list(zip(self.header, row + [None] * len(self.header))))
            )
            invoice_date = cells.get("Txn Inv Date")
            lines.append(
                {
                    "workbook_id": self.workbook_id,
                    "sheet_row": sheet_row,
                    "owner": as_text(cells.get("Owner")),
                    "invoice_no": as_text(cells["Txn Invoice No"]),
                    "vendor_name": as_text(cells.get("Vendor Name")),
                    "property": as_text(cells.get("Property")),
                    "billing_cat": as_text(cells.get("Billing Cat")),
                    "gross_amt": _parse_amount(cells.get("Txn Gross Amt")),
                    "inv_ts": (
                        invoice_date
                        if isinstance(invoice_date, datetime)
                        else brute_force.parse_date(as_text(invoice_date))
                    ),
                    "memo": as_text(cells.get("Memo")),
                }
            )
        return lines[self.header_row :]


def read_ledger_files(data_dir: str) -> list[LedgerFile]:
    """Parse the ledger workbooks, skipping any that are unreadable."""
    parsed_workbooks = {
        workbook_id: workbook_files.read(content)
        for workbook_id, content in read_workbook_bytes(
            data_dir, "ledger_workbooks"
        ).items()
    }
    return [
        LedgerFile(workbook_id, sheets)
        for workbook_id, sheets in parsed_workbooks.items()
        if sheets
    ]


def image_lookup(data_dir: str) -> dict[str, dict]:
    lookup = {}
    for workbook_id, content in read_workbook_bytes(
        data_dir, "crosswalk_workbooks"
    ).items():
        header, *rows = next(
            iter((workbook_files.read(content) or {}).values()), None
        ) or [[]]
        invoice_col_index = header.index("Invoice #") if "Invoice #" in header else 0
        for sheet_row, row in enumerate(rows, start=2):
            invoice_no, *images = map(
                as_text, (row[invoice_col_index:] + [None] * 5)[:5]
            )
            image_columns = {
                f"image_{slot}": name if (name or "").strip() else "0"
                for slot, name in enumerate(images, 1)
            }
            if invoice_no is not None:
                entry = {
                    "invoice_no": invoice_no,
                    "workbook_id": workbook_id,
                    "sheet_row": sheet_row,
                }
                lookup.setdefault(invoice_no, entry | image_columns)
    return lookup
