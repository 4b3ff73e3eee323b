"""Edge-case test data for every table. All values are synthetic, including the corrupted text.

Values are sampled from small pools so that ties, duplicates, shared invoice numbers and cycles are common.
"""

from __future__ import annotations

import random
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

BLANK_VALUES = [None, "", " ", "\t", "\u00a0\u2003"]
REGULAR_INVOICE_NUMBERS = [f"X-{number}" for number in range(40)]
EDGE_CASE_INVOICE_NUMBERS = [
    "x-1",
    " X-1",
    "X-1\n",
    "00X1",
    "gj7",
    " GJ7",
    "PERM-7",
    "PE",
    "NA",
    "Ñ-😀",
    "Ñ-\uffee",
    'a,"b"',
]
INVOICE_NUMBERS = BLANK_VALUES + REGULAR_INVOICE_NUMBERS + EDGE_CASE_INVOICE_NUMBERS
MISTYPED_INVOICE_NUMBERS = [
    "x 2",
    "0X.3",
    "X-4x",
    "X5",
    "Ñ-😁",
    "Ñ-",
    "Y-30",
    "-X31",
    "000",
]
VENDORS = [
    *BLANK_VALUES,
    "Acme",
    "ACME.",
    "Ácme",
    " Bolt ",
    "Bolt\r\nCo",
    "…",
    "😀",
    "\uffee",
    "unknown",
]
AMOUNTS = [
    "0",
    "0.01",
    "499.99",
    "500",
    "700",
    "-700",
    "1000",
    "1999.99",
    "2000",
    "-2000",
    "150000",
]
DATES = [
    *BLANK_VALUES,
    *(
        "2024-10-01",
        " 2024-10-01 ",
        "10/3/2024",
        "10/07/2024",
        "2024-11-05 12:00:00",
        "2024-12-31 23:59:59",
    ),
    *(
        "2024-09-30 23:59:59",
        "2025-01-01",
        "2024-03-10 02:30:00",
        "2024-02-29",
        "1997-01-15",
        "2031-06-01",
    ),
    *(
        "2023-02-29",
        "13/1/2024",
        "2024-1-5",
        "2024-10-01T00:00:00",
        "2024-10-01\n",
        "45296",
        "2024",
        "soon",
    ),
]
TIMESTAMPS = [
    datetime(2024, 3, 10, 9, 30, tzinfo=UTC),
    datetime(2024, 10, 1, tzinfo=UTC),
    datetime(2024, 11, 3, 8, 30, tzinfo=UTC),
    datetime(2024, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    datetime(2025, 1, 1, tzinfo=UTC),
    datetime(2025, 1, 15, tzinfo=UTC),
    datetime(2025, 2, 1, tzinfo=UTC),
]
IMAGE_FILE_NAMES = [
    *(f"scan {number}.pdf" for number in range(60)),
    "SCAN 1.PDF",
    " scan 2.pdf",
    '2" pipe.pdf',
    "É.pdf",
    " 0",
]
MEMOS = [
    None,
    "=1+1",
    'one\r\ntwo, "three"\r',
    "\\",
    "REBILL OF ",
    "REBILL OF nothing",
    "rebill of X-1",
    "é" * 5000,
]


def _random_amount(draw: random.Random) -> Decimal | None:
    return draw.choice([None, *map(Decimal, AMOUNTS)])


def _generate_ledger_lines(draw: random.Random) -> list[dict]:
    def make_line(invoice_no: str | None) -> dict:
        return {
            "owner": draw.choice([None, "", "O1", "O2", "O3"]),
            "billing_cat_type": draw.choice([None, "unknown", "all", "LOE"]),
            "property": draw.choice([None, "", "P1", "P1", "P2"]),
            "billing_cat": draw.choice([None, " ", "unknown", "all", "Rig"]),
            "invoice_no": invoice_no,
            "inv_date": draw.choice(DATES),
            "acct_date": draw.choice(
                [None, datetime(2024, 3, 10, 2, 30), datetime(2024, 12, 1, 12, 5)]
            ),
            "gross_amt": _random_amount(draw),
            "net_amt": _random_amount(draw),
            "interest": draw.choice([None, 0.25, 0.5]),
            "vendor_code": draw.choice([*BLANK_VALUES, f"V{draw.randrange(3000)}"]),
            "vendor_name": draw.choice(VENDORS),
            "memo": draw.choice(
                [*MEMOS, f"REBILL OF {draw.choice(REGULAR_INVOICE_NUMBERS)}"]
            ),
            "loaded_at": draw.choice(TIMESTAMPS),
        }

    lines = [make_line(draw.choice(INVOICE_NUMBERS)) for _ in range(400)]
    lines += [
        make_line(f"S{number}") | {"vendor_name": draw.choice(["Acme", "Bolt"])}
        for number in range(300)
    ]
    hot_charge = {
        "vendor_name": "Acme",
        "property": None,
        "billing_cat": "Rig",
        "gross_amt": Decimal(2000),
    }
    lines += [make_line("HOT") | hot_charge for _ in range(1000)]
    lines += [
        make_line("HUGE")
        | {"gross_amt": Decimal("9999999999999999.99"), "inv_date": "2019-05-05"}
        for _ in range(3)
    ]
    lines += draw.sample(lines, 100)
    row_ids = draw.sample([*range(-1000, 0), *range(2**62, 2**62 + 2000)], len(lines))
    return [line | {"row_id": row_id} for line, row_id in zip(lines, row_ids)]


def _generate_crosswalk_rows(draw: random.Random) -> list[dict]:
    image_values = [*IMAGE_FILE_NAMES, *[*BLANK_VALUES, "0", "nan", "\tnan "] * 20]
    return [
        {
            "row_id": row_id,
            "invoice_no": draw.choice(INVOICE_NUMBERS[::2] + MISTYPED_INVOICE_NUMBERS),
            "indexed_at": draw.choice(TIMESTAMPS),
        }
        | {f"image_{slot}": draw.choice(image_values) for slot in range(1, 6)}
        for row_id in draw.sample(range(-500, 0), 120)
    ]


def _generate_image_files(draw: random.Random) -> list[dict]:
    files = [
        {
            "file_name": draw.choice(
                [*IMAGE_FILE_NAMES, "é.PDF", "0", "", "stray.pdf"]
            ),
            "folder": draw.choice(
                ["2024 Q4 Invoices", "2025 Q1 Invoices", "2024 q4 invoices", "Unsorted"]
            ),
            "size_bytes": draw.choice([0, 10]),
            "page_count": draw.choice([None, 0, 3, 2**31 - 1]),
            "checksum": draw.choice([None, f"sum{draw.randrange(40)}"]),
            "modified_at": draw.choice(TIMESTAMPS[:2]),
        }
        for _ in range(250)
    ]
    return files + files[:20]


def _generate_tax_reviews(draw: random.Random) -> list[dict]:
    reviews = [
        {
            "review_id": -number,
            "invoice_no": draw.choice([*INVOICE_NUMBERS, "HOT", "HUGE", "nowhere"]),
            "report_quarter": draw.choice([None, "unknown", "2024 Q4"]),
            "reviewed_at": draw.choice(TIMESTAMPS),
            "notes": draw.choice(MEMOS),
        }
        | {
            column: _random_amount(draw)
            for column in (
                "combined_tax",
                "state_tax",
                "county_tax",
                "other_local_tax",
                "tax_sum",
            )
        }
        for number in range(1, 150)
    ]
    return reviews + reviews[:20]


def _generate_sample_reviews(draw: random.Random) -> list[dict]:
    invoice_numbers = [*INVOICE_NUMBERS, *(f"S{number}" for number in range(300))] * 2
    reviews = [
        {
            "review_id": -number,
            "invoice_no": invoice_no,
            "reviewed_at": draw.choice(TIMESTAMPS),
            "tax_sum": _random_amount(draw),
        }
        for number, invoice_no in enumerate(invoice_numbers, start=1)
    ]
    return reviews + reviews[::3]


def _generate_tax_rates(draw: random.Random) -> list[dict]:
    effective_dates = [
        None,
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 10, 1),
        datetime(2024, 10, 7),
        datetime(2040, 1, 1),
    ]
    rates = [None, *map(Decimal, ("0", "0.0125", "0.046", "9.9999"))]
    return [
        {
            "rate_id": -number,
            "property": draw.choice([None, "", "P1", "P1 ", "P2"]),
            "valid_from": draw.choice(effective_dates),
        }
        | {
            column: draw.choice(rates)
            for column in ("state_rate", "county_rate", "local_rate")
        }
        for number in range(1, 40)
    ]


def _generate_report_requests(draw: random.Random) -> list[dict]:
    raw_periods = [
        ("2031", "6"),
        ("2019", "12,05"),
        ("2024\n", "1"),
        ("2024", "1,"),
        ("2024", "00"),
        ("２０２４", "1"),
    ]
    return [
        {
            "request_id": -number,
            "year_text": year,
            "months_text": months,
            "requested_at": draw.choice(TIMESTAMPS),
        }
        for number, (year, months) in enumerate(raw_periods, start=1)
    ]


def write_edge_case_tables(source_dir: Path, target_dir: Path, seed: int = 1) -> None:
    generators = {
        "ledger_lines": _generate_ledger_lines,
        "crosswalk_rows": _generate_crosswalk_rows,
        "image_files": _generate_image_files,
        "tax_reviews": _generate_tax_reviews,
        "sample_reviews": _generate_sample_reviews,
        "tax_rates": _generate_tax_rates,
        "report_requests": _generate_report_requests,
    }
    for table_name, generate_rows in generators.items():
        source_table = pq.read_table(source_dir / f"{table_name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            generate_rows(random.Random(seed)), source_table.schema
        )
        pq.write_table(
            pa.concat_tables([edge_case_table, source_table]),
            target_dir / f"{table_name}.parquet",
        )
