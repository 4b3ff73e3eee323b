"""Build and parse ``.xlsx`` files independently of the library under test, so it cannot mask its own bugs."""

from __future__ import annotations

import io
import re
import zipfile
from datetime import datetime, timedelta
from string import ascii_uppercase
from typing import NamedTuple
from xml.etree import ElementTree
from xml.sax.saxutils import escape, quoteattr

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
# Style 1 is a built-in date format, 2 is a custom date format, and 3 is a numeric format containing date characters.
_STYLES_XML = (
    f'<styleSheet {_MAIN_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="m/d/yyyy h:mm"/>'
    '<numFmt numFmtId="165" formatCode="0.0 &quot;days&quot;;[Red]0"/></numFmts><cellXfs>'
    '<xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>'
)
_COLUMN_LETTERS = [
    first + second for first in ("", *ascii_uppercase) for second in ascii_uppercase
]
NULL_VALUES = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")


class RawCell(NamedTuple):
    """A cell specified by its raw XML attributes and content."""

    attributes: str
    content: str


class Formula(str):
    """The text of a cell's formula."""


def _to_raw_cell(value: object) -> RawCell:
    if isinstance(value, RawCell):
        return value
    if isinstance(value, str):
        return RawCell('t="inlineStr"', f"<is><t>{escape(value)}</t></is>")
    if isinstance(value, datetime):
        return RawCell(
            's="1"', f"<v>{(value - datetime(1899, 12, 30)) / timedelta(days=1)}</v>"
        )
    return RawCell('t="b"' if isinstance(value, bool) else "", f"<v>{value + 0}</v>")


def _links(targets: list[tuple[str, str]]) -> str:
    relationships = (
        f'<Relationship Id="r{i}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for i, (rel_type, target) in enumerate(targets)
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return (
        f'<Relationships xmlns="{namespace}">{"".join(relationships)}</Relationships>'
    )


def build_workbook(
    sheets: dict[str, list[list]], shared_strings_xml: str = "", from_1904: bool = False
) -> bytes:
    """Build a workbook with up to 702 columns per sheet, omitting empty rows and ``None`` cells from the XML."""
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{i}"/>' for i, name in enumerate(sheets)
    )
    targets = [("worksheet", f"/xl/tab{i}.xml") for i in range(len(sheets))]
    parts = {
        "_rels/.rels": _links([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{from_1904:d}"/>'
        f"<sheets>{sheets_xml}</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": _links(
            [*targets, ("styles", "styles.xml"), ("sharedStrings", "sharedStrings.xml")]
        ),
        "xl/styles.xml": _STYLES_XML,
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{shared_strings_xml}</sst>",
    }
    for i, rows in enumerate(sheets.values()):
        rows_xml = ""
        for row_no, row in enumerate(rows, start=1):
            cells = [
                (_COLUMN_LETTERS[col_index], _to_raw_cell(value))
                for col_index, value in enumerate(row)
                if value is not None
            ]
            xml = "".join(
                f'<c r="{letter}{row_no}" {cell.attributes}>{cell.content}</c>'
                for letter, cell in cells
            )
            rows_xml += xml and f'<row r="{row_no}">{xml}</row>'
        parts[f"xl/tab{i}.xml"] = (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(name), xml)
    return buffer.getvalue()


def part(content: bytes, name: str) -> ElementTree.Element:
    return ElementTree.fromstring(zipfile.ZipFile(io.BytesIO(content)).read(name))


def read(content: bytes, formulas: bool = False) -> dict[str, list[list]] | None:
    """Parse each sheet into rows of Python values, up to its last non-null cell. Return None for a corrupt file."""
    try:
        workbook = part(content, "xl/workbook.xml")
        targets = {
            rel.get("Id"): rel.get("Target")
            for rel in part(content, "xl/_rels/workbook.xml.rels")
        }
        worksheets = {
            sheet.get("name"): part(
                content,
                "xl/"
                + targets[sheet.get(f"{{{_RELATIONSHIPS_NS}}}id")].removeprefix("/xl/"),
            )
            for sheet in workbook.iterfind(".//{*}sheet")
        }
    except (zipfile.BadZipFile, ElementTree.ParseError):
        return None
    shared_strings = (
        list(part(content, "xl/sharedStrings.xml"))
        if "sharedStrings.xml" in targets.values()
        else []
    )
    format_ids = [
        style.get("numFmtId")
        for style in part(content, "xl/styles.xml").find("{*}cellXfs")
    ]
    epoch = (
        datetime(1899, 12, 30)
        if workbook.find("*[@date1904='1']") is None
        else datetime(1904, 1, 1)
    )

    def parse_cell(cell: ElementTree.Element) -> object:
        cell_type = cell.get("t")
        raw_value = cell.findtext("{*}v")
        if formulas and cell.findtext("{*}f"):
            return Formula(cell.findtext("{*}f"))
        if cell_type in ("s", "inlineStr", "str"):
            text = (
                raw_value
                if cell_type == "str"
                else "".join(
                    (
                        shared_strings[int(raw_value)] if cell_type == "s" else cell
                    ).itertext()
                )
            )
            return None if text in NULL_VALUES and not formulas else text
        if cell_type == "e" or not raw_value:
            return None
        if format_ids[int(cell.get("s", 0))] in ("14", "164"):
            return epoch + timedelta(seconds=round(float(raw_value) * 86_400))
        return raw_value == "1" if cell_type == "b" else float(raw_value)

    rows_by_sheet = {}
    for name, sheet in worksheets.items():
        rows = rows_by_sheet[name] = []
        for cell in sheet.iterfind(".//{*}c"):
            if (value := parse_cell(cell)) is not None:
                prefix_letter, last_letter, row_no = re.fullmatch(
                    r"([A-Z]?)([A-Z])(\d+)", cell.get("r")
                ).groups()
                col_index = (
                    (ord(prefix_letter or "@") - 64) * 26 + ord(last_letter) - 65
                )
                rows += [[] for _ in range(int(row_no) - len(rows))]
                rows[-1] += [None] * (col_index - len(rows[-1])) + [value]
    return rows_by_sheet
