"""Parse an ``.xlsx`` file into rows of cells. Runs inside Spark tasks and has no ledger-specific logic.

Each cell has a string value and a type code: ``t`` text, ``n`` number, ``d`` date, ``b`` boolean,
or a space for null. Integers are formatted as plain digits, dates as ``yyyy-MM-dd HH:mm:ss``.
"""

from __future__ import annotations

import io
import lzma
import math
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Collection, Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from functools import lru_cache, partial
from typing import BinaryIO
from xml.etree import ElementTree

# Exceptions that unzipping and parsing a truncated, encrypted or otherwise malformed file can raise.
DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
MAX_SHEET_ROWS = 1_048_576
MAX_SHEET_COLUMNS = 16_384

_ELEMENTS = ("c", "v", "is", "r", "t")
_CHUNK_BYTES = 1 << 15
_REMEMBERED_NUMBERS = 4096
# A float has 15 significant digits, so larger numbers are parsed as decimals to preserve cents.
_EXACT_CENTS_BELOW = 1e13

# The ids of the built-in date and time formats (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {
    *range(14, 23),
    *range(27, 37),
    *range(45, 48),
    *range(50, 59),
    *range(71, 82),
}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^]]*]|[\\_*].')


class Workbook:
    """Reader for an ``.xlsx`` workbook. Cells whose text is in ``null_texts`` are read as null."""

    def __init__(self, content: bytes | BinaryIO, null_texts: Collection[str]):
        self.archive = zipfile.ZipFile(
            io.BytesIO(content) if isinstance(content, bytes) else content
        )
        self._null_texts = null_texts
        self._column_numbers: dict[str, int] = {}
        workbook_part = dict(self._links("").values())["officeDocument"]
        root = self._xml(workbook_part)
        relationships = self._links(workbook_part)
        parts = dict(relationships.values())
        self.sheets = [
            (sheet.attrib["name"], relationships[_get_relationship_id(sheet)][1])
            for sheet in root.iterfind("*/{*}sheet")
        ]
        if not self.sheets:
            raise ValueError("the file has no sheets")
        self._tags = {
            name: root.tag.removesuffix("workbook") + name for name in _ELEMENTS
        }
        from_1904 = any(
            element.get("date1904") in ("1", "true")
            for element in root.iterfind("{*}workbookPr")
        )
        self._number = lru_cache(_REMEMBERED_NUMBERS)(partial(_number, from_1904))
        shared_strings = (
            self._children(parts["sharedStrings"], "{*}sst")
            if "sharedStrings" in parts
            else ()
        )
        self._shared_texts = [self._joined_text(element) for element in shared_strings]
        self._date_styles = (
            _date_styles(self._xml(parts["styles"])) if "styles" in parts else set()
        )

    def rows(self, part: str) -> Iterator[tuple[list[str | None], str]]:
        """Yield each row's values and type codes through the last non-empty row. Always yields at least one row."""
        row_number = last_yielded = 0
        for row in self._children(part, "*/{*}sheetData"):
            row_number = int(row.get("r") or row_number + 1)
            cells, type_codes = self._cells(row)
            if cells:
                if not last_yielded < row_number <= MAX_SHEET_ROWS:
                    raise ValueError(f"row {row_number} is out of place")
                yield from (([], "") for _ in range(last_yielded + 1, row_number))
                yield cells, type_codes
                last_yielded = row_number
        if not last_yielded:
            yield [], ""

    def hidden_columns(self, part: str) -> list[int]:
        """Return a sheet's hidden column numbers. Column definitions precede the rows, so rows are not read."""
        hidden: list[int] = []
        with self.archive.open(part) as stream:
            for _, element in ElementTree.iterparse(stream, ["start"]):
                if element.tag.endswith("}sheetData"):
                    break
                if element.tag.endswith("}col") and element.get("hidden") in (
                    "1",
                    "true",
                ):
                    hidden += range(
                        int(element.attrib["min"]), int(element.attrib["max"]) + 1
                    )
        return hidden

    def _cells(self, row: ElementTree.Element) -> tuple[list[str | None], str]:
        cells, type_codes, column_number = [], [], 0
        for cell in row.findall(self._tags["c"]):
            address = cell.get("r")
            column_number = (
                self._column_number(address.rstrip("0123456789"))
                if address
                else column_number + 1
            )
            text, type_code = self._value(cell)
            if text is not None:
                while len(cells) < column_number:
                    cells.append(None)
                    type_codes.append(" ")
                cells[column_number - 1], type_codes[column_number - 1] = (
                    text,
                    type_code,
                )
        return cells, "".join(type_codes)

    def _value(self, cell: ElementTree.Element) -> tuple[str | None, str]:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(self._tags["v"])
        if cell_type == "inlineStr":
            inline = cell.find(self._tags["is"])
            text = None if inline is None else self._joined_text(inline)
        elif not raw_value or cell_type == "e":
            text = None
        elif cell_type == "s":
            text = self._shared_texts[int(raw_value)]
        elif cell_type == "n":
            return self._number(raw_value, cell.get("s", "0") in self._date_styles)
        elif cell_type == "b":
            return ("TRUE" if raw_value in ("1", "true") else "FALSE"), "b"
        elif cell_type == "d":
            timestamp = datetime.fromisoformat(raw_value).replace(
                tzinfo=None
            ) + timedelta(seconds=0.5)
            return timestamp.isoformat(" ", "seconds"), "d"
        else:
            text = _unescape(raw_value)
        return (None if text in self._null_texts else text), "t"

    def _joined_text(self, element: ElementTree.Element) -> str:
        """Concatenate an element's plain text and rich text runs, excluding phonetic hints."""
        tag = self._tags["t"]
        text = element.findtext(tag, "")
        for run in element.findall(self._tags["r"]):
            text += run.findtext(tag, "")
        return _unescape(text)

    def _column_number(self, letters: str) -> int:
        if letters not in self._column_numbers:
            number = sum(
                (int(letter, 36) - 9) * 26**power
                for power, letter in enumerate(reversed(letters))
            )
            if not 1 <= number <= MAX_SHEET_COLUMNS:
                raise ValueError(f"there is no column {letters!r}")
            self._column_numbers[letters] = number
        return self._column_numbers[letters]

    def _xml(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self.archive.read(part))

    def _children(self, part: str, path: str) -> Iterator[ElementTree.Element]:
        """Stream the children of the element at ``path``, releasing each once it is fully parsed and consumed."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self.archive.open(part) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                parser.feed(chunk)
                for parent in document.findall(path):
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        yield from document.iterfind(f"{path}/*")

    def _links(self, part: str) -> dict[str, tuple[str, str]]:
        """Return the type and target path of each of a part's relationships, keyed by relationship id."""
        folder, name = posixpath.split(part)
        return {
            relationship.attrib["Id"]: (
                posixpath.basename(relationship.attrib["Type"]),
                posixpath.normpath(
                    posixpath.join(folder, relationship.attrib["Target"])
                ).lstrip("/"),
            )
            for relationship in self._xml(
                posixpath.join(folder, "_rels", f"{name}.rels")
            )
        }


def _number(from_1904: bool, stored: str, as_date: bool) -> tuple[str | None, str]:
    value = float(stored)
    if not math.isfinite(value):
        return None, "n"
    if as_date:
        # The 1900 date system includes the nonexistent 29 February 1900, so later serials are one day ahead.
        epoch = (
            datetime(1904, 1, 1)
            if from_1904
            else datetime(1899, 12, 31 if 1 <= value < 60 else 30)
        )
        if (datetime.min - epoch).days <= value <= (datetime.max - epoch).days:
            return (
                epoch + timedelta(seconds=math.floor(value * 86_400 + 0.5))
            ).isoformat(" "), "d"
    if abs(value) >= _EXACT_CENTS_BELOW:
        return format(Decimal(stored).normalize(), "f"), "n"
    if value.is_integer():
        return str(int(value)), "n"
    float_repr = repr(value)
    return (format(Decimal(float_repr), "f") if "e" in float_repr else float_repr), "n"


def _get_relationship_id(sheet: ElementTree.Element) -> str | None:
    return next(
        (value for name, value in sheet.attrib.items() if name.endswith("}id")), None
    )


def _date_styles(styles: ElementTree.Element) -> set[str]:
    """Return the indexes of cell styles with a date or time number format."""
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        format_tokens = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
        is_date_format[int(custom_format.attrib["numFmtId"])] = bool(
            re.search("[dmyhs]", format_tokens, re.IGNORECASE)
        )
    format_ids = [
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    ]
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }


def _unescape(text: str) -> str:
    """Decode escape sequences such as ``_x000D_``, used for characters that XML cannot represent."""
    if "_x" not in text:
        return text
    code_units = re.sub(
        "_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text
    )
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
