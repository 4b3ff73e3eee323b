"""Tests for the low-level reader of individual ``.xlsx`` files."""

import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledger_audit.sources import xlsx_reader
from tests.workbook_files import RawCell, build_workbook
from tests.workbook_samples import MESSY_LEDGER


def read_first_sheet(content, null_values=()):
    workbook = xlsx_reader.Workbook(content, null_values)
    return list(workbook.rows(workbook.sheets[0][1]))


@pytest.mark.parametrize(
    ("cell", "text", "kind"),
    [
        (RawCell('t="s"', "<v>0</v>"), "rich text", "t"),
        (
            RawCell('t="inlineStr"', "<is><t>a_x000D_b_x005F_x0041_</t></is>"),
            "a\rb_x0041_",
            "t",
        ),
        (RawCell('t="str"', '<f>"o"&amp;"k"</f><v>ok</v>'), "ok", "t"),
        (RawCell("", "<f>1+1</f><v>2</v>"), "2", "n"),
        (RawCell("", "<v>1.2E+20</v>"), "120000000000000000000", "n"),
        (RawCell("", "<v>9999999999999999.99</v>"), "9999999999999999.99", "n"),
        (RawCell("", "<v>1E-7</v>"), "0.0000001", "n"),
        (RawCell("", "<v>1.0049999999999999</v>"), "1.005", "n"),
        (RawCell('s="3"', "<v>45296</v>"), "45296", "n"),
        (RawCell('s="1"', "<v>45296</v>"), "2024-01-05 00:00:00", "d"),
        (RawCell('s="2"', "<v>45296.999999</v>"), "2024-01-06 00:00:00", "d"),
        (RawCell('s="1"', "<v>1</v>"), "1900-01-01 00:00:00", "d"),
        (RawCell('s="1"', "<v>1E+12</v>"), "1000000000000", "n"),
        (RawCell('t="d"', "<v>2024-01-05T10:00:00.6</v>"), "2024-01-05 10:00:01", "d"),
        (False, "FALSE", "b"),
        (" NA", " NA", "t"),
        ("NA", None, " "),
        (RawCell('t="e"', "<v>#REF!</v>"), None, " "),
        (RawCell('s="1"', ""), None, " "),
    ],
)
def test_parses_cell_values(cell, text, kind):
    shared_strings_xml = "<si><r><t>rich </t></r><r><rPr><b/></rPr><t>text</t></r><rPh><t>hint</t></rPh></si>"
    assert read_first_sheet(
        build_workbook({"S": [[cell, "end"]]}, shared_strings_xml), {"NA"}
    ) == [([text, "end"], kind + "t")]


def test_supports_1904_date_system():
    content = build_workbook(
        {"S": [[RawCell('s="1"', "<v>43834</v>")]]}, from_1904=True
    )
    assert read_first_sheet(content) == [(["2024-01-05 00:00:00"], "d")]


def test_streams_all_rows_of_large_sheet():
    rows = read_first_sheet(
        build_workbook({"S": [[number] for number in range(40_000)]})
    )
    assert rows == [([str(number)], "n") for number in range(40_000)]


def test_preserves_row_positions_and_drops_trailing_empty_rows():
    assert read_first_sheet(build_workbook({"S": [[], [None, 1], ["NA"]]}), {"NA"}) == [
        ([], ""),
        ([None, "1"], " n"),
    ]


@given(
    place=st.integers(0, len(MESSY_LEDGER) - 1), byte=st.binary(min_size=1, max_size=1)
)
def test_corrupt_file_raises_only_errors_handled_by_loader(place, byte):
    try:
        workbook = xlsx_reader.Workbook(
            MESSY_LEDGER[:place] + byte + MESSY_LEDGER[place + 1 :], ()
        )
        rows = [row for _, part in workbook.sheets for row in workbook.rows(part)]
    except xlsx_reader.DAMAGE:
        return
    assert len(rows) == 14
