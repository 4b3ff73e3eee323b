"""Tests for the files written by the workbook jobs. Corrupt inputs and failures are simulated."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledger_audit import (
    AuditRules,
    PublishedTable,
    read_crosswalk,
    read_ledger,
    report_each_workbook,
    report_from_workbooks,
    write_monthly_workbooks,
)
from ledger_audit.cli import main
from ledger_audit.operators.columns import NoAmountsWarning
from ledger_audit.plans.cell_trace import trace_cells
from ledger_audit.sources import workbook_totals
from ledger_audit.sources.ingest import LedgerStore, load_crosswalk
from tests import workbook_files
from tests import workbook_samples as samples
from tests.comparing import collect_rows
from tests.samples import crosswalk, create_df, ledger, values
from tests.workbook_files import Formula

STANDARD_FILENAME = "2024 10 Sales Tax - ENTITY PY d1-4-4.xlsx"


def write_input_dir(path, **files):
    path.mkdir(exist_ok=True)
    for name, content in files.items():
        (path / f"{name}.xlsx").write_bytes(content)
    return str(path)


@pytest.fixture
def delivered(spark, tmp_path):
    ledgers = {
        "a": samples.MESSY_LEDGER,
        "b": samples.NO_AMOUNT_COLUMNS,
        "c": samples.NO_INVOICE_COLUMN,
        "d": b"cut off",
    }
    return (
        write_input_dir(tmp_path / "ledger files", **ledgers, e=samples.HEADER_ONLY),
        write_input_dir(
            tmp_path / "lookups", a=samples.CROSSWALK_WORKBOOK, b=b"cut off"
        ),
    )


def read_sheet(path):
    (sheet_name, rows), *other_sheets = workbook_files.read(
        path.read_bytes(), formulas=True
    ).items()
    assert (sheet_name, other_sheets) == ("sales tax by invoice", [])
    return rows[0], [dict(zip(rows[0], row)) for row in rows[1:]]


def get_hidden_headers(path):
    columns = workbook_files.part(
        path.read_bytes(), "xl/worksheets/sheet1.xml"
    ).iterfind(".//{*}col[@hidden='1']")
    return [read_sheet(path)[0][int(column.get("min")) - 1] for column in columns]


def test_writes_report_workbook_from_input_dirs(spark, tmp_path, delivered):
    output_dir = tmp_path / "out put"
    report_from_workbooks(*delivered, str(output_dir), 2024, [10])
    header, (first, second) = read_sheet(output_dir / STANDARD_FILENAME)

    assert header[:5] == [
        "For Sequence #",
        "Sequence #",
        "Memo",
        "Vendor Name",
        "Unnamed: 2",
    ]
    assert header[10:16] == [
        "Color Code",
        "Unnamed: 9",
        "Owner",
        "Interest",
        "Txn Net Amt",
        "Entity Tax Pd Amt",
    ]
    assert header[-1] == "Team Notes"
    assert (first["For Sequence #"], first["Sequence #"], first["Txn Invoice No"]) == (
        1,
        "001",
        123,
    )
    assert (first["Txn Inv Date"], second["Txn Inv Date"]) == (
        datetime(2024, 10, 3, 13, 30),
        datetime(2024, 10, 4),
    )
    assert (
        first["Unnamed: 2"],
        first["Ok.?"],
        first["Memo.1"],
        second["Unnamed: 9"],
    ) == (7, True, "second", "stray")
    assert (
        first["Image 2 from Look-up"],
        second["Filename of Image for the UT Tax Comm."],
    ) == (0, 0)

    image_path = r'F:\Images MP-BC-AP R4Q2\2025 Q1 Invoices\a ""1"".pdf'
    assert (
        first["F drive Link to Image 1 for Q1"]
        == f'HYPERLINK("{image_path}", "{image_path}")'
    )
    formula_headers = [
        name
        for line in (first, second)
        for name, value in line.items()
        if isinstance(value, Formula)
    ]
    assert len(formula_headers) == 8
    assert first["Memo"] == "=1+1" and "Memo" not in formula_headers

    styles = workbook_files.part(
        (output_dir / STANDARD_FILENAME).read_bytes(), "xl/styles.xml"
    )
    assert styles.find(".//{*}numFmt").get("formatCode") == "m/d/yyyy h:mm AM/PM"
    assert get_hidden_headers(output_dir / STANDARD_FILENAME) == [
        "Unnamed: 9",
        "Owner",
        "Interest",
        "Txn Net Amt",
    ]
    quarantine_df = (
        PublishedTable(spark, f"{output_dir}/set_aside")
        .read()
        .filter("reason IS NOT NULL")
    )
    assert sorted(values(quarantine_df, "role", "workbook_id")) == [
        ("crosswalk", 2),
        ("ledger", 3),
        ("ledger", 4),
    ]


@pytest.mark.filterwarnings("ignore::ledger_audit.operators.periods.EmptyPeriodWarning")
def test_single_export_preserves_column_order(tmp_path, delivered):
    header = [
        "Txn Gross Amt",
        "Owner",
        "AFE",
        "Billing Cat Type",
        "OWNER",
        "Txn Invoice No",
        "Team Notes",
        "Addr 1",
    ]
    export = workbook_files.build_workbook(
        {"JIB": [header, [2500, "O1", 77, "LOE", "other", "A-1", "seen"]]}
    )
    report_from_workbooks(
        write_input_dir(tmp_path / "one", a=export) + "/a.xlsx",
        delivered[1],
        str(tmp_path),
        2024,
        [10],
    )
    output_header, (line,) = read_sheet(tmp_path / STANDARD_FILENAME)
    assert output_header[2:10] == header
    assert (line["AFE"], line["OWNER"], line["Team Notes"], output_header[-1]) == (
        77,
        "other",
        "seen",
        "Team Notes",
    )
    assert get_hidden_headers(tmp_path / STANDARD_FILENAME) == [
        "Owner",
        "AFE",
        "Billing Cat Type",
        "Addr 1",
    ]


def test_preserves_all_cells_and_header_only_file_does_not_hide_columns(
    spark, tmp_path, delivered
):
    extra_headers = [f"Extra {number}" for number in range(250)]
    header = [
        "Txn Invoice No",
        "Txn Gross Amt",
        "Txn Inv Date",
        "Txn Net Amt",
        "Interest",
        "Billing Date",
    ]
    header += ["AFE", "AFE", "AFE.1", *extra_headers]
    cells = ["A", 2500.005, datetime(2024, 10, 1), "1,200.00", "25%", "Oct 2024"]
    cells += [1, "2", True, *range(250), None, "far"]
    header_only = workbook_files.build_workbook(
        {"JIB": [["Txn Invoice No", "Txn Gross Amt", "Color Code", "AFE"]]}
    )
    input_dir = write_input_dir(
        tmp_path / "wide",
        a=workbook_files.build_workbook({"JIB": [header, cells, cells]}),
        b=header_only,
    )

    report = report_from_workbooks(
        input_dir, delivered[1], str(tmp_path), 2024, [10], max_rows=2
    )
    output_header, line = next(
        iter(workbook_files.read((tmp_path / STANDARD_FILENAME).read_bytes()).values())
    )
    assert output_header[8:264] == [
        "AFE",
        "AFE.1",
        "AFE.1",
        *extra_headers,
        "Unnamed: 259",
        "Unnamed: 260",
        "Color Code",
    ]
    assert line[2:263] == cells
    assert get_hidden_headers(tmp_path / STANDARD_FILENAME) == [
        "Txn Net Amt",
        "Interest",
        "Billing Date",
    ]
    traced_cells = values(
        trace_cells(report).filter("header LIKE 'AFE%'"),
        "line_no",
        "position",
        "occurrence",
        "kind",
    )
    expected_per_line = [(9, 1, "number"), (10, 2, "text"), (11, 1, "boolean")]
    assert sorted(traced_cells) == [
        (line_no, *cell) for line_no in (1, 2) for cell in expected_per_line
    ]

    ledger_row = collect_rows(read_ledger(spark, input_dir))[0]
    assert [ledger_row[f"{name} (text)"] for name in header[3:6]] == cells[3:6]
    unknown_columns = (
        "AFE",
        "AFE.1",
        "AFE.1 (source)",
        *extra_headers,
        "Unnamed: 259",
        "Unnamed: 260",
    )
    assert [ledger_row[name] for name in unknown_columns] == cells[6:]


def test_cli_accepts_header_aliases_and_custom_date_format(tmp_path, delivered):
    rows = [["Title"], ["Doc No.", "Dated", "Amount"], ["A", "03-Oct-2024", 2500]]
    input_dir = write_input_dir(
        tmp_path / "site", a=workbook_files.build_workbook({"JIB": rows})
    )
    command = [
        "workbook",
        "--ledger",
        input_dir,
        "--crosswalk",
        delivered[1],
        "--output",
        str(tmp_path),
    ]
    command += [
        *"--year 2024 --months 10 --date-format dd-MMM-yyyy --alias Dated inv_date --alias".split()
    ]
    with pytest.warns(NoAmountsWarning):
        main([*command, "Doc No.", "invoice_no"])
    main([*command, "Doc No.", "invoice_no", "--alias", "Amount", "gross_amt"])
    _, (line,) = read_sheet(tmp_path / STANDARD_FILENAME)
    assert (line["Txn Invoice No"], line["Txn Inv Date"], line["Txn Gross Amt"]) == (
        "A",
        datetime(2024, 10, 3),
        2500,
    )


def test_empty_report_writes_header_to_custom_filename(tmp_path, delivered):
    report_from_workbooks(
        *delivered, str(tmp_path / "mine.xlsx"), 2024, [10], AuditRules(threshold=10**9)
    )
    header, lines = read_sheet(tmp_path / "mine.xlsx")
    assert (header[0], lines) == ("For Sequence #", [])


def test_per_workbook_reports_preserve_source_columns(spark, tmp_path, delivered):
    report_each_workbook(*delivered, str(tmp_path), 2024, [10])

    header, lines = read_sheet(tmp_path / "1" / STANDARD_FILENAME)
    assert header[2:6] == ["Memo", "Vendor Name", "Unnamed: 2", "Txn Invoice No"]
    assert values(lines, "Ok.?", "Txn Invoice No", "Image 4 from Look-up") == [
        (True, 123, "4"),
        (False, "123", "4"),
    ]
    assert values(lines, "Unnamed: 9") == [None, "stray"]

    header, lines = read_sheet(tmp_path / "2" / STANDARD_FILENAME)
    assert header[2:5] == ["Txn Invoice No", "Owner", "Image 1 from Look-up"]
    assert values(lines, "Sequence #") == ["001", "001", "002", "003"]
    assert get_hidden_headers(tmp_path / "2" / STANDARD_FILENAME) == ["Owner"]

    assert read_sheet(tmp_path / "5" / STANDARD_FILENAME)[1] == []
    assert not (tmp_path / "3").exists()
    assert sorted(
        values(PublishedTable(spark, f"{tmp_path}/warnings").read(), "workbook_id")
    ) == [2, 5]


def test_splits_long_reports_into_numbered_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workbook_totals, "_BLOCK_BYTES", 700)
    report_metrics = collect_rows(
        write_monthly_workbooks(
            ledger(spark), crosswalk(spark), str(tmp_path), 2024, max_rows=4
        )
    )
    october_paths = [
        tmp_path / STANDARD_FILENAME.replace(".xlsx", f"{suffix}.xlsx")
        for suffix in ("", " (2)", " (3)")
    ]
    assert [
        values(read_sheet(path)[1], "For Sequence #") for path in october_paths
    ] == [[1, 1, 1], [2, 3, 4], [5, 6, 7]]
    assert sorted(tmp_path.glob("2024 10*")) == sorted(october_paths)
    assert ("10", 9, 7, 12, "A-100") in values(
        report_metrics,
        "report_id",
        "line_count",
        "exhibit_count",
        "link_count",
        "top_invoice_no",
    )
    assert (
        "F drive Link to Image 1 for Q3"
        in read_sheet(tmp_path / STANDARD_FILENAME.replace("10", "09"))[0]
    )


def test_incremental_load_ingests_only_new_files(spark, tmp_path):
    input_dir = write_input_dir(
        tmp_path / "inbox", m=samples.NO_AMOUNT_COLUMNS, n=b"", **{"~$m": b"lock file"}
    )
    for new_files in ({}, {}, {"a": samples.MESSY_LEDGER}):
        LedgerStore(spark, f"{tmp_path}/store").load(
            write_input_dir(tmp_path / "inbox", **new_files)
        )
    store = LedgerStore(spark, f"{tmp_path}/store")
    assert sorted(
        values(store.lines().groupBy("workbook_id").count(), "workbook_id", "count")
    ) == [(1, 5), (3, 5)]
    ((file_name, reason),) = values(store.quarantine(), "file_name", "reason")
    assert file_name.endswith(f"{input_dir}/n.xlsx") and "BadZipFile" in reason
    other_cells_df = (
        store.lines().filter("sheet_row = 4").select(F.inline("other_cells"))
    )
    assert values(other_cells_df, "header", "value") == [
        ("Unnamed: 2", "7"),
        ("Memo.1", "second"),
        ("Ok.?", "TRUE"),
    ]


def test_register_compaction_keeps_committed_loads_and_excludes_failed_loads(
    spark, tmp_path, monkeypatch
):
    def load_workbook(workbook_id):
        files = [(workbook_id, "a.xlsx", samples.MESSY_LEDGER)]
        store = LedgerStore(spark, str(tmp_path))
        store.load(
            create_df(
                spark, "workbook_id long, file_name string, file_bytes binary", files
            )
        )
        return store

    monkeypatch.setattr("ledger_audit.sources.published.MAX_PARTS", 1)
    load_workbook(1)
    load_workbook(2)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            "ledger_audit.sources.ingest.LedgerWorkbooks.register", lambda _: 1 / 0
        )
        load_workbook(3)
    assert set(values(LedgerStore(spark, str(tmp_path)).lines(), "workbook_id")) == {
        1,
        2,
    }
    store = load_workbook(4)
    assert sorted(values(store.register(), "workbook_id")) == [1, 2, 4]
    assert sorted(values(store.lines(), "workbook_id")) == [1] * 5 + [2] * 5 + [4] * 5
    assert len({path.rpartition("/")[0] for path in store.register().inputFiles()}) == 2


def test_unknown_columns_are_typed_and_preserved(spark, tmp_path):
    lines_df = read_ledger(
        spark, write_input_dir(tmp_path, a=samples.MESSY_LEDGER), {"Unnamed: 2": "int"}
    )
    assert set(lines_df.dtypes) >= {
        ("Unnamed: 2", "int"),
        ("Memo.1", "string"),
        ("Ok.?", "boolean"),
    }
    assert list(filter(None, values(collect_rows(lines_df), "Unnamed: 9"))) == ["stray"]


def test_loads_crosswalk_dir_and_quarantines_corrupt_files(spark, tmp_path, delivered):
    assert sorted(values(read_crosswalk(spark, delivered[1]), "sheet_row")) == [2, 3, 4]
    lookup_df = load_crosswalk(delivered[1], f"{tmp_path}/store")
    assert values(
        lookup_df, "invoice_no", "image_1", "image_2", "image_3", "image_4"
    ) == [("123", 'a "1".pdf', "0", "0", "4")]
    assert values(
        PublishedTable(spark, f"{tmp_path}/store/quarantine").read(), "workbook_id"
    ) == [2]
