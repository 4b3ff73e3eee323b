"""Tests for exports with site-specific headers and date formats."""

from datetime import datetime

import pytest

from ledger_audit import ExportFormat, SiteExport, run_multi_site_report
from ledger_audit.operators.columns import NoAmountsWarning
from ledger_audit.plans import report as reporting
from ledger_audit.plans import sites
from ledger_audit.workspace import stage
from tests import workbook_files
from tests.comparing import collect_rows
from tests.samples import (
    LEDGER,
    REPORTED_ROW_IDS,
    with_scan_counter,
    crosswalk,
    create_df,
    ledger,
    values,
)

DAY_FIRST_FORMAT = ExportFormat(
    {"No.": "invoice_no", "Dated": "inv_date", "Gross": "gross_amt"}, ("dd/MM/yyyy",)
)


def test_applies_per_site_formats_and_aggregates_across_sites(spark, tmp_path):
    east_df = create_df(
        spark,
        "row_id long, `Txn Invoice No` long, `Txn Inv Date` string, `Txn Gross Amt` double, Gross string",
        [(1, 7, "10/03/2024", 1500.0, "not an amount here")],
    )
    west_df = create_df(
        spark,
        "row_id long, `No.` string, Dated string, Gross int",
        [(1, "7", "02/10/2024", 1500)],
    )
    north_sheet = [
        ["Txn Invoice No"],
        ["Gross", "No.", "Dated"],
        [500, 7, "04/10/2024"],
        [9, "X", "10/13/2024"],
    ]
    (tmp_path / "north.xlsx").write_bytes(
        workbook_files.build_workbook({"JIB": north_sheet})
    )
    exports = [
        SiteExport("east", east_df),
        SiteExport("west", west_df, DAY_FIRST_FORMAT),
        SiteExport("north", str(tmp_path / "north.xlsx"), DAY_FIRST_FORMAT),
    ]
    report = collect_rows(
        run_multi_site_report(
            exports, crosswalk(spark), f"{tmp_path}/out", 2024, [10]
        ).orderBy("line_no")
    )
    assert values(report, "site", "inv_ts", "first_amt", "invoice_total", "Gross") == [
        ("west", datetime(2024, 10, 2), 1500, 2000, None),
        ("east", datetime(2024, 10, 3), 0, 2000, "not an amount here"),
        ("north", datetime(2024, 10, 4), 500, 2000, None),
    ]


def test_missing_invoice_column_raises_and_missing_amount_column_warns(spark, tmp_path):
    west_df = create_df(spark, "row_id long, `No.` string", [(1, "A")])
    with pytest.raises(ValueError, match="'west'.*no invoice column"):
        run_multi_site_report(
            [SiteExport("west", west_df)], crosswalk(spark), str(tmp_path), 2024, [10]
        )
    exports = [SiteExport("west", west_df, DAY_FIRST_FORMAT)]
    with pytest.warns(NoAmountsWarning):
        report_df = run_multi_site_report(
            exports, crosswalk(spark), str(tmp_path), 2024, [10]
        )
    assert values(report_df, "invoice_no", "seq_no") == [("A", 1)]


def test_exports_are_scanned_twice_even_when_invoice_chunking_adds_a_pass(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(reporting, "ROWS_PER_STACK", 2)
    east_df, scan_counter = with_scan_counter(ledger(spark, LEDGER[:9]))
    exports = [
        SiteExport("east", east_df),
        SiteExport("west", ledger(spark, LEDGER[9:])),
    ]
    report_df = run_multi_site_report(
        exports, crosswalk(spark), str(tmp_path), 2024, [10, 12]
    )
    assert (values(report_df.orderBy("line_no"), "row_id"), scan_counter.value) == (
        REPORTED_ROW_IDS,
        2,
    )


def test_period_row_id_range_is_pushed_down_to_each_export(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(
        sites,
        "stage",
        lambda df, purpose: df.explain("formatted") or stage(df, purpose),
    )
    exports = [
        SiteExport(site, stage(ledger(spark), site)) for site in ("east", "west")
    ]
    run_multi_site_report(exports, crosswalk(spark), str(tmp_path), 2025, [1])
    assert (
        capsys.readouterr().out.count(
            "GreaterThanOrEqual(row_id,15), LessThanOrEqual(row_id,19)"
        )
        == 2
    )


@pytest.mark.parametrize("row_id", ["row_id - 10", "row_id - 0.4", "string(row_id)"])
def test_staging_period_span_preserves_report_for_edge_case_rows(
    spark, tmp_path, monkeypatch, row_id
):
    boundary_row_with_different_date = (
        2,
        "Acme",
        "A-PRE",
        "P2",
        "LOE",
        "100",
        "2023-01-01",
    )
    edge_case_rows = [
        LEDGER[1],
        LEDGER[2],
        boundary_row_with_different_date,
        (17, None, "", None, None, "2000", None),
        (20, *[None] * 6),
    ]
    exports = [
        SiteExport(
            site,
            ledger(spark, rows).selectExpr(f"{row_id} AS row_id", "* EXCEPT (row_id)"),
        )
        for site, rows in {
            "east": LEDGER[2:8],
            "idle": [],
            "west": [*LEDGER, *edge_case_rows],
        }.items()
    ]

    def run_report():
        report_df = run_multi_site_report(
            exports, crosswalk(spark), str(tmp_path), 2024, [10, 12]
        )
        return report_df.dtypes, collect_rows(report_df.orderBy("line_no"))

    staged_result = run_report()
    monkeypatch.setattr(sites, "_stored_span", lambda df, *args: df)
    assert staged_result == run_report()


def test_alias_must_map_to_ledger_column():
    with pytest.raises(ValueError, match="vendor"):
        ExportFormat({"Payee": "vendor"})
