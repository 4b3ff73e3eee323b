from pathlib import Path

import pytest

from ledger_audit import QuarterlyReports
from ledger_audit.rules import STANDARD_RULES, STRICT_RULES
from tests.samples import (
    CROSSWALK,
    LEDGER,
    with_scan_counter,
    crosswalk,
    ledger,
    values,
)


def get_partition_mtimes(reports, quarter):
    partition_dir = Path(reports.table.path, reports.table.parts[quarter])
    return {path: path.stat().st_mtime_ns for path in partition_dir.iterdir()}


def test_publish_resumes_after_partial_failure(spark, tmp_path):
    interrupted = QuarterlyReports(spark, str(tmp_path))
    assert next(interrupted.publish_in_steps(ledger(spark), crosswalk(spark))) == [
        "2024 Q3",
        "2024 Q4",
    ]
    with pytest.raises(Exception, match="storage failed"):
        interrupted.publish(
            ledger(spark).selectExpr("*", "string(raise_error('storage failed')) memo"),
            crosswalk(spark),
        )

    restarted = QuarterlyReports(spark, str(tmp_path))
    assert list(restarted.table.parts) == ["2024 Q3", "2024 Q4"]
    mtimes_before = get_partition_mtimes(restarted, "2024 Q4")
    assert restarted.publish(ledger(spark), crosswalk(spark)) == ["2025 Q1"]
    assert get_partition_mtimes(restarted, "2024 Q4") == mtimes_before
    assert sorted(
        values(restarted.summary(), "quarter", "line_count", "last_exhibit")
    ) == [
        ("2024 Q3", 3, "S202407-003.pdf"),
        ("2024 Q4", 12, "S202410-009.pdf"),
        ("2025 Q1", 3, "S202501-003.pdf"),
    ]


def test_refresh_rewrites_only_changed_reports(spark, tmp_path):
    reports = QuarterlyReports(spark, str(tmp_path))
    assert reports.refresh(ledger(spark), crosswalk(spark)) == [
        "2024 Q3",
        "2024 Q4",
        "2025 Q1",
    ]
    mtimes_before = get_partition_mtimes(reports, "2024 Q3")

    small_last_line_of_september = (20, "Acme", "SMALL", "P1", "LOE", "5", "2024-09-30")
    updated_df = ledger(spark, [*LEDGER, small_last_line_of_september])
    assert reports.refresh(updated_df, crosswalk(spark)) == ["2024 Q4"]
    assert get_partition_mtimes(reports, "2024 Q3") == mtimes_before
    assert "A-PRE" not in values(reports.table.read(["2024 Q4"]), "invoice_no")

    paths_before = sorted(tmp_path.rglob("*"))
    assert (
        QuarterlyReports(spark, str(tmp_path)).refresh(updated_df, crosswalk(spark))
        == []
    )
    assert sorted(tmp_path.rglob("*")) == paths_before

    assert reports.refresh(
        updated_df, crosswalk(spark, [*CROSSWALK, (6, "D-LATE", "new.pdf", None)])
    ) == ["2025 Q1"]


def test_refresh_skips_full_comparison_when_row_count_differs(
    spark, tmp_path, monkeypatch
):
    reports = QuarterlyReports(spark, str(tmp_path))
    compared = []
    lines = [
        (row_id, "Acme", f"A-{row_id}", "P1", "LOE", "5000", "2024-11-05")
        for row_id in (1, 2)
    ]
    reports.refresh(ledger(spark, lines[:1]), crosswalk(spark))
    monkeypatch.setattr(
        reports,
        "_differing_lines",
        lambda rebuilt, names: compared.extend(names) or set(),
    )
    assert (reports.refresh(ledger(spark, lines), crosswalk(spark)), compared) == (
        ["2024 Q4"],
        [],
    )


def test_refresh_scans_ledger_no_more_often_than_single_report(spark, tmp_path):
    reports = QuarterlyReports(spark, str(tmp_path))
    reports.refresh(ledger(spark), crosswalk(spark))
    mtimes_before = get_partition_mtimes(reports, "2024 Q4")

    corrected_line = (1, "Acme", "A-OLD", "P1", "LOE", "9500", "2024-09-01")
    small_null_vendor_line = (20, None, "SMALL", None, None, "5", "2024-11-11")
    updated_df, scan_count = with_scan_counter(
        ledger(spark, [corrected_line, *LEDGER[1:], small_null_vendor_line])
    )
    assert (reports.refresh(updated_df, crosswalk(spark)), scan_count.value) == (
        ["2024 Q3"],
        3,
    )
    assert 9500 in values(
        QuarterlyReports(spark, str(tmp_path)).table.read(["2024 Q3"]), "first_amt"
    )
    assert get_partition_mtimes(reports, "2024 Q4") == mtimes_before
    assert len(list(tmp_path.rglob("_part=*Q4"))) == 1


@pytest.mark.parametrize(
    ("rules", "late", "rebuilt"),
    [
        (STANDARD_RULES, (20, None, None, None, None, None, "2024-09-15"), ["2024 Q3"]),
        (STANDARD_RULES, LEDGER[1], ["2024 Q3", "2024 Q4"]),
        (STRICT_RULES, LEDGER[1], ["2024 Q3"]),
        (
            STANDARD_RULES,
            (20, "Dyne", "D-1", "P1", "LOE", "1", "2025-01-01"),
            ["2024 Q4", "2025 Q1"],
        ),
        (STANDARD_RULES, (0, "Dyne", "", "P1", "LOE", "1", None), ["2025 Q1"]),
    ],
    ids=[
        "nulls",
        "neighbour twice",
        "no neighbours",
        "new neighbour",
        "undated neighbour",
    ],
)
def test_late_arriving_line_rebuilds_affected_quarters(
    spark, tmp_path, monkeypatch, rules, late, rebuilt
):
    reports = QuarterlyReports(spark, str(tmp_path), rules)
    monkeypatch.setattr(reports, "_build", lambda *args: None)
    monkeypatch.setattr(reports, "_store_differing", lambda built, names: names)
    monkeypatch.setattr(reports.table, "annotate", reports.table.notes.update)
    reports.refresh(ledger(spark), crosswalk(spark))
    assert reports.refresh(ledger(spark, [*LEDGER, late]), crosswalk(spark)) == rebuilt


def test_single_refresh_empties_one_quarter_and_adds_another(spark, tmp_path):
    reports = QuarterlyReports(spark, str(tmp_path))
    assert reports.refresh(ledger(spark, []), crosswalk(spark, [])) == []
    reports.refresh(ledger(spark, LEDGER[:1]), crosswalk(spark, []))
    assert reports.refresh(ledger(spark, [LEDGER[2]] * 2), crosswalk(spark, [])) == [
        "2024 Q3",
        "2024 Q4",
    ]
    summary = values(reports.summary(), "quarter", "line_count", "amount")
    assert sorted(summary) == [("2024 Q3", 0, 0), ("2024 Q4", 2, 3000)]


def test_summary_sorts_only_first_line_of_each_exhibit(spark, tmp_path, capsys):
    reports = QuarterlyReports(spark, str(tmp_path))
    reports.publish(ledger(spark), crosswalk(spark), steps=1)
    reports.summary().explain()
    sort_aggregates = [
        node for node in capsys.readouterr().out.splitlines() if "SortAggregate" in node
    ]
    assert not any("first_amt" in node for node in sort_aggregates)
