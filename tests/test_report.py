from datetime import datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledger_audit import (
    AuditRules,
    Period,
    PublishedTable,
    audit_report,
    audit_reports_by_period,
    run_audit_report,
    run_requested_reports,
)
from ledger_audit.operators.columns import normalize_columns, with_invoice_date
from ledger_audit.operators.crosswalk import resolve_crosswalk
from ledger_audit.operators.layout import get_hidden_columns
from ledger_audit.operators.periods import EmptyPeriodWarning, periods_frame
from ledger_audit.operators.requests import get_requested_periods
from ledger_audit.plans.exhibits import build_period_exhibits
from ledger_audit.rules import STANDARD_RULES, STRICT_RULES
from ledger_audit.schema import LINK_COLUMNS
from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import (
    LEDGER,
    PERIOD,
    REPORTED_ROW_IDS,
    crosswalk,
    create_df,
    ledger,
    values,
)


def collect_report_rows(spark, ledger_df, period=PERIOD, rules=STANDARD_RULES):
    return collect_rows(audit_report(ledger_df, crosswalk(spark), period, rules))


@pytest.fixture(scope="module")
def worked_example(spark):
    return collect_report_rows(spark, ledger(spark))


def test_sample_ledger_produces_expected_report(worked_example):
    columns = (
        "row_id",
        "seq_no",
        "invoice_no",
        "first_amt",
        "invoice_total",
        "image_1",
        "image_2",
        "exhibit_file",
    )
    assert values(worked_example, *columns) == [
        (4, 1, "A-100", 3000, 4500, "a1.pdf", "0", "S202410-001.pdf"),
        (3, 1, "A-100", 0, 4500, "a1.pdf", "0", "0"),
        (5, 1, "A-100", 1500, 4500, "a1.pdf", "0", "0"),
        (16, 1, "A-100", None, 4500, "a1.pdf", "0", "0"),
        (11, 2, "X-1", 2000, 3000, "0", "x2.pdf", "S202410-002.pdf"),
        (13, 3, "Y-1", 3000, 3000, "0", "0", "S202410-003.pdf"),
        (12, 4, "X-1", 1000, 3000, "0", "x2.pdf", "S202410-004.pdf"),
        (15, 5, "N-1", 3000, 3000, "0", "0", "S202410-005.pdf"),
        (2, 6, "A-PRE", 2500, 2500, "0", "0", "S202410-006.pdf"),
        (17, 7, "D-POST", 2200, 2200, "0", "0", "S202410-007.pdf"),
        (6, 8, "B-200", 2000, 2000, "0", "0", "S202410-008.pdf"),
        (8, 9, "B-CR", -7000, -7000, "0", "0", "S202410-009.pdf"),
    ]


def test_only_first_lines_with_an_image_have_links(worked_example):
    link_counts = {
        line["row_id"]: sum(line[name] != "0" for name in LINK_COLUMNS)
        for line in worked_example
    }
    assert {row_id: count for row_id, count in link_counts.items() if count} == {
        4: 4,
        11: 4,
        12: 4,
    }
    path = r"F:\Images MP-BC-AP R4Q2\2025 Q1 Invoices\a1.pdf"
    assert worked_example[0]["drive_1_next"] == f'=HYPERLINK("{path}", "{path}")'


def test_undated_line_can_be_trailing_boundary_row(spark):
    ledger_df = ledger(spark, [line for line in LEDGER if line[0] not in (17, 18)])
    assert values(collect_report_rows(spark, ledger_df), "row_id", "seq_no")[0] == (
        19,
        1,
    )


def test_empty_period_warns_and_falls_back_to_full_ledger(spark):
    with pytest.warns(EmptyPeriodWarning):
        assert len(collect_report_rows(spark, ledger(spark), Period(2030, (1,)))) == 15


def test_empty_period_returns_no_rows_or_raises_when_configured(spark, worked_example):
    with pytest.warns(EmptyPeriodWarning):
        empty_df = audit_report(
            ledger(spark), crosswalk(spark), Period(2030, (1,)), STRICT_RULES
        )
    assert (empty_df.count(), empty_df.columns) == (0, list(worked_example[0]))
    with pytest.raises(ValueError, match="no ledger line"):
        collect_report_rows(
            spark, ledger(spark), Period(2030, (1,)), AuditRules(on_empty="error")
        )


def test_threshold_prefixes_and_numbering_are_configurable(spark):
    rules = AuditRules(
        threshold=3000, excluded_prefixes=("a-", "N"), numbering="invoices"
    )
    actual = values(
        collect_report_rows(spark, ledger(spark), rules=rules), "row_id", "seq_no"
    )
    assert actual == [(10, 1), (9, 2), (11, 3), (12, 3), (13, 4), (8, 5)]


def test_supports_ledger_with_only_invoice_numbers(spark):
    ledger_df = create_df(
        spark,
        "row_id long, `Txn Invoice No` string",
        [(1, None), (2, "B"), (3, None), (4, "B"), (5, "GJ")],
    )
    report = collect_report_rows(spark, ledger_df)
    assert values(report, "row_id", "seq_no") == [(2, 1), (4, 1), (1, 2), (3, 3)]
    assert "invoice_total" not in report[0]


def test_supports_export_headers_alternate_types_and_extra_columns(spark):
    invoice_date = datetime(2024, 10, 1)
    ledger_df = create_df(
        spark,
        "`Ref. No` string, `Txn Invoice No` long, `Txn Gross Amt` double, `Txn Inv Date` timestamp_ntz, "
        "notes string, row_id long",
        [
            ("a", 10, 2000.0, invoice_date, "kept", 1),
            ("b", 9, 0.1, invoice_date, None, 2),
            ("c", 9, 1999.9, invoice_date, None, 3),
        ],
    )
    report = collect_rows(
        audit_report(ledger_df, crosswalk(spark, [(1, "10", "ten.pdf", None)]), PERIOD)
    )
    actual = values(report, "Ref. No", "image_1", "notes")
    assert actual == [("c", "0", None), ("b", "0", None), ("a", "ten.pdf", "kept")]
    assert list(report[0])[:8] == [
        *(
            "seq_no",
            "seq_label",
            "Ref. No",
            "invoice_no",
            "gross_amt",
            "inv_date",
            "notes",
            "first_amt",
        )
    ]


def test_rejects_invalid_input_before_reading_or_writing(spark, tmp_path):
    fail_on_read_df = ledger(spark).withColumn(
        "inv_date", F.raise_error(F.lit("was read")).cast("string")
    )
    for ledger_df, months, error_pattern in [
        (fail_on_read_df, [13], "months"),
        (fail_on_read_df.drop("invoice_no"), [10], "invoice column"),
        (fail_on_read_df.drop("row_id"), [10], "row_id"),
        (fail_on_read_df.withColumn("Seq_No", F.lit(1)), [10], "rename"),
        (fail_on_read_df.withColumn("Name 1", F.lit("x")), [10], "several"),
    ]:
        with pytest.raises(ValueError, match=error_pattern):
            run_audit_report(ledger_df, crosswalk(spark), str(tmp_path), 2024, months)
    assert not list(tmp_path.iterdir())


def test_header_aliases_match_exactly_and_can_be_extended(spark):
    export_df = create_df(
        spark, "`Name 1` string, `txn invoice no` string, Paid string", []
    )
    renamed_df = normalize_columns(export_df, {"Paid": "entity_tax_paid"})
    assert renamed_df.columns == ["vendor_name", "txn invoice no", "entity_tax_paid"]


@pytest.mark.parametrize(
    ("headers", "expected"),
    [
        (
            ["Box", "Invoice #", "a", "b", "c", "d", "e"],
            ["Invoice #", "a", "b", "c", "d"],
        ),
        (["Inv. No", "a"], ["Inv. No", "a", None, None, None]),
        (["a", "Invoice #"], ["Invoice #", None, None, None, None]),
    ],
)
def test_crosswalk_columns_are_resolved_by_position(spark, headers, expected):
    crosswalk_df = create_df(
        spark,
        ", ".join(["row_id long", *(f"`{name}` string" for name in headers)]),
        [(1, *headers)],
    )
    assert list(resolve_crosswalk(crosswalk_df).first()) == [1, *expected]


@pytest.mark.parametrize(
    ("names", "hidden"),
    [
        (["owner", "x", "billing_cat_type", "y"], {"owner", "x", "billing_cat_type"}),
        (["interest", "x", "net_amt", "y"], {"interest", "x", "net_amt"}),
        (["x", "billing_cat_type", "net_amt", "y"], {"net_amt"}),
        (["color_code", "x", "first_amt"], {"x"}),
        (["color_code", "x"], set()),
    ],
)
def test_hidden_column_ranges_are_resolved_by_position(names, hidden):
    assert get_hidden_columns(names) == hidden


def test_output_files_are_sorted_and_overwritten_on_rerun(spark, tmp_path):
    run_audit_report(ledger(spark), crosswalk(spark), str(tmp_path), 2025, [2])
    run_audit_report(ledger(spark), crosswalk(spark), str(tmp_path), 2024, [10, 12])
    files = sorted(PublishedTable(spark, str(tmp_path)).read().inputFiles())
    row_ids_per_file = [
        pq.read_table(Path(unquote(urlparse(uri).path)))["row_id"].to_pylist()
        for uri in files
    ]
    assert len(files) > 1
    assert sum(row_ids_per_file, []) == REPORTED_ROW_IDS


@pytest.mark.parametrize(
    "rules", [STANDARD_RULES, STRICT_RULES], ids=["standard", "strict"]
)
def test_batch_reports_match_individual_reports(spark, rules):
    periods = {"autumn": Period(2024, (12, 10)), "winter": Period(2025, (1,))}
    periods_df = periods_frame(spark, periods | {"empty": Period(2030, (1,))})
    expected = [
        line | {"report_id": report_id}
        for report_id, period in periods.items()
        for line in collect_report_rows(spark, ledger(spark), period, rules)
    ]
    assert_same_rows(
        audit_reports_by_period(ledger(spark), crosswalk(spark), periods_df, rules),
        expected,
    )


@pytest.mark.parametrize(
    "rules", [STANDARD_RULES, STRICT_RULES], ids=["standard", "strict"]
)
def test_standalone_exhibits_match_report_numbering(spark, rules):
    columns = ("exhibit_file", "invoice_no", "invoice_total", "image_2")
    first_lines = [
        line
        for line in collect_report_rows(spark, ledger(spark), rules=rules)
        if line["exhibit_file"] != "0"
    ]
    exhibits_df = build_period_exhibits(
        with_invoice_date(ledger(spark)), crosswalk(spark), PERIOD, rules
    )
    assert values(exhibits_df, *columns) == values(first_lines, *columns)


def test_reports_published_in_batches_match_single_run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("ledger_audit.plans.report.REPORTS_PER_BATCH", 3)
    months = ["10,12", "10, 12,12", "12,10", "10,12", "9", "5"]
    requests = [
        (request_id, "2024", months_text)
        for request_id, months_text in enumerate(months)
    ]
    requests_df = create_df(
        spark, "request_id long, year_text string, months_text string", requests
    )
    published_df = run_requested_reports(
        ledger(spark), crosswalk(spark), requests_df, str(tmp_path)
    )
    assert PublishedTable(spark, f"{tmp_path}/reports").version == 2
    expected_df = audit_reports_by_period(
        ledger(spark), crosswalk(spark), get_requested_periods(requests_df)
    )
    assert_same_rows(published_df, collect_rows(expected_df))


def test_rerun_overwrites_only_requested_reports(spark, tmp_path):
    def publish_reports(*requests):
        requests_df = create_df(
            spark, "request_id long, year_text string, months_text string", requests
        )
        run_requested_reports(
            ledger(spark), crosswalk(spark), requests_df, str(tmp_path)
        )
        return PublishedTable(spark, f"{tmp_path}/reports")

    before = publish_reports((1, "2024", "10,12"), (2, "2025", "1"))
    after = publish_reports((2, "2030", "1"), (3, "24", "1"))
    assert after.parts["1"] == before.parts["1"]
    assert (before.read(["2"]).count(), set(values(after.read(), "report_id"))) == (
        2,
        {1},
    )
    assert values(
        PublishedTable(spark, f"{tmp_path}/rejected").read(), "request_id", "reason"
    ) == [(3, "bad_year")]


_LINE_STRATEGY = st.tuples(
    st.sampled_from([None, "Acme", "Bolt"]),
    st.sampled_from([None, "", "A", "B", "C", "pe1"]),
    st.sampled_from([None, "P1"]),
    st.just("LOE"),
    st.sampled_from([None, Decimal(-2000), Decimal(1000), Decimal(2000)]),
    st.sampled_from(
        [
            None,
            "2024-09-30",
            "10/1/2024",
            "2024-11-15",
            "2024-12-31 23:59:59",
            "2025-01-01",
        ]
    ),
)


@pytest.mark.filterwarnings("ignore::ledger_audit.operators.periods.EmptyPeriodWarning")
@settings(max_examples=6, phases=[Phase.generate])
@given(lines=st.lists(_LINE_STRATEGY, min_size=12, max_size=40))
def test_report_matches_brute_force_reference(spark, lines):
    rows = [(row_id, *line) for row_id, line in enumerate(lines)]
    records = [
        dict(
            zip(("row_id", *brute_force.CHARGE_KEY), row),
            inv_ts=brute_force.parse_date(row[-1]),
        )
        for row in rows
    ]
    columns = (
        "row_id",
        "line_no",
        "seq_no",
        "first_amt",
        "invoice_total",
        "exhibit_file",
    )
    assert values(collect_report_rows(spark, ledger(spark, rows)), *columns) == values(
        brute_force.report(records, PERIOD), *columns
    )
