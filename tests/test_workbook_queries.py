"""Compare the workbook queries with a pure-Python reference on the sample workbooks and extra edge cases."""

from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pytest

from ledger_audit.plans import queries as plans
from ledger_audit.rules import AUDIT_PERIOD
from ledger_audit.schema import IMAGE_COLUMNS
from ledger_audit.sources import queries as sources
from ledger_audit.streaming.queries import stream_workbook_intake
from tests import brute_force, workbook_samples
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import values


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("workbooks")
    workbook_samples.write_tables(data_root / "sf0.01", tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="module")
def files(data_dir):
    return workbook_samples.read_ledger_files(data_dir)


def _typed(value):
    return {
        "kind": {str: "text", bool: "boolean", float: "number", datetime: "date"}[
            type(value)
        ],
        "text_value": {str: value, bool: str(value).upper()}.get(type(value)),
        "number_value": value if isinstance(value, float) else None,
        "date_value": value if isinstance(value, datetime) else None,
    }


def _expected_report_columns(header):
    source_cols = [
        f"Unnamed: {i}" if name is None else name for i, name in enumerate(header)
    ]
    source_cols = [
        f"{name}.{source_cols[:i].count(name)}" if name in source_cols[:i] else name
        for i, name in enumerate(source_cols)
    ]
    amount_cols = (
        ["first_amt", "invoice_total"] if "Txn Gross Amt" in source_cols else []
    )
    link_cols = [
        f"{store}_{slot}_{quarter}"
        for store in ("dropbox", "drive")
        for slot in "1234"
        for quarter in ("cur", "next")
    ]
    tax_cols = [
        "combined_tax",
        "state_tax",
        "county_tax",
        "other_local_tax",
        "other_entity_tax",
        "tax_sum",
    ]
    tax_paid_cols = [] if "Entity Tax Pd Amt" in source_cols else ["entity_tax_paid"]
    return [
        "seq_no",
        "seq_label",
        *source_cols,
        *amount_cols,
        *IMAGE_COLUMNS,
        *link_cols,
        "exhibit_file",
        *tax_cols,
        *tax_paid_cols,
        "notes",
    ]


def _is_hidden_column(names, index):
    at_or_before = names[: index + 1]
    at_or_after = names[index:]
    hidden_ranges = {
        "Owner": "Billing Cat Type",
        "Txn Net Amt": "Interest",
        "Property Hid": "Vendor Code",
        "Addr 1": "Addr 1",
        "Billing Date": "Color Code",
    }
    in_range = any(
        a in at_or_before and b in at_or_after
        for bounds in hidden_ranges.items()
        for a, b in (bounds, bounds[::-1])
    )
    return (
        in_range
        or names[index] in hidden_ranges
        or ("Color Code" in at_or_before[:-1] and "first_amt" in at_or_after[1:])
    )


def test_ledger_ingest_matches_reference(spark, data_dir, files):
    assert_same_rows(
        sources.ledger_workbook_ingest(spark, data_dir),
        [line for file in files for line in file.lines()],
    )


def test_crosswalk_ingest_matches_reference(spark, data_dir):
    expected = workbook_samples.image_lookup(data_dir).values()
    assert_same_rows(sources.crosswalk_workbook_ingest(spark, data_dir), expected)


def _expected_report(lines, lookup, columns, has_amounts=True):
    lines_with_ids = [
        line | {"row_id": (line["workbook_id"], line["sheet_row"])} for line in lines
    ]
    for line in brute_force.report(lines_with_ids, AUDIT_PERIOD, has_amounts):
        images = {
            name: lookup.get(line["invoice_no"], {}).get(name, "0")
            for name in IMAGE_COLUMNS
        }
        enriched_line = line | images | {"seq_label": f"{line['seq_no']:03d}"}
        yield {name: enriched_line[name] for name in columns}


def test_combined_report_matches_reference(spark, data_dir, files):
    report_df = plans.audit_report_from_workbooks(spark, data_dir)
    lines = [line for file in files for line in file.lines()]
    assert_same_rows(
        report_df,
        _expected_report(
            lines, workbook_samples.image_lookup(data_dir), report_df.columns
        ),
    )


def test_written_report_contains_all_passthrough_cells(spark, data_dir, files):
    source_columns, hidden_by_column = {}, {}
    for file in (file for file in files if file.accepted):
        width = max(map(len, file.rows[file.header_row - 1 :]))
        header = [
            name or f"Unnamed: {i}"
            for i, name in enumerate([*file.header, *[None] * width][:width])
        ]
        source_columns[file.workbook_id] = [
            (name, header[: i + 1].count(name)) for i, name in enumerate(header)
        ]
        for i, column in enumerate(source_columns[file.workbook_id]):
            hidden_by_column[column] = hidden_by_column.get(
                column, True
            ) and _is_hidden_column(_expected_report_columns(header), i + 2)

    parsed_headers = {
        "Owner",
        "Txn Invoice No",
        "Vendor Name",
        "Property",
        "Billing Cat",
    }
    parsed_headers |= {"Txn Gross Amt", "Txn Inv Date", "Memo"}
    rows_by_workbook = {file.workbook_id: file.rows for file in files}
    lines = [line for file in files for line in file.lines()]
    expected = [
        {
            "workbook_id": workbook_id,
            "sheet_row": sheet_row,
            "sheet_col": i + 1,
            "line_no": line_no,
        }
        | {
            "header": column[0],
            "occurrence": column[1],
            "position": list(hidden_by_column).index(column) + 3,
        }
        | {"hidden": hidden_by_column[column], **_typed(value)}
        for line in _expected_report(lines, {}, ["workbook_id", "sheet_row", "line_no"])
        for workbook_id, sheet_row, line_no in [line.values()]
        for i, (column, value) in enumerate(
            zip(
                source_columns[workbook_id],
                rows_by_workbook[workbook_id][sheet_row - 1],
            )
        )
        if value is not None and (column[0] not in parsed_headers or column[1] > 1)
    ]
    assert_same_rows(plans.report_cell_trace(spark, data_dir), expected)


def test_per_workbook_report_matches_reference(spark, data_dir, files):
    report_df = plans.audit_report_per_workbook(spark, data_dir)
    lookup = workbook_samples.image_lookup(data_dir)
    expected = [
        line
        for file in files
        for line in _expected_report(
            file.lines(), lookup, report_df.columns, "Txn Gross Amt" in file.header
        )
    ]
    assert_same_rows(report_df, expected)


def test_intake_stream_deduplicates_files_by_content(spark, data_dir, files):
    ids_by_content = defaultdict(list)
    for workbook_id, content in workbook_samples.read_workbook_bytes(
        data_dir, "ledger_workbooks"
    ).items():
        ids_by_content[content].append(workbook_id)
    accepted_lines = {file.workbook_id: file.lines() for file in files if file.accepted}
    expected = [
        {
            "first_workbook_id": first_id,
            "delivery_count": 1 + len(duplicate_ids),
            "accepted": first_id in accepted_lines,
            "line_count": len(accepted_lines.get(first_id, [])),
            "gross_sum": sum(
                (line["gross_amt"] or 0 for line in accepted_lines.get(first_id, [])),
                Decimal(0),
            ),
        }
        for first_id, *duplicate_ids in ids_by_content.values()
    ]
    assert_same_rows(collect_rows(stream_workbook_intake(spark, data_dir)), expected)
