"""Boundary tests for the audit controls and worklists, using small inputs and hand-calculated expected results.

Inputs and expected results are inline text: rows end with ``;`` or a newline, ``-`` is null and ``_`` is a space.
Unless a table provides values, ``*_id`` columns are numbered from 1 and other columns use ``COLUMN_DEFAULTS`` or null.
"""

import hashlib
import re
from datetime import datetime
from decimal import Decimal
from itertools import count, repeat

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledger_audit import Period
from ledger_audit.cli import discover_queries
from tests.comparing import collect_rows

TABLE_NAMES = {
    "ledger": "ledger_lines",
    "crosswalk": "crosswalk_rows",
    "reviews": "tax_reviews",
    "spot_checks": "sample_reviews",
    "rates": "tax_rates",
    "files": "image_files",
    "requests": "report_requests",
}
COLUMN_DEFAULTS = {
    "vendor_name": "Acme",
    "property": "P",
    "billing_cat": "Rig",
    "inv_date": "2024-10-15",
    "year_text": "2024",
}
COLUMN_DEFAULTS |= dict.fromkeys(
    ("loaded_at", "reviewed_at", "indexed_at", "modified_at", "requested_at"),
    "2024-11-01",
)


def _tokenize_rows(text):
    return [line.split() for line in re.split("[;\n]", text) if line.strip()]


def _parse_table(text, schema):
    header, *rows = _tokenize_rows(text)
    records = [
        {
            name: None if cell == "-" else cell.replace("_", " ")
            for name, cell in zip(header, row)
        }
        for row in rows
    ]
    columns = []
    for field in schema:
        defaults = (
            map(str, count(1))
            if field.name.endswith("_id")
            else repeat(COLUMN_DEFAULTS.get(field.name))
        )
        strings = pa.array(
            [row.get(field.name, default) for row, default in zip(records, defaults)],
            pa.string(),
        )
        tz_naive = (
            strings.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else strings
        )
        columns.append(tz_naive.cast(field.type))
    return pa.table(columns, schema=schema)


def _format_value(value):
    if isinstance(value, float | Decimal):
        return f"{value:.4f}".rstrip("0").rstrip(".")
    if isinstance(value, datetime):
        return value.isoformat().removesuffix("T00:00:00")
    return "-" if value is None else str(value).replace(" ", "_")


@pytest.fixture
def check(spark, data_root, tmp_path):
    def assert_query_result(query_name, expected, columns=None, **tables):
        for alias, text in tables.items():
            file_name = f"{TABLE_NAMES[alias]}.parquet"
            pq.write_table(
                _parse_table(text, pq.read_schema(data_root / "sf0.001" / file_name)),
                tmp_path / file_name,
            )
        result_df = discover_queries()[query_name](spark, str(tmp_path))
        actual = collect_rows(
            result_df.select(columns.split()) if columns else result_df
        )
        assert sorted(
            list(map(_format_value, row.values())) for row in actual
        ) == sorted(_tokenize_rows(expected))

    return assert_query_result


def test_allocates_residual_cents_by_largest_remainder_then_owner(check):
    check(
        "tax_allocation_to_owners",
        "A x 10 0.34; A y 10 0.33; A z 10 0.33; B x 1 0.03; B y 2 0.07",
        ledger="invoice_no owner net_amt; A z 10; A y 10; A x 10; A x 10; A w -5; A - 10; B x 1; B y 2; C x 1",
        reviews="invoice_no tax_sum; A 9; A 1; B 0.10; C -1",
    )


def test_matches_credits_to_debits_one_to_one_in_date_order(check):
    check(
        "credit_matching",
        "4 C1 -50 2 D1 4; 5 C2 -50 1 D2 -1; 6 C3 -50 - - -",
        ledger="""invoice_no gross_amt inv_date; D2 50 2024-10-09; D1 50 2024-10-01; D1 50 2024-10-02
                  C1 -50 2024-10-05; C2 -50 2024-10-08; C3 -50 -; D3 50.01""",
    )


def test_reconciliation_assigns_each_line_to_one_category(check):
    check(
        "report_reconciliation",
        """1 outside_span 1 1 7; 1 no_invoice_no 1 0 5000; 1 below_threshold 3 3 2010.99; 1 excluded_prefix 1 1 2000
           1 reported_first 1 1 -2000; 1 reported_repeat 1 1 -2000""",
        ledger="""invoice_no gross_amt inv_date; OLD 7 2024-01-01; NEAR 10 2024-09-30; - 5000; S 1999.99; GJ1 1
                  GJ2 2000; A -2000; A -2000""",
        requests="months_text; 10; 5; 13",
    )


def test_review_is_attached_once_when_invoice_lines_are_noncontiguous(check):
    check(
        "report_with_reviews",
        "1 1 X 2 7 -; 2 2 Y - - -; 3 3 X - - 4",
        "line_no seq_no invoice_no review_id tax_sum entity_tax_paid",
        ledger="invoice_no vendor_name gross_amt entity_tax_paid; X A 1000; X C 2000 4; Y B 3000",
        reviews="invoice_no tax_sum entity_tax_paid reviewed_at; X 6 9; X 7 9; X 8 9 2024-10-31",
        crosswalk="invoice_no",
    )


def test_monetary_unit_sample_includes_invoice_upper_bound(check):
    check(
        "monetary_unit_sample",
        "B 0.01 50000 1; D 100000.01 250000 2",
        ledger="invoice_no gross_amt; A 49999.99; B 0.01; BB -5; C 99999.99; D 100000.01; GJ 900000",
    )


def test_detects_double_billing_within_thirty_days(check):
    check(
        "double_billed_invoices",
        "Acme B 2024-01-01 5 A 0; Acme C 2024-01-31 5 B 30",
        ledger="invoice_no gross_amt inv_date; B 5 2024-01-01; A 5 2024-01-01; C 5 2024-01-31; D 5 2024-03-02",
    )


def test_split_purchases_use_seven_day_window(check):
    check(
        "split_purchases",
        "Acme P 2024-01-07 2024-01-01 2 2000",
        ledger="""invoice_no gross_amt inv_date; A 1500 2024-01-01; B 500 2024-01-07; C 1499.99 2024-01-08
                  D 2000 2024-01-08""",
    )


def test_flags_outliers_above_twenty_times_lower_median(check):
    check(
        "charge_amount_outliers",
        "4 D Acme Rig 40.02 2 20.01",
        ledger="invoice_no gross_amt; A 1; B 2; C 40; D 40.02; D 40.02; D 40.02; E -9",
    )


def test_recurring_charges_require_distinct_dates(check):
    check(
        "recurring_charges_zeroed",
        "1 A 5 4 3 2024-01-01 2024-03-01 10",
        ledger="""invoice_no gross_amt inv_date; A 5 -; A 5 2024-01-01; A 5 2/1/2024; A 5 2024-03-01
                  B 5 2024-01-01; B 5 2024-01-01_23:59:59""",
    )


def test_shared_invoice_numbers_move_vendors_across_threshold(check):
    check(
        "shared_invoice_numbers",
        "A x 2 500 2000 pulled_in; A y 2 500 2000 pulled_in; B x 2 2000 1999 pushed_out; B y 2 -1 1999 none",
        ledger="invoice_no vendor_name gross_amt; A x 500; A y 500; A - 1000; B x 2000; B y -1; C x 1; C - 1",
    )


def test_invoice_total_deduplicates_lines_across_quarters(check):
    check(
        "period_cutoff_invoices",
        "A 2024_Q3 1500 2000 3 True; A 2024_Q4 2000 2000 3 False; A undated 0 2000 3 True",
        ledger="invoice_no gross_amt inv_date; A 1500 2024-09-30_23:59:59; A 1500 2024-10-01; A 500; A - soon; B 9",
    )


def test_flags_excluded_invoices_by_number_pattern_or_scan(check):
    check(
        "excluded_invoice_review",
        "perm-7 PE 2000 True False True; GJ1 GJ -2000 False True True; PE PE 2000 False False False",
        ledger="invoice_no gross_amt; perm-7 2000; GJ1 -2000; PE 2000; _GJ1 2000; GJ2 1999.99",
        crosswalk="invoice_no image_4; GJ1 a.pdf; PE nan; PE late.pdf",
    )


def test_materiality_is_evaluated_per_quarter(check):
    check(
        "material_invoices_by_quarter",
        "2024_Q4 B -2000 3 2 2024-10-02",
        ledger="""invoice_no gross_amt inv_date; A 1500 2024-09-30; A 600; B -1500; B -1500 2024-10-02; B -500
                  C 5000 -""",
    )


def test_ranking_breaks_ties_by_first_vendor_and_sorts_credits_last(check):
    check(
        "invoice_dense_ranking",
        "Z 1 001 3000 a 2; B 2 002 3000 b 1; A 3 003 3000 - 1; C 4 004 -9000 a 1",
        ledger="invoice_no vendor_name gross_amt; A - 3000; B b 3000; Z c 1000; Z a 2000; C a -9000",
    )


def test_vendor_shares_include_only_reportable_invoices(check):
    check(
        "top_vendors_by_quarter",
        "2024_Q4 1 x 2000 2 0.4; 2024_Q4 2 y 2000 1 0.4",
        ledger="invoice_no vendor_name gross_amt; A x 500; A y 2000; B x 1500; B - 1000; C z 1999",
    )


def test_sensitivity_thresholds_are_inclusive(check):
    check(
        "threshold_sensitivity",
        "0 3 4 1; 500 2 3 0.8333; 1000 1 2 0.6667; 2000 1 2 0.6667; 5000 0 0 0; 10000 0 0 0; 25000 0 0 0",
        "threshold invoice_count line_count coverage",
        ledger="invoice_no gross_amt; A -2000; A -2000; B 500; C 499.99; PE1 9000",
    )


def test_owner_share_check_allows_five_cent_tolerance(check):
    check(
        "owner_share_check",
        "2 B P 100 2 99.94 0.75 0.06",
        ledger="""invoice_no owner gross_amt net_amt interest; A x 100 99.95 1; B x 100 50 0.5; B - 100 49.94 0.25
                  B x 100 50.06 0.75""",
    )


def test_validates_totals_only_for_finished_reviews(check):
    check(
        "review_validation",
        "2 unfinished -; 2 unknown_invoice -; 3 combined_mismatch -0.01; 3 sum_mismatch 1",
        "review_id problem difference",
        ledger="invoice_no; A",
        reviews="""invoice_no combined_tax state_tax county_tax other_local_tax tax_sum
                   A 3 2 1 4 7; a 9 1; A 1.99 2 - - 3""",
    )


def test_only_new_charges_make_review_stale(check):
    check(
        "review_backlog",
        "D -9000 unreviewed - 1; B 2001 stale 2 2; C 2000 unfinished 4 3",
        ledger="invoice_no gross_amt loaded_at; A 2000; A 2000 2024-12-01; B 2000; B 1 2024-12-01; C 2000; D -9000",
        reviews="invoice_no tax_sum; A 1; B 1; C 1; C -",
    )


def test_reviewed_tax_counts_finished_reviews_of_reportable_invoices(check):
    check(
        "reviewed_tax_by_quarter",
        "Q 2 2 5000 10 0 0 12 7; unknown 1 0 2000 0 0 0 0 0",
        ledger="invoice_no gross_amt; A 2000; B 3000; C 2000; D 2000; E 5",
        reviews="invoice_no report_quarter state_tax tax_sum; A Q 4 5; B Q 6 7; C - - 0; D Q 1 -; E Q 1 1",
        crosswalk="invoice_no image_1; A a.pdf",
    )


def test_flags_overcharge_when_at_most_25_percent_of_category_is_taxed(check):
    check(
        "overcharged_tax_candidates",
        "A Fuel 5 4 1",
        ledger="invoice_no billing_cat gross_amt; A Rig 9; A Fuel -9; B Fuel; C Fuel; D Fuel; E Rig; F Rig; G Rig",
        reviews="invoice_no tax_sum; A 5; B 0; C 0; D 0; E 5; F 0; G 0",
    )


def test_lines_in_adjacent_and_gap_months_are_out_of_period(check):
    check(
        "out_of_period_report_lines",
        "1 1 before 0; 1 3 gap_month 1; 1 5 undated 0; 2 2 before 1; 2 4 after 1",
        "request_id row_id reason other_reports",
        ledger="""invoice_no gross_amt inv_date; A 2000 2024-09-01; B 2000; C 2000 2024-11-01; D 2000 2024-12-01
                  E 2000 -""",
        requests="months_text; 10,12; 11",
    )


def test_rollup_sums_amounts_and_counts_distinct_invoices(check):
    check(
        "reported_spend_rollup",
        """1 2 LOE Rig 2 1 3000 0; 1 2 LOE unknown 1 1 0 -500; 1 1 LOE all 3 1 3000 -500; 1 0 all all 3 1 3000 -500""",
        ledger="invoice_no billing_cat_type billing_cat gross_amt; A LOE Rig 3000; A LOE Rig 3000; A LOE - -500",
        requests="months_text; 10",
    )


def test_late_lines_add_remove_change_and_renumber_exhibits(check):
    check(
        "exhibit_renumbering",
        "A 1 1 same; B 2 2 amount; N - 3 added; C 3 4 renumbered; D 4 - removed",
        "invoice_no old_seq_no new_seq_no change",
        ledger="""invoice_no gross_amt loaded_at; A 9000; B 8000; C 3000; D 2000
                  B 1 2025-01-15; N 5000 2025-01-15; D -1 2025-01-15""",
    )


def test_profile_excludes_blanks_from_padded_count_and_measures_code_points(check):
    check(
        "ledger_quality_profile",
        """vendor_name 1 1 1 3 3 _ 1; invoice_no 4 0 0 0 - - 0; property 0 0 0 1 1 P 4; billing_cat 0 0 0 1 3 Rig 4
           inv_date 0 0 0 1 10 2024-10-15 4""",
        "column_name null_count blank_count padded_count distinct_count max_length top_value top_count",
        ledger="vendor_name; -; _; a_; 😀😀😀",
    )


def test_completeness_uses_earliest_load_time_and_end_of_day_cutoff(check):
    check(
        "quarter_completeness",
        "0 1 5 0.25; 15 2 12 0.5; 30 3 12 0.75; 60 3 12 0.75; 90 3 12 0.75; 180 3 12 0.75",
        "wait_days charge_count abs_amount arrived_share",
        ledger="""invoice_no gross_amt loaded_at; A 5 2024-12-31T23:59:59; A 5 2026-01-01; B -7 2025-01-15T23:00:00
                  C - 2025-01-16; D 1 2026-01-01""",
    )


def test_classifies_missing_scans_by_reason(check):
    check(
        "missing_image_worklist",
        "A not_listed; B in_later_row; C empty_slots",
        "invoice_no reason",
        ledger="invoice_no gross_amt; A 2000; B 2000; C 2000; D 2000; E 5",
        crosswalk="invoice_no image_1 image_5; a a.pdf; B 0; B b.pdf; C _nan c.pdf; D d.pdf",
    )


def test_reports_images_dropped_from_later_rows_and_fifth_slot(check):
    check(
        "crosswalk_conflicts",
        "A e 1 1 fifth_slot 1; A b 1 2 later_row 1",
        crosswalk="invoice_no image_1 image_2 image_5; A a a e; A b e a; A b nan; - x; - y",
    )


def test_resolves_links_in_current_and_next_quarter_across_year_boundary(check):
    check(
        "link_target_check",
        "1 both 2; 2 next 1; 3 elsewhere 1; 4 missing 0",
        "slot found_in folder_count",
        ledger="invoice_no gross_amt; A 2000",
        crosswalk="invoice_no image_1 image_2 image_3 image_4; A a b c d",
        files="""file_name folder; A 2024_Q4_Invoices; a 2025_Q1_Invoices; b 2025_Q1_Invoices; b 2025_Q1_Invoices
                 c Unsorted; d_ Unsorted""",
        requests="months_text; 10",
    )


def test_page_count_uses_latest_file_in_preferred_folder(check):
    check(
        "exhibit_manifest",
        "A 1 a 3 1; A 2 b - -; A 4 a 3 4; B 0 - - -",
        "invoice_no slot image page_count first_page",
        ledger="invoice_no gross_amt; A 3000; B 2000",
        crosswalk="invoice_no image_1 image_2 image_3 image_4; A a b nan a",
        files="""file_name folder page_count modified_at; a 2024_Q4_Invoices 9 2024-10-01; A 2024_Q4_Invoices 3
                 a 2025_Q1_Invoices 7 2025-01-01""",
    )


def test_unreferenced_file_is_copy_when_checksum_matches_referenced_file(check):
    check(
        "unreferenced_image_files",
        "b True; c False; d False",
        "file_name is_copy",
        crosswalk="invoice_no image_5; - A; - e",
        files="file_name folder checksum modified_at; a F x; b F x; c F y; c F x 2024-01-01; d F -; e F -",
    )


def test_duplicate_scans_require_distinct_file_names_and_invoices(check):
    check(
        "duplicate_scans",
        "x A A 2 2; x B A 2 2",
        crosswalk="invoice_no image_1 image_2; A a; B b; C c; D C; E e f",
        files="file_name folder checksum; a F x; B F x; c F y; e F z; f F z",
    )


def test_invoice_matching_ignores_case_punctuation_and_leading_zeros(check):
    check(
        "crosswalk_normalized_matches",
        "a-10 A10 1 00A10 2 True",
        ledger="invoice_no; a-10; 00A10; 000; A1",
        crosswalk="invoice_no; 00A10; A_10; A_10; 0",
    )


def test_typo_matching_allows_one_edit_and_excludes_transpositions(check):
    check(
        "crosswalk_typo_matches",
        "AAB AB 1 deleted False; AAB AAAB 2 inserted False; X12 x12 4 replaced True",
        ledger="invoice_no; AAB; X12; X13",
        crosswalk="invoice_no; AB; AAAB; X21; x12; X13",
    )


def test_groups_vendors_by_shared_code_or_normalized_name(check):
    check(
        "vendor_identity_groups",
        "Acme_Inc. ACME-INC 3 2 4; ACME-INC ACME-INC 3 2 4; Zed ACME-INC 3 2 4; Ácme_Inc Ácme_Inc 1 0 1",
        ledger="vendor_name vendor_code; Acme_Inc. V1; ACME-INC V2; Zed V2; Zed _; Ácme_Inc _",
    )


def test_bundles_invoices_transitively_by_shared_scans(check):
    check(
        "shared_scan_bundles",
        "A A 3 2; B A 3 2; C A 3 2; D D 1 1",
        crosswalk="invoice_no image_1 image_2; C y; B x y; A x 0; D X 0; D x; E nan",
    )


def test_rebill_chains_resolve_to_original_unknown_root_or_cycle(check):
    check(
        "rebill_chains",
        "B A A 1 traced; C B A 2 traced; D Z Z 1 unknown_root; E E - - loop; F E - - loop",
        ledger="""invoice_no memo; A REBILL_OF_; B REBILL_OF_A; C REBILL_OF_B; C REBILL_OF_D; D REBILL_OF_Z
                  E REBILL_OF_E; F REBILL_OF_E""",
    )


def test_line_is_late_when_loaded_after_quarter_end(check):
    check(
        "stream_late_line_monitor",
        "2024-12-31 1 1 0 0 -; 2025-01-01 3 2 1 2 2023_Q1",
        ledger="loaded_at net_amt inv_date; 2024-12-31T23:59:59 1; 2025-01-01 2; 2025-01-01 - 1/1/2023; 2025-01-01 - -",
    )


CLAIM_INPUTS = {
    "ledger": """invoice_no gross_amt inv_date memo; BOTH 9000 2024-09-10; BOTH 9500; Q3 8000 2024-09-11; Q3 8500
                 OK 7000; NEW 6000; OPEN 5000; FREE 4000; OLD 3500; AGAIN 1 2024-10-15 REBILL_OF_OLD; HIGH 3000
                 BARE 2500; CREDIT -2000; EDGE 1 2024-09-30; EDGE 1 2024-10-01""",
    "reviews": """invoice_no tax_sum report_quarter; BOTH 600 2024_Q4; Q3 500; OK 700; OPEN -; FREE 0; OLD 9
                  HIGH 300.01; BARE 9; CREDIT -100""",
    "crosswalk": "invoice_no image_1; BOTH a; Q3 b; OK c; OLD d; HIGH e",
}


def test_refund_schedule_claims_tax_in_one_quarter_and_assigns_hold_statuses(
    check, spark, tmp_path
):
    check(
        "refund_claim_schedule",
        """BOTH claimed 600; Q3 other_period 600; OK claimed 1300; NEW unreviewed 1300; OPEN unfinished 1300
           FREE untaxed 1300; OLD rebilled 1300; HIGH implausible 1300; BARE no_scan 1300; CREDIT claimed 1200""",
        "invoice_no status claimed_so_far",
        **CLAIM_INPUTS,
    )
    q3_rows = collect_rows(
        discover_queries()["refund_claim_schedule"](
            spark, str(tmp_path), Period.of_quarter(2024, 3)
        )
    )
    assert [(row["invoice_no"], row["status"]) for row in q3_rows] == [
        ("BOTH", "other_period"),
        ("Q3", "claimed"),
    ]


def test_tax_limits_use_corrected_rate_as_of_first_line_date(check):
    check(
        "statutory_tax_limits",
        "A 2 0 -3 5 5.05 fits; B 1 0 0 5 5.06 too_high; C 3 3 -0.01 20 -0.07 too_low; D 1 0 0 0 - unchecked",
        ledger="""invoice_no gross_amt inv_date property; A 100 2024-01-01; A 100 2024-07-01; A -100 2024-07-01
                  B 100 2024-06-30_23:59:59; C 100 2023-12-31; C -0.05 -; C 100 2024-02-01 Q; D 100 2025-01-01""",
        rates="""valid_from state_rate county_rate property; 2024-07-01 0.03 -; 2024-01-01 0.09 0.09
                 2024-01-01 0.04 0.01; - 0.5 0.5; 2025-01-01 - -; 2020-01-01 0.02 0 Q_""",
        reviews="invoice_no tax_sum; A 5.05; B 5.06; C -0.07",
    )


def test_projects_tax_per_stratum_with_standard_error(check):
    small_invoices = sorted(
        (f"S{number}" for number in range(40)),
        key=lambda invoice_no: hashlib.sha256(invoice_no.encode()).digest(),
    )
    check(
        "small_invoice_tax_projection",
        "0 40 2 2 4 80 38.9872 3.5851; 3 1 1 1 -2 -2 0 -2; all 41 3 3 2 78 38.9872 1.5851",
        "stratum stratum_size drawn_count reviewed_count sample_tax projected_tax std_error ci_low",
        ledger=f"invoice_no gross_amt; {' 499.99; '.join(small_invoices)} 499.99; ALONE 1500",
        spot_checks=f"invoice_no tax_sum; {small_invoices[0]} 9; {small_invoices[0]} 1; {small_invoices[1]} 3; {small_invoices[2]} 50; ALONE -2",
    )


def test_total_projection_is_null_when_stratum_has_no_finished_review(check):
    check(
        "small_invoice_tax_projection",
        "0 1 5 5 0; 1 0 0 - -; all 1 5 - -",
        "stratum reviewed_count sample_tax projected_tax std_error",
        ledger="invoice_no gross_amt; A 1; B 500",
        spot_checks="invoice_no tax_sum; A 5; B 7; B -",
    )
