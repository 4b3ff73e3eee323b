from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledger_audit import AuditRules, LinkStyle, Period
from ledger_audit.functions import dates, labels, text
from tests import brute_force
from tests.samples import create_df, values


def apply(spark, data_type, inputs, function):
    df = create_df(spark, f"value {data_type}", ((value,) for value in inputs))
    return values(df.select(function(F.col("value")).alias("result")), "result")


def assert_column_function_results(spark, data_type, function, cases):
    assert dict(zip(cases, apply(spark, data_type, cases, function))) == cases


def test_parse_invoice_date_accepts_only_three_default_formats(spark):
    valid = {
        " 2024-10-03 ": datetime(2024, 10, 3),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "1/2/2024": datetime(2024, 1, 2),
        "02/29/2024": datetime(2024, 2, 29),
    }
    invalid = [
        None,
        "",
        "45296",
        "2024",
        "2024-1-2",
        "2/29/2023",
        "0000-01-01",
        "2024-10-03\n",
        "2024-10-03 24:00:00",
    ]
    assert_column_function_results(
        spark, "string", dates.parse_invoice_date, valid | dict.fromkeys(invalid)
    )


@settings(max_examples=5)
@given(
    texts=st.lists(
        st.from_regex(
            r" ?(20\d\d-[01]\d-[0-3]\d|\d\d?/\d\d?/20\d\d)\s?", fullmatch=True
        ),
        min_size=30,
    )
)
def test_parse_invoice_date_matches_python_reference(spark, texts):
    assert apply(spark, "string", texts, dates.parse_invoice_date) == list(
        map(brute_force.parse_date, texts)
    )


def test_parse_invoice_date_accepts_extra_formats(spark):
    cases = {
        "03.10.2024": datetime(2024, 10, 3),
        "2024-10-04": datetime(2024, 10, 4),
        "soon": None,
    }
    assert_column_function_results(
        spark,
        "string",
        lambda value: dates.parse_invoice_date(value, ["dd.MM.yyyy"]),
        cases,
    )


def test_day_first_format_does_not_fall_back_to_month_first(spark):
    cases = {"03/10/2024": datetime(2024, 10, 3), "10/13/2024": None}
    assert_column_function_results(
        spark,
        "string",
        lambda value: dates.parse_invoice_date(value, ["dd/MM/yyyy"]),
        cases,
    )


def test_utc_clock_and_utc_day_ignore_session_time_zone(spark):
    in_dst_overlap = datetime(2024, 11, 3, 8, 30, tzinfo=UTC)
    new_year = datetime(2025, 1, 1, tzinfo=UTC)
    assert_column_function_results(
        spark,
        "timestamp",
        dates.utc_clock,
        {in_dst_overlap: datetime(2024, 11, 3, 8, 30)},
    )
    assert_column_function_results(
        spark, "timestamp", dates.utc_day, {new_year: date(2025, 1, 1)}
    )


def test_month_and_quarter_numbers_are_formatted_as_labels(spark):
    def format_labels(timestamp):
        month = dates.month_number(timestamp)
        quarter = dates.quarter_number(timestamp)
        return F.concat(
            dates.format_month(month), F.lit(", "), dates.format_quarter(quarter)
        )

    cases = {
        datetime(1, 1, 1): "0001-01, 0001 Q1",
        datetime(2024, 9, 30, 23, 59, 59): "2024-09, 2024 Q3",
        datetime(2024, 10, 1): "2024-10, 2024 Q4",
        datetime(9999, 12, 31): "9999-12, 9999 Q4",
        None: None,
    }
    assert_column_function_results(spark, "timestamp_ntz", format_labels, cases)


def test_display_date_uses_12_hour_clock(spark):
    cases = {
        datetime(2024, 10, 3): "10/3/2024 12:00 AM",
        datetime(2024, 3, 10, 2, 30): "3/10/2024 2:30 AM",
        datetime(2024, 1, 1, 12, 5): "1/1/2024 12:05 PM",
        None: None,
    }
    assert_column_function_results(spark, "timestamp_ntz", dates.display_date, cases)


def test_sequence_label_zero_pads_without_truncating(spark):
    assert_column_function_results(
        spark,
        "long",
        labels.sequence_label,
        {7: "007", 99: "099", 100: "100", 1000: "1000", None: None},
    )


def test_exhibit_filename_uses_fixed_century_prefix(spark):
    def build_filename(year):
        return labels.exhibit_filename(F.lit("001"), F.lit(True), year, F.lit(1))

    assert_column_function_results(
        spark, "int", build_filename, {2024: "S202401-001.pdf", 1997: "S209701-001.pdf"}
    )


def test_quarter_labels_roll_over_year_only_after_q4(spark):
    def concat_labels(month):
        return F.concat_ws(", ", *labels.quarter_labels(F.lit(1997), month).values())

    assert_column_function_results(
        spark,
        "int",
        concat_labels,
        {3: "1997 Q1, 1997 Q2", 4: "1997 Q2, 1997 Q3", 12: "1997 Q4, 1998 Q1"},
    )


def test_hyperlink_escapes_quotes_and_applies_link_style(spark):
    def build_link(image):
        return labels.hyperlink(
            image,
            F.lit("/mnt"),
            F.lit("Q"),
            LinkStyle(image_folder="scans", separator="/"),
        )

    cases = {
        ' 2" a.pdf': '=HYPERLINK("/mnt/scans/Q/ 2"" a.pdf", "/mnt/scans/Q/ 2"" a.pdf")'
    }
    assert_column_function_results(
        spark,
        "string",
        build_link,
        cases | dict.fromkeys(["0", " nan ", "\t", None], "0"),
    )


def test_image_slot_replaces_only_blank_values_with_placeholder(spark):
    assert_column_function_results(
        spark,
        "string",
        text.image_slot,
        {None: "0", "": "0", "\t\u00a0": "0", " nan ": " nan ", " a": " a"},
    )


def test_has_prefix_ignores_case_but_not_whitespace(spark):
    cases = {
        "gj-1": True,
        "PERM-7": True,
        " GJ1": False,
        "A.1": True,
        "AB1": False,
        None: False,
    }
    assert_column_function_results(
        spark, "string", lambda value: text.has_prefix(value, ["GJ", "PE", "a."]), cases
    )
    assert_column_function_results(
        spark,
        "string",
        lambda value: text.has_prefix(value, []),
        {"GJ1": False, "": False},
    )


def test_period_preserves_month_order():
    period = Period.parse(" 2024 ", "04, 1,1")
    assert (period.year, period.months, period.first_month, period.quarter) == (
        2024,
        (4, 1, 1),
        4,
        2,
    )


@pytest.mark.parametrize(
    ("year", "months"),
    [(24, [1]), (2024, []), (2024, [0]), (2024, [13]), (2024, ["Jan"])],
)
def test_invalid_periods_are_rejected(year, months):
    with pytest.raises(ValueError):
        Period.requested(year, months)


@pytest.mark.parametrize(
    "setting", [{"threshold": -1}, {"numbering": "dense"}, {"on_empty": "skip"}]
)
def test_invalid_rules_are_rejected(setting):
    with pytest.raises(ValueError):
        AuditRules(**setting)
