"""Parse and validate report requests, which hold a year and months as raw user input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.functions.labels import exhibit_prefix, report_name, scan_folders
from ledger_audit.functions.text import is_full_match
from ledger_audit.rules import MONTHS_PATTERN, STANDARD_RULES, YEAR_PATTERN, AuditRules


def parse_report_requests(requests: DataFrame) -> DataFrame:
    """Add ``status`` (``ok``, ``bad_year`` or ``bad_months``) and, if valid, ``report_year`` and ``months``."""
    is_valid_year = is_full_match(F.col("year_text"), YEAR_PATTERN)
    is_valid = is_valid_year & is_full_match(F.col("months_text"), MONTHS_PATTERN)
    return requests.withColumns(
        {
            "status": F.when(is_valid, "ok")
            .when(is_valid_year, "bad_months")
            .otherwise("bad_year"),
            "report_year": F.when(is_valid, F.col("year_text")).cast("int"),
            "months": F.split(F.when(is_valid, F.col("months_text")), ",").cast(
                "array<int>"
            ),
        }
    )


def get_requested_periods(requests: DataFrame) -> DataFrame:
    """Return the periods of the valid requests, using ``request_id`` as ``report_id``."""
    valid_requests = parse_report_requests(requests).filter(F.col("status") == "ok")
    return valid_requests.select(
        F.col("request_id").alias("report_id"), "report_year", "months"
    )


def get_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the invalid requests with their raw input and a rejection ``reason``."""
    invalid_requests = parse_report_requests(requests).filter(F.col("status") != "ok")
    return invalid_requests.select(*requests.columns, F.col("status").alias("reason"))


def describe_requests(
    requests: DataFrame, rules: AuditRules = STANDARD_RULES
) -> DataFrame:
    """Return each request's status and, if valid, its report file name, exhibit prefix and scan folders."""
    year = F.col("report_year")
    month = F.col("months")[0]
    folders = scan_folders(year, month)
    detail_exprs = {
        "month_list": F.array_join(F.col("months").cast("array<string>"), ","),
        "exhibit_prefix": exhibit_prefix(year, month),
        "report_name": report_name(year, month, rules.report_title),
        "cur_folder": folders["cur"],
        "next_folder": folders["next"],
    }
    detail_cols = [
        F.when(year.isNotNull(), expr).alias(name)
        for name, expr in detail_exprs.items()
    ]
    return parse_report_requests(requests).select(
        "request_id", "status", "report_year", *detail_cols
    )
