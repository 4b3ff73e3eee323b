"""Sales-tax audit reports and controls for joint-interest billing ledgers, built on PySpark."""

from ledger_audit.operators.periods import periods_frame
from ledger_audit.plans.quarterly import QuarterlyReports
from ledger_audit.plans.report import (
    audit_report,
    audit_reports_by_period,
    run_audit_report,
    run_requested_reports,
)
from ledger_audit.plans.sites import SiteExport, run_multi_site_report
from ledger_audit.plans.workbook_reports import (
    report_each_workbook,
    report_from_workbooks,
    write_monthly_workbooks,
)
from ledger_audit.rules import AuditRules, ExportFormat, LinkStyle, Period
from ledger_audit.session import build_session
from ledger_audit.sources.crosswalk_workbooks import read_crosswalk
from ledger_audit.sources.ledger_workbooks import read_ledger
from ledger_audit.sources.published import PublishedTable
from ledger_audit.sources.sinks import read_csv, write_reports

__all__ = [
    "AuditRules",
    "ExportFormat",
    "LinkStyle",
    "Period",
    "PublishedTable",
    "QuarterlyReports",
    "SiteExport",
    "audit_report",
    "audit_reports_by_period",
    "build_session",
    "periods_frame",
    "read_crosswalk",
    "read_csv",
    "read_ledger",
    "report_each_workbook",
    "report_from_workbooks",
    "run_audit_report",
    "run_multi_site_report",
    "run_requested_reports",
    "write_monthly_workbooks",
    "write_reports",
]
