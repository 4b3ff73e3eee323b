import pytest

from ledger_audit import AuditRules, LinkStyle, PublishedTable
from ledger_audit.cli import main, parse_options
from tests.samples import REPORTED_ROW_IDS, crosswalk, ledger, values

REPORT_COMMAND = "report --ledger {0}/ledger --crosswalk {0}/crosswalk --output {0}/out --year 2024 --months 10,12"


def test_report_command_publishes_report(spark, tmp_path):
    ledger(spark).write.parquet(f"{tmp_path}/ledger")
    crosswalk(spark).drop("row_id").write.parquet(f"{tmp_path}/crosswalk")
    main(REPORT_COMMAND.format(tmp_path).split())
    report = (
        PublishedTable(spark, f"{tmp_path}/out").read(["2024-10"]).orderBy("line_no")
    )
    assert values(report, "row_id") == REPORTED_ROW_IDS
    assert report.first().image_1 == "a1.pdf"


def test_query_command_runs_named_query(spark, medium_dir, tmp_path):
    main(
        [
            "query",
            "report_request_validation",
            "--data-dir",
            medium_dir,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert "ok" in values(spark.read.parquet(f"{tmp_path}/out"), "status")


def test_options_are_parsed_into_audit_rules():
    extra = " --threshold 500 --exclude JE --numbering invoices --drive-root /mnt --separator /"
    links = LinkStyle(drive_root="/mnt", separator="/")
    assert parse_options((REPORT_COMMAND + extra).split()).rules == AuditRules(
        500, ("JE",), numbering="invoices", links=links
    )


def test_invalid_period_exits_with_error_message(capsys):
    with pytest.raises(SystemExit):
        parse_options(REPORT_COMMAND.replace("10,12", "Q4").split())
    assert "months must be numbers" in capsys.readouterr().err
