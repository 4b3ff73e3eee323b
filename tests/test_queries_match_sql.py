"""Check that every query expressible in SQL matches its reference SQL on tables with edge-case rows.

The hot-key threshold is lowered to four or more rows so that the salted joins are exercised too.
"""

import sys
from importlib import import_module

import pytest

from ledger_audit.cli import discover_queries
from ledger_audit.operators import joins
from ledger_audit.plans import report
from tests.comparing import assert_same_rows, run_sql


def _collect_query_cases() -> list:
    cases = []
    for name, query in discover_queries().items():
        package = sys.modules[query.__module__].__package__
        if package != "ledger_audit.models" and hasattr(
            sql_module := import_module(f"{package}.sql"), name.upper()
        ):
            cases.append(
                pytest.param(query, getattr(sql_module, name.upper()), id=name)
            )
    return cases


@pytest.mark.filterwarnings("ignore::ledger_audit.operators.periods.EmptyPeriodWarning")
@pytest.mark.parametrize(("query", "sql"), _collect_query_cases())
def test_query_matches_reference_sql(spark, awkward_dir, monkeypatch, query, sql):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
    monkeypatch.setattr(report, "ROWS_PER_STACK", 500)
    expected = run_sql(sql, awkward_dir)
    assert expected, "the tables must give the query something to find"
    assert_same_rows(query(spark, awkward_dir), expected)
