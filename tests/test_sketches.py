"""Tests that sketch estimates stay within their error bounds relative to exact results."""

from collections import Counter, defaultdict

import pytest

from ledger_audit.analysis import queries, sketches
from ledger_audit.operators import sql
from tests.comparing import collect_rows, run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts(spark, data_dir):
    periods_sql = """if(inv_ts IS NULL, ['undated', 'all'],
                    [strftime(inv_ts, '%Y-%m'), quarter, strftime(inv_ts, '%Y'), 'all'])"""
    exact_counts = run_sql(
        f"""SELECT period, count(*) AS lines, count(DISTINCT invoice_no) AS invoice,
                   count(DISTINCT vendor_name) AS vendor
            FROM (SELECT *, unnest({periods_sql}) AS period FROM {sql.LINES}) GROUP BY ALL""",
        data_dir,
    )
    estimates = {
        row["period"]: row
        for row in collect_rows(queries.approx_invoice_counts(spark, data_dir))
    }
    assert estimates.keys() == {row["period"] for row in exact_counts}
    for row in exact_counts:
        assert estimates[row["period"]]["line_count"] == row["lines"]
        for name in ("invoice", "vendor"):
            assert estimates[row["period"]][f"{name}_estimate"] == pytest.approx(
                row[name], rel=0.05, abs=2
            )


def test_percentiles(spark, data_dir):
    amounts_by_quarter = defaultdict(list)
    for row in run_sql(
        f"FROM {sql.totals(sql.DATED_LINES, 'quarter, invoice_no')} WHERE NOT {sql.HAS_EXCLUDED_PREFIX}",
        data_dir,
    ):
        amounts_by_quarter[row["quarter"]].append(abs(row["total"]))
    estimates = collect_rows(queries.approx_invoice_quantiles(spark, data_dir))
    assert len(estimates) == 5 * len(amounts_by_quarter)
    for row in estimates:
        amounts, amount, pct = (
            amounts_by_quarter[row["quarter"]],
            row["amount"],
            row["pct"],
        )
        assert row["invoice_count"] == len(amounts) and amount in amounts
        assert (
            sum(other < amount for other in amounts)
            <= len(amounts) * (pct + 0.5) / 100 + 1
        )
        assert (
            sum(other <= amount for other in amounts)
            >= len(amounts) * (pct - 0.5) / 100 - 1
        )


def _assert_frequent_key_estimates(estimates, exact_counts):
    total = exact_counts.total()
    assert {row["key_value"] for row in estimates} >= {
        value for value, count in exact_counts.items() if count >= 0.005 * total
    }
    for row in estimates:
        assert (
            row["total_lines"] == total
            and exact_counts[row["key_value"]] >= 0.004 * total
        )
        assert row["line_estimate"] == pytest.approx(
            exact_counts[row["key_value"]], abs=0.001 * total
        )


def test_frequent_values(spark, data_dir):
    lines = run_sql("SELECT invoice_no, vendor_name FROM ledger_lines", data_dir)
    estimates = collect_rows(queries.approx_frequent_keys(spark, data_dir))
    for column in ("invoice_no", "vendor_name"):
        exact_counts = Counter(
            line[column] for line in lines if line[column] is not None
        )
        _assert_frequent_key_estimates(
            [row for row in estimates if row["column_name"] == column], exact_counts
        )


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    numbers_df = spark.range(400_000, numPartitions=4).selectExpr(
        "string(if(id % 200 < 20, -(id % 200), id)) AS number"
    )
    exact_counts = Counter(
        str(-(number % 200) if number % 200 < 20 else number)
        for number in range(400_000)
    )
    _assert_frequent_key_estimates(
        collect_rows(sketches.find_frequent_values(numbers_df, ["number"])),
        exact_counts,
    )
