"""The audit report: every line of a period's large invoices, numbered as exhibits and linked to its scans.

    select the period -> total each invoice -> keep material, non-excluded invoices -> attach images
    -> number the exhibits -> join back to the lines -> sort -> add labels and links, order the columns

Totals, images and numbers are computed on narrow aggregates. The full lines are read once and shuffled twice, for
the join and for the sort, and the sixteen wide link columns are derived after that.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_audit.operators import layout
from ledger_audit.operators.columns import adapt_schema, prepare_ledger
from ledger_audit.operators.invoices import with_first_occurrence_amount
from ledger_audit.operators.joins import look_up, bloom_prefilter
from ledger_audit.operators.periods import MonthIndex, select_period
from ledger_audit.operators.requests import get_rejected_requests, get_requested_periods
from ledger_audit.operators.reviews import join_reviews
from ledger_audit.plans.exhibits import filter_eligible_lines
from ledger_audit.plans.stacks import build_line_groups
from ledger_audit.rules import STANDARD_RULES, AuditRules, Period
from ledger_audit.sources.published import PublishedTable, publish_table
from ledger_audit.sources.sinks import publish_reports
from ledger_audit.workspace import get_shuffle_partitions

# Approximate number of requested reports built and published per batch. Bounds the size of their broadcasts.
REPORTS_PER_BATCH = 10_000
ROWS_PER_STACK = 20_000
# Minimum report line count at which it is worth filtering out the lines of small invoices before the shuffle.
SIFTED_FROM_LINES = 200_000


def prepare_report_source(
    ledger: DataFrame, rules: AuditRules = STANDARD_RULES
) -> DataFrame:
    """Prepare the ledger for reporting, failing fast with ``ValueError`` if its schema is invalid."""
    lines = prepare_ledger(ledger, rules.export)
    conflicting_columns = [
        name for name in lines.columns if name.lower() in layout.RESERVED_COLUMNS
    ]
    if conflicting_columns:
        raise ValueError(
            f"the report has columns of its own called {conflicting_columns}; rename them in the ledger"
        )
    return lines


def report_lines(
    selected: DataFrame, crosswalk: DataFrame | None, rules: AuditRules, *by: str
) -> DataFrame:
    """Build sorted, numbered report lines from the selected lines, zeroing the amounts of duplicates.

    Images are attached if a crosswalk is given. Numbering is done per line group (:mod:`~ledger_audit.plans.stacks`).
    Each group is small and contiguous in the report, so the join needs no salting and the sort needs no sampling.
    """
    ledger_schema = adapt_schema(selected)
    lines, groups, join_key = build_line_groups(
        filter_eligible_lines(selected, rules), crosswalk, rules, by, ROWS_PER_STACK
    )
    group_count, line_count = groups.selectExpr(
        "count(*)", "zeroifnull(max(last_position))"
    ).first()
    if line_count >= SIFTED_FROM_LINES:
        lines = bloom_prefilter(lines, groups, join_key, group_count)
    num_partitions = get_shuffle_partitions(lines.sparkSession)
    groups = groups.withColumn(
        "sort_task",
        F.expr(f"int(last_position div {line_count // num_partitions + 1})"),
    )
    joined = look_up(
        lines, groups.withColumnRenamed("line_count", "stack_size"), join_key, "inner"
    )

    group_schema = replace(
        ledger_schema,
        charge_key=tuple(
            name for name in ledger_schema.charge_key if name not in join_key
        ),
    )
    group_window = Window.partitionBy("last_position", "sort_task", *by).orderBy(
        *group_schema.line_order()
    )
    matches_previous = (
        F.lag(name).over(group_window).eqNullSafe(F.col(name))
        for name in group_schema.charge_key
    )
    ranked = joined.repartitionById(num_partitions, "sort_task").withColumns(
        {
            "stack_place": F.row_number().over(group_window),
            "_repeats": reduce(operator.and_, matches_previous, F.lit(True)),
        }
    )
    numbering_exprs = {
        "line_no": "last_line_no - stack_size + stack_place",
        "seq_no": "seq_no - if(invoice_no IS NULL, stack_size - stack_place, 0)",
        "is_first": "invoice_no IS NULL OR starts_run AND stack_place = 1",
        "is_duplicate": "if(stack_place = 1, NOT starts_charge, _repeats)",
    }
    numbered = ranked.withColumns(
        {name: F.expr(sql) for name, sql in numbering_exprs.items()}
    ).drop(*layout.LINE_GROUP_COLUMNS)
    return (
        with_first_occurrence_amount(numbered)
        if ledger_schema.has_amounts
        else numbered.drop("invoice_total")
    )


def build_period_lines(
    lines: DataFrame,
    crosswalk: DataFrame,
    period: Period,
    rules: AuditRules = STANDARD_RULES,
) -> DataFrame:
    """Build the numbered lines of one period's report, with their images."""
    return layout.add_period_columns(
        report_lines(select_period(lines, period, rules), crosswalk, rules), period
    )


def finalize_report(
    numbered: DataFrame,
    ledger_columns: Sequence[str],
    rules: AuditRules,
    *extra_columns: str,
) -> DataFrame:
    """Add label, link and review columns, then order the columns with ``extra_columns`` at the end."""
    enriched = layout.add_review_columns(
        layout.add_image_links(layout.add_exhibit_labels(numbered), rules.links)
    )
    return layout.order_report_columns(enriched, ledger_columns, *extra_columns)


def audit_report(
    ledger: DataFrame,
    crosswalk: DataFrame,
    period: Period,
    rules: AuditRules = STANDARD_RULES,
    reviews: DataFrame | None = None,
) -> DataFrame:
    """Build one period's sorted report, including every ledger column.

    If ``reviews`` is given, it populates the review columns, and ``review_id`` identifies the source review.
    """
    lines = prepare_report_source(ledger, rules)
    numbered = build_period_lines(lines, crosswalk, period, rules)
    if reviews is None:
        return finalize_report(numbered, lines.columns, rules)
    return finalize_report(
        join_reviews(numbered, reviews).orderBy("line_no"),
        lines.columns,
        rules,
        "review_id",
    )


def build_reports_from_index(
    month_index: MonthIndex,
    crosswalk: DataFrame,
    periods: DataFrame,
    rules: AuditRules = STANDARD_RULES,
) -> DataFrame:
    """Build the same reports as :func:`audit_reports_by_period` from an existing month index."""
    numbered = report_lines(
        month_index.lines_by_period(periods, rules), crosswalk, rules, "report_id"
    )
    return finalize_report(numbered, month_index.lines.columns, rules, "report_id")


def audit_reports_by_period(
    ledger: DataFrame,
    crosswalk: DataFrame,
    periods: DataFrame,
    rules: AuditRules = STANDARD_RULES,
) -> DataFrame:
    """Build reports for multiple periods, keyed by ``report_id``, in as many passes as a single report takes.

    Each has its own span, totals and numbering. A period with no lines produces no rows.
    """
    return build_reports_from_index(
        MonthIndex(prepare_report_source(ledger, rules)), crosswalk, periods, rules
    )


def run_audit_report(
    ledger: DataFrame,
    crosswalk: DataFrame,
    output: str,
    year: int,
    months: Sequence[int],
    rules: AuditRules = STANDARD_RULES,
    reviews: DataFrame | None = None,
) -> DataFrame:
    """Build one period's report, publish it to ``output``, overwriting any previous report, and return it."""
    return publish_table(
        audit_report(ledger, crosswalk, Period.requested(year, months), rules, reviews),
        output,
    )


def run_requested_reports(
    ledger: DataFrame,
    crosswalk: DataFrame,
    requests: DataFrame,
    output: str,
    rules: AuditRules = STANDARD_RULES,
) -> DataFrame:
    """Publish one report per valid request to ``{output}/reports`` and return them.

    Reports for other requests are left unchanged. ``{output}/rejected`` lists this run's invalid requests. Any
    number of requests can be processed in batches, and equivalent requests within a batch are computed once.
    """
    month_index = MonthIndex(prepare_report_source(ledger, rules))
    periods = get_requested_periods(requests)
    publish_table(get_rejected_requests(requests), f"{output}/rejected")
    batch_count = max(1, math.ceil(periods.count() / REPORTS_PER_BATCH))
    published_ids = []
    for batch_index in range(batch_count):
        batch = periods.filter(
            F.pmod(F.xxhash64("report_id"), F.lit(batch_count)) == batch_index
        )
        report_ids = [row.report_id for row in batch.select("report_id").collect()]
        publish_reports(
            _build_deduplicated_reports(month_index, crosswalk, batch, rules),
            report_ids,
            f"{output}/reports",
        )
        published_ids += map(str, report_ids)
    return PublishedTable(ledger.sparkSession, f"{output}/reports").read(published_ids)


def _build_deduplicated_reports(
    month_index: MonthIndex, crosswalk: DataFrame, batch: DataFrame, rules: AuditRules
) -> DataFrame:
    """Build one report per distinct year, first month and set of months, and copy it to each matching request."""
    period_window = Window.partitionBy(
        "report_year", F.col("months")[0], F.sort_array(F.array_distinct("months"))
    )
    request_mapping = batch.withColumns(
        {
            "_request": F.col("report_id"),
            "report_id": F.min("report_id").over(period_window),
        }
    )
    reports = build_reports_from_index(
        month_index,
        crosswalk,
        request_mapping.filter("_request = report_id").drop("_request"),
        rules,
    )
    request_reports = reports.join(
        F.broadcast(request_mapping.select("report_id", "_request")), "report_id"
    )
    return request_reports.drop("report_id").withColumnRenamed("_request", "report_id")
