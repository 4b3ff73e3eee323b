"""Publish one report per calendar quarter, with resumable runs and incremental refresh for late-arriving lines."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Mapping
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.operators.crosswalk import resolve_crosswalk
from ledger_audit.operators.periods import MonthIndex, periods_frame
from ledger_audit.plans.report import prepare_report_source, build_reports_from_index
from ledger_audit.rules import STANDARD_RULES, AuditRules, Period
from ledger_audit.schema import MONEY_SUM_TYPE, quoted
from ledger_audit.sources.published import PublishedTable
from ledger_audit.workspace import create_literal_df

_NUMERIC_COLUMNS = ("row_id", "line_no", "seq_no", "first_amt", "invoice_total")
_SUMMARY_SCHEMA = (
    "quarter string, line_count long, invoice_count long, exhibit_count long, "
    f"amount {MONEY_SUM_TYPE}, last_exhibit string"
)


class QuarterlyReports:
    """Manage the reports in one output directory. A quarter is complete once the published table lists it."""

    def __init__(
        self, spark: SparkSession, output: str, rules: AuditRules = STANDARD_RULES
    ):
        self.table = PublishedTable(spark, output)
        self._spark, self._rules = spark, rules

    def publish_in_steps(
        self, ledger: DataFrame, crosswalk: DataFrame, steps: int = 2
    ) -> Iterator[list[str]]:
        """Publish pending quarters in up to ``steps`` batches, yielding their names after each batch.

        Each batch rescans the ledger, so more batches cost more but lose less work if the run is interrupted.
        """
        month_index = MonthIndex(prepare_report_source(ledger, self._rules))
        quarters = month_index.quarters()
        for batch in batched(quarters, max(1, math.ceil(len(quarters) / steps))):
            pending = {
                name: quarters[name] for name in batch if name not in self.table.parts
            }
            if pending:
                self._store(
                    self._build(month_index, crosswalk, pending),
                    list(pending),
                    self.table,
                )
                yield list(pending)

    def publish(
        self, ledger: DataFrame, crosswalk: DataFrame, steps: int = 2
    ) -> list[str]:
        """Run :meth:`publish_in_steps` to completion and return the newly published quarters."""
        return [
            name
            for batch in self.publish_in_steps(ledger, crosswalk, steps)
            for name in batch
        ]

    def refresh(self, ledger: DataFrame, crosswalk: DataFrame) -> list[str]:
        """Incrementally refresh the published reports from ``ledger`` and return the rewritten quarters.

        Only quarters whose input changed since the last refresh are rebuilt, once, as drafts. A draft replaces
        the published report only if it differs: most late-arriving lines belong to small invoices and do not
        affect the report. A quarter with no remaining lines becomes empty.
        """
        lines = prepare_report_source(ledger, self._rules)
        month_index = MonthIndex(lines, _row_hash(lines))
        quarters = month_index.quarters()
        quarters |= {
            name: Period.of_quarter(*map(int, name.split(" Q")))
            for name in self.table.parts
        }
        digests = self._input_digests(month_index, crosswalk, quarters)
        stale = {
            name: period
            for name, period in quarters.items()
            if self.table.notes.get(name) != digests[name]
        }
        if not stale:
            return []
        rewritten_ids = self._store_differing(
            self._build(month_index, crosswalk, stale), sorted(stale)
        )
        self.table.annotate(digests)
        return rewritten_ids

    def summary(self) -> DataFrame:
        """Return control totals for each complete quarter, computed from its published files."""
        if not self.table.parts:
            return create_literal_df(self._spark, [], _SUMMARY_SCHEMA)
        lines = self.table.read()
        quarter = F.col("report_id").alias("quarter")
        totals_df = lines.groupBy(quarter).agg(
            F.count("*").alias("line_count"),
            F.count_distinct("invoice_no").alias("invoice_count"),
            F.max("seq_no").alias("exhibit_count"),
            F.sum("first_amt").alias("amount"),
        )
        # Aggregating strings forces a sort-based aggregate, so limit its input to each exhibit's first line.
        first_lines = lines.filter(F.col("exhibit_file") != "0")
        last_exhibit_df = first_lines.groupBy(quarter).agg(
            F.max_by("exhibit_file", "seq_no").alias("last_exhibit")
        )
        quarters_df = create_literal_df(
            self._spark,
            ({"quarter": name} for name in self.table.parts),
            "quarter string",
        )
        return (
            quarters_df.join(totals_df, "quarter", "left")
            .join(last_exhibit_df, "quarter", "left")
            .fillna(0)
        )

    def _build(
        self,
        month_index: MonthIndex,
        crosswalk: DataFrame,
        quarters: Mapping[str, Period],
    ) -> DataFrame:
        return build_reports_from_index(
            month_index, crosswalk, periods_frame(self._spark, quarters), self._rules
        )

    def _store(
        self, reports: DataFrame, report_ids: list[str], table: PublishedTable
    ) -> None:
        table.publish_each(reports, "report_id", report_ids, ["line_no"])

    def _store_differing(self, reports: DataFrame, report_ids: list[str]) -> list[str]:
        """Publish the new or changed reports among ``report_ids`` and return their IDs."""
        published_ids = [name for name in report_ids if name in self.table.parts]
        if not published_ids:
            self._store(reports, report_ids, self.table)
            return report_ids
        with self.table.drafts() as drafts:
            self._store(reports, report_ids, drafts)
            changed_ids = self._differing(drafts.read(published_ids), published_ids)
            rewritten_ids = [
                name
                for name in report_ids
                if name in changed_ids or name not in published_ids
            ]
            if rewritten_ids:
                self.table.adopt(drafts, rewritten_ids)
        return rewritten_ids

    def _input_digests(
        self,
        month_index: MonthIndex,
        crosswalk: DataFrame,
        quarters: Mapping[str, Period],
    ) -> dict[str, str]:
        """Return a digest of each quarter's report inputs: its lines, the crosswalk and the rules."""
        entries = resolve_crosswalk(crosswalk)
        shared_inputs = (
            *entries.select(F.count("*"), F.bit_xor(_row_hash(entries))).first(),
            self._rules,
        )
        return {
            name: hashlib.sha256(
                repr(
                    (month_index.checksums(period, self._rules), shared_inputs)
                ).encode()
            ).hexdigest()
            for name, period in quarters.items()
        }

    def _differing(self, rebuilt_df: DataFrame, published_ids: list[str]) -> set[str]:
        """Return the published quarters whose rebuilt report differs from the stored one.

        Row counts are compared first, which reads only one column. Reports with equal counts are compared row by row.
        """
        if not published_ids:
            return set()
        report_dfs = self.table.read(published_ids), rebuilt_df.filter(
            F.col("report_id").isin(published_ids)
        )
        old_counts, new_counts = (
            dict(df.groupBy("report_id").count().collect()) for df in report_dfs
        )
        count_mismatches = {
            name
            for name in published_ids
            if old_counts.get(name) != new_counts.get(name)
        }
        return count_mismatches | self._differing_lines(
            rebuilt_df, sorted(old_counts.keys() - count_mismatches)
        )

    def _differing_lines(
        self, rebuilt_df: DataFrame, published_ids: list[str]
    ) -> set[str]:
        """Return the published quarters with row-level differences between the stored and rebuilt reports."""
        if not published_ids:
            return set()

        def fingerprint_rows(df: DataFrame) -> DataFrame:
            return df.select(
                "report_id",
                *(name for name in _NUMERIC_COLUMNS if name in df.columns),
                _row_hash(df),
            )

        old_df = fingerprint_rows(self.table.read(published_ids))
        new_df = fingerprint_rows(
            rebuilt_df.filter(F.col("report_id").isin(published_ids))
        )
        union_df = old_df.unionByName(new_df, allowMissingColumns=True)
        unmatched_df = union_df.groupBy(union_df.columns).count().filter("count = 1")
        return {
            row.report_id
            for row in unmatched_df.select("report_id").distinct().collect()
        }


def _row_hash(df: DataFrame) -> Column:
    """Return a hash of all columns. ``xxhash64`` skips nulls, so each column's null indicator is hashed too."""
    fields = ", ".join(f"{name}, isnull({name})" for name in map(quoted, df.columns))
    return F.expr(f"xxhash64({fields}) AS hash")
