"""Per-invoice tables maintained incrementally from batches of facts.

A merge stores the batch's new facts, recomputes the affected invoices from all of their facts, and upserts
the resulting rows. The result is therefore independent of batch boundaries, batch order and replays, and a
merge writes only the affected rows. Existing facts are scanned but, for a batch of typical size, not
shuffled.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledger_audit.functions.dates import utc_day
from ledger_audit.operators.crosswalk import dedupe_crosswalk
from ledger_audit.operators.invoices import is_material, sum_or_zero
from ledger_audit.operators.joins import filter_by_keys, look_up
from ledger_audit.operators.reviews import current_reviews
from ledger_audit.rules import STANDARD_RULES, AuditRules
from ledger_audit.schema import (
    CHARGE_KEY,
    IMAGE_COLUMNS,
    MONEY_SUM_TYPE,
    REVIEW_HEADERS,
)
from ledger_audit.sources.published import KeyedTable, PublishedTable
from ledger_audit.workspace import checkpoint


class MergedTable(ABC):
    """An incremental table with facts in ``{path}/facts`` and derived rows in ``{path}/current``.

    Facts are stored by merge version and become visible only once that version's upsert commits. A merge
    that fails at any step therefore leaves both unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._facts = PublishedTable(spark, f"{path}/facts")
        self._current = KeyedTable(spark, f"{path}/current", ["invoice_no"])

    @abstractmethod
    def facts_of(self, batch_df: DataFrame) -> DataFrame:
        """Extract the facts to store from a batch, as distinct rows with an ``invoice_no`` column."""

    @abstractmethod
    def derive(self, facts_df: DataFrame) -> DataFrame:
        """Compute the output rows for a set of invoices, given all of their facts."""

    def merge(self, batch_df: DataFrame) -> None:
        """Merge a batch into the table. A batch with no new facts writes nothing."""
        new_facts_df = self.facts_of(batch_df)
        existing_df = new_facts_df.filter("false")
        if self._current.version:
            self._facts.fold(self._finished_merges())
            incoming_df = checkpoint(new_facts_df)
            existing_df = checkpoint(
                filter_by_keys(
                    self._known_facts(), incoming_df.select("invoice_no").distinct()
                )
            )
            new_facts_df = look_up(
                incoming_df, existing_df, incoming_df.columns, "left_anti"
            )
            if new_facts_df.isEmpty():
                return
        merge_version = str(self._current.version + 1)
        self._facts.publish(new_facts_df, merge_version)
        facts_df = self._facts.read([merge_version]).unionByName(existing_df)
        self._current.upsert(self.derive(facts_df.filter("invoice_no IS NOT NULL")))

    def read(self) -> DataFrame:
        return self._current.read()

    def quarantine(self) -> DataFrame:
        """Return the facts quarantined for having a null invoice number."""
        return (
            self._known_facts()
            .filter("invoice_no IS NULL")
            .withColumn("reason", F.lit("no invoice number"))
        )

    def _known_facts(self) -> DataFrame:
        return self._facts.read(self._finished_merges())

    def _finished_merges(self) -> list[str]:
        return [
            part for part in self._facts.parts if int(part) <= self._current.version
        ]


class ImageLookup(MergedTable):
    """The first crosswalk entry and ``entry_count`` per invoice number, regardless of arrival order."""

    def facts_of(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.select("row_id", "invoice_no", *IMAGE_COLUMNS).distinct()

    def derive(self, facts_df: DataFrame) -> DataFrame:
        return dedupe_crosswalk(facts_df, entry_count=F.count("*"))


class CurrentReviews(MergedTable):
    """Each invoice's latest review, with all fields from that one record, and its distinct review count."""

    def facts_of(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.distinct()

    def derive(self, facts_df: DataFrame) -> DataFrame:
        return current_reviews(
            facts_df, "reviewer", *REVIEW_HEADERS, version_count=F.count("*")
        )


class TotalHistory(MergedTable):
    """SCD Type 2 history of invoice totals, from ``valid_from`` until ``valid_to`` (null for the current row).

    A charge takes effect on the UTC date it was first loaded. Charges are pre-aggregated by day before the
    running total is computed, so the window has one row per day regardless of invoice size.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: AuditRules = STANDARD_RULES
    ):
        super().__init__(spark, path)
        self._threshold = rules.threshold

    def facts_of(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*CHARGE_KEY).agg(
            utc_day(F.min("loaded_at")).alias("arrival_day")
        )

    def derive(self, facts_df: DataFrame) -> DataFrame:
        charges_df = facts_df.groupBy(*CHARGE_KEY).agg(
            F.min("arrival_day").alias("valid_from")
        )
        daily_df = charges_df.groupBy("invoice_no", "valid_from").agg(
            sum_or_zero("gross_amt").alias("change")
        )
        window = Window.partitionBy("invoice_no").orderBy("valid_from")
        window_cols = {
            "total": F.sum("change").over(window).cast(MONEY_SUM_TYPE),
            "day_no": F.row_number().over(window),
        }
        return (
            daily_df.withColumns(window_cols)
            .filter("day_no = 1 OR change != 0")
            .select(
                "invoice_no",
                "valid_from",
                F.lead("valid_from").over(window).alias("valid_to"),
                "total",
                is_material("total", self._threshold).alias("material"),
            )
        )
