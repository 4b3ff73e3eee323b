"""Ingest ledger workbooks as they arrive, deduplicating files by content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledger_audit.operators.invoices import sum_or_zero
from ledger_audit.sources.ingest import LedgerStore
from ledger_audit.sources.published import PublishedTable
from ledger_audit.streaming.job import StreamJob


class WorkbookIntake(StreamJob):
    """Ingests workbooks, deduplicating by SHA-256 digest to avoid grouping or comparing raw file bytes.

    Each micro-batch records its deliveries under its batch id, then loads the files with new content. Both
    steps are idempotent, so replaying a batch after a failure neither loses nor duplicates data.
    """

    def writer(self, workbooks_df: DataFrame) -> DataStreamWriter:
        return workbooks_df.writeStream.foreachBatch(self._take_batch)

    def store(self) -> LedgerStore:
        """Return the store containing the loaded lines and the quarantine."""
        return LedgerStore(self.spark, self.output)

    def result(self) -> DataFrame:
        """Return the delivery count, acceptance status, line count and gross total for each distinct file."""
        store = self.store()
        files_df = (
            self._deliveries()
            .read()
            .groupBy("digest")
            .agg(
                F.min("workbook_id").alias("first_workbook_id"),
                F.sum("delivery_count").alias("delivery_count"),
                F.min_by("workbook_id", "batch_id").alias("workbook_id"),
            )
        )
        totals_df = (
            store.lines()
            .groupBy("workbook_id")
            .agg(
                F.count("*").alias("line_count"),
                sum_or_zero("gross_amt").alias("gross_sum"),
            )
        )
        summary_df = (
            files_df.join(store.register(), "workbook_id")
            .join(totals_df, "workbook_id", "left")
            .fillna(0)
        )
        return summary_df.selectExpr(
            "first_workbook_id",
            "delivery_count",
            "status = 'ok' AS accepted",
            "line_count",
            "gross_sum",
        )

    def _deliveries(self) -> PublishedTable:
        return PublishedTable(self.spark, f"{self.folder}/deliveries")

    def _take_batch(self, workbooks_df: DataFrame, batch_id: int) -> None:
        deliveries = self._deliveries()
        batch_part = str(batch_id)
        deliveries.fold([part for part in deliveries.parts if part != batch_part])
        digests_df = workbooks_df.groupBy(
            F.sha2("file_bytes", 256).alias("digest")
        ).agg(
            F.min("workbook_id").alias("workbook_id"),
            F.count("*").alias("delivery_count"),
        )
        deliveries.publish(
            digests_df.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_part
        )
        existing_df = deliveries.read(
            part for part in deliveries.parts if part != batch_part
        )
        new_ids_df = (
            deliveries.read([batch_part])
            .join(existing_df, "digest", "left_anti")
            .select("workbook_id")
        )
        self.store().load(workbooks_df.join(new_ids_df, "workbook_id", "left_semi"))
