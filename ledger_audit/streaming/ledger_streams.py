"""Streaming jobs for incoming ledger lines.

Duplicates and scanned images can arrive months late and must still be processed, so none of these jobs sets a
watermark. Their state grows with the number of distinct charges or invoices and is stored in RocksDB.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledger_audit.functions.dates import format_quarter, quarter_number, utc_day
from ledger_audit.operators.crosswalk import referenced_images
from ledger_audit.operators.invoices import exclude_prefixes, is_material, sum_or_zero
from ledger_audit.operators.periods import with_quarter
from ledger_audit.rules import STANDARD_RULES, AuditRules
from ledger_audit.schema import CHARGE_KEY
from ledger_audit.streaming.job import LiveTable, StreamJob

_SALTS = 1024
_ROWS_PER_SALT = 4096


def deduplicate_charge_stream(lines_df: DataFrame) -> DataFrame:
    """Emit each distinct charge once, in the micro-batch where it first appears.

    Streaming deduplication has no partial aggregation before the shuffle, so a salted first pass reduces skew
    from hot keys. Adjacent rows share a salt, which keeps a typical charge in a single partition.
    """
    salt = F.pmod(F.xxhash64(F.floor(F.col("row_id") / _ROWS_PER_SALT)), _SALTS)
    return (
        lines_df.select(*CHARGE_KEY, salt.alias("salt"))
        .dropDuplicates()
        .drop("salt")
        .dropDuplicates()
    )


class ChargeFeed(StreamJob):
    """An append-only Parquet feed of deduplicated charges."""

    def writer(self, lines_df: DataFrame) -> DataStreamWriter:
        return (
            deduplicate_charge_stream(lines_df)
            .writeStream.format("parquet")
            .option("path", self.output)
        )

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.output)


class ReportableInvoices(LiveTable):
    """The invoices that are reportable now. One that credits bring back under the threshold is withdrawn."""

    key = ("invoice_no",)

    def __init__(
        self, spark: SparkSession, folder: str, rules: AuditRules = STANDARD_RULES
    ):
        super().__init__(spark, folder)
        self._rules = rules

    def aggregate(self, lines_df: DataFrame) -> DataFrame:
        eligible_df = exclude_prefixes(
            lines_df.filter("invoice_no IS NOT NULL"), self._rules.excluded_prefixes
        )
        charges_df = deduplicate_charge_stream(eligible_df).selectExpr(
            "invoice_no", "true AS is_charge", "gross_amt"
        )
        arrivals_df = eligible_df.selectExpr(
            "invoice_no", "false AS is_charge", "loaded_at"
        )
        return (
            charges_df.unionByName(arrivals_df, allowMissingColumns=True)
            .groupBy("invoice_no")
            .agg(
                sum_or_zero("gross_amt").alias("total"),
                F.count_if(~F.col("is_charge")).alias("line_count"),
                F.count_if("is_charge").alias("charge_count"),
                F.max("loaded_at").alias("last_loaded_at"),
            )
        )

    def withdrawn(self) -> Column:
        return ~is_material("total", self._rules.threshold)


class ImageStatus(LiveTable):
    """Image match status per ledger invoice, whether the invoice or its crosswalk entry arrives first.

    The streams are unioned and aggregated rather than joined, which keeps one state row per invoice number
    instead of buffering every line and entry.
    """

    key = ("invoice_no",)

    def aggregate(self, lines_df: DataFrame, crosswalk_df: DataFrame) -> DataFrame:
        entry = F.struct(
            "row_id", "indexed_at", F.size(referenced_images()).alias("image_count")
        )
        entries_df = crosswalk_df.select("invoice_no", entry.alias("entry"))
        combined_df = lines_df.select("invoice_no", "loaded_at").unionByName(
            entries_df, allowMissingColumns=True
        )
        invoices_df = (
            combined_df.filter("invoice_no IS NOT NULL")
            .groupBy("invoice_no")
            .agg(
                F.min("loaded_at").alias("first_loaded_at"),
                F.min("entry").alias("entry"),
            )
        )
        return invoices_df.filter("first_loaded_at IS NOT NULL").selectExpr(
            "invoice_no",
            "first_loaded_at",
            "entry.row_id AS crosswalk_row_id",
            "entry.indexed_at",
            "coalesce(entry.image_count, 0) AS image_count",
            """CASE WHEN entry IS NULL THEN 'waiting'
                    WHEN entry.image_count = 0 THEN 'no_image'
                    ELSE 'matched' END AS status""",
        )


class LateLineMonitor(LiveTable):
    """Undated and late line counts per UTC load date. Late lines belong to a prior quarter that may need a refresh."""

    key = ("load_day",)

    def aggregate(self, lines_df: DataFrame) -> DataFrame:
        loads_df = with_quarter(lines_df).withColumn("load_day", utc_day("loaded_at"))
        earlier_quarter = F.when(
            F.col("quarter") < quarter_number("load_day"), F.col("quarter")
        )
        return loads_df.groupBy("load_day").agg(
            F.count("*").alias("line_count"),
            sum_or_zero("net_amt").alias("net_sum"),
            F.count_if(F.isnull("quarter")).alias("undated_count"),
            F.count(earlier_quarter).alias("late_count"),
            format_quarter(F.min(earlier_quarter)).alias("oldest_quarter"),
        )
