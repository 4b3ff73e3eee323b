"""Build each incremental table by replaying the tables in ``data_dir`` as batches in arrival order."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.functions.dates import utc_day
from ledger_audit.sources.tables import Tables
from ledger_audit.upkeep.merged import (
    CurrentReviews,
    ImageLookup,
    MergedTable,
    TotalHistory,
)
from ledger_audit.workspace import make_unique_path

HISTORY_STORED_AT = datetime(2025, 1, 1, tzinfo=UTC)


def _merge_yearly_batches(
    table: MergedTable, df: DataFrame, time_col: str
) -> DataFrame:
    """Merge one batch per UTC year, oldest first. The last batch is replayed to simulate a lost acknowledgement."""
    arrival_year = F.year(utc_day(time_col))
    years = sorted(year for (year,) in df.select(arrival_year).distinct().collect())
    batches = [df.filter(arrival_year == year) for year in years] or [df]
    for batch_df in (*batches, batches[-1]):
        table.merge(batch_df)
    return table.read()


def crosswalk_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all crosswalk entries and return the invoice-to-image lookup table."""
    lookup = ImageLookup(spark, make_unique_path(spark, "image-lookup"))
    return _merge_yearly_batches(
        lookup, Tables(spark, data_dir).crosswalk, "indexed_at"
    )


def review_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all submitted reviews and return the current reviews table."""
    reviews = CurrentReviews(spark, make_unique_path(spark, "current-reviews"))
    return _merge_yearly_batches(
        reviews, Tables(spark, data_dir).reviews, "reviewed_at"
    )


def invoice_total_history(
    spark: SparkSession, data_dir: str, cutoff: datetime = HISTORY_STORED_AT
) -> DataFrame:
    """Build the invoice total history as of ``cutoff``, then merge later loads into it."""
    ledger_df = Tables(spark, data_dir).ledger
    history = TotalHistory(spark, make_unique_path(spark, "total-history"))
    history.merge(ledger_df.filter(F.col("loaded_at") < cutoff))
    history.merge(ledger_df.filter(F.col("loaded_at") >= cutoff))
    return history.read()
