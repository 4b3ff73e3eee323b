"""Readers for Parquet input tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.operators.columns import with_invoice_date
from ledger_audit.operators.joins import look_up
from ledger_audit.operators.requests import get_requested_periods
from ledger_audit.operators.running import with_global_row_number
from ledger_audit.schema import CHARGE_KEY
from ledger_audit.workspace import create_literal_df

# Broadcast the file number lookup (24 bytes per file) for up to this many files, to avoid shuffling their contents.
BROADCAST_FILES = 5_000_000


class Tables:
    """The input tables in one directory, each stored as ``{name}.parquet`` and loaded lazily."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir

    def _read(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._data_dir}/{name}.parquet")

    @cached_property
    def ledger(self) -> DataFrame:
        return self._read("ledger_lines")

    @cached_property
    def crosswalk(self) -> DataFrame:
        return self._read("crosswalk_rows")

    @cached_property
    def ledger_workbooks(self) -> DataFrame:
        return self._read("ledger_workbooks")

    @cached_property
    def crosswalk_workbooks(self) -> DataFrame:
        return self._read("crosswalk_workbooks")

    @cached_property
    def image_files(self) -> DataFrame:
        return self._read("image_files")

    @cached_property
    def reviews(self) -> DataFrame:
        return self._read("tax_reviews")

    @cached_property
    def sample_reviews(self) -> DataFrame:
        return self._read("sample_reviews")

    @cached_property
    def tax_rates(self) -> DataFrame:
        return self._read("tax_rates")

    @cached_property
    def requests(self) -> DataFrame:
        return self._read("report_requests")

    @cached_property
    def periods(self) -> DataFrame:
        """The periods of the valid report requests."""
        return get_requested_periods(self.requests)

    def charge_lines(self, *extra_cols: str) -> DataFrame:
        """Select the ledger columns that determine report rows and numbering, for jobs that need no full report."""
        return with_invoice_date(self.ledger).select(
            "row_id", *CHARGE_KEY, "inv_ts", *extra_cols
        )


def row_id_in_file(file_no: Column, row_no: Column) -> Column:
    """Build a sortable ID from a file number and row number. Uses a decimal so that any bigint file number fits."""
    return file_no.cast("decimal(19,0)") * 10**12 + row_no


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``file_name`` and URI (``_file``) of each input file of ``df``, including empty files."""
    uris = create_literal_df(
        df.sparkSession, ({"uri": uri} for uri in df.inputFiles()), "uri string"
    )
    files = uris.selectExpr("replace(uri, ':///', ':/') AS _file")
    return files.withColumn(
        "file_name", F.expr("url_decode(replace(_file, '+', '%2B'))")
    )


def with_file_number(
    df: DataFrame, files: DataFrame, file_number_col: str
) -> DataFrame:
    """Add ``file_number_col`` to a file scan by joining the materialized output of :func:`list_input_files`."""
    file_numbers = files.select(F.unhex(F.md5("_file")).alias("_file"), file_number_col)
    keyed_df = df.withColumn(
        "_file", F.expr("unhex(md5(replace(_metadata.file_path, ':///', ':/')))")
    )
    can_broadcast = files.count() <= BROADCAST_FILES
    return look_up(
        keyed_df,
        F.broadcast(file_numbers) if can_broadcast else file_numbers,
        ["_file"],
    ).drop("_file")


def read_ordered_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """Read a Parquet table. If it has no ``row_id``, generate one ordered by file name and then row index."""
    df = spark.read.parquet(*paths)
    if "row_id" in df.columns:
        return df
    files = with_global_row_number(list_input_files(df), ["file_name"], "_file_no")
    numbered_df = with_file_number(
        df.withColumn("_row_no", F.col("_metadata.row_index")), files, "_file_no"
    )
    row_id = row_id_in_file(F.col("_file_no"), F.col("_row_no"))
    return numbered_df.withColumn("row_id", row_id).drop("_file_no", "_row_no")
