"""Tests for streaming state and output across micro-batches and after a mid-batch failure."""

from pathlib import Path

import pytest

from ledger_audit.sources.ingest import LedgerStore
from ledger_audit.sources.published import KeyedTable
from ledger_audit.streaming.ledger_streams import (
    ChargeFeed,
    ImageStatus,
    ReportableInvoices,
)
from ledger_audit.streaming.workbook_intake import WorkbookIntake
from tests import workbook_samples as samples
from tests.samples import create_df, values


def write_and_read_stream(df, input_dir: Path):
    df.coalesce(1).write.mode("append").parquet(str(input_dir))
    return df.sparkSession.readStream.schema(df.schema).parquet(str(input_dir))


def lines(spark, *rows):
    charges_df = create_df(
        spark, "row_id long, invoice_no string, gross_amt decimal(18,2)", rows
    )
    return charges_df.selectExpr(
        "*",
        "'V' vendor_name",
        "string(NULL) property",
        "'C' billing_cat",
        "now() loaded_at",
    )


def run_with_failure_after(monkeypatch, target, method_name, run_job):
    """Run the job with a failure injected after ``method_name`` completes, so the stream must replay the batch."""
    original = getattr(target, method_name)

    def call_then_fail(*args):
        original(*args)
        raise OSError("stopped before the batch was recorded")

    with monkeypatch.context() as patcher, pytest.raises(
        Exception, match="stopped before"
    ):
        patcher.setattr(target, method_name, call_then_fail)
        run_job()


def test_charge_feed_deduplicates_within_and_across_batches(spark, tmp_path):
    feed = ChargeFeed(spark, f"{tmp_path}/job")
    feed.catch_up(
        write_and_read_stream(
            lines(spark, (1, "A", 5), (10**9, "A", 5), (3, None, None)), tmp_path / "in"
        )
    )
    assert feed.result().count() == 2
    feed.catch_up(
        write_and_read_stream(
            lines(spark, (10**12, "A", 5), (5, None, None), (6, "A", 6)),
            tmp_path / "in",
        )
    )
    assert sorted(values(feed.result(), "gross_amt"), key=str) == [5, 6, None]


def test_uses_rocksdb_state_store_and_preserves_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    ChargeFeed(spark, f"{tmp_path}/job").catch_up(
        write_and_read_stream(lines(spark, (1, "A", 5)), tmp_path / "in"), partitions=2
    )
    offset_log = (tmp_path / "job" / "progress" / "offsets" / "0").read_text()
    assert "RocksDBStateStoreProvider" in offset_log
    assert '"spark.sql.shuffle.partitions":"2"' in offset_log
    assert spark.conf.getAll == original_conf


def test_credit_retracts_invoice_and_batch_replay_is_idempotent(
    spark, tmp_path, monkeypatch
):
    job = ReportableInvoices(spark, f"{tmp_path}/job")
    job.catch_up(
        write_and_read_stream(
            lines(spark, (1, "A", 2500), (2, "B", 1500)), tmp_path / "in"
        )
    )
    assert values(job.result(), "invoice_no") == ["A"]
    stream_df = write_and_read_stream(
        lines(spark, (3, "A", -600), (4, "B", 1500), (5, "B", 500)), tmp_path / "in"
    )
    run_with_failure_after(
        monkeypatch, KeyedTable, "upsert", lambda: job.catch_up(stream_df)
    )
    job.catch_up(stream_df)
    assert values(
        job.result(), "invoice_no", "total", "line_count", "charge_count"
    ) == [("B", 2000, 3, 2)]


def test_invoices_match_crosswalk_entries_in_either_arrival_order(spark, tmp_path):
    def process_batch(invoices, entries):
        crosswalk_df = create_df(
            spark, "row_id long, invoice_no string, image_1 string", entries
        )
        crosswalk_df = crosswalk_df.selectExpr(
            "*", "'0' image_2", "'' image_3", "'nan' image_4", "now() indexed_at"
        )
        job.catch_up(
            write_and_read_stream(lines(spark, *invoices), tmp_path / "lines"),
            write_and_read_stream(crosswalk_df, tmp_path / "entries"),
        )
        return dict(values(job.result(), "invoice_no", "status"))

    job = ImageStatus(spark, f"{tmp_path}/job")
    assert process_batch(
        [(1, "A", 1), (2, "C", 1)], [(8, "B", "b.pdf"), (9, "C", "c.pdf")]
    ) == {"A": "waiting", "C": "matched"}
    assert process_batch([(3, "B", 1)], [(7, "A", "a.pdf"), (1, "C", None)]) == {
        "A": "matched",
        "B": "matched",
        "C": "no_image",
    }


def test_replayed_workbook_batch_is_loaded_once(spark, tmp_path, monkeypatch):
    files = [
        (1, "a.xlsx", samples.MESSY_LEDGER),
        (2, "again.xlsx", samples.MESSY_LEDGER),
        (3, "empty.xlsx", b""),
    ]
    stream_df = write_and_read_stream(
        create_df(
            spark, "workbook_id long, file_name string, file_bytes binary", files
        ),
        tmp_path / "in",
    )
    job = WorkbookIntake(spark, f"{tmp_path}/job")
    run_with_failure_after(
        monkeypatch, LedgerStore, "load", lambda: job.catch_up(stream_df)
    )
    job.catch_up(stream_df)
    assert sorted(
        values(job.result(), "first_workbook_id", "delivery_count", "line_count")
    ) == [(1, 2, 5), (3, 1, 0)]
    assert values(job.store().quarantine(), "file_name") == ["empty.xlsx"]
