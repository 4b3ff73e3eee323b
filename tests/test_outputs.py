"""Tests for published tables, CSV output and ordered Parquet input."""

from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from ledger_audit import Period, PublishedTable, write_reports
from ledger_audit.sources.ingest import store_by_invoice_month
from ledger_audit.sources.published import KeyedTable
from ledger_audit.sources.sinks import read_csv, write_csv
from ledger_audit.sources.tables import read_ordered_parquet
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import create_df, ledger, values


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    PublishedTable(spark, str(tmp_path)).replace(spark.range(3))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        PublishedTable(spark, str(tmp_path)).replace(
            spark.range(9).selectExpr("8 div (id - 8) AS id")
        )
    assert sorted(values(PublishedTable(spark, str(tmp_path)).read(), "id")) == [
        0,
        1,
        2,
    ]


def test_second_concurrent_writer_fails(spark, tmp_path):
    first = PublishedTable(spark, str(tmp_path))
    second = PublishedTable(spark, str(tmp_path))
    first.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second.replace(spark.range(2))


def test_partitions_can_have_arbitrary_names_or_be_empty(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.publish_each(
        create_df(spark, "name string, n int", [("a/b: 100%", 1)]),
        "name",
        ["empty"],
        ["n"],
    )
    assert (
        values(table.read(["a/b: 100%"]), "n"),
        values(table.read(["empty"]), "n"),
    ) == ([1], [])


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_parts=2)
    steps = [
        ([("a", 1), ("b", 1), (None, 1)], {"a": 1, "b": 1, None: 1}),
        ([("a", 2), ("b", None)], {"a": 2, None: 1}),
        ([("c", 3), (None, None)], {"a": 2, "c": 3}),
        ([("b", 4), ("c", 3)], {"a": 2, "b": 4, "c": 3}),
    ]
    for changes, expected in steps:
        table.upsert(
            create_df(spark, "key string, value int", changes), F.isnull("value")
        )
        assert sorted(values(table.read(), "key", "value"), key=str) == sorted(
            expected.items(), key=str
        )
    assert len(PublishedTable(spark, str(tmp_path)).parts) == 2


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    fragments = [
        "",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "007",
        "é😀",
        "null",
        "\ufeff",
        "\u2028",
        "\x00",
    ]
    texts = [
        None,
        *("".join(parts) for parts in product(fragments, repeat=3)),
        "long " * 50_000,
    ]
    rows = [
        (text, line_no, datetime(2024, 3, 10, 2, 30, 0, 1), text)
        for line_no, text in enumerate(texts)
    ]
    df = create_df(
        spark, "first string, line_no long, at timestamp_ntz, last string", rows
    )
    write_csv(df, f"{tmp_path}/csv")
    assert_same_rows(read_csv(spark, f"{tmp_path}/csv"), collect_rows(df))


def test_rerun_overwrites_csv_reports_and_month_partitioned_ledger(spark, tmp_path):
    for lines in (ledger(spark), ledger(spark).filter("row_id = 1")):
        reports = lines.selectExpr("row_id AS line_no", "'a' AS report_id")
        write_reports(reports, {"a": Period(2024, (10,))}, f"{tmp_path}/csv", "csv")
        stored = store_by_invoice_month(lines, f"{tmp_path}/months")
    assert (
        values(read_csv(spark, f"{tmp_path}/csv"), "line_no")
        == values(stored, "row_id")
        == [1]
    )


def test_invalid_output_settings_are_rejected(spark, tmp_path):
    periods = {"a": Period(2024, (10,)), "b": Period(2024, (10, 11))}
    with pytest.raises(ValueError, match="format"):
        write_reports(spark.range(1), periods, str(tmp_path), "pdf")
    with pytest.raises(ValueError, match="share a file"):
        write_reports(spark.range(1), periods, str(tmp_path), "xlsx")


def test_parquet_without_ids_is_ordered_by_file_and_row(spark, tmp_path):
    spark.range(100, numPartitions=4).write.parquet(f"{tmp_path}/an export é")
    assert values(
        read_ordered_parquet(spark, f"{tmp_path}/an export é").orderBy(
            F.desc("row_id")
        ),
        "id",
    ) == [*reversed(range(100))]
