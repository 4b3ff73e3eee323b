"""Tests that operators return exact results under any partitioning and distribute skewed keys across tasks."""

import random
import re
from collections import Counter
from functools import partial
from itertools import groupby
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ledger_audit import Period, PublishedTable
from ledger_audit.analysis import queries as analysis
from ledger_audit.operators import joins, sequencing
from ledger_audit.operators.columns import with_invoice_date
from ledger_audit.operators.crosswalk import attach_images
from ledger_audit.operators.graphs import find_chain_roots, group_by_shared_tokens
from ledger_audit.operators.invoices import invoice_total
from ledger_audit.operators.joins import broadcast_if_small, look_up
from ledger_audit.operators.periods import filter_period, period_span
from ledger_audit.operators.queries import repeated_line_flags
from ledger_audit.operators.running import (
    Previous,
    RowNumber,
    RunningSum,
    RunNumber,
    StartsRun,
    with_global_row_number,
    with_running_measures,
)
from ledger_audit.operators.sequencing import sequence_invoices
from ledger_audit.plans import report
from ledger_audit.plans.queries import full_report
from ledger_audit.rules import STANDARD_RULES
from ledger_audit.sources.ingest import store_by_invoice_month
from ledger_audit.workspace import get_shared_folder
from tests.comparing import collect_rows
from tests.samples import crosswalk, create_df, ledger, values


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("by", [[], ["team"]], ids=["ungrouped", "grouped"])
@pytest.mark.parametrize("slices", [1, 13])
def test_running_measures_match_sequential_reference(spark, configure, by, slices):
    configure({"spark.sql.shuffle.partitions": str(slices)})
    rng = random.Random(slices)
    teams = [None, "a", "z", *["hot"] * 6, *(f"t{i}" for i in range(5))]
    rows = [
        (
            rng.choice(teams),
            position,
            7 if 40 < position < 140 else rng.choice([None, 1, 1, 1, 2]),
        )
        for position in range(200)
    ]
    value = F.col("value")
    measures = {
        "number": RowNumber(),
        "total": RunningSum(value),
        "before": Previous(value),
        "starts": StartsRun(value),
        "run": RunNumber(value),
    }
    actual_df = with_running_measures(
        create_df(spark, "team string, place int, value int", rows),
        [F.desc("place")],
        by,
        **measures,
    )

    def get_group_key(row):
        return (row[0] or "") if by else ""

    expected = []
    for _, group_rows in groupby(sorted(rows[::-1], key=get_group_key), get_group_key):
        total, run_number, previous = 0, 0, None
        for row_number, (_, position, amount) in enumerate(group_rows, start=1):
            starts_run = amount is None or amount != previous
            total = total + (amount or 0)
            run_number = run_number + starts_run
            expected.append(
                (position, row_number, total, previous, starts_run, run_number)
            )
            previous = amount
    assert values(actual_df, "place", *measures) == expected


@pytest.mark.parametrize("count", [0, 1, 500])
def test_global_row_numbers_have_no_gaps(spark, count):
    numbered_df = with_global_row_number(
        spark.range(count).repartition(4), [F.desc("id")], "place"
    )
    assert values(numbered_df, "id", "place") == [
        (count - row_number, row_number) for row_number in range(1, count + 1)
    ]


def _make_duplicate_charges(spark, num_rows):
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "id AS row_id",
        "if(id % 2 = 0, 'HOT', string(id)) AS invoice_no",
        "CAST(5000 AS decimal(18,2)) AS gross_amt",
    )


def test_numbering_splits_skewed_charge_across_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "8"})
    numbered_df = sequence_invoices(
        invoice_total(_make_duplicate_charges(spark, 16_000))
    )
    partition_sizes = values(
        numbered_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes) < 16_000 / 5
    hot_key_df = numbered_df.filter("invoice_no = 'HOT'")
    assert tuple(
        hot_key_df.selectExpr(
            "count(DISTINCT seq_no)", "count_if(NOT is_duplicate)"
        ).first()
    ) == (1, 1)


def test_salting_distributes_skewed_invoice_without_session_tuning(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    with_totals_df = invoice_total(_make_duplicate_charges(spark, 16_000)).filter(
        "invoice_total = 5000"
    )
    partition_sizes = values(
        with_totals_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 16_000
    assert max(partition_sizes) < 16_000 / 6


def _capture_step_args(module, step_name, monkeypatch, job):
    """Run ``job`` and return the positional arguments of its first call to ``step_name``."""
    calls, original = [], getattr(module, step_name)
    monkeypatch.setattr(
        module, step_name, lambda *args: calls.append(args) or original(*args)
    )
    job()
    return calls[0]


@pytest.mark.parametrize(
    "case", ["null number", "under the threshold", "images", "ranks"]
)
def test_skewed_key_is_distributed_without_aqe_skew_join(
    spark, configure, monkeypatch, case
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.enabled": "false",
    }
    configure(settings | {"spark.sql.shuffle.partitions": "16"})
    hot_key = "NULL" if case == "null number" else "'HOT'"
    ledger_df = spark.range(9000, numPartitions=4).selectExpr(
        "id AS row_id",
        "'Acme' AS vendor_name",
        f"if(id % 3 = 0, {hot_key}, string(id)) AS invoice_no",
        "CAST(if(id % 3 = 0, 5, 5000) AS decimal(18,2)) AS gross_amt",
    )
    if case == "null number":
        joined_df = invoice_total(ledger_df)
    elif case == "images":
        joined_df = attach_images(ledger_df, crosswalk(spark))
    elif case == "ranks":
        job = partial(sequencing.rank_invoices, invoice_total(ledger_df))
        joined_df = _capture_step_args(sequencing, "_number", monkeypatch, job)[0]
    else:
        monkeypatch.setattr(report, "ROWS_PER_STACK", 100)
        job = partial(report.report_lines, ledger_df, None, STANDARD_RULES)
        # Use a left join so that rows the join normally drops also count toward partition sizes.
        joined_df = look_up(
            *_capture_step_args(report, "look_up", monkeypatch, job)[:3], "left"
        )
    partition_sizes = Counter(
        row["task"]
        for row in collect_rows(joined_df.withColumn("task", F.spark_partition_id()))
    )
    assert partition_sizes.total() == 9000 and max(partition_sizes.values()) < 9000 / 6


def _make_skewed_invoices(spark):
    """Build a 200-line invoice for each of two vendors, plus 50 ten-line invoices of which every fifth is material."""
    return spark.range(900).selectExpr(
        "id * 7 % 900 AS row_id",
        "if(id < 400 AND id % 2 = 0, NULL, 'Acme') AS vendor_name",
        "if(id < 400, 'LONG', string(id div 10)) AS invoice_no",
        "nullif(string(id % 3), '0') AS property",
        "CAST(if(id % 10 = 9, NULL, if(id div 10 % 5 = 0, 900, 5)) AS decimal(18,2)) AS gross_amt",
        "make_timestamp_ntz(2024, 10, nullif(int(id % 4), 0), 0, 0, 0) AS inv_ts",
    )


def _assert_numbering_matches_global_sort(ledger_df):
    columns = "row_id", "line_no", "seq_no", "is_first", "is_duplicate", "invoice_total"
    expected_df = sequence_invoices(
        invoice_total(ledger_df).filter("invoice_total >= 2000")
    ).select(*columns)
    actual_df = report.report_lines(ledger_df, None, STANDARD_RULES).select(*columns)
    assert (actual_df.dtypes, actual_df.collect()) == (
        expected_df.dtypes,
        expected_df.collect(),
    )


@pytest.mark.parametrize("rows_per_stack", [3, 50, 1000])
def test_report_is_independent_of_invoice_chunk_size(
    spark, monkeypatch, rows_per_stack
):
    monkeypatch.setattr(report, "ROWS_PER_STACK", rows_per_stack)
    _assert_numbering_matches_global_sort(_make_skewed_invoices(spark))


def test_invoice_within_chunk_size_is_numbered_as_one_row(spark, monkeypatch):
    job = partial(
        report.report_lines, _make_skewed_invoices(spark), None, STANDARD_RULES
    )
    assert _capture_step_args(report, "look_up", monkeypatch, job)[1].count() == 12


def test_invoices_below_threshold_are_filtered_before_join(spark, monkeypatch):
    monkeypatch.setattr(report, "SIFTED_FROM_LINES", 1)
    job = partial(
        report.report_lines, _make_skewed_invoices(spark), None, STANDARD_RULES
    )
    assert (
        500 <= _capture_step_args(report, "look_up", monkeypatch, job)[0].count() <= 550
    )


@pytest.mark.parametrize("words", [1, 1000], ids=["overfull", "roomy"])
def test_join_prefilter_has_no_false_negatives(spark, monkeypatch, words):
    monkeypatch.setattr(report, "SIFTED_FROM_LINES", 1)
    monkeypatch.setattr(report, "ROWS_PER_STACK", 50)
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    _assert_numbering_matches_global_sort(_make_skewed_invoices(spark))


def test_aqe_skew_join_applies_to_unsalted_lookup(spark, configure, capsys):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        }
    )
    ledger_df = _make_duplicate_charges(spark, 16_000)
    joined_df = look_up(
        ledger_df, ledger_df.groupBy("invoice_no").count(), ["invoice_no"]
    )
    assert len(joined_df.collect()) == 16_000
    assert "skew=true" in get_query_plan(joined_df, capsys)


def test_only_small_tables_are_marked_for_broadcast(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for max_rows, expect_broadcast in ((10, True), (9, False)):
        joined_df = spark.range(100).join(
            broadcast_if_small(spark.range(10), max_rows), "id"
        )
        assert (
            "BroadcastHashJoin" in get_query_plan(joined_df, capsys),
            joined_df.count(),
        ) == (expect_broadcast, 10)


@pytest.mark.parametrize("limit", [1, 2], ids=["salted", "broadcast"])
def test_filter_by_keys_returns_each_matching_row_once(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", limit)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    filtered_df = joins.filter_by_keys(
        _make_duplicate_charges(spark, 100),
        create_df(spark, "invoice_no string", [("HOT",), ("7",)]),
    )
    assert sorted(values(filtered_df, "row_id")) == sorted([7, *range(0, 100, 2)])


def test_period_filters_are_pushed_down_to_stored_ledger_scan(spark, tmp_path, capsys):
    stored_df = store_by_invoice_month(ledger(spark), str(tmp_path / "ledger"))
    assert (
        PublishedTable(spark, str(tmp_path / "ledger")).read(["2024-10"]).count() == 11
    )
    assert values(
        stored_df.filter("inv_month = 'undated'"), "inv_date", "date_pos"
    ) == [("pending", 19)]
    for period_filter in (filter_period, period_span):
        assert "GreaterThanOrEqual(inv_ts" in get_query_plan(
            period_filter(stored_df, Period(2024, (10,))), capsys
        )


def test_period_span_pushes_down_row_id_range_for_string_dates(spark, tmp_path, capsys):
    ledger(spark).write.parquet(str(tmp_path / "ledger"))
    span_df = period_span(
        with_invoice_date(spark.read.parquet(str(tmp_path / "ledger"))),
        Period(2025, (1,)),
    )
    assert (
        "GreaterThanOrEqual(row_id,16), LessThanOrEqual(row_id,18)"
        in get_query_plan(span_df, capsys)
    )


@pytest.mark.parametrize("query", [full_report, repeated_line_flags])
def test_plan_shuffles_lines_twice_without_python_udfs_or_single_partition(
    spark, medium_dir, configure, monkeypatch, capsys, query
):
    def wrap_with_explain(method, get_df):
        return lambda instance, *args: get_df(instance).explain("formatted") or method(
            instance, *args
        )

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    dataframe_cls = type(spark.range(0))
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        wrap_with_explain(dataframe_cls.checkpoint, lambda df: df),
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        wrap_with_explain(DataFrameWriter.parquet, lambda writer: writer._df),
    )
    plans = get_query_plan(query(spark, medium_dir), capsys)
    assert len(re.findall(r"\) Exchange\nInput .*\brow_id#", plans)) == 2
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plans)


def test_top_vendors_prunes_columns_and_limits_rows_before_shuffle(
    spark, medium_dir, capsys
):
    plan = get_query_plan(analysis.top_vendors_by_quarter(spark, medium_dir), capsys)
    assert "row_number(), 10, Partial" in plan
    assert "memo" not in plan


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_shared_folder_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_folder(spark)


def test_connected_components_handle_long_chains_and_skewed_tokens(spark):
    rng = random.Random(3)
    chain = rng.sample(range(100, 160), 60)
    member_tokens = [
        (member, f"link {position + offset}")
        for position, member in enumerate(chain)
        for offset in (0, 1)
    ]
    member_tokens += [(member, "cover sheet") for member in range(1000, 1300)] + [
        (5, "alone"),
        (5, "alone"),
    ]
    expected = dict.fromkeys(range(101, 160), 100) | dict.fromkeys(
        range(1001, 1300), 1000
    )
    components_df = group_by_shared_tokens(
        create_df(spark, "member int, token string", member_tokens)
    )
    assert sorted(values(components_df, "member", "leader")) == sorted(expected.items())


def test_connected_components_converge_on_chain_of_thousands(spark):
    components_df = group_by_shared_tokens(
        spark.range(3000).selectExpr(
            "id AS member", "explode(array(id, id + 1)) AS token"
        )
    )
    assert values(components_df.groupBy("leader").count(), "leader", "count") == [
        (0, 2999)
    ]


def test_chain_roots_resolve_at_any_depth_and_are_null_for_cycles(spark):
    parents = {node: node - 1 for node in range(1, 70)} | {
        100: 100,
        101: 102,
        102: 103,
        103: 101,
        104: 101,
    }
    roots = collect_rows(
        find_chain_roots(create_df(spark, "node int, parent int", parents.items()))
    )
    expected = [
        (node, 0, node) if node < 100 else (node, None, None) for node in parents
    ]
    assert sorted(values(roots, "node", "root", "depth")) == expected
