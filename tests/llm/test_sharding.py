from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledger_audit.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    id_order,
    sort_rows,
)
from tests.samples import values

ROWS = [*((i * 7, "a copy") for i in range(100)), *EDGE_CASE_ROWS]


@given(size=st.integers(0, 1100), seed=st.integers())
def test_permutation_is_bijective_and_round_trips(size, seed):
    permutation = FeistelPermutation(size, seed)
    positions = permutation.position(np.arange(size))
    assert sorted(positions) == list(range(size))
    assert permutation.row_number(positions).tolist() == list(range(size))


def test_large_permutation_decorrelates_adjacent_rows():
    size = 10**15 + 3
    positions = FeistelPermutation(size).position(np.arange(16_000))
    assert np.ptp(np.bincount(positions % 16)) < 200
    assert abs(np.corrcoef(positions[:-1], positions[1:])[0, 1]) < 0.03
    assert (
        positions != FeistelPermutation(size, seed=1).position(np.arange(16_000))
    ).all()
    with pytest.raises(ValueError, match="below"):
        FeistelPermutation(size).position([-1])


def test_shard_assignment_matches_permutation_regardless_of_partitioning(spark):
    docs = documents(spark, ROWS).withColumns(
        {"SHARD": F.lit("replaced"), "tags": F.create_map(F.lit(1), F.lit(2))}
    )
    sharded_rows = collect_rows(assign_shards(docs, 5, seed=3).orderBy("row_number"))
    assert sort_rows(values(sharded_rows, "doc_id", "text")) == sort_rows(ROWS)
    assert values(sharded_rows, "doc_id") == sorted(
        values(sharded_rows, "doc_id"), key=id_order
    )
    positions = FeistelPermutation(len(ROWS), 3).position(range(len(ROWS)))
    assert values(sharded_rows, "slot", "shard") == [
        divmod(position, 5) for position in positions
    ]
    assert_conflicting_columns_preserved(sharded_rows)
    assert (
        collect_rows(
            assign_shards(docs.repartition(7), 5, seed=3).orderBy("row_number")
        )
        == sharded_rows
    )


def test_duplicate_rows_are_numbered_across_multiple_tasks(spark, configure):
    configure({"spark.sql.shuffle.partitions": "8"})
    duplicates_df = spark.range(8000, numPartitions=16).selectExpr(
        "CAST(NULL AS long) AS doc_id"
    )
    numbered_df = spark.read.parquet(*assign_shards(duplicates_df, 2).inputFiles())
    assert (
        max(values(numbered_df.groupBy(F.input_file_name()).count(), "count"))
        <= 8000 / 4
    )


def test_write_shards_sorts_by_slot_and_overwrites_previous_output(spark, tmp_path):
    write_shards(documents(spark, ROWS), str(tmp_path), 3)
    table = write_shards(documents(spark, ROWS), str(tmp_path), 2)
    slots_by_shard = defaultdict(list)
    for path in sorted(table.read().inputFiles()):
        for row in pq.read_table(
            path, columns=["shard", "slot"], partitioning=None
        ).to_pylist():
            slots_by_shard[row["shard"]].append(row["slot"])
    assert slots_by_shard == dict.fromkeys((0, 1), list(range(len(ROWS) // 2)))


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(assign_shards(documents(spark, []), 4)) == []
