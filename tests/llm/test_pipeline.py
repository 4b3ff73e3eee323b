"""End-to-end pipeline tests on a synthetic corpus with injected bad records."""

from collections import Counter

import pytest

import corpus_pipeline
from ledger_audit.workspace import stage
from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    sort_rows,
    prose,
)
from tests.samples import create_df, values

SCHEMA = "doc_id long, text string, source string"
QUESTION = prose("question", 24)
INJECTED_ROWS = [
    (100, prose("junk").replace(" ", "### ")),
    (101, prose(1, 600)),
    (102, prose(2, 600).replace(" ", "  ")),
    (103, f"{prose('leak')}\n{QUESTION}"),
]
ROWS = [*((i, prose(i, 600)) for i in range(60)), *INJECTED_ROWS, *EDGE_CASE_ROWS]


@pytest.fixture
def data_dir(spark, tmp_path):
    create_df(spark, "item_id long, text string", [(1, QUESTION)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    sources = ["web", "web", "web", "books", None]
    docs = documents(
        spark, [(*row, sources[i % 5]) for i, row in enumerate(ROWS)], SCHEMA
    )
    columns, outputs = docs.columns, {}
    for name, transform in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(transform(spark, docs, data_dir), name)
        outputs[name] = collect_rows(docs)

    id_counts = {
        name: Counter(values(rows, "doc_id")) for name, rows in outputs.items()
    }
    assert id_counts["decontamination"] == Counter([*range(60), -1, None, 9001, 9001])
    assert id_counts["near_dedup"] - id_counts["decontamination"] == Counter([103])
    assert id_counts["quality"] - id_counts["near_dedup"] == Counter(
        [101, 102, 9001, 2**63 - 1]
    )
    assert (
        set(id_counts["mixing"]) < set(id_counts["decontamination"])
        and max(id_counts["mixing"].values()) > 2
    )
    assert sort_rows(values(outputs["sharding"], *columns)) == sort_rows(
        values(outputs["mixing"], *columns)
    )
    slots = sorted(values(outputs["sharding"], "slot", "shard"))
    assert slots == [divmod(position, 16) for position in range(len(slots))]
    assert_conflicting_columns_preserved(outputs["sharding"])


def test_empty_corpus_passes_through_all_stages(spark, data_dir):
    documents(spark, [], SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    sharded_df = corpus_pipeline.run(spark, data_dir)
    assert (sharded_df.count(), sharded_df.columns[-2:]) == (0, ["shard", "slot"])
