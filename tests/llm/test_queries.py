"""Tests for the predefined queries against the provided datasets."""

import hashlib
import re
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from ledger_audit.llm import queries, sql
from ledger_audit.llm.__main__ import main
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.samples import values


@pytest.fixture(scope="module")
def texts(medium_dir):
    return dict(
        sorted(
            values(
                pq.read_table(f"{medium_dir}/documents.parquet").to_pylist(),
                "doc_id",
                "text",
            )
        )
    )


def _encode_texts(tokenizer_path, texts):
    encodings = Tokenizer.from_file(str(tokenizer_path)).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "archived_pages", "deduplicated_lines"]
)
def test_query_matches_reference_sql(spark, medium_dir, name):
    assert_same_rows(
        getattr(queries, name)(spark, medium_dir),
        run_sql(getattr(sql, name.upper()), medium_dir),
    )


def test_token_file_offsets_and_checksums_match_tokenizer_output(
    spark, medium_dir, tokenizer_dir, texts
):
    token_ids = [
        np.array([*ids, 2], "<u4")
        for ids in _encode_texts(tokenizer_dir / "byte_bpe_50k.json", texts)
    ]
    expected = zip(
        texts,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    actual = values(
        queries.token_id_files(spark, medium_dir),
        "doc_id",
        "start",
        "n_tokens",
        "ids_crc32",
    )
    assert sorted(actual) == list(expected)


def test_flags_documents_exceeding_context_length(
    spark, medium_dir, tokenizer_dir, texts
):
    counts = [
        len(ids) for ids in _encode_texts(tokenizer_dir / "word_bpe_49k.json", texts)
    ]
    actual = values(
        queries.token_counts(spark, medium_dir), "doc_id", "n_tokens", "over_limit"
    )
    assert sorted(actual) == [
        (doc_id, count, count > 2048) for doc_id, count in zip(texts, counts)
    ]


def test_shards_contain_every_document(spark, medium_dir, texts):
    actual = collect_rows(queries.shuffled_shards(spark, medium_dir))
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert sorted(values(actual, "doc_id", "size", "text_crc32")) == expected
    assert sorted(values(actual, "slot", "shard")) == [
        divmod(position, 16) for position in range(len(texts))
    ]


def test_quality_verdicts_agree_with_held_out_labels(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    predictions_df = queries.quality_verdicts(spark, medium_dir).where(
        "NOT base_failed"
    )
    rows = values(predictions_df.join(labels_df, "doc_id"), "quality", "kept")
    recall, false_positive_rate = (
        np.mean([kept for quality, kept in rows if quality == label])
        for label in (1, 0)
    )
    assert recall >= 0.99 and false_positive_rate <= 0.1


def test_pii_counts_and_hash_match_spans(spark, medium_dir, texts):
    for row in collect_rows(queries.personal_data(spark, medium_dir)):
        base_spans = [
            span
            for span in row["spans"].split(",")
            if not span.startswith("identifier")
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == row["spans"].count(f"{kind}:")
            for kind in ("email", "ip", "card", "phone")
        )
        assert row["n_email"] == texts[row["doc_id"]].count("@")


def test_cli_assigns_exact_duplicates_to_same_component(
    spark, medium_dir, texts, tmp_path
):
    main(["near_duplicates", "--data-dir", medium_dir, "--output", f"{tmp_path}/out"])
    rows = collect_rows(spark.read.parquet(f"{tmp_path}/out"))
    assert all(re.fullmatch("[0-9a-f]{16}", row["fingerprint"]) for row in rows)
    assert (
        len({(texts[row["doc_id"]], row["component_id"]) for row in rows})
        == len(set(texts.values()))
        < len(texts)
    )


@pytest.mark.parametrize(
    "name",
    ["deduplicated_lines", "quality_verdicts", "source_mixture", "personal_data"],
)
def test_plans_have_no_python_udfs_or_cartesian_joins(
    spark, data_root, monkeypatch, capsys, name
):
    def explain_and_write(writer, path, original_write=DataFrameWriter.parquet):
        writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    getattr(queries, name)(spark, str(data_root / "sf0.001")).explain()
    plans = capsys.readouterr().out
    assert plans.count("== Physical Plan ==") > 1
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plans)
