"""Tests for tokenization, token files and the token count cache, using the tokenizer libraries as the reference."""

import json
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from ledger_audit.llm import token_counts, token_files, tokenizing
from ledger_audit.llm.token_counts import count_tokens
from ledger_audit.llm.token_files import (
    TokenFile,
    read_token_documents,
    write_token_files,
)
from ledger_audit.llm.tokenizing import Vocabulary
from tests.comparing import collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, id_order, sort_rows, prose
from tests.samples import values

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
FRAGMENTS = [*"  \n\t\r\x1c\x85  ᠎  　", "a", "'s", "'", "1", "é", "e", "́", "Σ", "😀"]
FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>", "!", "\x00", "\x7f", "中", "à"]
FRAGMENTS += [".", ",", "Word", "İ", "ß", "Жук", "ǅ", "0", "×"]
DOCS = [
    *((number, prose(number, number * 3)) for number in range(20)),
    (20, "a  <|endoftext|> #"),
    *EDGE_CASE_ROWS,
]


@cache
def _load_reference_encoder(path):
    if path.suffix == ".model":
        return sentencepiece.SentencePieceProcessor(model_file=str(path)).encode
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def _load_encoder(path):
    return Vocabulary.load(path).encoder()


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL, PIECES])
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join) | st.text(),
        min_size=1,
    )
)
def test_token_ids_match_reference_encoder(tokenizer_dir, name, texts):
    expected = [_load_reference_encoder(tokenizer_dir / name)(text) for text in texts]
    ids, lengths = _load_encoder(tokenizer_dir / name).encode(
        pa.array(["skipped", *texts])[1:]
    )
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        [len(token_ids) for token_ids in expected],
    )


def test_encoder_cache_eviction_does_not_change_token_ids(tokenizer_dir, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 100)
    for text in map(prose, range(3)):
        ids, _ = _load_encoder(tokenizer_dir / BYTE_LEVEL).encode(pa.array([text]))
        assert ids.tolist() == _load_reference_encoder(tokenizer_dir / BYTE_LEVEL)(text)


def test_unrecognized_tokenizer_encodes_full_text_and_has_distinct_version(
    tokenizer_dir, tmp_path
):
    config = json.loads((tokenizer_dir / BYTE_LEVEL).read_text())
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "Prepend", "prepend": "x"}})
    )
    standard = Vocabulary.load(tokenizer_dir / BYTE_LEVEL)
    custom = Vocabulary.load(tmp_path / "other.json")
    assert standard.is_wordwise and not custom.is_wordwise
    assert standard.version() != custom.version()
    assert custom.encoder().encode(pa.array(["a b"]))[
        0
    ].tolist() == _load_reference_encoder(tmp_path / "other.json")("a b")


def test_token_files_store_all_documents_in_order_with_zero_copy_reads(
    spark, tokenizer_dir, tmp_path
):
    path = f"{tmp_path}/token files"
    vocabulary = Vocabulary.load(tokenizer_dir / BYTE_LEVEL)
    files = collect_rows(
        write_token_files(
            documents(spark, DOCS[::-1]), path, vocabulary, 2, 50, 3
        ).orderBy("uri")
    )
    rows = collect_rows(read_token_documents(spark, path).orderBy("start"))
    decoded = [
        (row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist()) for row in rows
    ]
    expected = [
        (doc_id, [*_load_reference_encoder(tokenizer_dir / BYTE_LEVEL)(text or ""), 2])
        for doc_id, text in DOCS
    ]
    assert sort_rows(decoded) == sort_rows(expected)
    assert values(rows, "doc_id") == sorted(values(rows, "doc_id"), key=id_order)
    assert values(rows, "start") == [0, *np.cumsum(values(rows, "n_tokens"))[:-1]]

    stream, sequence_count = [], 0
    for file in files:
        assert (file["first_token"], file["first_sequence"]) == (
            len(stream),
            sequence_count,
        )
        with TokenFile(file["uri"]) as token_file:
            allocated_bytes = pa.total_allocated_bytes()
            sequences = [token_file[i] for i in range(len(token_file))]
            assert pa.total_allocated_bytes() == allocated_bytes
            assert {(len(ids), ids.type) for ids, _ in sequences} == {(50, pa.uint16())}
            assert all(mask.false_count == 0 for _, mask in sequences[:-1])
            stream += [
                token
                for ids, mask in sequences
                for token in ids.filter(mask).to_pylist()
            ]
            sequence_count += len(token_file)
    assert len(files) > 1
    assert stream == [token for _, ids in decoded for token in ids]


def test_rerun_overwrites_even_with_empty_input_and_task_retries_are_idempotent(
    spark, tokenizer_dir, tmp_path, monkeypatch
):
    def fail_first_attempt(uri, batches, write=token_files._write_file):
        result = write(uri, batches)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this task was lost")
        return result

    monkeypatch.setattr(token_files, "_write_file", fail_first_attempt)
    vocabulary = Vocabulary.load(tokenizer_dir / BYTE_LEVEL)
    uint32_eos_id = 70_000
    for rows in ([(1, ""), (2, None)], [(3, "")], []):
        write_token_files(
            documents(spark, rows), str(tmp_path), vocabulary, uint32_eos_id, 1, 1
        )
        actual = values(read_token_documents(spark, str(tmp_path)), "doc_id", "ids")
        assert sorted(actual) == [
            (doc_id, uint32_eos_id.to_bytes(4, "little")) for doc_id, _ in rows
        ]


@pytest.mark.parametrize(
    ("name", "few_misses"), [(WORD_LEVEL, 0), (BYTE_LEVEL, 100), (PIECES, 100)]
)
def test_token_counts_match_reference(
    spark, tokenizer_dir, tmp_path, as_if_large, monkeypatch, name, few_misses
):
    monkeypatch.setattr(token_counts, "BROADCAST_ROWS", few_misses)
    rows = [*DOCS, *((100 + i, "a b") for i in range(15)), (200, " a \n\tb\r\n")]
    counts = count_tokens(
        documents(spark, rows), Vocabulary.load(tokenizer_dir / name), str(tmp_path)
    )
    encode = _load_reference_encoder(tokenizer_dir / name)
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]
    assert sort_rows(values(counts, *counts.columns)) == sort_rows(expected)


def test_only_distinct_cache_misses_are_encoded_and_cached(
    spark, tokenizer_dir, tmp_path, monkeypatch
):
    def run(texts, name=WORD_LEVEL):
        counts = count_tokens(
            documents(spark, enumerate(texts)),
            Vocabulary.load(tokenizer_dir / name),
            str(tmp_path),
        )
        return (
            values(counts.orderBy("doc_id"), "n_tokens"),
            spark.read.parquet(str(tmp_path)).count(),
        )

    assert run([]) == ([], 0)
    assert run(["a b", "a b", "a\n b", "c"]) == ([2, 2, 2, 1], 2)
    monkeypatch.setattr(
        token_counts,
        "_encode",
        lambda texts, _: texts.selectExpr("digest", "99L AS n_tokens"),
    )
    assert run(["c", "new", "new", " a b"]) == ([1, 99, 99, 2], 3)
    assert run(["c"], BYTE_LEVEL) == ([99], 4)


def test_duplicate_cache_entries_do_not_duplicate_output_rows(
    spark, tokenizer_dir, tmp_path
):
    vocabulary = Vocabulary.load(tokenizer_dir / WORD_LEVEL)
    duplicates_df = spark.range(2).selectExpr(
        "unhex(sha2('a b', 256)) AS digest", "7L AS n_tokens"
    )
    duplicates_df.write.parquet(f"{tmp_path}/tokenizer={vocabulary.version()}")
    counts = count_tokens(
        documents(spark, [(1, "a b"), (2, "c")]), vocabulary, str(tmp_path)
    )
    assert sorted(values(counts, "doc_id", "n_tokens")) == [(1, 7), (2, 1)]


def test_consecutive_long_documents_do_not_skew_file_sizes(
    spark, tokenizer_dir, tmp_path
):
    text_expr = "repeat('word ', if(id BETWEEN 1000 AND 1039, 20000, 10)) AS text"
    docs = spark.range(3000).selectExpr("id AS doc_id", text_expr)
    vocabulary = Vocabulary.load(tokenizer_dir / "byte_bpe_50k.json")
    files = collect_rows(
        write_token_files(
            docs, str(tmp_path), vocabulary, 2, text_bytes_per_file=1 << 19
        )
    )
    assert sum(values(files, "n_documents")) == 3000
    assert max(values(files, "n_tokens")) < sum(values(files, "n_tokens")) / 3
