"""Run the corpus operators with production settings on a directory of Parquet tables.

Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.llm.corpus import text_or_empty
from ledger_audit.llm.decontamination import find_contamination
from ledger_audit.llm.line_dedup import remove_repeated_lines
from ledger_audit.llm.mixing import mix_sources
from ledger_audit.llm.pii import find_personal_data
from ledger_audit.llm.pii_patterns import PII_PATTERNS
from ledger_audit.llm.quality import score_quality
from ledger_audit.llm.sharding import assign_shards
from ledger_audit.llm.simhash import find_near_duplicate_groups
from ledger_audit.llm.token_counts import count_tokens
from ledger_audit.llm.token_files import read_token_documents, write_token_files
from ledger_audit.llm.tokenizing import Vocabulary
from ledger_audit.llm.warc import read_warc, write_warc
from ledger_audit.workspace import make_unique_path

SHARDS = 16
CONTEXT_TOKENS = 2048
END_ID = 2


def _read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _vocabulary(tokenizer_dir: str | None, name: str) -> Vocabulary:
    return Vocabulary.load(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, with a count and digest of the matched items."""
    contamination_df = find_contamination(
        _read_table(spark, data_dir), _read_table(spark, data_dir, "benchmark")
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def token_id_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents as token ids, then read back each document's offset, length and checksum."""
    path = make_unique_path(spark, "token-files")
    vocabulary = _vocabulary(tokenizer_dir, "byte_bpe_50k.json")
    write_token_files(
        _read_table(spark, data_dir), path, vocabulary, END_ID, CONTEXT_TOKENS
    )
    return read_token_documents(spark, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with the size and checksum of its text after sharding."""
    text = text_or_empty().cast("binary")
    return assign_shards(_read_table(spark, data_dir), SHARDS).select(
        "doc_id",
        (F.length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC archives, then read back each page's record metadata."""
    files = write_warc(
        _read_table(spark, data_dir, "pages"), make_unique_path(spark, "archives")
    )
    return read_warc(files).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document with a cold cache, and flag documents that exceed the context length."""
    vocabulary = _vocabulary(tokenizer_dir, "word_bpe_49k.json")
    counts_df = count_tokens(
        _read_table(spark, data_dir), vocabulary, make_unique_path(spark, "token-cache")
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line sequences of at least three lines or 50 words across the corpus, keeping the first occurrence."""
    return remove_repeated_lines(_read_table(spark, data_dir)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics, filter result and quality probability."""
    measure_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scores_df = score_quality(_read_table(spark, data_dir))
    return scores_df.select(
        "doc_id", *measure_cols, "base_failed", "kept", "quality_probability"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled corpus of the same expected size, weighting each source by the square root of its size."""
    return mix_sources(_read_table(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts by kind, a digest of the regex-detected spans, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return find_personal_data(_read_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*PII_PATTERNS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(_read_table(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
