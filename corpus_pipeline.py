"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``documents.parquet`` and
``benchmark.parquet``, and processes the full output of the previous stage.

Every stage handles texts of any length without truncation and returns an empty DataFrame for empty input. Extra
columns pass through regardless of name, except that the last stage overwrites ``row_number``, ``shard`` and ``slot``.
Nulls get special handling only where a stage documents it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledger_audit.llm.corpus import Corpus
from ledger_audit.llm.decontamination import drop_contaminated
from ledger_audit.llm.mixing import mix_sources
from ledger_audit.llm.quality import filter_quality
from ledger_audit.llm.queries import SHARDS
from ledger_audit.llm.sharding import assign_shards, sort_by_shard
from ledger_audit.llm.simhash import drop_near_duplicates
from ledger_audit.workspace import stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts.

    Duplicate rows are kept or dropped together.
    """
    return filter_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, near duplicates and duplicate rows, keeping the smallest id in each group.

    Null ids sort last, and ties are broken by a hash of the text. Null and empty texts form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to weight each source by the square root of its size. Upsampled copies keep their id.

    A null source is treated as a separate source, a null or empty text has size 1, and duplicate rows are sampled
    independently.
    """
    corpus = Corpus(docs, "doc_id", "text", "source")
    return corpus.restore(mix_sources(corpus.rows))


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign ``row_number``, ``shard`` and ``slot`` to every row, including duplicates, and sort by shard and slot.

    Null ids are numbered last, and ties are broken by a row hash. Null and empty texts get no special handling.
    """
    return sort_by_shard(assign_shards(docs, SHARDS))


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", balance_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents. Each stage's output is written to the shared directory and read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    return docs
