"""Compute token counts once per distinct text and tokenizer, and cache them across runs.

The cache is one Parquet directory per tokenizer version, mapping the ``digest`` of a normalized text to its
``n_tokens``. It is append-only and each row is valid on its own, so failed or concurrent runs can at worst write
duplicate entries. Each run scans the cache once, and a small run shuffles only the entries it needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.llm.batches import iter_text_chunks
from ledger_audit.llm.corpus import Corpus, origin, text_or_empty
from ledger_audit.llm.tokenizing import Vocabulary
from ledger_audit.operators.joins import BROADCAST_ROWS, look_up_salted
from ledger_audit.sources.files import Location
from ledger_audit.workspace import stage

_ENTRY = "digest binary, n_tokens long"


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, cache_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, tokenizing only cache misses.

    Normalization never changes a token count: if the tokenizer discards whitespace, texts that differ
    only in ASCII whitespace share a cache entry.

    - Null text is treated as empty, with zero bytes and zero tokens. Long texts are not truncated.
    - All rows are returned, including those with null or duplicate ids. Identical texts are tokenized once.
    - Empty input returns no rows. Only the ``doc_id`` and ``text`` columns are read.
    """
    cache_dir = f"{cache_path}/tokenizer={vocabulary.version()}"
    texts = Corpus(docs, "doc_id", "text").rows.select(
        "doc_id", text_or_empty().alias("text")
    )
    texts = texts.withColumn("digest", _digest(F.col("text"), vocabulary))
    doc_sizes = stage(
        texts.select(
            "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest"
        ),
        "digests",
    )
    cached_counts = stage(
        _get_cached_counts(doc_sizes.select("digest"), cache_dir), "cached-counts"
    )
    cache_misses = _select_text_per_digest(
        texts.drop("doc_id"), cached_counts.filter("n_tokens IS NULL").select("digest")
    )
    new_counts = stage(_encode(cache_misses, vocabulary), "fresh-counts")
    new_counts.write.mode("append").parquet(cache_dir)
    counts = cached_counts.filter("n_tokens IS NOT NULL").union(new_counts)
    return look_up_salted(
        doc_sizes, counts, ["digest"], spread_by=["doc_id", origin()]
    ).drop("digest")


def _digest(text: Column, vocabulary: Vocabulary) -> Column:
    if vocabulary.ignores_spacing:
        text = F.trim(F.regexp_replace(text, r"\s{2,}|[\t-\r]", " "))
    return F.unhex(F.sha2(text, 256))


def _get_cached_counts(digests: DataFrame, folder: str) -> DataFrame:
    """Return each distinct ``digest`` with its cached ``n_tokens``, which is null on a cache miss."""
    spark = digests.sparkSession
    cache_paths = [folder] if Location(spark, folder).is_folder() else []
    cache = spark.read.schema(_ENTRY).parquet(*cache_paths)
    if cache_paths and digests.count() <= BROADCAST_ROWS:
        cache = cache.join(F.broadcast(digests), "digest", "left_semi")
    return digests.distinct().join(
        cache.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens")),
        "digest",
        "left",
    )


def _select_text_per_digest(texts: DataFrame, digests: DataFrame) -> DataFrame:
    """Return one text per distinct digest. Small digest sets are broadcast so only matching texts are shuffled."""
    if digests.count() <= BROADCAST_ROWS:
        return texts.join(F.broadcast(digests), "digest").dropDuplicates(["digest"])
    return texts.dropDuplicates(["digest"]).join(digests, "digest")


def _encode(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = vocabulary.encoder()
        for batch in batches:
            yield from (
                pa.array(encoder.count(chunk)) for chunk in iter_text_chunks(batch)
            )

    return texts.select("digest", count_tokens_udf("text").alias("n_tokens"))
