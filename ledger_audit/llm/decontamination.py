"""Detect passages from evaluation benchmarks in a training corpus.

Spark splits the benchmark into word n-grams. Each task receives the n-grams as Wu-Manber tables and searches its
own documents, so the corpus is scanned but not shuffled.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.llm.batches import concat_ranges, iter_text_chunks, get_utf8_buffers
from ledger_audit.llm.corpus import Corpus, origin, text_or_empty
from ledger_audit.llm.expressions import bind, extract_matches, index_range
from ledger_audit.llm.wu_manber import PatternSearch
from ledger_audit.operators.joins import look_up_salted
from ledger_audit.workspace import stage

# A word is a run of ASCII letters, digits and non-ASCII characters. The regex and the table both encode this rule.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    code if code > 0x7F or chr(code).isalnum() else _SPACE for code in range(256)
).lower()

_HITS_SCHEMA = "struct<n_words: long, hit_words: array<int>, item_ids: array<string>>"
_RESULT_COLUMNS = ("n_words", "n_hit", "hit_spans", "item_ids")

BLOCK_BYTES = 16 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans`` and ``item_ids`` to each document.

    An n-gram is ``ngram_size`` consecutive words of a ``benchmark`` item (``item_id``, ``text``), or the whole
    item if it is shorter. Matching ignores ASCII case and punctuation. A document word is a hit if it is part of
    a matching n-gram. ``hit_spans`` holds the contiguous ranges of hits (zero-based, end-exclusive), and
    ``item_ids`` holds the ids of the items with a matching n-gram, as sorted strings.

    Each task holds about ``block_bytes`` of n-grams at a time. A larger benchmark requires one scan per block,
    and the hits from earlier scans are joined to the final scan.

    - Null and empty texts have no words. Texts of any length are searched in full.
    - An item with a null id produces hits but is not listed. Duplicate items are listed once, and an n-gram
      shared by several items is attributed to all of them.
    - All rows are returned, including duplicates. An empty benchmark produces no hits.
    - Other columns pass through unread, unless they share a name with a result column.
    """
    corpus = Corpus(docs, "text")
    return corpus.restore(
        _with_hits(corpus.rows, benchmark, ngram_size, block_bytes), *_RESULT_COLUMNS
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the unmodified rows for which :func:`find_contamination` finds no hits."""
    corpus = Corpus(docs, "text")
    return corpus.restore(
        _with_hits(corpus.rows, benchmark, ngram_size, block_bytes).filter("n_hit = 0")
    )


def _with_hits(
    df: DataFrame, benchmark: DataFrame, ngram_size: int, block_bytes: int
) -> DataFrame:
    if ngram_size < 1:
        raise ValueError("a window needs at least one word")
    *previous_blocks, last_block = _blocks(
        _build_ngram_patterns(benchmark, ngram_size), block_bytes
    )
    hits_df = df.withColumn("hits", _search(last_block)).select(*df.columns, "hits.*")
    if previous_blocks:
        hits_df = _merge_previous_hits(hits_df, df, previous_blocks)
    return hits_df.withColumns(
        {
            "n_hit": F.size("hit_words").cast("long"),
            "hit_spans": _to_contiguous_spans(F.col("hit_words")),
        }
    )


def _build_ngram_patterns(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each item's n-grams as patterns: space-separated words with a leading and a trailing space."""

    def to_ngrams(words: Column) -> Column:
        count = F.greatest(
            F.size(words) - ngram_size + 1, F.least(F.size(words), F.lit(1))
        )
        return F.transform(
            index_range(count),
            lambda start: F.array_join(F.slice(words, start + 1, ngram_size), " "),
        )

    words = extract_matches(
        F.translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase),
        _WORD_PATTERN,
    )
    items_df = Corpus(benchmark, "item_id", "text").rows
    ngrams_df = items_df.select(
        F.col("item_id").cast("string"),
        F.explode(bind(words, to_ngrams)).alias("words"),
    )
    return stage(
        ngrams_df.selectExpr(
            "concat(' ', words, ' ') AS pattern", "item_id"
        ).distinct(),
        "benchmark-windows",
    )


def _blocks(ngrams_df: DataFrame, block_bytes: int) -> list[DataFrame]:
    total_bytes = ngrams_df.select(
        F.sum(F.octet_length(F.concat_ws("", "pattern", "item_id")))
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    return [
        ngrams_df.filter(F.pmod(F.xxhash64("pattern", "item_id"), F.lit(n_blocks)) == i)
        for i in range(n_blocks)
    ]


def _search(block: DataFrame) -> Column:
    matcher = _NgramMatcher(block.toArrow())

    @F.arrow_udf(_HITS_SCHEMA)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(matcher.hits, iter_text_chunks(texts))

    return search("text")


def _merge_previous_hits(
    hits_df: DataFrame, docs: DataFrame, blocks: list[DataFrame]
) -> DataFrame:
    """Merge in the hits from ``blocks``. Hits depend only on the text, so they are aggregated per distinct text."""
    digest = F.sha2("text", 256)
    array_cols = ("hit_words", "item_ids")
    scans = (
        docs.select(digest.alias("digest"), _search(block).alias("hits"))
        for block in blocks
    )
    block_hits = [
        stage(scan.filter("size(hits.hit_words) > 0"), "benchmark-hits")
        for scan in scans
    ]
    agg_exprs = (
        F.flatten(F.collect_set(f"hits.{name}")).alias(f"earlier_{name}")
        for name in array_cols
    )
    previous_hits_df = stage(
        reduce(DataFrame.union, block_hits).groupBy("digest").agg(*agg_exprs),
        "benchmark-hits",
    )
    joined_df = look_up_salted(
        hits_df.withColumn("digest", digest),
        previous_hits_df,
        ["digest"],
        spread_by=[origin()],
    )
    merged = {
        name: F.sort_array(
            F.array_union(name, F.coalesce(f"earlier_{name}", F.array()))
        )
        for name in array_cols
    }
    return joined_df.withColumns(merged)


def _to_contiguous_spans(positions: Column) -> Column:
    starts = F.filter(
        positions, lambda position, i: ~F.get(positions, i - 1).eqNullSafe(position - 1)
    )
    ends = F.filter(
        positions, lambda position, i: ~F.get(positions, i + 1).eqNullSafe(position + 1)
    )
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), (end + 1).alias("end")),
    )


class _NgramMatcher:
    """Match one block of benchmark n-grams against chunks of documents."""

    def __init__(self, ngrams: pa.Table):
        items_by_pattern = defaultdict(list)
        for pattern, item_id in zip(
            ngrams["pattern"].to_pylist(), ngrams["item_id"].to_pylist()
        ):
            items_by_pattern[pattern.encode()].append(item_id)
        self._search = PatternSearch(list(items_by_pattern))
        self._word_counts = np.array(
            [pattern.count(b" ") - 1 for pattern in items_by_pattern], np.int64
        )
        self._items = list(items_by_pattern.values())

    def hits(self, texts: pa.StringArray) -> pa.StructArray:
        normalized, offsets = _normalize_texts(texts)
        starts, pattern_ids = self._search.occurrences(normalized.tobytes())
        spaces_before_words = np.flatnonzero(
            (normalized[:-1] == _SPACE) & (normalized[1:] > _SPACE)
        )
        word_offsets = np.searchsorted(spaces_before_words, offsets)

        hit_words = np.unique(
            concat_ranges(
                np.searchsorted(spaces_before_words, starts),
                self._word_counts[pattern_ids],
            )
        )
        hit_offsets = np.searchsorted(hit_words, word_offsets)
        hit_words -= np.repeat(word_offsets[:-1], np.diff(hit_offsets))

        item_ids = [set() for _ in range(len(texts))]
        for i, pattern_id in set(
            zip(
                (np.searchsorted(offsets, starts, side="right") - 1).tolist(),
                pattern_ids.tolist(),
            )
        ):
            item_ids[i].update(self._items[pattern_id])
        columns = {
            "n_words": np.diff(word_offsets),
            "hit_words": pa.ListArray.from_arrays(
                hit_offsets.astype(np.int32), hit_words.astype(np.int32)
            ),
            "item_ids": pa.array(
                [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
            ),
        }
        return pa.record_batch(columns).to_struct_array()


def _normalize_texts(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one byte array normalized like the patterns, and the start offset of each text.

    Newline separators prevent matches from spanning two texts.
    """
    data, offsets = get_utf8_buffers(texts)
    translated = data.tobytes().translate(_NORMALIZATION_TABLE)
    parts = map(
        translated.__getitem__, map(slice, offsets[:-1].tolist(), offsets[1:].tolist())
    )
    joined = np.frombuffer(b" \n ".join([b"", *parts, b""]), np.uint8)
    is_space = joined == _SPACE
    normalized = joined[1:][~(is_space[1:] & is_space[:-1])]
    return normalized, np.flatnonzero(normalized == ord("\n"))
