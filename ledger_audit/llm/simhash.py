"""Near-duplicate detection with SimHash (Charikar, 2002), using exact search over a two-level Gray-order index.

1. Fingerprint each document. Later steps work on distinct fingerprints.
2. Range-partition the fingerprints by Gray rank into *blocks* of roughly equal size. Boundaries are based on
   counts rather than bit prefixes, so clusters of similar fingerprints do not skew block sizes.
3. Build a top-level index from each block's common bits, and use it to route fingerprints to candidate blocks.
4. Index each block, query it with the fingerprints routed to it, and reduce the edges to a spanning forest.
5. Merge the forests into connected components in Spark.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.llm.batches import iter_text_chunks
from ledger_audit.llm.corpus import Corpus, document_key, origin
from ledger_audit.llm.gray_index import GrayIndex
from ledger_audit.operators.graphs import find_connected_components
from ledger_audit.operators.joins import look_up_stored
from ledger_audit.workspace import get_shuffle_partitions, stage

_HASH_SEED = 42
_LOT = 1 << 16
_LINKS_PER_TASK = 1 << 20

# The top-level index uses 24 bytes per block. If a corpus would exceed this limit, the blocks grow instead.
_MAX_BLOCKS = 1 << 20

BLOCK_SIZE = 1 << 17


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Documents are linked if the Hamming distance between their fingerprints is at most ``max_distance``.
    ``component_id`` is the smallest id in the document's connected component. ``block_size`` is the number of
    fingerprints a task indexes at a time and does not affect the result.

    - Null and empty texts have fingerprint 0 and are linked as usual. Long texts are not truncated.
    - All rows are returned, including duplicates. Rows with a null id are linked as usual; ``component_id`` is
      null only if every id in the component is null.
    - Empty input returns no rows. Only ``doc_id`` and ``text`` are read.
    """
    df = Corpus(docs, "doc_id", "text").rows
    groups_df = _with_component_key(df, shingle_words, max_distance, block_size)
    return groups_df.selectExpr(
        "key.id AS doc_id", "fingerprint", "first.id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep exactly one row, unchanged, per component from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of the text, and
    any remaining ties arbitrarily.
    """
    corpus = Corpus(docs, "doc_id", "text")
    groups_df = _with_component_key(
        corpus.rows, shingle_words, max_distance, block_size
    )
    min_keys_df = groups_df.filter("key = first").select("key").distinct()

    # Match the join key types exactly so the join reuses the shuffle from dropDuplicates.
    keyed_df = corpus.rows.withColumn(
        "key", document_key().cast(min_keys_df.schema["key"].dataType)
    )
    return corpus.restore(keyed_df.dropDuplicates(["key"]).join(min_keys_df, "key"))


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a long: the bits set in more than half of its shingles' XXH64 hashes.

    A shingle is ``shingle_words`` consecutive words (or all words of a shorter text) joined by spaces. Words are
    split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_chunks(batch):
                digests = b"".join(
                    _simhash(text, shingle_words)
                    for text in texts.cast(pa.binary()).to_pylist()
                )
                yield pa.array(np.frombuffer(digests, "<i8"))

    return simhash(text)


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _LOT - 1):
        bit_counts += (
            np.unpackbits(hashes[start : start + _LOT - 1].view(np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _with_component_key(
    df: DataFrame, shingle_words: int, max_distance: int, block_size: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with the smallest key in its component as ``first``."""
    if max_distance < 0 or block_size < 1:
        raise ValueError(
            "the distance must not be negative, and blocks must not be empty"
        )
    hashed_df = df.select(
        document_key().alias("key"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    hashed_df = stage(hashed_df, "fingerprints")
    edges_df = build_fingerprint_edges(
        hashed_df.select("fingerprint"), max_distance, block_size
    )
    members_df = find_connected_components(edges_df).withColumnRenamed(
        "member", "fingerprint"
    )
    components_df = look_up_stored(
        hashed_df, members_df, ["fingerprint"], spread_by=["key", origin()]
    )
    components_df = stage(
        components_df.withColumn("leader", F.coalesce("leader", "fingerprint")),
        "components",
    )
    min_keys_df = (
        components_df.groupBy("leader")
        .agg(F.min("key").alias("first"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    groups_df = look_up_stored(
        components_df,
        stage(min_keys_df.drop("size"), "firsts"),
        ["leader"],
        spread_by=["key", origin()],
    )
    return groups_df.select(
        "key", "fingerprint", F.coalesce("first", "key").alias("first")
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return (``high``, ``low``) edges with the same connected components as all pairs within ``max_distance``."""
    spark = fingerprints.sparkSession
    blocks_df = _build_gray_blocks(fingerprints, block_size)
    summaries = blocks_df.drop("fingerprints").toArrow().sort_by("block")
    block_ids, bits, masks = (
        summaries[name].to_numpy() for name in ("block", "bits", "mask")
    )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Route fingerprints to their own block and later candidates, since each pair only needs to be found once."""
        for block, _, block_values in _iter_fingerprint_batches(batches):
            block_offset = np.searchsorted(block_ids, block)
            top_index = GrayIndex(
                bits[block_offset:].view(np.uint64),
                masks[block_offset:].view(np.uint64),
            )
            yield _to_fingerprint_batch(block, False, block_values)
            for chunk in np.array_split(
                block_values, math.ceil(len(block_values) / _LOT)
            ):
                query_indices, targets = map(
                    np.concatenate,
                    zip(*top_index.search(chunk.view(np.uint64), max_distance)),
                )
                order = np.argsort(targets, kind="stable")
                unique_targets, starts = np.unique(targets[order], return_index=True)
                for target, queries in zip(
                    unique_targets, np.split(chunk[query_indices[order]], starts[1:])
                ):
                    yield _to_fingerprint_batch(
                        block_ids[block_offset + target], True, queries
                    )

    def search_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, are_queries, values in _iter_fingerprint_batches(batches):
            if not are_queries:
                block_values = values
                index = GrayIndex(values.view(np.uint64))
                continue
            for query_indices, match_indices in index.search(
                values.view(np.uint64), max_distance
            ):
                yield values[query_indices], block_values[match_indices]

    batches_df = blocks_df.select(
        "block", F.lit(False).alias("are_queries"), "fingerprints"
    )
    num_partitions = max(1, min(4 * len(block_ids), get_shuffle_partitions(spark)))
    routed_df = (
        batches_df.mapInArrow(route_queries, batches_df.schema)
        .repartition(num_partitions, "block")
        .sortWithinPartitions("block", "are_queries")
    )
    edges_df = stage(
        routed_df.mapInArrow(
            lambda batches: _iter_spanning_forests(search_blocks(batches)),
            "high long, low long",
        ),
        "links",
    )
    coalesced_df = edges_df.coalesce(
        max(1, math.ceil(edges_df.count() / _LINKS_PER_TASK))
    )
    return coalesced_df.mapInArrow(
        lambda batches: _iter_spanning_forests(map(_get_edge_endpoints, batches)),
        edges_df.schema,
    )


def _gray_rank(bits: Column) -> Column:
    """Return a code's rank in reflected Gray order, minus 2**63 so that it sorts correctly as a signed long."""

    def xor_shift(acc: Column, shift: Column) -> Column:
        return acc.bitwiseXOR(F.call_function("shiftrightunsigned", acc, shift))

    return F.aggregate(F.lit([1, 2, 4, 8, 16, 32]), bits, xor_shift).bitwiseXOR(
        -(1 << 63)
    )


def _build_gray_blocks(fingerprints: DataFrame, block_size: int) -> DataFrame:
    """Return each ``block``, keyed by its lowest rank, with its ``fingerprints`` and a ``mask`` of their common ``bits``."""

    def build_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            values = np.concatenate(
                [batch["fingerprint"].to_numpy() for batch in partition_batches]
            )
            min_rank = partition_batches[0]["rank"][:1]
            mask = ~np.bitwise_or.reduce(values ^ values[0])
            yield pa.record_batch(
                {
                    "block": min_rank,
                    "bits": values[:1],
                    "mask": [mask],
                    "fingerprints": [values],
                }
            )

    num_blocks = min(_MAX_BLOCKS, max(1, math.ceil(fingerprints.count() / block_size)))
    ranked_df = fingerprints.distinct().withColumn(
        "rank", _gray_rank(F.col("fingerprint"))
    )
    sorted_df = ranked_df.repartitionByRange(num_blocks, "rank").sortWithinPartitions(
        "rank"
    )
    return stage(
        sorted_df.mapInArrow(
            build_block, "block long, bits long, mask long, fingerprints array<long>"
        ),
        "blocks",
    )


def _to_fingerprint_batch(
    block: int, are_queries: bool, fingerprints: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"block": [block], "are_queries": [are_queries], "fingerprints": [fingerprints]}
    )


def _iter_fingerprint_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, bool, np.ndarray]]:
    for batch in batches:
        for block, are_queries, fingerprints in zip(*batch.columns):
            yield block.as_py(), are_queries.as_py(), fingerprints.values.to_numpy()


def _get_edge_endpoints(links: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return links["high"].to_numpy(), links["low"].to_numpy()


def _iter_spanning_forests(
    links: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Reduce each bounded batch of edges to a forest that links every node to the smallest node in its component."""
    buffer, num_edges = [], 0
    for src, dst in links:
        buffer.append(np.stack([src, dst])[:, src != dst])
        num_edges += buffer[-1].shape[1]
        if num_edges >= _LINKS_PER_TASK:
            yield _build_spanning_forest(np.hstack(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _build_spanning_forest(np.hstack(buffer))


def _build_spanning_forest(links: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(links, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != (next_roots := roots[roots])).any():
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = roots != np.arange(len(nodes))
    return pa.record_batch({"high": nodes[is_child], "low": nodes[roots[is_child]]})
