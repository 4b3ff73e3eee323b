"""Deterministically shuffle rows into shards with balanced row counts.

Rows are numbered in ``doc_id`` order, a keyed permutation maps each row number to a position, and positions are
assigned to shards round-robin. Given the row count and the seed, a data loader can map any row to its shard and
slot, and back, without reading the data.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.llm.corpus import Corpus, origin, row_hash
from ledger_audit.operators.running import with_global_row_number
from ledger_audit.sources.published import PublishedTable
from ledger_audit.workspace import stage

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A permutation of ``range(size)``, based on Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).

    A Feistel network permutes integers of the smallest even bit width that covers the range. Out-of-range results
    are permuted again until they are in range (cycle walking), which takes fewer than four passes on average.
    """

    size: int
    seed: int = 0

    def position(self, row_numbers: ArrayLike) -> np.ndarray:
        """Map row numbers to positions. The shard is ``position % num_shards`` and the slot is the quotient."""
        return self._walk(row_numbers, self._keys())

    def row_number(self, positions: ArrayLike) -> np.ndarray:
        """Map positions back to row numbers."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(str(self.seed).encode()).digest(8 * _FEISTEL_ROUNDS),
            "<u8",
        )

    def _walk(self, numbers: ArrayLike, keys: np.ndarray) -> np.ndarray:
        values = np.array(numbers, np.int64, ndmin=1).view(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"numbers must be at least 0 and below {self.size}")
        pending_indices = np.arange(len(values))
        while len(pending_indices):
            values[pending_indices] = self._network(values[pending_indices], keys)
            pending_indices = pending_indices[values[pending_indices] >= self.size]
        return values.view(np.int64)

    def _network(self, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Apply the Feistel rounds. The halves are swapped at the end, so reversing the keys gives the inverse."""
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        left, right = values >> half_bits, values & mask
        for key in keys:
            left, right = right, left ^ (_splitmix64(right + key) & mask)
        return right << half_bits | left


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add a zero-based ``row_number``, a ``shard`` and a ``slot`` (a contiguous, zero-based index within the shard).

    Shard sizes differ by at most one row. The result depends on the rows and the seed, not on input order or
    partitioning. Duplicate texts are shuffled like any other rows.

    - Null ids are numbered last. Nulls in other columns and texts of any length pass through.
    - Ties on id are broken by a row hash, and each duplicate gets its own slot.
    - Empty input returns no rows. Other columns pass through unless their names collide with an output column.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    corpus = Corpus(docs, "doc_id")
    keyed_df = corpus.rows.withColumns(
        {"content": row_hash(corpus.rows), "origin": origin()}
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "content", "origin"]
    numbered_df = with_global_row_number(
        keyed_df, sort_keys, "place", partial(stage, purpose="numbered-rows")
    )
    position = _make_permutation_udf(FeistelPermutation(numbered_df.count(), seed))(
        F.col("place") - 1
    )
    sharded_df = numbered_df.withColumn("position", position).selectExpr(
        "*",
        "place - 1 AS row_number",
        f"int(position % {num_shards}) AS shard",
        f"position div {num_shards} AS slot",
    )
    return corpus.restore(sharded_df, "row_number", "shard", "slot")


def sort_by_shard(sharded_df: DataFrame) -> DataFrame:
    """Range-partition and sort rows by shard and slot. A large shard can span multiple partitions."""
    return sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )


def write_shards(
    docs: DataFrame, path: str, num_shards: int, seed: int = 0
) -> PublishedTable:
    """Publish :func:`assign_shards` output with one partition per shard. Files sorted by name are in slot order."""
    table = PublishedTable(docs.sparkSession, path)
    partitions = {*table.parts, *map(str, range(num_shards))}
    table.publish_each(
        sort_by_shard(assign_shards(docs, num_shards, seed)),
        "shard",
        partitions,
        ["slot"],
    )
    return table


def _make_permutation_udf(
    permutation: FeistelPermutation,
) -> Callable[[Column], Column]:
    @F.arrow_udf("long")
    def position(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.position(row_numbers.to_numpy()))

    return position
