"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.schema import quoted
from ledger_audit.workspace import checkpoint, get_shuffle_partitions

BROADCAST_ROWS = 100_000
ROWS_PER_SALT = 20_000
# Maximum Bloom filter size, in 64-bit words.
SIEVE_WORDS = 1 << 19


def look_up(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join ``rows`` to a lookup table with few rows per key, preserving column order.

    Use this to join group aggregates back to their rows; a window would move a large group into a single
    task. Adaptive query execution (AQE) splits a skewed key across tasks only if both sides come directly from
    a shuffle and nothing downstream relies on the join's partitioning. A plain join to an aggregate on the same
    key does not qualify. Null-safe join keys force a new shuffle, so this join does.
    """
    key_aliases = {key: f"_looked_up_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def look_up_salted(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[Column | str],
    size: str | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Apply :func:`look_up` with salting, so skewed keys are split regardless of the session configuration.

    Rows with a skewed key are salted by a hash of ``spread_by``, and the matching table row is replicated for
    each salt. ``size`` names the table column with each key's row count; if omitted, counts are computed from
    ``rows``. If the table may be missing a skewed key, pass ``sizes`` with that column for all keys. The
    DataFrame that supplies the counts is read twice, so it should be materialized or cheap to recompute.

    Only the largest keys are salted, four per shuffle partition, which bounds the broadcast size. Any other
    key has at most a quarter of an average partition's rows.
    """
    limit = 4 * get_shuffle_partitions(rows.sparkSession)
    key_counts = table if sizes is None else sizes
    key_counts = (
        key_counts.selectExpr(*keys, f"{size} AS count")
        if size
        else rows.groupBy(*keys).count()
    )
    skewed_keys = (
        key_counts.filter(f"count > {ROWS_PER_SALT}")
        .orderBy(F.desc("count"))
        .limit(limit)
    )
    salt_counts = checkpoint(
        skewed_keys.selectExpr(
            *keys, f"int(least(count div {ROWS_PER_SALT} + 1, {limit})) AS _salts"
        )
    )
    if salt_counts.isEmpty():
        return look_up(rows, table, keys, how)
    salt_lookup = F.broadcast(salt_counts)
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = look_up(rows, salt_lookup, keys).withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), num_salts).cast("int")
    )
    replicated = look_up(table, salt_lookup, keys).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return look_up(
        salted.drop("_salts"), replicated.drop("_salts"), [*keys, "_salt"], how
    ).drop("_salt")


def look_up_stored(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[Column | str],
) -> DataFrame:
    """Apply :func:`look_up` to a narrow, cheap-to-count table: a broadcast join if it is small, otherwise salted."""
    if table.count() <= BROADCAST_ROWS:
        return look_up(rows, F.broadcast(table), keys, how)
    return look_up_salted(rows, table, keys, how, spread_by=spread_by)


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the rows whose key appears in the distinct ``keys``, using a left semi join."""
    return look_up_stored(rows, keys, keys.columns, "left_semi", spread_by=rows.columns)


def bloom_prefilter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], key_count: int
) -> DataFrame:
    """Drop most rows with no match in a materialized table before a join shuffles them. Matches are always kept.

    Uses a broadcast Bloom filter in which each of the ``key_count`` keys sets two bits of one word. The filter
    size is capped, so beyond a few million keys only the false positive rate grows.
    """
    hash_sql = f"xxhash64({', '.join(map(quoted, keys))})"
    word_index = F.expr(
        f"pmod(shiftright({hash_sql}, 12), {min(key_count // 4 + 1, SIEVE_WORDS)})"
    )
    bitmask = F.expr(
        f"shiftleft(1L, int({hash_sql} & 63)) | shiftleft(1L, int(shiftright({hash_sql}, 6) & 63))"
    )
    bloom_filter = table.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return rows.join(F.broadcast(checkpoint(bloom_filter)), might_contain).drop(
        "_word", "_bits"
    )


def broadcast_if_small(rows: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it has at most ``max_rows`` rows.

    A larger DataFrame is returned unchanged, and Spark falls back to a shuffle join.
    """
    head = rows.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return rows
    return F.broadcast(rows.sparkSession.createDataFrame(head, rows.schema))
