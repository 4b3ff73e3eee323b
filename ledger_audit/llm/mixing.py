"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions.

A source's sampling rate is its target size divided by its actual size. Each document's copy count is drawn from
a Poisson distribution with that mean. Draws come from a hash of the document, so they are deterministic across
reruns and task retries. Rows are never sorted or numbered by source, so source skew adds no cost.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.llm.corpus import Corpus, origin, row_hash, text_or_empty
from ledger_audit.operators.joins import look_up_stored
from ledger_audit.operators.running import RowNumber, with_running_measures
from ledger_audit.workspace import get_shuffle_partitions, stage

COPIES_PER_BATCH = 1000


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return each ``source`` with its ``size``, ``target_weight`` and the sampling ``rate`` needed to reach it.

    A document's size is its text length in UTF-8 bytes plus one. ``weights`` are normalized to sum to 1 over the
    sources present, and unlisted sources get 0. If ``weights`` is omitted, each source is weighted by
    ``size ** (1 / temperature)``, which upsamples small sources. The target size is ``epochs`` times the corpus size.
    """
    if not (
        temperature > 0
        and all(0 <= value < math.inf for value in (epochs, *(weights or {}).values()))
    ):
        raise ValueError(
            "the temperature must be positive; epochs and weights must be finite and not negative"
        )
    df = Corpus(docs, "text", "source").rows
    sizes_df = df.groupBy("source").agg(
        F.sum(F.octet_length(text_or_empty()) + 1).alias("size")
    )
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _configured_weight(weights)
    )
    weighted_df = stage(sizes_df.withColumn("weight", weight), "source-sizes")
    total_size, total_weight = weighted_df.agg(F.sum("size"), F.sum("weight")).first()
    if total_weight == 0:
        raise ValueError("no source of the table has a positive weight")

    # Round the total because the last digits of a floating-point sum depend on summation order.
    target_weight = F.col("weight") / float(f"{total_weight or 1:.9e}")
    rate = target_weight * (epochs * (total_size or 0)) / F.col("size")
    return weighted_df.select(
        "source", "size", target_weight.alias("target_weight"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Replicate rows at the rates from :func:`compute_source_rates` and shuffle the copies.

    Adds a zero-based ``copy`` index and a ``shuffle_key``, by which the result is sorted within and across
    partitions. Sources match their target weights in expectation, and some rows are sampled zero times.

    - A null source is treated as a regular source, with its weight keyed by ``None``. A null or empty text has
      size 1, and long texts are copied in full.
    - The random draw depends on the seed, id and text, so rows with null ids are sampled independently.
      Duplicate rows also get independent draws, so a large group is not dropped or positioned as a unit.
    - Empty input returns no rows. Other columns pass through, unless they share a name with a result column.
    """
    corpus = Corpus(docs, "doc_id", "text", "source")
    rates_df = compute_source_rates(docs, weights, temperature, epochs).select(
        "source", "rate"
    )
    joined_df = look_up_stored(
        _with_random_draws(corpus.rows, seed), rates_df, ["source"], spread_by=["draw"]
    )
    counts_df = joined_df.withColumn(
        "copies", poisson_quantile(_hash_to_unit_interval(F.col("draw")), F.col("rate"))
    )
    copies_df = _explode_copies(
        counts_df,
        spread=not rates_df.filter(F.col("rate") > COPIES_PER_BATCH).isEmpty(),
    )
    keyed_df = copies_df.withColumn(
        "shuffle_key", _hash_to_unit_interval(F.xxhash64("draw", "copy"))
    )
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    partitioned_df = keyed_df.repartitionById(
        n_partitions, F.floor(F.col("shuffle_key") * n_partitions).cast("int")
    )
    return corpus.restore(
        partitioned_df.sortWithinPartitions("shuffle_key", "draw", "copy"),
        "copy",
        "shuffle_key",
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    Each term is computed in log space for numerical stability with large means. Counts more than ten standard
    deviations from the mean are skipped because their total probability is below double-precision epsilon.
    """
    margin = 10 * F.sqrt(mean) + 10
    low = F.greatest(F.floor(mean - margin), F.lit(0))
    high = F.ceil(mean + margin)

    def make_state(count: Column, log_pmf: Column, cdf: Column) -> Column:
        return F.struct(
            count.alias("count"), log_pmf.alias("log_chance"), cdf.alias("cumulative")
        )

    def update_state(acc: Column, count: Column) -> Column:
        log_pmf = acc["log_chance"] + F.log(mean / count)
        next_state = make_state(count, log_pmf, acc["cumulative"] + F.exp(log_pmf))
        return F.when(acc["cumulative"] > probability, acc).otherwise(next_state)

    initial_log_pmf = low * F.log(mean) - mean - _log_factorial(low)
    result = F.aggregate(
        F.sequence(low + 1, high),
        make_state(low, initial_log_pmf, F.exp(initial_log_pmf)),
        update_state,
    )
    return F.when(mean > 0, result["count"]).otherwise(0)


def _with_random_draws(df: DataFrame, seed: int) -> DataFrame:
    """Add an independent ``draw`` to each row. Only rows with duplicate ids need to be sorted and numbered."""
    draws_df = df.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text"))
    duplicate_ids_df = stage(
        df.groupBy("doc_id").count().filter("count > 1").drop("count"), "shared-ids"
    )
    if duplicate_ids_df.isEmpty():
        return draws_df
    keyed_df = draws_df.withColumn("origin", origin())
    unique_df, duplicates_df = (
        look_up_stored(
            keyed_df, duplicate_ids_df, ["doc_id"], how, spread_by=["draw", "origin"]
        )
        for how in ("anti", "semi")
    )
    duplicates_df = duplicates_df.withColumn("content", row_hash(df))
    numbered_df = with_running_measures(
        duplicates_df, ["content", "origin"], ["draw"], repeat=RowNumber()
    )
    rehashed_df = numbered_df.withColumn(
        "draw", F.expr("if(repeat = 1, draw, xxhash64(draw, repeat))")
    )
    return unique_df.select(draws_df.columns).union(
        rehashed_df.select(draws_df.columns)
    )


def _log_factorial(count: Column) -> Column:
    """Return ``log(count!)``, using the exact factorial if it fits in a long and Stirling's series otherwise."""
    stirling = (
        count * F.log(count)
        - count
        + F.log(2 * math.pi * count) / 2
        + 1 / (12 * count)
        - count**-3 / 360
    )
    return F.when(count <= 20, F.log(F.factorial(count))).otherwise(stirling)


def _hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a 64-bit hash to a double in ``[0, 1)``."""
    return F.shiftrightunsigned(hash_value, 11) / float(1 << 53)


def _configured_weight(weights: Mapping[str | None, float]) -> Column:
    entries = (
        (F.lit(source), F.lit(float(weight)))
        for source, weight in weights.items()
        if source is not None
    )
    source_weight = F.try_element_at(
        F.create_map(*chain.from_iterable(entries)).cast("map<string, double>"),
        "source",
    )
    return F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
        F.coalesce(source_weight, F.lit(0.0))
    )


def _explode_copies(counts_df: DataFrame, spread: bool) -> DataFrame:
    """Explode to one row per copy. With ``spread``, batches of a document's copies are distributed across tasks."""
    batch_starts = F.when(
        F.col("copies") > 0,
        F.sequence(F.lit(0), F.col("copies") - 1, F.lit(COPIES_PER_BATCH)),
    )
    batches_df = counts_df.withColumn("first", F.explode(batch_starts))
    if spread:
        batches_df = batches_df.repartition(
            get_shuffle_partitions(counts_df.sparkSession), "draw", "first"
        )
    batch_end = F.least(F.col("first") + COPIES_PER_BATCH, "copies")
    return batches_df.withColumn("copy", F.explode(F.sequence("first", batch_end - 1)))
