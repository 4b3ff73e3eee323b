"""Predict cost categories from memo, vendor and amount, to fill in missing categories and flag suspect ones.

The naive Bayes model is stored as a table and applied with a join, so it scales to any number of words and vendors.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_audit.functions.text import blank_to_null
from ledger_audit.models.training import (
    TRAINED_UP_TO,
    new_run_path,
    publish_run,
    subset,
)
from ledger_audit.operators.joins import look_up_salted
from ledger_audit.schema import CHARGE_KEY
from ledger_audit.workspace import checkpoint, get_shuffle_partitions, stage

# Additive smoothing: the pseudo-count added to every (feature, category) pair.
_SMOOTHING = 0.1

# Bias feature present on every charge. Its entry holds the terms that are independent of the other features.
_ANY = "@any"

# Categories are scored in blocks, with one column per category in the block.
CATEGORIES_PER_BLOCK = 32
# Maximum number of weight blocks to broadcast for the most frequent features.
BROADCAST_BLOCKS = 20_000
_SUMMED_BLOCKS_PER_TASK = 250_000


def clues() -> Column:
    """Extract a charge's features: all memo words in any script, the vendor, and the amount's order of magnitude."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce("memo", F.lit(""))), F.lit(r"[\p{L}\p{M}]+"), 0
    )
    magnitude = F.floor(F.log2(F.abs("gross_amt") + 1)).cast("string")
    extra_features = F.concat_ws(":", F.lit("@vendor"), "vendor_name"), F.concat_ws(
        ":", F.lit("@size"), magnitude
    )
    return F.array_union(words, F.array(*extra_features))


def fit(train_df: DataFrame) -> DataFrame:
    """Fit the model, returning one row per feature (``clue``) with ``evidence`` for each co-occurring category.

    A category's log-likelihood is the sum of ``weight`` over a charge's features, plus ``per_clue`` for each
    in-vocabulary feature. ``per_clue`` is the log-likelihood of a feature never seen with the category, so those
    pairs need not be stored.
    """
    pairs = train_df.select(
        "billing_cat", F.explode(F.array_append("clues", _ANY)).alias("clue")
    )
    counts = stage(pairs.groupBy("clue", "billing_cat").count(), "clue-counts")
    count = F.col("count")
    feature_counts = counts.filter(F.col("clue") != _ANY)
    vocab_size = feature_counts.select("clue").distinct().count()
    n_charges = F.sum(F.when(F.col("clue") == _ANY, count))
    unseen_prob = _SMOOTHING / (F.sum(count) - n_charges + _SMOOTHING * vocab_size)
    biases = counts.groupBy("billing_cat").agg(
        F.log(n_charges).alias("weight"), F.log(unseen_prob).alias("per_clue")
    )
    weights = feature_counts.withColumns(
        {"weight": F.log1p(count / _SMOOTHING), "per_clue": F.lit(0.0)}
    ).drop("count")
    entries = biases.withColumn("clue", F.lit(_ANY)).unionByName(weights)
    return entries.groupBy("clue").agg(
        F.collect_list(F.struct("billing_cat", "weight", "per_clue")).alias("evidence")
    )


def predict(charges: DataFrame, model: DataFrame) -> DataFrame:
    """Return the most likely category and its probability for each ``min_row_id``, breaking ties by category name."""
    biases = model.filter(F.col("clue") == _ANY).select(
        F.posexplode(F.sort_array("evidence"))
    )
    categories = biases.selectExpr(
        "col.*",
        f"pos div {CATEGORIES_PER_BLOCK} AS block",
        f"pos % {CATEGORIES_PER_BLOCK} AS place",
    )
    category_count = max(1, categories.count())
    offsets = range(min(category_count, CATEGORIES_PER_BLOCK))
    block_count = math.ceil(category_count / CATEGORIES_PER_BLOCK)
    joined = _join_feature_weights(
        charges,
        stage(_build_weight_blocks(model, categories, offsets), "clue-weights"),
        block_count,
    )
    sums = joined.groupBy("min_row_id", "block").agg(
        F.count_if("is_counted").alias("clue_count"),
        *(F.expr(f"sum(weights[{n}]) AS sum_{n}") for n in offsets),
    )

    by_charge = Window.partitionBy("min_row_id")
    members = F.sort_array(
        F.collect_list(F.struct("billing_cat", "weight", "per_clue"))
    ).alias("members")
    blocks = categories.groupBy("block").agg(members)
    totals = F.array(*(f"sum_{n}" for n in offsets)).alias("totals")
    block_totals = sums.select(
        "min_row_id",
        "block",
        totals,
        F.sum("clue_count").over(by_charge).alias("clue_count"),
    )
    score_sql = (
        "(total + bigint(1e9 * (member.weight + clue_count * member.per_clue))) / 1e9"
    )
    scores = F.expr(f"zip_with(totals, members, (total, member) -> {score_sql})")
    scored = block_totals.join(F.broadcast(blocks), "block").withColumn(
        "scores", scores
    )
    best_per_block = scored.withColumn("best", F.array_max("scores")).selectExpr(
        "min_row_id",
        "best",
        "members[int(array_position(scores, best)) - 1].billing_cat AS billing_cat",
        "aggregate(scores, 0d, (total, score) -> total + zeroifnull(exp(score - best))) AS block_odds",
    )
    odds = best_per_block.withColumn(
        "odds", F.exp(F.col("best") - F.max("best").over(by_charge))
    )
    return odds.groupBy("min_row_id").agg(
        F.expr("min(if(odds = 1, billing_cat, NULL)) AS suggested_cat"),
        F.expr("1 / sum(odds * block_odds) AS confidence"),
    )


def _build_weight_blocks(
    model: DataFrame, categories: DataFrame, offsets: range
) -> DataFrame:
    """Return each feature's training ``frequency`` and ``blocks`` of fixed-point weights (scale 1e9, for exact sums).

    Empty blocks are omitted. One remaining block is flagged ``is_counted``, so each known feature is counted once.
    """
    entries = model.select("clue", F.inline("evidence")).join(
        F.broadcast(categories.select("billing_cat", "block", "place")), "billing_cat"
    )
    weights = (
        F.expr(f"sum(if(place = {n} AND clue != '{_ANY}', bigint(1e9 * weight), 0))")
        for n in offsets
    )
    blocks = entries.groupBy("clue", "block").agg(
        F.array(*weights).alias("weights"),
        F.sum(F.expm1("weight") * _SMOOTHING).alias("frequency"),
    )
    is_counted = (F.col("clue") != _ANY) & (
        F.col("block") == F.min("block").over(Window.partitionBy("clue"))
    )
    return (
        blocks.withColumn("is_counted", is_counted)
        .groupBy("clue")
        .agg(
            F.collect_list(F.struct("block", "is_counted", "weights")).alias("blocks"),
            F.when(F.col("clue") == _ANY, math.inf)
            .otherwise(F.sum("frequency"))
            .alias("frequency"),
        )
    )


def _join_feature_weights(
    charges: DataFrame, weights: DataFrame, block_count: int
) -> DataFrame:
    """Join each charge to the weight blocks of its known features, partitioned by charge.

    Frequent features account for most occurrences and tend to have weights for every category, so they are
    broadcast-joined after the shuffle. Only rare features are joined before it and have their weights shuffled.
    """
    ranked = weights.orderBy(F.desc("frequency"), "clue").selectExpr(
        "clue", "blocks AS frequent_blocks"
    )
    frequent = F.broadcast(
        checkpoint(ranked.limit(max(1, BROADCAST_BLOCKS // block_count)))
    )
    features = charges.select(
        "min_row_id", F.array_append("clues", _ANY).alias("clues")
    )
    rare = features.select("min_row_id", F.explode("clues").alias("clue")).join(
        frequent, "clue", "left_anti"
    )
    joined = look_up_salted(
        rare, weights, ["clue"], "inner", spread_by=["min_row_id"]
    ).select("min_row_id", "blocks")

    partition_count = max(
        get_shuffle_partitions(charges.sparkSession),
        charges.count() * block_count // _SUMMED_BLOCKS_PER_TASK,
    )
    partitioned = features.unionByName(joined, allowMissingColumns=True).repartition(
        partition_count, "min_row_id"
    )
    exploded = partitioned.withColumn("clue", F.explode_outer("clues")).join(
        frequent, "clue", "left"
    )
    return exploded.select(
        "min_row_id", F.inline(F.coalesce("blocks", "frequent_blocks"))
    )


def suggest_categories(
    ledger: DataFrame, folder: str, cutoff: datetime = TRAINED_UP_TO
) -> DataFrame:
    """Train on charges loaded before ``cutoff``, save the model to ``folder``, and predict every charge's category."""
    first_lines = ledger.groupBy(*CHARGE_KEY).agg(
        F.min(F.struct("row_id", "loaded_at", "memo")).alias("first")
    )
    featurized = first_lines.select(*CHARGE_KEY, "first.*").select(
        F.col("row_id").alias("min_row_id"),
        subset(blank_to_null(F.col("billing_cat")), F.col("loaded_at"), cutoff).alias(
            "subset"
        ),
        "billing_cat",
        clues().alias("clues"),
    )
    spark = ledger.sparkSession
    charges = stage(featurized, "charge-clues")
    run_path = new_run_path(folder)
    fit(charges.filter("subset = 'train'")).write.parquet(run_path)
    suggestions = stage(predict(charges, spark.read.parquet(run_path)), "suggestions")
    scored = charges.drop("clues").join(suggestions, "min_row_id", "left")
    test_df = scored.filter("subset = 'test'")
    metrics = test_df.selectExpr(
        "count(*) AS charges", "avg(int(suggested_cat = billing_cat)) AS accuracy"
    ).first()
    publish_run(spark, run_path, metrics.asDict())
    return scored
