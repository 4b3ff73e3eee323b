"""Predict which invoices include sales tax, and how much, from completed reviews.

Tax depends on both the cost category and the vendor. The model fits a baseline (level) per category and an offset
(shift) per vendor for two targets: the probability of tax and the rate when taxed. An invoice's prediction weights
these by each category and vendor's share of its amount. Baselines and offsets are shrunken means, so training takes
two aggregations, is deterministic, and scales to any number of vendors.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.models.training import (
    TRAINED_UP_TO,
    new_run_path,
    publish_run,
    subset,
)
from ledger_audit.operators.invoices import (
    dedupe_charges,
    filter_reportable,
    sum_or_zero,
)
from ledger_audit.operators.joins import broadcast_if_small, look_up, look_up_salted
from ledger_audit.operators.reviews import current_reviews
from ledger_audit.rules import STANDARD_RULES, AuditRules
from ledger_audit.schema import MONEY_SUM_TYPE
from ledger_audit.workspace import checkpoint, make_unique_path

# Candidate prior strengths, each a number of pseudo-invoices at the prior mean. Training selects one of them.
PRIOR_STRENGTHS = (1, 2, 4, 8, 16)


def compute_invoice_shares(ledger: DataFrame) -> DataFrame:
    """Return one row per invoice, category and vendor, with its ``share`` of the amount and the invoice ``total``.

    Every charge has a weight of at least one cent, so shares are defined even for invoices without amounts.
    """
    weight = F.expr("sum(abs(zeroifnull(gross_amt)) + 0.01)").cast("double")
    subtotals = checkpoint(
        dedupe_charges(ledger.filter("invoice_no IS NOT NULL"))
        .groupBy("invoice_no", "billing_cat", "vendor_name")
        .agg(sum_or_zero("gross_amt").alias("amount"), weight.alias("size"))
    )
    total = F.sum("amount").cast(MONEY_SUM_TYPE).alias("total")
    invoices = subtotals.groupBy("invoice_no").agg(total, F.sum("size").alias("whole"))
    return look_up(subtotals, invoices, ["invoice_no"]).selectExpr(
        "invoice_no", "total", "billing_cat", "vendor_name", "size / whole AS share"
    )


class TaxModel:
    """Baselines and offsets for one or more ``prior`` values, stored in the ``categories`` and ``vendors`` tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._categories = f"{folder}/categories"
        self._vendors = f"{folder}/vendors"

    def train(
        self,
        shares: DataFrame,
        priors: Sequence[int],
        rules: AuditRules = STANDARD_RULES,
    ) -> None:
        """Fit and save the model from :func:`compute_invoice_shares` rows labelled with their invoice's ``tax_sum``."""
        is_taxed = F.col("tax_sum") != 0
        clamped_rate = F.least(
            F.greatest(_tax_rate("tax_sum"), F.lit(0.0)),
            F.lit(float(rules.max_tax_rate)),
        )
        labelled = shares.withColumns(
            {"chance": is_taxed.cast("double"), "rate": F.when(is_taxed, clamped_rate)}
        )
        targets = ("chance", "rate")
        global_means = labelled.agg(
            *(F.coalesce(F.avg(name), F.lit(0.0)).alias(name) for name in targets)
        ).first()

        labelled = _explode_priors(labelled, priors)
        baselines = (
            _shrunken_mean(F.col(name), global_means[name]).alias(f"{name}_level")
            for name in targets
        )
        labelled.groupBy("prior", "billing_cat").agg(*baselines).write.parquet(
            self._categories
        )
        offsets = (
            _shrunken_mean(F.expr(f"{name} - {name}_level"), 0.0).alias(f"{name}_shift")
            for name in targets
        )
        self._with_levels(labelled).groupBy("prior", "vendor_name").agg(
            *offsets
        ).write.parquet(self._vendors)

    def apply(self, shares: DataFrame) -> DataFrame:
        """Predict ``score`` (probability of tax) and ``taxed_rate`` (rate if taxed) for each invoice and prior.

        Categories unseen in training default to a probability of 0.5 and a rate of zero.
        """

        def predict_target(name: str, default: float) -> Column:
            value = F.expr(
                f"sum(share * (coalesce({name}_level, {default}) + zeroifnull({name}_shift)))"
            )
            return F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0))

        priors = [
            prior
            for (prior,) in self._spark.read.parquet(self._categories)
            .select("prior")
            .distinct()
            .collect()
        ]
        shares = _explode_priors(shares, priors or PRIOR_STRENGTHS[:1])
        vendors = self._spark.read.parquet(self._vendors)
        joined = look_up_salted(
            self._with_levels(shares),
            vendors,
            ["prior", "vendor_name"],
            spread_by=["invoice_no"],
        )
        group_cols = shares.drop("billing_cat", "vendor_name", "share").columns
        return joined.groupBy(group_cols).agg(
            predict_target("chance", 0.5).alias("score"),
            predict_target("rate", 0.0).alias("taxed_rate"),
        )

    def _with_levels(self, shares: DataFrame) -> DataFrame:
        return look_up(
            shares,
            broadcast_if_small(self._spark.read.parquet(self._categories)),
            ["prior", "billing_cat"],
        )


def choose_prior(train_df: DataFrame, rules: AuditRules = STANDARD_RULES) -> int:
    """Select the prior strength with the lowest Brier score on a 25% holdout of the training invoices."""
    is_holdout = F.pmod(F.xxhash64("invoice_no"), F.lit(4)) == 0
    model = TaxModel(
        train_df.sparkSession, make_unique_path(train_df.sparkSession, "trial-models")
    )
    model.train(train_df.filter(~is_holdout), PRIOR_STRENGTHS, rules)
    error = F.expr("round(avg(pow(score - int(tax_sum != 0), 2)), 9) AS error")
    best = (
        model.apply(train_df.filter(is_holdout))
        .groupBy("prior")
        .agg(error)
        .orderBy("error", "prior")
        .first()
    )
    return best.prior if best else PRIOR_STRENGTHS[0]


def _explode_priors(shares: DataFrame, priors: Sequence[int]) -> DataFrame:
    return shares.withColumn("prior", F.explode(F.lit(list(priors))))


def _tax_rate(tax_col: str) -> Column:
    return F.try_divide(F.col(tax_col).cast("double"), "total")


def _shrunken_mean(value: Column, prior_mean: float) -> Column:
    weight = F.when(value.isNotNull(), F.col("share"))
    return (sum_or_zero(weight * value) + F.col("prior") * prior_mean) / (
        sum_or_zero(weight) + F.col("prior")
    )


def _train_and_apply(
    shares: DataFrame,
    reviews: DataFrame,
    folder: str,
    cutoff: datetime,
    rules: AuditRules,
) -> DataFrame:
    reviewed = look_up(shares, current_reviews(reviews, "tax_sum"), ["invoice_no"])
    split = subset(F.col("tax_sum"), F.col("reviewed_at"), cutoff)
    labelled = checkpoint(
        reviewed.withColumn("subset", split).drop("review_id", "reviewed_at")
    )
    model = TaxModel(shares.sparkSession, folder)
    train_df = labelled.filter("subset = 'train'")
    model.train(train_df, [choose_prior(train_df, rules)], rules)
    return checkpoint(model.apply(labelled))


def classify_taxed(
    ledger: DataFrame, reviews: DataFrame, folder: str, cutoff: datetime = TRAINED_UP_TO
) -> DataFrame:
    """Train on reviews from before ``cutoff``, save the model to ``folder``, and score every invoice."""
    run_path = new_run_path(folder)
    scored = _train_and_apply(
        compute_invoice_shares(ledger), reviews, run_path, cutoff, STANDARD_RULES
    )
    test_df = scored.filter("subset = 'test'").selectExpr(
        "score", "double(tax_sum != 0) AS label"
    )
    metrics = (
        test_df.selectExpr(
            "count_if(label = 1) AS taxed", "count_if(label = 0) AS untaxed"
        )
        .first()
        .asDict()
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    metrics["area_under_roc"] = (
        evaluator.evaluate(test_df) if all(metrics.values()) else None
    )
    publish_run(ledger.sparkSession, run_path, metrics)
    return scored.selectExpr("invoice_no", "subset", "tax_sum != 0 AS taxed", "score")


def estimate_tax(
    ledger: DataFrame,
    reviews: DataFrame,
    folder: str,
    cutoff: datetime = TRAINED_UP_TO,
    rules: AuditRules = STANDARD_RULES,
) -> DataFrame:
    """Estimate the tax on every reportable invoice and save the model to ``folder``.

    An invoice is either untaxed or taxed at close to a statutory rate, so an average of the two would be wrong
    for both. The estimate uses the more likely outcome instead.
    """
    run_path = new_run_path(folder)
    scored = _train_and_apply(
        filter_reportable(compute_invoice_shares(ledger), rules),
        reviews,
        run_path,
        cutoff,
        rules,
    )
    estimates = scored.selectExpr(
        "invoice_no",
        "total",
        "subset",
        "tax_sum",
        "if(score > 0.5, taxed_rate * total, 0) AS estimated_tax",
    )
    flat_rate = (
        estimates.filter("subset = 'train'").agg(F.avg(_tax_rate("tax_sum"))).first()[0]
        or 0.0
    )
    metrics = estimates.filter("subset = 'test'").agg(
        F.count("*").alias("invoices"),
        F.avg(F.abs(_tax_rate("estimated_tax") - _tax_rate("tax_sum"))).alias(
            "mean_rate_error"
        ),
        F.avg(F.abs(flat_rate - _tax_rate("tax_sum"))).alias("flat_rate_error"),
        F.sum("estimated_tax").alias("estimated_tax"),
        F.sum("tax_sum").cast("double").alias("reviewed_tax"),
    )
    publish_run(ledger.sparkSession, run_path, metrics.first().asDict())
    return estimates
