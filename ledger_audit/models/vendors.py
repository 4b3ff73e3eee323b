"""What vendors usually bill: segments of similar vendors, and invoices that break a vendor's habits."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ledger_audit.functions.text import has_prefix
from ledger_audit.operators.columns import with_invoice_date
from ledger_audit.operators.invoices import dedupe_charges, aggregate_charges_by_invoice
from ledger_audit.operators.joins import look_up, look_up_salted, look_up_stored
from ledger_audit.operators.running import with_global_row_number
from ledger_audit.rules import STANDARD_RULES, AuditRules
from ledger_audit.sources.published import publish_table
from ledger_audit.workspace import checkpoint

ANOMALY_FEATURES = ("amount", "timing", "wells", "categories")
# A vendor's habits are blended with the whole ledger's, as if it had this many average bills more.
_PRIOR_INVOICE_COUNT = 2


def segment_vendors(
    ledger: DataFrame, folder: str, segments: int = 10, seed: int = 1
) -> DataFrame:
    """Cluster vendors by the share of their charges in each category.

    Each segment's mean profile is stored in ``folder``; ``distance`` is how far a vendor lies from its own.
    """
    charges = dedupe_charges(
        ledger.filter("vendor_name IS NOT NULL AND billing_cat IS NOT NULL")
    )
    counts = checkpoint(charges.groupBy("vendor_name", "billing_cat").count())
    vendors = checkpoint(_cluster_profiles(counts, segments, seed))
    shares = look_up(counts, vendors, ["vendor_name"]).withColumn(
        "share", F.expr("count / charge_count")
    )
    sizes = vendors.groupBy("segment").agg(F.count("*").alias("vendor_count"))
    sums = shares.groupBy("segment", "billing_cat").agg(
        F.sum("share").alias("share_sum")
    )
    profiles = sums.join(sizes, "segment").selectExpr(
        "* EXCEPT (share_sum)", "share_sum / vendor_count AS mean_share"
    )
    means = publish_table(profiles, folder)

    # |p - m|^2 = |m|^2 + sum(p * (p - 2m)), where the sum needs only the categories that the vendor has.
    lengths = means.groupBy("segment").agg(
        F.expr("sum(mean_share * mean_share) AS mean_part")
    )
    own_parts = (
        look_up(shares, means, ["segment", "billing_cat"])
        .groupBy("vendor_name", "charge_count", "segment")
        .agg(F.expr("sum(share * (share - 2 * mean_share)) AS own_part"))
    )
    return look_up(own_parts, lengths, ["segment"]).selectExpr(
        "vendor_name",
        "charge_count",
        "segment",
        "sqrt(greatest(mean_part + own_part, 0)) AS distance",
    )


def _cluster_profiles(counts: DataFrame, segments: int, seed: int) -> DataFrame:
    """Every category has an axis. Profiles are sparse vectors, so they cost only what a vendor bills for."""
    axes = with_global_row_number(
        counts.select("billing_cat").distinct(), ["billing_cat"], "axis"
    )
    placed = look_up_stored(counts, axes, ["billing_cat"], spread_by=["vendor_name"])
    vendors = placed.groupBy("vendor_name").agg(
        F.sum("count").alias("charge_count"),
        F.sort_array(F.collect_list(F.struct("axis", "count"))).alias("entries"),
    )
    if not (size := axes.count()):
        return vendors.selectExpr("vendor_name", "charge_count", "0 AS segment")

    # No built-in function makes a sparse vector, but one can be read from its JSON form.
    sparse = F.expr(
        f"""array((0 AS type, {size} AS size, transform(entries.axis, axis -> axis - 1) AS indices,
                   transform(entries.count, charges -> charges / charge_count) AS values))"""
    )
    points = checkpoint(
        vendors.withColumn(
            "features", F.from_json(F.to_json(sparse), ArrayType(VectorUDT()))[0]
        )
    )

    # The block solver fails if there are fewer distinct profiles than segments.
    model = KMeans(
        k=segments, seed=seed, predictionCol="segment", tol=1e-3, solver="row"
    ).fit(points)
    return model.transform(points).select("vendor_name", "charge_count", "segment")


def rank_unusual_invoices(
    ledger: DataFrame, folder: str, rules: AuditRules = STANDARD_RULES
) -> DataFrame:
    """Rank each vendor's invoices by how far they depart from that vendor's other invoices.

    An invoice is measured by its size, its delay in posting, and how rarely the vendor bills its wells and
    its categories. Each ``{habit}_deviation`` counts standard deviations from the vendor's mean, learned
    without the invoice itself; ``score`` is their Euclidean length and ``reason`` names the largest. The
    vendors' habits are stored in ``folder``. Invoices that a prefix keeps out of the report are ranked too, and
    marked as ``excluded``.
    """
    bills = checkpoint(_compute_invoice_features(ledger))
    moments = [
        moment.alias(f"{habit}_{name}")
        for habit in ANOMALY_FEATURES
        for name, moment in (
            ("count", F.count(habit)),
            ("sum", F.sum(habit)),
            ("squares", F.sum(F.col(habit) ** 2)),
        )
    ]
    habits = publish_table(bills.groupBy("vendor_name").agg(*moments), folder)
    overall = bills.agg(
        *(
            F.struct(F.avg(habit), F.var_pop(habit)).alias(habit)
            for habit in ANOMALY_FEATURES
        )
    ).first()
    deviations = {
        f"{habit}_deviation": _deviation(habit, *overall[habit])
        for habit in ANOMALY_FEATURES
    }
    compared = look_up_salted(
        bills, habits, ["vendor_name"], spread_by=["invoice_no"], size="amount_count"
    )
    measured = compared.withColumns(deviations)
    largest = F.greatest(
        *(
            F.expr(f"({habit}_deviation AS size, '{habit}' AS habit)")
            for habit in ANOMALY_FEATURES
        )
    )
    score = F.sqrt(sum(F.col(name) ** 2 for name in deviations))
    verdict = score.alias("score"), largest["habit"].alias("reason")
    excluded = has_prefix(F.col("invoice_no"), rules.excluded_prefixes).alias(
        "excluded"
    )
    scored = measured.select(
        "vendor_name", "invoice_no", "total", excluded, *verdict, *deviations
    )
    return with_global_row_number(
        scored, [F.desc("score"), "vendor_name", "invoice_no"], "attention_rank"
    )


def _compute_invoice_features(ledger: DataFrame) -> DataFrame:
    bill = ["vendor_name", "invoice_no"]
    lines = with_invoice_date(ledger).filter(
        "vendor_name IS NOT NULL AND invoice_no IS NOT NULL"
    )
    charges = checkpoint(
        dedupe_charges(lines, delay=F.min(F.datediff("acct_date", "inv_ts")))
    )
    bills = aggregate_charges_by_invoice(
        charges, "vendor_name", delay=F.avg("delay")
    ).selectExpr(
        *bill, "total", "log1p(abs(total)) AS amount", "asinh(delay / 7) AS timing"
    )
    billed = charges.selectExpr(
        *bill,
        "stack(2, 'wells', property, 'categories', billing_cat) AS (habit, value)",
    )
    billed = billed.filter("value IS NOT NULL").distinct()
    choice = ["vendor_name", "habit", "value"]
    uses = checkpoint(billed.groupBy(choice).agg(F.count("*").alias("uses")))
    favourites = uses.groupBy("vendor_name", "habit").agg(
        F.max("uses").alias("most_uses")
    )
    rarities = look_up(uses, favourites, ["vendor_name", "habit"]).withColumn(
        "rarity", F.expr("ln(most_uses / uses)")
    )
    rarity = (
        look_up_salted(billed, rarities, choice, spread_by=["invoice_no"], size="uses")
        .groupBy(bill)
        .agg(
            *(
                F.avg(F.when(F.col("habit") == habit, F.col("rarity"))).alias(habit)
                for habit in ("wells", "categories")
            )
        )
    )
    return bills.join(rarity, bill, "left")


def _deviation(
    habit: str, ledger_mean: float | None, ledger_variance: float | None
) -> Column:
    """Familiar wells and categories are never a reason for attention, so those count in one direction only.

    It is cut to six decimals, so that the order in which sums were taken cannot change a rank.
    """
    value = F.col(habit)
    prior_mean = ledger_mean or 0.0
    prior_variance = ledger_variance or 1.0
    others = F.col(f"{habit}_count") - 1 + _PRIOR_INVOICE_COUNT
    mean = (F.col(f"{habit}_sum") - value + _PRIOR_INVOICE_COUNT * prior_mean) / others
    squares = (
        F.col(f"{habit}_squares")
        - value**2
        + _PRIOR_INVOICE_COUNT * (prior_variance + prior_mean**2)
    ) / others
    signed = (value - mean) / F.sqrt(F.greatest(squares - mean**2, F.lit(0.01)))
    size = signed if habit in ("wells", "categories") else F.abs(signed)
    return F.round(F.greatest(size, F.lit(0.0)), 6)
