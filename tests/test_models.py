"""Tests for the ML models, which are evaluated on held-out rows."""

from collections import defaultdict
from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledger_audit import PublishedTable
from ledger_audit.models import categories, tax, vendors
from ledger_audit.models.training import (
    TRAINED_UP_TO,
    get_current_run_path,
    read_model_metrics,
)
from ledger_audit.operators import sql
from ledger_audit.sources.tables import Tables
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.samples import LEDGER_SCHEMA, create_df, values

_BEFORE_CUTOFF = "< TIMESTAMPTZ '2024-10-01 00:00:00+00'"
_SPLIT_COLUMN_SQL = f"if(tax_sum IS NULL, 'unlabelled', if(reviewed_at {_BEFORE_CUTOFF}, 'train', 'test')) AS subset"


@pytest.fixture
def tables(spark, medium_dir):
    return Tables(spark, medium_dir)


def test_tax_classifier_meets_auc_threshold(spark, tables, medium_dir, tmp_path):
    scored = tax.classify_taxed(tables.ledger, tables.reviews, str(tmp_path))
    labels_sql = f"""SELECT invoice_no, {_SPLIT_COLUMN_SQL}, tax_sum <> 0 AS taxed
                 FROM {sql.INVOICES} LEFT JOIN {sql.CURRENT_REVIEWS} USING (invoice_no)"""
    assert_same_rows(scored.drop("score"), run_sql(labels_sql, medium_dir))
    rows = pd.DataFrame(collect_rows(scored))
    assert rows.score.between(0, 1).all()
    taxed, untaxed = (
        rows.query(f"subset == 'test' and taxed == {label}").score.to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(taxed[:, None] - untaxed).mean() + 1) / 2
    assert auc >= 0.75
    assert read_model_metrics(spark, str(tmp_path))["area_under_roc"] == pytest.approx(
        auc, abs=0.01
    )


def test_tax_estimate_beats_flat_rate_baseline_without_data_leakage(
    spark, tables, medium_dir, tmp_path
):
    estimated = tax.estimate_tax(tables.ledger, tables.reviews, f"{tmp_path}/a")
    labels_sql = f"""SELECT invoice_no, total, {_SPLIT_COLUMN_SQL}, tax_sum
                 FROM {sql.REPORTABLE_INVOICES} LEFT JOIN {sql.CURRENT_REVIEWS} USING (invoice_no)"""
    assert_same_rows(estimated.drop("estimated_tax"), run_sql(labels_sql, medium_dir))
    rates_df = estimated.selectExpr(
        "subset", "tax_sum / double(total) AS rate", "estimated_tax / total AS guess"
    )
    rates_pdf = pd.DataFrame(collect_rows(rates_df))
    train = rates_pdf.query("subset == 'train'")
    test = rates_pdf.query("subset == 'test'")
    mae = (test.guess - test.rate).abs().mean()
    assert mae <= 0.75 * (train.rate.mean() - test.rate).abs().mean()
    assert read_model_metrics(spark, f"{tmp_path}/a")[
        "mean_rate_error"
    ] == pytest.approx(mae)

    is_holdout = F.col("reviewed_at") >= TRAINED_UP_TO
    corrupted = tables.reviews.withColumn(
        "tax_sum", F.when(is_holdout, 9).otherwise(F.col("tax_sum"))
    )
    reestimated = dict(
        values(
            tax.estimate_tax(tables.ledger, corrupted, f"{tmp_path}/a"),
            "invoice_no",
            "estimated_tax",
        )
    )
    assert reestimated == pytest.approx(
        dict(values(estimated, "invoice_no", "estimated_tax")), rel=1e-4
    )
    assert read_model_metrics(spark, f"{tmp_path}/a")[
        "mean_rate_error"
    ] != pytest.approx(mae)


def test_edge_case_invoices_get_zero_estimate_without_reviews(
    spark, awkward_dir, tmp_path
):
    edge_case_tables = Tables(spark, awkward_dir)
    estimated = tax.estimate_tax(
        edge_case_tables.ledger, edge_case_tables.reviews.limit(0), str(tmp_path)
    )
    assert set(values(estimated, "estimated_tax")) == {0}


def test_category_suggestions_meet_accuracy_threshold(
    spark, tables, medium_dir, tmp_path
):
    suggested = categories.suggest_categories(tables.ledger, str(tmp_path))
    charges_sql = f"""SELECT min(row_id) AS min_row_id,
                         if(billing_cat IS NULL, 'unlabelled',
                            if(arg_min(loaded_at, row_id) {_BEFORE_CUTOFF}, 'train', 'test')) AS subset, billing_cat
                  FROM ledger_lines GROUP BY {sql.CHARGE_KEY}"""
    assert_same_rows(
        suggested.drop("suggested_cat", "confidence"), run_sql(charges_sql, medium_dir)
    )
    rows = pd.DataFrame(collect_rows(suggested))
    assert rows.confidence.between(0, 1).all()
    assert set(rows.suggested_cat) <= set(rows.query("subset == 'train'").billing_cat)
    accuracy = (
        rows.query("subset == 'test'").eval("suggested_cat == billing_cat").mean()
    )
    assert accuracy >= 0.75
    assert read_model_metrics(spark, str(tmp_path))["accuracy"] == pytest.approx(
        accuracy
    )


def test_suggestions_are_null_without_training_data(spark, awkward_dir, tmp_path):
    holdout_df = Tables(spark, awkward_dir).ledger.where(
        F.col("loaded_at") >= TRAINED_UP_TO
    )
    suggested = categories.suggest_categories(holdout_df, str(tmp_path))
    assert set(values(suggested, "suggested_cat", "confidence")) == {(None, None)}


def _make_categorised_lines(spark, pairs):
    loaded_at = datetime(2024, 1, 1, tzinfo=UTC)
    rows = [
        (n, vendor, str(n), "P", category, 5, None, None, loaded_at)
        for n, (vendor, category) in enumerate(pairs)
    ]
    return create_df(spark, f"{LEDGER_SCHEMA}, memo string, loaded_at timestamp", rows)


def test_rare_vendor_feature_determines_suggestion_and_retraining_overwrites_model(
    spark, tmp_path
):
    common_pairs = [(f"V{i % 200}", ("Fuel", "Rig")[i % 2]) for i in range(600)]
    for category in ("Fuel", "Rig"):
        ledger = _make_categorised_lines(
            spark, [*common_pairs, ("Rare", category), ("Rare", None)]
        )
        suggested = categories.suggest_categories(ledger, str(tmp_path))
        assert values(suggested.where("subset = 'unlabelled'"), "suggested_cat") == [
            category
        ]
    saved_weights = spark.read.parquet(
        get_current_run_path(spark, str(tmp_path))
    ).where("clue = '@vendor:Rare'")
    assert saved_weights.first().evidence[0].billing_cat == "Rig"


@pytest.mark.parametrize(("per_block", "broadcast"), [(32, 1000), (32, 3), (2, 9)])
def test_scores_match_naive_bayes_across_block_sizes_and_broadcast_limits(
    spark, monkeypatch, per_block, broadcast
):
    monkeypatch.setattr(categories, "CATEGORIES_PER_BLOCK", per_block)
    monkeypatch.setattr(categories, "BROADCAST_BLOCKS", broadcast)
    training = [
        (n, f"C{n % 5}", [f"a{n % 7}", f"b{n % 10}", f"c{n // 3}"]) for n in range(42)
    ]
    rows = [
        *training,
        (42, None, ["unseen"]),
        (43, None, ["b4", "b0", "unseen"]),
        (44, None, []),
    ]
    charges = create_df(
        spark, "min_row_id long, billing_cat string, clues array<string>", rows
    )
    predictions = collect_rows(
        categories.predict(charges, categories.fit(charges.dropna())).orderBy(
            "min_row_id"
        )
    )

    labelled = pd.DataFrame(training, columns=["id", "category", "clue"])
    counts = (
        labelled.explode("clue")
        .groupby(["clue", "category"])
        .size()
        .unstack(fill_value=0)
        + 0.1
    )
    for row, (_, _, features) in zip(predictions, rows, strict=True):
        scores = (
            labelled.groupby("category").size()
            * (counts / counts.sum()).filter(features, axis=0).prod()
        )
        posteriors = (scores / scores.sum()).round(9)
        assert (row["suggested_cat"], row["confidence"]) == (
            posteriors.idxmax(),
            pytest.approx(posteriors.max()),
        )


def test_frequent_feature_weights_are_broadcast_joined_after_last_shuffle(
    spark, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    charges = spark.range(50).selectExpr(
        "id AS min_row_id", "string(id % 5) AS billing_cat", "array('pump') AS clues"
    )
    categories.predict(charges, categories.fit(charges)).explain()
    post_shuffle_plan = capsys.readouterr().out.partition(
        "Exchange hashpartitioning(min_row_id"
    )[0]
    assert "BroadcastHashJoin [clue" in post_shuffle_plan


def test_vendors_differing_only_in_rare_categories_get_distinct_segments(
    spark, tmp_path
):
    general_pairs = [("General", f"C{i % 98}") for i in range(400)]
    ledger = _make_categorised_lines(
        spark, [*general_pairs, ("A", "rare"), ("A too", "rare"), ("B", "rarer")]
    )
    segments = dict(
        values(vendors.segment_vendors(ledger, str(tmp_path)), "vendor_name", "segment")
    )
    assert segments["A"] == segments["A too"] and len(set(segments.values())) == 3


def test_segments_have_low_inertia_and_exact_centroid_distances(
    spark, tables, medium_dir, tmp_path
):
    segmented = vendors.segment_vendors(tables.ledger, str(tmp_path))
    actual = pd.DataFrame(collect_rows(segmented)).set_index("vendor_name").sort_index()
    charges = pd.DataFrame(
        run_sql(f"SELECT DISTINCT {sql.CHARGE_KEY} FROM ledger_lines", medium_dir)
    )
    counts = pd.crosstab(charges.vendor_name, charges.billing_cat)
    profiles = counts.div(counts.sum(axis=1), axis=0)
    squared_distances = (
        (profiles - profiles.groupby(actual.segment).transform("mean")) ** 2
    ).sum(axis=1)

    assert actual.charge_count.to_dict() == counts.sum(axis=1).to_dict()
    assert actual.segment.between(0, 9).all()
    assert np.allclose(actual.distance, np.sqrt(squared_distances), rtol=0, atol=1e-6)
    assert (
        squared_distances.sum()
        <= 0.6 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )
    segments_by_profile = defaultdict(set)
    for name, *profile in profiles.itertuples():
        segments_by_profile[tuple(profile)].add(actual.segment[name])
    assert all(len(segments) == 1 for segments in segments_by_profile.values())
    centroids = pd.DataFrame(collect_rows(PublishedTable(spark, str(tmp_path)).read()))
    assert np.allclose(centroids.groupby("segment").mean_share.sum(), 1)


def test_injected_anomalies_rank_first_with_expected_reason(spark, tmp_path):
    def make_invoice(
        vendor,
        invoice_no,
        amount,
        well="W1",
        category="Fuel",
        posted_at=datetime(2024, 1, 20),
    ):
        return vendor, invoice_no, well, category, amount, "2024-01-10", posted_at

    invoices = [make_invoice("Small", f"S{i}", 100 + i) for i in range(40)]
    invoices += [
        make_invoice("Large", f"L{i}", 90_000 + 500 * i, "W2", "Rig") for i in range(40)
    ]
    invoices += [
        make_invoice("Small", "amount", 90_000),
        make_invoice("Small", "wells", 110, well="W2"),
        make_invoice("Small", "categories", 110, category="Rig"),
        make_invoice("Small", "timing", 110, posted_at=datetime(2025, 1, 20)),
        make_invoice("Small", "S-sparse", 120, None, None, None),
        make_invoice("Small", "PERM-7", 120),
    ]
    lines = create_df(
        spark,
        f"{LEDGER_SCHEMA}, acct_date timestamp_ntz",
        [(n, *line) for n, line in enumerate(invoices * 2)],
    )
    ranked = collect_rows(vendors.rank_unusual_invoices(lines, str(tmp_path)))
    assert values(ranked, "attention_rank") == list(range(1, len(invoices) + 1))
    assert set(values(ranked[:4], "invoice_no", "reason")) == {
        (feature, feature) for feature in vendors.ANOMALY_FEATURES
    }
    assert [row["invoice_no"] for row in ranked if row["excluded"]] == ["PERM-7"]
