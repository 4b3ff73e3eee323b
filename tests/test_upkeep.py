from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from ledger_audit.operators.layout import add_review_columns
from ledger_audit.sources import published
from ledger_audit.upkeep.merged import CurrentReviews, ImageLookup, TotalHistory
from tests.samples import crosswalk, create_df, values


def at(day):
    return datetime(2024, 1, day, tzinfo=UTC)


def entries(spark, *rows):
    return crosswalk(spark, rows).selectExpr(
        "*", "string(NULL) AS image_3", "string(NULL) AS image_4"
    )


def test_image_lookup_merge_keeps_lowest_row_id_and_is_idempotent(spark, tmp_path):
    lookup = ImageLookup(spark, str(tmp_path))
    lookup.merge(
        entries(spark, (5, "A", "late.pdf", "late.pdf"), (6, "B", "b.pdf", None))
    )
    overlapping_df = entries(
        spark, (1, "A", None, "first.pdf"), (5, "A", "late.pdf", "late.pdf")
    )
    lookup.merge(overlapping_df)
    files_before = sorted(tmp_path.rglob("*"))
    lookup.merge(overlapping_df)
    assert sorted(tmp_path.rglob("*")) == files_before
    assert sorted(
        values(lookup.read(), "invoice_no", "image_1", "image_2", "entry_count")
    ) == [
        ("A", "0", "first.pdf", 2),
        ("B", "b.pdf", "0", 1),
    ]


def test_repeated_merges_compact_facts_without_data_loss(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(published, "MAX_PARTS", 1)
    lookup = ImageLookup(spark, str(tmp_path))
    for row_id in (3, 1, 2, 3):
        lookup.merge(entries(spark, (row_id, "A", f"{row_id}.pdf", None)))
    assert values(lookup.read(), "image_1", "entry_count") == [("1.pdf", 3)]
    assert len(published.PublishedTable(spark, f"{tmp_path}/facts").parts) == 1


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    class FailingLookup(ImageLookup):
        def derive(self, facts_df):
            return (
                super()
                .derive(facts_df)
                .withColumn("entry_count", F.raise_error("storage failed").cast("long"))
            )

    ImageLookup(spark, str(tmp_path)).merge(entries(spark, (5, "A", "a.pdf", None)))
    with pytest.raises(Exception, match="storage failed"):
        FailingLookup(spark, str(tmp_path)).merge(
            entries(spark, (1, "A", "lost.pdf", None))
        )
    lookup = ImageLookup(spark, str(tmp_path))
    assert values(lookup.read(), "image_1", "entry_count") == [("a.pdf", 1)]
    lookup.merge(entries(spark, (7, "A", "later.pdf", None)))
    assert values(lookup.read(), "image_1", "entry_count") == [("a.pdf", 2)]


def test_merge_keeps_latest_review_and_quarantines_null_invoice_numbers(
    spark, tmp_path
):
    def make_reviews(*rows):
        schema = "review_id long, invoice_no string, reviewed_at timestamp, reviewer string, notes string"
        return add_review_columns(create_df(spark, schema, rows))

    table = CurrentReviews(spark, str(tmp_path))
    table.merge(
        make_reviews(
            (2, "A", at(5), "r1", None),
            (2, "A", at(5), "r1", None),
            (3, None, at(1), "r1", "lost"),
        )
    )
    table.merge(
        make_reviews(
            (9, "A", at(1), "r2", "older"),
            (1, "A", at(5), "r2", "tie"),
            (2, "A", at(5), "r1", None),
        )
    )
    assert values(table.read(), "review_id", "notes", "version_count") == [(2, None, 3)]
    assert values(table.quarantine(), "review_id", "reason") == [
        (3, "no invoice number")
    ]


def test_total_history_handles_out_of_order_loads(spark, tmp_path):
    def make_batch(*rows):
        charges_df = create_df(
            spark, "gross_amt decimal(18,2), loaded_at timestamp", rows
        )
        return charges_df.selectExpr(
            "*",
            "'A' invoice_no",
            "'V' vendor_name",
            "'P' property",
            "string(NULL) billing_cat",
        )

    history = TotalHistory(spark, str(tmp_path))
    history.merge(make_batch((2500, at(9)), (-600, at(20))))
    history.merge(make_batch((2500, at(2)), (70, at(5)), (-70, at(5)), (None, at(1))))
    assert sorted(
        values(history.read(), "valid_from", "valid_to", "total", "material")
    ) == [
        (date(2024, 1, 1), date(2024, 1, 2), 0, False),
        (date(2024, 1, 2), date(2024, 1, 20), 2500, True),
        (date(2024, 1, 20), None, 1900, False),
    ]
