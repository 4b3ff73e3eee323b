"""Tests for quality filtering with weak supervision. The low-quality texts are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledger_audit.llm.label_model import LabelModel
from ledger_audit.llm.quality import filter_quality, score_quality
from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    sort_rows,
    prose,
)
from tests.samples import create_df, values

CLEAN_DOCS = [(i, prose(i, 60 + 10 * i)) for i in range(60)]
LOW_QUALITY_DOCS = [
    *((100 + i, prose(-i).replace(" ", "$$$ ")) for i in range(4)),
    *(
        (110 + i, prose(-i).upper().replace(".", "").replace(" ", "!! "))
        for i in range(4)
    ),
    *((120 + i, " | ".join(re.findall(r"\w{4,}", prose(-i)))) for i in range(4)),
]


def _reference_base_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\f\v")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = sum(map((text or "").count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_base_metrics_match_reference(spark):
    numbers = [str(i) for i in range(50)]
    texts = [
        "a a a a",
        "a b c a b c x",
        "a\n\n \n \na\na\r\n<#>",
        " ".join(numbers[:49]),
        " ".join(numbers),
    ]
    texts += [" ".join([*numbers[:count], *"x" * 30]) for count in (29, 30)]
    rows = [*enumerate(texts), *LOW_QUALITY_DOCS, *EDGE_CASE_ROWS]
    actual = collect_rows(score_quality(documents(spark, rows)))
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert sort_rows(values(actual, *columns)) == sort_rows(
        (doc_id, *_reference_base_metrics(text)) for doc_id, text in rows
    )
    assert not any(row["kept"] and row["base_failed"] for row in actual)


def test_drops_low_quality_docs_but_tolerates_one_failed_rule(spark):
    unpunctuated_doc = (200, prose("poem").replace(".", ""))
    docs = documents(
        spark,
        [
            *CLEAN_DOCS,
            *CLEAN_DOCS[:2],
            *LOW_QUALITY_DOCS,
            unpunctuated_doc,
            (None, prose("unnamed")),
            (300, None),
        ],
    )
    filtered_rows = collect_rows(filter_quality(docs))
    assert sort_rows(values(filtered_rows, "doc_id")) == sort_rows(
        [*range(60), 0, 1, 200, None]
    )
    assert list(filtered_rows[0]) == docs.columns
    assert_conflicting_columns_preserved(filtered_rows)
    assert (
        score_quality(docs).filter("doc_id = 200").first().votes.whole_sentences
        is False
    )


@pytest.mark.parametrize(
    ("rows", "kept"),
    [(CLEAN_DOCS, len(CLEAN_DOCS)), (LOW_QUALITY_DOCS, 0), ([], 0)],
    ids=["clean", "junk", "empty"],
)
def test_single_class_corpus_is_entirely_kept_or_dropped(spark, rows, kept):
    assert filter_quality(documents(spark, rows)).count() == kept


def test_label_model_learns_accuracies_without_labels_and_beats_majority_vote(spark):
    rng = random.Random(1)
    accuracies = {"a": 0.97, "b": 0.9, "c": 0.62, "d": 0.6, "e": 0.58}
    true_labels = [rng.random() < 0.7 for _ in range(20_000)]
    rows = [
        (
            label,
            *(
                None if rng.random() < 0.2 else label == (rng.random() < accuracy)
                for accuracy in accuracies.values()
            ),
        )
        for label in true_labels
    ]
    votes_df = create_df(
        spark, ", ".join(f"{name} boolean" for name in ("good", *accuracies)), rows
    )
    model = LabelModel.fit(votes_df.drop("good"))
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    for rule, accuracy in accuracies.items():
        assert model.accuracies[rule] == pytest.approx((accuracy, accuracy), abs=0.05)
    n_correct = votes_df.filter(
        (model.probability(F.struct(*accuracies)) >= 0.5) == F.col("good")
    ).count()
    assert n_correct > 1.05 * sum(
        label == (votes.count(True) >= votes.count(False)) for label, *votes in rows
    )
