import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledger_audit.llm.decontamination import (
    BLOCK_BYTES,
    drop_contaminated,
    find_contamination,
)
from ledger_audit.llm.wu_manber import PatternSearch
from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    sort_rows,
    prose,
)
from tests.samples import create_df, values

PASSAGE = "what is the 2nd largest moon of the ringed planet and who found it"
BENCHMARK_ITEMS = [
    (10, PASSAGE),
    (9, PASSAGE.upper()),
    (9, PASSAGE),
    (3, "Tiny item"),
    (4, "x"),
    (5, None),
    (6, "?!"),
]
BENCHMARK_ITEMS += [
    (None, "nameless words"),
    (7, "école"),
    (8, " ".join(prose("long", 70_000).split()[-15:])),
]
DOCS = [
    (1, f"{prose(1)} {PASSAGE}? {prose(2)}"),
    (2, "WHAT, is_the (2ND)\nlargest--moon of the ringed planet"),
    (3, "what is the 2nd largest moon of the ringed"),
    (
        4,
        "planet and who found it, somewhat is the 2nd largest moon of the ringed planets",
    ),
    (5, "tiny tiny item item tiny item; nameless words"),
    (6, "ÉCOLE"),
    *EDGE_CASE_ROWS,
]


def _split_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def _reference_contamination(text):
    words = _split_words(text)
    hits = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = _split_words(item_text)
        ngram_size = min(10, len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + ngram_size]) in ngrams:
                hits.update(range(i, i + ngram_size))
                item_ids.add(item_id)
    starts, ends = (
        sorted(pos + (step > 0) for pos in hits if pos + step not in hits)
        for step in (-1, 1)
    )
    spans = [{"start": start, "end": end} for start, end in zip(starts, ends)]
    return len(words), len(hits), spans, sorted(map(str, item_ids - {None}))


@pytest.fixture
def items(spark):
    return create_df(spark, "item_id long, text string", BENCHMARK_ITEMS)


@pytest.mark.parametrize(
    "block_bytes", [BLOCK_BYTES, 500], ids=["one block", "several blocks"]
)
def test_contamination_matches_brute_force_search(
    spark, items, as_if_large, block_bytes
):
    docs = documents(spark, DOCS).withColumn("N_HIT", F.lit("replaced"))
    actual = collect_rows(find_contamination(docs, items, block_bytes=block_bytes))
    expected = [(doc_id, *_reference_contamination(text)) for doc_id, text in DOCS]
    assert sort_rows(
        values(actual, "doc_id", "n_words", "n_hit", "hit_spans", "item_ids")
    ) == sort_rows(expected)
    assert expected[1] == (2, 10, 10, [{"start": 0, "end": 10}], ["10", "9"])
    assert "N_HIT" not in actual[0]
    assert_conflicting_columns_preserved(actual)


def test_drops_only_contaminated_rows_in_one_pass_without_shuffle(spark, items, capsys):
    docs = documents(spark, DOCS)
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert sort_rows(values(clean_df, "doc_id", "text")) == sort_rows(
        r for r in DOCS if not _reference_contamination(r[1])[1]
    )
    drop_contaminated(docs, items).explain()
    plan = capsys.readouterr().out
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)


def test_handles_empty_corpus_and_empty_benchmark(spark, items):
    assert find_contamination(documents(spark, []), items).isEmpty()
    assert set(
        values(find_contamination(documents(spark, DOCS), items.limit(0)), "n_hit")
    ) == {0}


@given(
    lengths=st.lists(st.integers(1, 300), max_size=12),
    size=st.integers(0, 3000),
    seed=st.integers(0, 99),
)
def test_pattern_search_matches_naive_search(lengths, size, seed):
    rng = random.Random(seed)
    text = bytes(rng.choices(b"aab\xff", k=size))
    starts = [
        rng.choice([0, 1020, max(0, size - length), rng.randint(0, size)])
        for length in lengths
    ]
    patterns = [
        text[start : start + length] or b"b" * length
        for start, length in zip(starts, lengths)
    ]
    expected = [
        (pos, i)
        for pos in range(size)
        for i, pattern in enumerate(patterns)
        if text.startswith(pattern, pos)
    ]
    assert sorted(zip(*PatternSearch(patterns).occurrences(text))) == expected


def test_pattern_search_avoids_linear_scan_of_patterns_with_shared_prefix():
    class CountingBytes(bytes):
        comparisons = 0

        def startswith(self, *args):
            self.comparisons += 1
            return super().startswith(*args)

    prefix = b"which of the following is true of item "
    patterns = [*(prefix + b"%d" % i for i in range(5000)), prefix]
    text = CountingBytes(prefix + b"4071, and " + prefix + b"x")
    actual = sorted(zip(*PatternSearch(patterns).occurrences(text)))
    assert actual == [
        (0, 4),
        (0, 40),
        (0, 407),
        (0, 4071),
        (0, 5000),
        (len(prefix) + 10, 5000),
    ]
    assert text.comparisons <= 12
