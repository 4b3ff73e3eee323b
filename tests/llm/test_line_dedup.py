import random
from itertools import product

import pytest

from ledger_audit.llm.line_dedup import remove_repeated_lines
from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    id_order,
    sort_rows,
    prose,
)
from tests.samples import values


def _reference_line_dedup(rows, min_lines, min_words):
    """Deduplicate by brute force: track every window of lines and remove all but its first occurrence."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: id_order(row[0])):
        lines, removed = text.split("\n") if text else [], set()
        non_blank = [
            (i, stripped)
            for i, line in enumerate(lines)
            if (stripped := line.strip(" \t\r\f\v"))
        ]
        for start, length in product(range(len(non_blank)), range(1, min_lines + 1)):
            line_numbers, window = zip(*non_blank[start : start + length])
            if len(window) < length or (
                length < min_lines
                and len(" ".join(window).encode().split()) < min_words
            ):
                continue
            if window in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id, text] = (
            doc_id,
            text and deduped_text,
            len(lines),
            len(removed),
        )
    return [results[row] for row in rows]


def test_removes_later_duplicate_runs_and_keeps_short_repeats(spark):
    cases = {
        1: ("a\nb\nc\nd\ne", "a\nb\nc\nd\ne"),
        2: ("x\n\n b\r\n\nc\nd\ne\n\ny", "x\n\n\ny"),
        3: ("a\nb\nz\nd\ne", "a\nb\nz\nd\ne"),
        4: ("p\nq\nr\n-\np\nq\nr", "p\nq\nr\n-"),
        5: ("a\nb\nz\nd\ne", ""),
    }
    actual = remove_repeated_lines(
        documents(spark, [(doc_id, before) for doc_id, (before, _) in cases.items()])
    )
    assert dict(values(actual, "doc_id", "text")) == {
        doc_id: after for doc_id, (_, after) in cases.items()
    }


def test_removes_duplicate_fifty_word_passages_regardless_of_line_count(spark):
    long, short, first_half, second_half = (
        prose(n_words, n_words).replace("\n", " ") for n_words in (50, 49, 24, 26)
    )
    cases = {
        1: (f"{first_half}\na\n{long}\nb\n{short}",) * 2,
        2: (f"c\n{long}\nd\n{short}", f"c\nd\n{short}"),
        3: (f"e\n{first_half}\n{second_half}",) * 2,
        4: (f"f\n{first_half}\n\n{second_half}\ng", "f\ng"),
        5: (f"c\n{long}\nh", "h"),
    }
    actual = remove_repeated_lines(
        documents(spark, [(doc_id, before) for doc_id, (before, _) in cases.items()])
    )
    assert dict(values(actual, "doc_id", "text")) == {
        doc_id: after for doc_id, (_, after) in cases.items()
    }


@pytest.mark.parametrize(
    ("min_lines", "min_words"), [(1, 50), (3, 50), (5, 50), (3, 2), (4, 4)]
)
def test_winnowing_finds_all_duplicate_windows(
    spark, as_if_large, min_lines, min_words
):
    rng = random.Random(min_lines)
    line_pool = [
        "menu",
        "menu",
        " menu",
        "",
        "home",
        "about",
        *(f"line {i}" for i in range(12 // min_lines)),
    ]
    rows = [
        (i, "\n".join(rng.choices(line_pool, k=rng.randrange(25)))) for i in range(80)
    ] + EDGE_CASE_ROWS
    rows.append((100, "\n".join(str(i % 9000) for i in range(20_000))))
    actual = collect_rows(
        remove_repeated_lines(documents(spark, rows), min_lines, min_words)
    )
    expected = _reference_line_dedup(rows, min_lines, min_words)
    assert sort_rows(
        values(actual, "doc_id", "text", "n_lines", "n_removed")
    ) == sort_rows(expected)
    assert_conflicting_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeated_lines(documents(spark, []))) == []
