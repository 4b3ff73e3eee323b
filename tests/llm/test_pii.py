"""Tests for PII detection and redaction. All addresses, numbers and identifiers are synthetic."""

import random
import re

import pytest

from ledger_audit.llm import pii
from ledger_audit.llm.pii import find_personal_data, redact_personal_data
from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    sort_rows,
    prose,
)
from tests.samples import values


def _extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _is_card_number(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(_extract_digits(value)[::-1])
    )
    return 12 <= len(_extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    *"  ..--@+()_\n😀é0a",
    "a@b.c",
    "x.y",
    "255",
    "256",
    "1.2.3",
    "0" * 12,
    "9" * 21,
    "+1 (555) 555-0100",
]
FRAGMENTS += ["4111 1111 1111 1111", "10.0.0.1"]


def _reference_spans(text):
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_DETECTORS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [
        {"kind": kind, "start": start, "end": end}
        for start, _, kind, end in sorted(matches)
    ]


def test_base_spans_match_reference_detectors(spark):
    rng = random.Random(1)
    rows = [(i, "".join(rng.choices(FRAGMENTS, k=30))) for i in range(1500)]
    rows += [*EDGE_CASE_ROWS, (2000, "é a@b.c 10.0.0.1," * 3000)]
    actual = values(find_personal_data(documents(spark, rows)), "doc_id", "spans")
    base_spans = [
        (doc_id, [span for span in spans if span["kind"] in REFERENCE_DETECTORS])
        for doc_id, spans in actual
    ]
    assert sort_rows(base_spans) == sort_rows(
        (doc_id, _reference_spans(text)) for doc_id, text in rows
    )
    assert {span["kind"] for _, spans in base_spans for span in spans} == set(
        REFERENCE_DETECTORS
    )


def test_long_inputs_avoid_catastrophic_backtracking_and_stack_overflow(spark):
    texts = ["a" * 300_000 + " @ 1.1", "1" * 300_000 + " 1.1", "1 " * 150_000]
    texts += ["+1" + "(" * 300_000, "a@" + "b." * 99_999]
    actual = dict(
        values(
            find_personal_data(documents(spark, enumerate(texts))), "doc_id", "spans"
        )
    )
    assert actual == dict.fromkeys(range(4), []) | {
        4: [{"kind": "email", "start": 0, "end": 199_999}]
    }


@pytest.mark.parametrize("broadcast", [True, False])
def test_bootstrapped_patterns_detect_unknown_identifier_formats(
    spark, request, monkeypatch, broadcast
):
    if not broadcast:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(pii, "BROADCAST_PHRASES", -1)
    usernames = [f"night_owl{i}" for i in range(6)]
    sentences = [f"Write to user{i}@example.com" for i in range(20)]
    sentences += [f"write to {username}" for username in usernames]
    # This pattern has no seed matches. It is accepted only after "write to" has identified the usernames.
    sentences += [f"Login: {username}" for username in (*usernames, "ZX-48213")]
    sentences += ["ZX-48213 was seen again"]
    # Duplicates of one seed add no support, and phrases that mostly precede ordinary words are not learned as patterns.
    sentences += [*["sent by user1@example.com"] * 9, "sent by flight-2041"]
    sentences += [
        *(f"next to 10.0.0.{i}" for i in range(9)),
        "next to room-1234",
        *["next to me"] * 20,
    ]
    texts = [f"{prose(i, 12)} {sentence}" for i, sentence in enumerate(sentences)]

    actual = values(
        find_personal_data(documents(spark, enumerate(texts))), "doc_id", "spans"
    )
    matches = [
        (span["kind"], texts[doc_id][span["start"] : span["end"]])
        for doc_id, spans in actual
        for span in spans
    ]
    assert sorted(value for kind, value in matches if kind == "identifier") == sorted(
        [*usernames, "ZX-48213"] * 2
    )


def test_scoring_continues_after_iteration_with_no_new_identifiers(spark):
    usernames = [f"night_owl{i}" for i in range(4)]
    # The usernames score 0.55, 0.74 and 0.82 in successive iterations. Only the last raises "login:" above 0.5.
    texts = [
        f"write to {name}"
        for name in (*usernames, *(f"user{i}@example.com" for i in range(6)))
    ]
    texts += [f"login: {name}" for name in (*usernames, "ZX-48213")]
    actual = find_personal_data(
        documents(spark, enumerate(texts)), pii.BootstrapConfig(tolerance=0.05)
    )
    assert dict(values(actual, "doc_id", "spans"))[len(texts) - 1] == [
        {"kind": "identifier", "start": 7, "end": 15}
    ]


def test_redaction_masks_overlapping_and_adjacent_spans(spark):
    cases = {
        "😀 a@b.c, from 10.0.0.1.": "😀 [EMAIL], from [IP].",
        "root@10.0.0.1 +1 555 555 0100+1 555 555 0101": "[EMAIL] [PHONE][PHONE]",
        "4111-1111-1111-1111 but not 4111-1111-1111-1112": "[CARD] but not 4111-1111-1111-1112",
        "": "",
        None: None,
    }
    actual = collect_rows(
        redact_personal_data(documents(spark, enumerate(cases))).orderBy("doc_id")
    )
    assert values(actual, "text") == list(cases.values())
    assert_conflicting_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_personal_data(documents(spark, []))) == []
