"""Spark expressions for regex-based PII detection and match offsets."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledger_audit.llm.expressions import bind, extract_matches, running_totals


class PiiPattern(NamedTuple):
    """A regex with a cheap prefilter for texts and a validator for matches."""

    pattern: str
    may_occur: Callable[[Column], Column]
    is_valid: Callable[[Column], Column]


class PatternMatch(NamedTuple):
    """A regex match, its code point offsets, and the surrounding text up to the previous and next matches."""

    value: Column
    start: Column
    end: Column
    before: Column
    after: Column


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    luhn_sum = F.aggregate(
        F.transform(F.reverse(extract_matches(value, "[0-9]")), luhn_term),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.length(_extract_digits(value)).between(12, 19) & (luhn_sum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# The possessive quantifiers and lookbehinds do not affect what matches. They keep matching linear and prevent
# stack overflows on long runs of letters or digits.
PII_PATTERNS = {
    "email": PiiPattern(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda text: text.contains("@"),
        lambda _: F.lit(True),
    ),
    "ip": PiiPattern(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda text: text.rlike(r"[0-9]\.[0-9]"),
        _is_ip_address,
    ),
    "card": PiiPattern(
        r"[0-9](?:[ -]?[0-9])++", lambda _: F.lit(True), _is_card_number
    ),
    "phone": PiiPattern(
        r"\+[0-9][ ().0-9-]+[0-9]", lambda text: text.contains("+"), _is_phone_number
    ),
}


def transform_matches(
    text: Column, pattern: str, func: Callable[[PatternMatch], Column]
) -> Column:
    """Apply ``func`` to each leftmost match and drop nulls. Offsets are running totals of gap and match lengths."""

    def map_with_offsets(values: Column, gaps: Column) -> Column:
        def map_matches(end_offsets: Column) -> Column:
            def map_match(value: Column, i: Column) -> Column:
                return func(
                    PatternMatch(
                        value,
                        end_offsets[i] - F.length(value),
                        end_offsets[i],
                        gaps[i],
                        gaps[i + 1],
                    )
                )

            return F.array_compact(F.transform(values, map_match))

        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return bind(running_totals(lengths), map_matches)

    def map_if_nonempty(values: Column) -> Column:
        results = bind(
            F.split(text, pattern), lambda gaps: map_with_offsets(values, gaps)
        )
        return F.when(F.size(values) > 0, results).otherwise(F.array())

    return bind(extract_matches(text, pattern), map_if_nonempty)


def span(kind: str, start: Column, end: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"))


def find_base_spans(text: Column) -> Column:
    """Return ``kind``, ``start`` and ``end`` of each valid match, grouped by kind. Invalid matches are not retried."""

    def find_spans(kind: str, pii_pattern: PiiPattern) -> Column:
        spans = transform_matches(
            text,
            pii_pattern.pattern,
            lambda m: F.when(pii_pattern.is_valid(m.value), span(kind, m.start, m.end)),
        )
        return F.when(pii_pattern.may_occur(text), spans).otherwise(F.array())

    return F.concat(
        *(find_spans(kind, pii_pattern) for kind, pii_pattern in PII_PATTERNS.items())
    )


def has_base_span(value: Column) -> Column:
    match_flags = (
        F.exists(extract_matches(value, pii_pattern.pattern), pii_pattern.is_valid)
        for pii_pattern in PII_PATTERNS.values()
    )
    return F.array_contains(F.array(*match_flags), True)
