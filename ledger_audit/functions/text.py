"""Predicates and parsers for manually entered text. Whitespace means any Unicode whitespace."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledger_audit.schema import MONEY_TYPE, PLACEHOLDER

_WHITESPACE = r"\p{IsWhite_Space}"


def is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or only whitespace. Returns null for null input."""
    return is_full_match(text, f"{_WHITESPACE}*")


def is_padded(text: Column) -> Column:
    """Check whether the text is non-blank and has leading or trailing whitespace."""
    return text.rlike(rf"\A{_WHITESPACE}|{_WHITESPACE}\z") & ~is_blank(text)


def blank_to_null(text: Column) -> Column:
    return F.when(~is_blank(text), text)


def prefix_pattern(prefixes: Sequence[str]) -> str:
    """Build a case-insensitive regex whose first group captures one of the prefixes at the start of the text."""
    return rf"\A((?iu:{'|'.join(map(re.escape, prefixes)) or '(?!)'}))"


def has_prefix(value: Column, prefixes: Sequence[str]) -> Column:
    """Check whether the untrimmed value starts with one of the prefixes, ignoring case. Never returns null."""
    return F.coalesce(
        value.cast("string").rlike(prefix_pattern(prefixes)), F.lit(False)
    )


def parse_number(text: Column, data_type: str) -> Column:
    """Parse a number like ``-123.45``, returning null if it is malformed or overflows the type."""
    return F.when(is_full_match(text, r"-?[0-9]+(?:\.[0-9]+)?"), text).try_cast(
        data_type
    )


def parse_money(text: Column) -> Column:
    """Parse an amount like ``1234.5``, ``$1,234.50``, ``-$5`` or ``($5.00)``. Anything else returns null."""
    number_pattern = (
        r"(?:(?:[0-9]{1,3}(?:,[0-9]{3})++|[0-9]++)(?:\.[0-9]*+)?|\.[0-9]++)"
    )
    is_valid = is_full_match(
        text, rf" *(?:(?:-?\$?|\$-) *{number_pattern}|\$?\(\$? *{number_pattern}\)) *"
    )
    return F.when(is_valid, F.translate(text, "()$, ", "-")).try_cast(MONEY_TYPE)


def image_slot(image: Column) -> Column:
    """Return the untrimmed image name for display in a report, or the placeholder if it is null or blank."""
    return F.coalesce(blank_to_null(image), F.lit(PLACEHOLDER))


def normalize_image_slots(images: Sequence[Column], num_slots: int = 4) -> list[Column]:
    """Pad or truncate to ``num_slots`` columns ``image_1``, ``image_2``, ... Empty slots keep their position."""
    slot_cols = [image_slot(image.cast("string")) for image in images[:num_slots]]
    slot_cols += [F.lit(PLACEHOLDER)] * (num_slots - len(slot_cols))
    return [
        image.alias(f"image_{slot}") for slot, image in enumerate(slot_cols, start=1)
    ]


def names_image(image: Column) -> Column:
    """Check whether a slot contains a file name. Never returns null.

    Null, blank, exactly ``0``, and ``nan`` with optional surrounding whitespace all count as missing.
    """
    is_missing = is_full_match(
        image, f"{PLACEHOLDER}|{_WHITESPACE}*+(?:nan{_WHITESPACE}*)?"
    )
    return is_missing.eqNullSafe(False)
