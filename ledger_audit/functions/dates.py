"""Date, month and quarter expressions. All results are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = (
    r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})? *\z"
)
_US_DATE = r"\A *([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4}) *\z"

# Sentinel month number for lines without a date. It exceeds every valid month because undated lines sort last.
UNDATED_MONTH = 10_000 * 12


def parse_invoice_date(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` or ``M/d/yyyy`` as a ``timestamp_ntz``.

    Leading and trailing spaces are ignored. Anything else returns null, including invalid dates, words, and
    bare numbers, which a plain cast would interpret as years. ``formats`` are Spark datetime patterns to try
    instead of ``M/d/yyyy``.
    """
    iso_text = F.when(text.rlike(_ISO_DATE), text)
    if not formats:
        iso_text = iso_text.when(
            text.rlike(_US_DATE), F.regexp_replace(text, _US_DATE, "$3-$1-$2")
        )
    parsed = iso_text.try_cast("timestamp_ntz")
    for pattern in map(F.lit, formats):
        matches_format = F.try_to_timestamp(F.trim(text), pattern).isNotNull()
        parsed = F.coalesce(
            parsed, F.to_timestamp_ntz(F.when(matches_format, F.trim(text)), pattern)
        )
    return parsed


def utc_clock(instant: Column | str) -> Column:
    """Convert a time-zone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def utc_day(instant: Column | str) -> Column:
    return utc_clock(instant).cast("date")


def month_number(moment: Column | str) -> Column:
    """Return the number of months since January of year 0, for integer comparison and subtraction."""
    return _periods_since_year_zero("MONTH", moment)


def quarter_number(moment: Column | str) -> Column:
    """Return the number of quarters since Q1 of year 0, for integer comparison and grouping."""
    return _periods_since_year_zero("QUARTER", moment)


def _periods_since_year_zero(unit: str, moment: Column | str) -> Column:
    """Count the ``unit`` periods since year 0.

    ``moment`` is referenced only once because, in a join key or filter, Spark reparses the date per reference.
    """
    return F.timestamp_diff(unit, F.expr("DATE '0000-01-01'"), F.to_date(moment)).cast(
        "int"
    )


def format_month(month_index: Column) -> Column:
    """Format a month number like ``2024-10``, preserving nulls."""
    return F.concat(
        _format_year(month_index, 12),
        F.lit("-"),
        F.lpad((month_index % 12 + 1).cast("string"), 2, "0"),
    )


def format_quarter(quarter_index: Column) -> Column:
    """Format a quarter number like ``2024 Q4``, preserving nulls."""
    return F.concat(
        _format_year(quarter_index, 4),
        F.lit(" Q"),
        (quarter_index % 4 + 1).cast("string"),
    )


def quarter_last_day(quarter_index: Column) -> Column:
    return F.last_day(
        F.make_date(
            (quarter_index / 4).cast("int"), quarter_index % 4 * 3 + 3, F.lit(1)
        )
    )


def _format_year(period_index: Column, periods_per_year: int) -> Column:
    year = (period_index / periods_per_year).cast("int")
    return F.when(year >= 1000, year.cast("string")).otherwise(
        F.lpad(year.cast("string"), 4, "0")
    )


def display_date(moment: Column) -> Column:
    """A timestamp without zone written like ``10/3/2024 12:00 AM``.

    ``date_format`` would pass through the session's zone and move times that fall in a daylight-saving gap.
    """
    hour = F.hour(moment)
    date_parts = F.month(moment), F.dayofmonth(moment), F.year(moment)
    time_parts = (
        (hour + 11) % 12 + 1,
        F.minute(moment),
        F.when(hour < 12, "AM").otherwise("PM"),
    )
    return F.when(
        moment.isNotNull(),
        F.format_string("%d/%d/%04d %d:%02d %s", *date_parts, *time_parts),
    )
