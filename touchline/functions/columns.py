"""Scalar column expressions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and needs no Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instants as the feed writes them: a date, `T`, a time with optional
# fractional seconds, and either `Z` or a numeric offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"

SECONDS_PER_DAY = 86400


def season_year(start_date: Column) -> Column:
    """The season year: the first four characters of a start date as an integer.

    Null when the text is null or its first four characters are not digits.
    """
    head = F.substring(start_date, 1, 4)
    return F.when(head.rlike(r"^[0-9]{4}$"), head.cast("bigint"))


def kickoff_instant(iso_text: Column) -> Column:
    """The instant written in ISO-8601 text that carries `Z` or an offset.

    Text without a zone designator, or otherwise unreadable, gives null, so the
    result never depends on the session time zone.
    """
    return F.when(iso_text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(iso_text))


def utc_day(instant: Column) -> Column:
    """The UTC calendar day of an instant, independent of the session time zone."""
    days = F.floor(F.unix_micros(instant) / (SECONDS_PER_DAY * 1_000_000)).cast("int")
    return F.date_from_unix_date(days)


def match_result(goals_for: Column, goals_against: Column) -> Column:
    """W, L or D from one side's view; a missing score reads as a draw."""
    return (
        F.when(goals_for > goals_against, F.lit("W"))
        .when(goals_for < goals_against, F.lit("L"))
        .otherwise(F.lit("D"))
    )


def ratio(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """numerator / denominator rounded half away from zero; null on 0 or null."""
    return F.round(F.try_divide(numerator.cast("double"), denominator), digits)


def percent(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """numerator / denominator * 100, divided first, then rounded; null on 0 or null."""
    return F.round(F.try_divide(numerator.cast("double"), denominator) * 100, digits)
