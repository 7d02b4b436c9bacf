"""Lenient typing of text cells into numbers, instants and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal with optional sign, fraction and exponent, or inf/infinity in any
# case, with outer white space allowed.
NUMBER_PATTERN = (
    r"^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|(?i:inf|infinity)))\s*$"
)

# An ISO calendar date, optionally followed by a space or 'T', HH:mm (00:00 to 23:59),
# optional :ss with a fraction, and an optional 'Z' or +-HH:mm offset.
TIMESTAMP_PATTERN = (
    r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?"
    r"(?:Z|[+-][0-9]{2}:[0-9]{2})?)?)\s*$"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: str | Column) -> Column:
    """Text to double; anything outside :data:`NUMBER_PATTERN` becomes null.

    A plain ``try_cast`` is too lenient ('98.6F' and '5d' parse, 'NaN' gives
    NaN), so only matching text is cast.
    """
    text = _col(c)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_timestamp(c: str | Column) -> Column:
    """Text to a UTC instant; text outside :data:`TIMESTAMP_PATTERN` is null.

    Values with an offset convert to UTC; naive values are read as UTC (the
    session clock).  Impossible dates such as 2024-02-30 become null.
    """
    text = _col(c)
    # the cast needs seconds before an offset; they are only put in where it fails without
    with_seconds = F.regexp_replace(text, r"^(\s*.{10}[ T][0-9]{2}:[0-9]{2})(Z|[+-])", "$1:00$2")
    return F.when(text.rlike(TIMESTAMP_PATTERN),
                  F.coalesce(text.try_cast("timestamp"), with_seconds.try_cast("timestamp")))


def written_date(text: str | Column, parsed: str | Column) -> Column:
    """The calendar date written at the start of a time text, offset ignored.

    Null when the text did not parse (``parsed`` is null).
    """
    return F.when(_col(parsed).isNotNull(), _col(text).try_cast("date"))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Signed minutes from ``start`` to ``end``, exact to the microsecond."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return micros / F.lit(60_000_000.0)


def turnaround_minutes(collected: str | Column = "collected_time",
                       completed: str | Column = "completed_time") -> Column:
    """Completion minus collection in minutes; null if either time is null."""
    return minutes_between(collected, completed)
