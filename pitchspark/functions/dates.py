"""Date helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Regular-season window, inclusive: (month, day) of the first and last day.
SEASON_START = (3, 20)
SEASON_END = (10, 5)

MICROS_PER_DAY = 86_400_000_000

# The only way a game date may be written; Spark's own cast takes more forms.
DATE_FORM = r"^\d{4}-\d{2}-\d{2}$"


def parse_game_date(c: Column, dtype: T.DataType) -> Column:
    """The game date as a date; text that is not a date written YYYY-MM-DD fails the job.

    Uses Spark's built-in text-to-date cast (a hand-written parser, far
    cheaper than a pattern formatter).  The failure is explicit rather than
    left to ANSI mode, so it holds under any session setting; a null stays
    null.
    """
    if isinstance(dtype, T.DateType):
        return c
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(c)
    failure = F.when(
        c.isNotNull(), F.raise_error(F.concat(F.lit("game_date is not a date: "), c))
    ).cast("date")
    return F.coalesce(F.when(c.rlike(DATE_FORM), c.try_cast("date")), failure)


def in_season_window(d: Column, start=SEASON_START, end=SEASON_END) -> Column:
    """True when date ``d`` lies in the window of its own year, ends inclusive."""
    md = F.month(d) * 100 + F.dayofmonth(d)
    return md.between(start[0] * 100 + start[1], end[0] * 100 + end[1])


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_midnight_micros(d: Column) -> Column:
    """Microseconds since the epoch at midnight UTC starting date ``d``."""
    return F.unix_date(d).cast("long") * MICROS_PER_DAY
