"""Parsing of observer-typed local times and half-hour grid arithmetic.

Times are wall-clock texts without a zone. They are parsed straight into
``TIMESTAMP_NTZ`` from their digits, so the session time zone and its
daylight-saving gaps never shift a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts: d/M/yyyy H:mm, d/M/yyyy H:mm:ss (day first, one or two
# digits for day, month and hour) and yyyy-MM-dd HH:mm:ss.
DAY_FIRST_PATTERN = r"^\s*(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):([0-5]\d)(:[0-5]\d)?\s*$"
ISO_PATTERN = r"^\s*(\d{4})-(\d{2})-(\d{2}) (\d{2}):([0-5]\d):([0-5]\d)\s*$"


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def parse_local_time(col: Column | str) -> Column:
    """Parse a day-first or ISO local time text; anything else is null.

    A day-first text is rewritten to canonical ``yyyy-M-d H:mm[:ss]`` form
    by one regex replacement (the optional seconds group carries its own
    colon, so an absent group adds nothing); an ISO text is cast as it is,
    the cast trimming surrounding white space. The cast to
    ``TIMESTAMP_NTZ`` rejects times that name no real calendar moment (31
    February, hour 25). Each value costs at most two regex evaluations.
    Null stays null.
    """
    text = F.col(col) if isinstance(col, str) else col
    dmy = F.regexp_replace(text, DAY_FIRST_PATTERN, "$3-$2-$1 $4:$5$6")
    return (
        F.when(text.rlike(DAY_FIRST_PATTERN), dmy.try_cast("timestamp_ntz"))
        .when(text.rlike(ISO_PATTERN), text.try_cast("timestamp_ntz"))
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a ``TIMESTAMP_NTZ``."""
    return F.timestamp_diff("MICROSECOND", _epoch(), ts)


def from_epoch_micros(micros: Column) -> Column:
    """The ``TIMESTAMP_NTZ`` that many microseconds after 1970-01-01."""
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, as a double."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def time_floor(ts: Column, minutes: int = 30) -> Column:
    """Floor a ``TIMESTAMP_NTZ`` to a grid of ``minutes``; null stays null."""
    width = minutes * 60 * 1_000_000
    micros = epoch_micros(ts)
    return from_epoch_micros(micros - F.pmod(micros, F.lit(width)))


def evening_of(ts: Column) -> Column:
    """The date on which the night of ``ts`` began: before noon it is the day before."""
    return F.when(F.hour(ts) < 12, F.date_sub(F.to_date(ts), 1)).otherwise(F.to_date(ts))


def shift_minutes(ts: Column, minutes: int) -> Column:
    """Add ``minutes`` (may be negative) to a timestamp."""
    return F.timestamp_add("MINUTE", F.lit(minutes), ts)
