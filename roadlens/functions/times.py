"""Time parsing and formatting on zone-less wall-clock times.

All times are ``timestamp_ntz``: the hour a clock showed is the hour stored,
so a spring clock-change hour never moves. Formatting goes through
``cast(string)``, which, unlike ``date_format``, never consults the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly "yyyy-MM-dd HH:mm:ss"; \A and \z anchor the whole text, so a
# trailing newline or a leading space fails.
EVENT_TIME_SHAPE = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# ISO 8601 as sidecars write it: a 'T' separator, optionally '.' and 1-6 digits.
ISO_TIME_SHAPE = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """Violation-log time text to ``timestamp_ntz``; anything that is not
    exactly ``yyyy-MM-dd HH:mm:ss`` on a real calendar date becomes null."""
    t = _col(text)
    return F.when(t.rlike(EVENT_TIME_SHAPE), t.try_cast("timestamp_ntz"))


def parse_iso_time(text: Column | str) -> Column:
    """Sidecar ISO 8601 time (microseconds kept) to ``timestamp_ntz``; other
    shapes (compact, with an offset or 'Z', a bare year, day-first) give null."""
    t = _col(text)
    return F.when(t.rlike(ISO_TIME_SHAPE), t.try_cast("timestamp_ntz"))


def seconds_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss``: the fraction is cut off, not rounded."""
    return F.substring(_col(ts).cast("string"), 1, 19)


def micros_of_second(ts: Column | str) -> Column:
    """The sub-second part of a time, in whole microseconds (0-999999)."""
    return (F.date_part(F.lit("SECOND"), _col(ts)) * 1000000).cast("long") % 1000000


def iso_text(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss``, plus '.' and six digits when the fraction is
    not zero (the shape of an ISO time with microseconds)."""
    base = F.regexp_replace(seconds_text(ts), " ", "T")
    micros = micros_of_second(ts)
    return F.when(
        micros == 0, base
    ).otherwise(F.concat(base, F.lit("."), F.lpad(micros.cast("string"), 6, "0")))


def add_seconds(ts: Column | str, seconds: Column) -> Column:
    """``ts`` plus a fractional number of seconds, to the nearest microsecond."""
    micros = F.round(seconds * 1000000).cast("long")
    return F.timestamp_add("MICROSECOND", micros, _col(ts))


def default_capture_time(ts: Column | str, now=None) -> Column:
    """A detection's capture time, or ``now`` when it has none. Pass the
    run's logical time as ``now`` so reruns repeat; without it the current
    UTC time (to the second) is used."""
    import datetime as dt

    if now is None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    return F.coalesce(_col(ts), ntz_literal(now))


def wall_clock_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 on the wall clock, with no time
    zone: days from the date part plus the time of day. Differences of these
    are exact wall-clock differences, even across clock-change hours, which
    ``timestamp_diff`` would pass through the session zone."""
    t = _col(ts)
    day = F.unix_date(F.to_date(t)).cast("long")
    time_of_day = (
        F.hour(t).cast("long") * 3600000000
        + F.minute(t).cast("long") * 60000000
        + (F.date_part(F.lit("SECOND"), t) * 1000000).cast("long")
    )
    return day * 86400000000 + time_of_day


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal for a naive ``datetime``, built from its
    text so that neither the driver's nor the session's time zone moves it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
