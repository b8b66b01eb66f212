"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MILLIS_PER_DAY = 86_400_000


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, computed from epoch microseconds."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def iso_instant_millis(ms: Column) -> Column:
    """Epoch milliseconds as ISO-8601 UTC text, e.g. ``2026-03-04T10:22:31.120Z``.

    The ``.mmm`` part is left out on a whole second, as ``java.time.Instant.toString``
    prints it. Assumes four-digit years.
    """
    day = F.floor(ms / F.lit(_MILLIS_PER_DAY))
    in_day = ms - day * F.lit(_MILLIS_PER_DAY)
    secs = F.floor(in_day / 1000)
    milli = in_day - secs * 1000
    date_text = F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd")
    clock = F.format_string("%02d:%02d:%02d", (secs / 3600).cast("int"), ((secs % 3600) / 60).cast("int"),
                            (secs % 60).cast("int"))
    frac = F.when(milli == 0, F.lit("")).otherwise(F.format_string(".%03d", milli.cast("int")))
    return F.concat(date_text, F.lit("T"), clock, frac, F.lit("Z"))
