"""Time parsing and formatting that never depends on the session time zone.

Wire times are zone-less ISO text read as UTC. Days, hours and weeks are
UTC calendar buckets. Formatting renders the UTC wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted wire form: date, 'T', time, an optional fraction of one to six
# digits and an optional trailing 'Z'.
ISO_WIRE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?\z"

# Parcel messages carry times cut to milliseconds with a 'Z' suffix.
PARCEL_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

# Order messages carry zone-less times with six fraction digits.
ORDER_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def parse_wire_time(text: Column) -> Column:
    """Timestamp of a wire time string, or null when the text is not in the
    accepted form or names no real instant (2024-02-30, 24:00:00)."""
    utc_text = F.when(text.endswith("Z"), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_WIRE_PATTERN), utc_text.try_cast("timestamp"))


def utc_wall(ts: Column) -> Column:
    """The UTC wall-clock reading of an instant, as a zone-less timestamp.

    Taken from microseconds since 1970, so that the hour that a session's time
    zone repeats in autumn stays unambiguous."""
    seconds = (F.unix_micros(ts.cast("timestamp")).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def utc_date(ts: Column) -> Column:
    return F.to_date(utc_wall(ts))


def utc_hour(ts: Column) -> Column:
    return F.hour(utc_wall(ts))


def utc_week_start(ts: Column) -> Column:
    """Monday of the UTC week holding the instant."""
    return F.to_date(F.date_trunc("week", utc_wall(ts)))


def format_utc(ts: Column, pattern: str) -> Column:
    return F.date_format(utc_wall(ts), pattern)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1_000_000.0)
