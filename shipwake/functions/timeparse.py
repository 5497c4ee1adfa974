"""Event time: the ``time_utc`` text of AIS metadata as a UTC timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# time_utc as the feed writes it: date, time, an optional fraction of 1 to 9
# digits, then the literal zone suffix " +0000 UTC".
TIME_UTC_PATTERN = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(\.(\d{1,9}))? \+0000 UTC$"


def parse_event_time(text: Column) -> Column:
    """Parse ``time_utc``; fraction digits past the sixth are cut, other text gives null.

    The instant is built with an explicit UTC offset, so the result does not
    depend on the session time zone.
    """
    base = F.regexp_extract(text, TIME_UTC_PATTERN, 1)
    frac = F.rpad(F.substring(F.regexp_extract(text, TIME_UTC_PATTERN, 3), 1, 6), 6, "0")
    stamp = F.concat(base, F.lit("."), frac, F.lit("+0000"))
    return F.when(text.rlike(TIME_UTC_PATTERN),
                  F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSZ")))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Elapsed seconds between two timestamps, as double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / 1e6
