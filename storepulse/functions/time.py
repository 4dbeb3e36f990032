"""Calendar helpers that do not depend on the session time zone.

Dates and hours are computed from epoch values with integer arithmetic on
the JVM, so results are the same whatever ``spark.sql.session.timeZone``
the cluster runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
MILLIS_PER_DAY = 86_400_000
MILLIS_PER_HOUR = 3_600_000
# Epoch milliseconds of the years 1 to 9999, which Spark's dates and timestamps cover.
FIRST_MILLIS, LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999


def _local_millis(epoch_ms: Column, zone: str) -> Column:
    """Epoch milliseconds shifted to the wall clock of ``zone``."""
    if zone.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return epoch_ms
    shifted = F.from_utc_timestamp(F.timestamp_millis(epoch_ms), F.lit(zone))
    return F.floor(F.unix_micros(shifted) / 1000).cast("bigint")


def epoch_millis_date(epoch_ms: Column, zone: str = "UTC") -> Column:
    """The calendar date of an epoch-millisecond instant in ``zone``."""
    days = F.floor(_local_millis(epoch_ms, zone) / MILLIS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def epoch_millis_hour(epoch_ms: Column, zone: str = "UTC") -> Column:
    """The two-digit hour ('00' to '23') of an epoch-millisecond instant in ``zone``."""
    local = _local_millis(epoch_ms, zone)
    hour = F.pmod(local, F.lit(MILLIS_PER_DAY)) / MILLIS_PER_HOUR
    return F.lpad(F.floor(hour).cast("string"), 2, "0")


def timestamp_millis_utc(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP, truncated toward the past."""
    return F.floor(F.unix_micros(ts) / 1000).cast("bigint")


def timestamp_date_utc(ts: Column) -> Column:
    """The UTC calendar date of a TIMESTAMP instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def interval_start(ts: Column, seconds: int) -> Column:
    """Start of the ``seconds``-long interval, aligned to the epoch, holding ``ts``."""
    width = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / width) * width)


# Shop-local create times: 'yyyy-MM-dd H:mm:ss' with a one- or two-digit hour.
# "\z" is the very end of the text; "$" would also match before a final line break.
_LOCAL_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})\z"


def local_time_parts(text: Column) -> tuple[Column, Column]:
    """(date, two-digit hour) of a 'yyyy-MM-dd H:mm:ss' text, read as written.

    Both are null unless the text is a real calendar date followed by a real
    time of day; a date alone, a missing time part or '25:00:00' fail.
    """
    matched = text.rlike(_LOCAL_TIME)
    day = F.try_to_date(F.regexp_extract(text, _LOCAL_TIME, 1), "yyyy-MM-dd")
    hour = F.regexp_extract(text, _LOCAL_TIME, 2).try_cast("int")
    minute = F.regexp_extract(text, _LOCAL_TIME, 3).try_cast("int")
    second = F.regexp_extract(text, _LOCAL_TIME, 4).try_cast("int")
    ok = matched & day.isNotNull() & (hour <= 23) & (minute <= 59) & (second <= 59)
    return (F.when(ok, day),
            F.when(ok, F.lpad(hour.cast("string"), 2, "0")))
