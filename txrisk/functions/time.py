"""UTC time parsing and calendar parts, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 text the engine accepts: date, 'T' or one space, time, optional
# fraction, optional 'Z' or +-HH:MM offset. Anything else does not parse.
ISO_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)
OFFSET_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})$"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def parse_iso_utc(text: Column) -> Column:
    """Timestamp of ISO-8601 ``text``; text without an offset is UTC.

    Text of any other shape, or naming an impossible date or time, gives null.
    """
    zoned = F.when(text.rlike(OFFSET_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), zoned.try_cast("timestamp"))


def micros(ts: Column) -> Column:
    """Microseconds since the epoch of a timestamp."""
    return F.unix_micros(ts)


def utc_hour(ts: Column) -> Column:
    """Hour of day 0..23 in UTC."""
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date in UTC."""
    us = F.unix_micros(ts)
    days = (us - F.pmod(us, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY
    return F.date_from_unix_date(days.cast("int"))


def iso_utc_text(ts: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS+00:00', with '.ffffff' only when the fraction is not zero."""
    us = F.unix_micros(ts)
    frac = F.pmod(us, F.lit(MICROS_PER_SECOND))
    seconds = ((us - frac) / MICROS_PER_SECOND).cast("long")
    base = F.from_unixtime(seconds, "yyyy-MM-dd'T'HH:mm:ss")
    fraction = F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(ts.isNotNull(), F.concat(base, fraction, F.lit("+00:00")))
