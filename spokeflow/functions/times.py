"""UTC time arithmetic and strict ISO-8601 parsing.

All arithmetic uses microseconds since the epoch, so the session time zone never affects window or
day boundaries.
"""

import re
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HALF_HOUR = timedelta(minutes=30)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Accepted ISO-8601 formats. Spark's cast alone would also accept '2025' or '2025-1-1 3'.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_SENSOR_TIME_PATTERN = (
    rf"\A{_DATE_PATTERN}[T ]{_TIME_PATTERN}(?:\.\d{{1,6}})?{_UTC_OFFSET_PATTERN}?\z"
)
_ZONED_TIME_PATTERN = (
    rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}(?:\.\d+)?{_UTC_OFFSET_PATTERN}\z"
)


def parse_duration(label: str) -> timedelta:
    """Parse a duration label such as ``30m``, ``5h`` or ``7d``."""
    match = re.fullmatch(r"([1-9]\d*)([mhd])", label)
    if match is None:
        raise ValueError(f"{label!r} is not a duration such as 30m, 5h or 7d")
    return int(match[1]) * {"m": MINUTE, "h": HOUR, "d": DAY}[match[2]]


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given day."""
    return datetime.combine(day, time(), timezone.utc)


def days_between(first_day: date, last_day: date) -> list[date]:
    """Return all dates from ``first_day`` to ``last_day``, inclusive."""
    return [
        first_day + offset * DAY for offset in range((last_day - first_day).days + 1)
    ]


def floor_time(dt: datetime, duration: timedelta) -> datetime:
    """Round ``dt`` down to the start of its epoch-aligned window."""
    return EPOCH + (as_utc(dt) - EPOCH) // duration * duration


def format_iso_timestamp(dt: datetime) -> str:
    """An instant as text such as ``2025-09-24T18:00:00Z``."""
    return as_utc(dt).isoformat().replace("+00:00", "Z")


def timestamp_literal(dt: datetime, offset: timedelta = timedelta()) -> Column:
    """Return a literal for ``dt`` plus an elapsed ``offset``, regardless of system time zone."""
    return F.lit(as_utc(dt) + offset)


def shift_timestamp(
    ts: Column | str, interval: timedelta, periods: Column | int = 1
) -> Column:
    """Shift ``ts`` by ``periods`` intervals of elapsed time."""
    return F.timestamp_micros(
        F.unix_micros(ts) + F.lit(interval // MICROSECOND).cast("long") * periods
    )


def window_index(
    ts: Column | str, duration: timedelta, origin: datetime = EPOCH
) -> Column:
    """Return the index of the window containing ``ts``. Window 0 starts at ``origin``."""
    window_micros = F.lit(duration // MICROSECOND)
    elapsed_micros = F.unix_micros(ts) - (as_utc(origin) - EPOCH) // MICROSECOND
    return F.call_function(
        "div", elapsed_micros - F.pmod(elapsed_micros, window_micros), window_micros
    )


def window_start(ts: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned window containing ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(duration // MICROSECOND)))


def window_end(ts: Column | str, duration: timedelta) -> Column:
    """Return the exclusive end of the epoch-aligned window containing ``ts``."""
    return shift_timestamp(window_start(ts, duration), duration)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(window_index(ts, DAY).cast("int"))


def utc_text(ts: Column | str) -> Column:
    """Format ``ts`` as ``YYYY-MM-DD hh:mm:ss+00:00``, with six-digit microseconds if nonzero."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    datetime_text = F.timestamp_add("SECOND", F.unix_seconds(ts), epoch).cast("string")
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    return F.concat(
        datetime_text, F.when(micros != 0, fraction).otherwise(""), F.lit("+00:00")
    )


def parse_sensor_time(text: Column) -> Column:
    """Parse a sensor timestamp, assuming UTC if it has no offset.

    Accepts a ``T`` or space separator and up to six fractional digits. Other formats and invalid
    timestamps yield null.
    """
    has_offset = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    text_with_offset = F.when(has_offset, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(
        text.rlike(_SENSOR_TIME_PATTERN), text_with_offset.try_cast("timestamp")
    )


def parse_zoned_time(text: Column) -> Column:
    """Parse a timestamp with a ``T`` separator and explicit offset. Other input yields null."""
    return F.when(text.rlike(_ZONED_TIME_PATTERN), text.try_cast("timestamp"))


def parse_date(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD`` date. Other input yields null."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))
