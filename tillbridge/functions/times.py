"""Timestamp helpers. All expressions are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbridge.functions.text import fullmatch

_SHOP_TIME_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_shop_time(text: Column) -> Column:
    """Parse a shop-local timestamp such as '2024-05-03T17:22:34'. Other formats and invalid dates yield null."""
    return F.when(fullmatch(text, _SHOP_TIME_PATTERN), text.try_cast("TIMESTAMP_NTZ"))


def to_utc(local_time: Column, time_zone: str) -> Column:
    """Convert a local timestamp from the given time zone to UTC."""
    return F.convert_timezone(F.lit(time_zone), F.lit("UTC"), local_time)


def utc_literal(timestamp: datetime) -> Column:
    """Return a datetime as a UTC literal column. Naive datetimes are assumed to be UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("TIMESTAMP_NTZ")


def to_instant(utc_time: Column) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to ``TIMESTAMP``, the only type that watermarks accept."""
    return F.concat(utc_time.cast("STRING"), F.lit("Z")).cast("TIMESTAMP")


def from_instant(instant: Column) -> Column:
    """Convert a ``TIMESTAMP`` to a UTC ``TIMESTAMP_NTZ``. Inverse of ``to_instant``."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), utc_literal(datetime(1970, 1, 1))
    )
