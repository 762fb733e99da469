"""Date and timestamp helpers.

Results are independent of the session time zone. Column expressions return null for malformed input instead of raising.
"""

import re
from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    hour,
    lit,
    make_dt_interval,
    regexp_extract,
    substring_index,
    translate,
    when,
)

# Anchor with `\z` because `$` also matches before a trailing newline.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)"
    r"(?:Z|([+-](?:[01][0-9]|2[0-3]):[0-5][0-9]))?\z"
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def parse_day(text: str) -> date:
    """Parse a strict yyyy-MM-dd date, raising ValueError for any other input."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"expected a date as yyyy-MM-dd, got {text!r}")
    return date.fromisoformat(text)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal in UTC. Naive datetimes are assumed to be UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def parse_strict_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd string, returning null unless it is a valid date in the years 1 to 9999."""
    return when(
        text.rlike(DATE_PATTERN) & ~text.startswith("0000"), text.try_cast("date")
    )


def iso_to_utc(text: Column) -> Column:
    """Parse yyyy-MM-ddTHH:mm:ss with optional fractional seconds and offset into UTC. No offset means UTC."""
    local_timestamp = regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )
    offset = regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 2)
    return local_timestamp - when(offset == "", "00:00").otherwise(offset).cast(
        "interval hour to minute"
    )


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a UTC timestamp as an ISO 8601 string."""
    return concat(translate(timestamp.cast("string"), " ", "T"), lit("+00:00"))


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss, truncating fractional seconds."""
    return substring_index(timestamp.cast("string"), ".", 1)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def is_on_day(timestamp: Column, day: date) -> Column:
    """Return whether `timestamp` falls on the given UTC day. Uses a range filter to allow predicate pushdown."""
    return timestamp.between(
        timestamp_literal(datetime.combine(day, time.min)),
        timestamp_literal(datetime.combine(day, time.max)),
    )


def descending_time_key(timestamp: Column) -> Column:
    """Return a key that puts later timestamps first when sorted ascending, for use in composite sort keys."""
    return timestamp_literal(datetime(1970, 1, 1)) - timestamp
