"""Time arithmetic on ``timestamp_ntz`` that is independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)

_HOUR_MINUTE_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]"
RFC_3339 = rf"\A[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T{_HOUR_MINUTE_PATTERN}:[0-5][0-9]([.][0-9]+)?(Z|[+-]{_HOUR_MINUTE_PATTERN})\z"


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    if timestamp.tzinfo is None:
        return timestamp
    return timestamp.astimezone(timezone.utc).replace(tzinfo=None)


def time_literal(timestamp: datetime) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{as_utc(timestamp).isoformat()}'")


def parse_time(col_name: str) -> Column:
    """Parse a column of RFC 3339 strings into UTC timestamps."""
    return F.expr(f"""IF(
            endswith({col_name}, 'Z'),
            try_cast(TRIM(TRAILING 'Z' FROM {col_name}) AS timestamp_ntz),
            try_cast(left({col_name}, length({col_name}) - 6) AS timestamp_ntz)
                - try_cast(right({col_name}, 6) AS INTERVAL HOUR TO MINUTE)
        )""")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``, as a decimal."""
    return (end - start).cast("decimal(20, 6)")


def epoch_seconds(timestamp: Column) -> Column:
    return seconds_between(time_literal(EPOCH), timestamp)


def add_seconds(timestamp: Column, seconds: Column) -> Column:
    return timestamp + seconds * F.expr("INTERVAL 1 SECOND")


def slot_number(timestamp: Column, duration_s: int) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, counting from the Unix epoch."""
    return F.floor(epoch_seconds(timestamp) / duration_s).cast("bigint")


def slot_start(slot_index: Column, duration_s: int) -> Column:
    return add_seconds(time_literal(EPOCH), slot_index * duration_s)
