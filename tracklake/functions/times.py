"""Arithmetic on timezone-naive UTC timestamps (``timestamp_ntz``).

Several built-ins (``date_format``, ``date_trunc``, ``timestampdiff``) convert these values through
the session time zone and give wrong results around DST transitions. These helpers are independent
of the session time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, month, timestamp_add, year

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
_YEAR_ONE = "timestamp_ntz'0001-01-01 00:00:00'"


def as_utc(timestamp: datetime | None) -> datetime:
    """Convert ``timestamp`` to naive UTC. Naive input is assumed to be UTC; ``None`` means now."""
    timestamp = timestamp or datetime.now(UTC)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def timestamp_literal(timestamp: datetime | None) -> Column:
    return expr(f"timestamp_ntz'{as_utc(timestamp).isoformat()}'")


def format_timestamp(column: str) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS``."""
    return expr(f"substring_index(cast({column} AS string), '.', 1)")


def seconds_between(start: str, end: str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return expr(f"cast({end} - {start} AS bigint)")


def time_bucket(column: str, seconds: int) -> Column:
    """Return the index of the time bucket containing a timestamp, for buckets ``seconds`` wide."""
    return expr(f"cast({column} - {_YEAR_ONE} AS bigint) div {seconds}")


def epoch_micros(column: str) -> Column:
    return expr(
        f"cast(cast({column} - {_EPOCH} AS decimal(19, 6)) * 1000000 AS bigint)"
    )


def from_epoch_micros(micros: Column) -> Column:
    return timestamp_add("MICROSECOND", micros, expr(_EPOCH))


def calendar_parts(column: str) -> dict[str, Column]:
    return {"year": year(column), "month": month(column)}


def month_index() -> Column:
    """Combine ``year`` and ``month`` into an index that increases by 1 each month."""
    return expr("year * 12 + month")
