"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)
_SECONDS_PER_DAY = 86_400


def timestamp_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def seconds_since(
    timestamp: Column, origin: date | datetime | Column = _EPOCH
) -> Column:
    """Return the seconds from ``origin`` to ``timestamp`` as an exact decimal."""
    return (
        timestamp
        - (origin if isinstance(origin, Column) else timestamp_literal(origin))
    ).cast("decimal(18,6)")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp. This inverts ``seconds_since`` with its default origin."""
    return timestamp_literal(_EPOCH) + seconds.cast("decimal(18,6)").cast(
        "interval second"
    )


def days_since(timestamp: Column, origin: date | datetime | Column) -> Column:
    """Return the days from ``origin`` to ``timestamp``, rounded down, e.g. -1 for 12 hours before ``origin``."""
    return F.floor(seconds_since(timestamp, origin) / _SECONDS_PER_DAY).cast("int")
