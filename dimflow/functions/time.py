"""Parsing of source change times and UTC literals.

Source times arrive as text, either ``yyyy-MM-dd`` (midnight) or
``yyyy-MM-dd HH:mm:ss``, always meaning UTC. Anything else, including a
padded date or an impossible calendar date, becomes NULL and never fails
the job. The zone is appended to the text before parsing, so the result
does not depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimflow.spec import UTC

_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_source_time(c: str | Column) -> Column:
    """Text to a UTC timestamp; unreadable text gives NULL."""
    col = F.col(c) if isinstance(c, str) else c
    zoned = F.concat(col, F.lit("Z"))
    return (
        F.when(col.rlike(_DATE), F.try_to_timestamp(zoned, F.lit("yyyy-MM-ddX")))
        .when(col.rlike(_DATE_TIME),
              F.try_to_timestamp(zoned, F.lit("yyyy-MM-dd HH:mm:ssX")))
    )


def as_utc(ts: datetime) -> datetime:
    """A naive datetime is read as UTC; an aware one is converted to UTC."""
    return ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts.astimezone(UTC)


def ts_literal(ts: datetime | None) -> Column:
    """A timestamp literal for an instant (naive values mean UTC)."""
    if ts is None:
        return F.lit(None).cast("timestamp")
    return F.lit(as_utc(ts)).cast("timestamp")
