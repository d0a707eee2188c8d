"""Message keys and partition routing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Constant key under which day messages are published; only days keyed this
# way take part in the hotel-day join.
DAY_KEY = "dummy"


def wire_key(*parts: str | Column, sep: str = "/") -> Column:
    """``part/part/...`` as text, writing a null part as the text ``null``.

    ``concat`` would return null and ``concat_ws`` would skip the part, so each
    part is coalesced first.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("null")) for c in cols])


def route_by_day(day: str | Column = "day", partitions: int = 8) -> Column:
    """Topic partition of a weather row: integer day of month modulo n.

    Null when the day text is not an integer (``try_cast`` rather than a cast,
    which would fail the job under ANSI mode).
    """
    day = F.col(day) if isinstance(day, str) else day
    return F.pmod(day.try_cast("int"), F.lit(partitions)).cast("int")
