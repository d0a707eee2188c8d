"""The calendar of days the hotel rows are built for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweather.functions.keys import DAY_KEY


def first_seen_order() -> F.Column:
    """Order of first arrival: arrival time, then partition, then offset."""
    return F.struct("arrival_ts", "topic_part", "msg_offset")


def calendar_from_messages(days: DataFrame, key: str | None = DAY_KEY) -> DataFrame:
    """Distinct calendar dates of accepted day messages.

    Only messages keyed exactly ``key`` count (pass ``None`` for any key).
    year, month and day come from the first message of each date.  The
    result has one row per date, so its size is bounded by the number of
    calendar days, not by the data.
    """
    src = days if key is None else days.where(F.col("msg_key") == F.lit(key))
    return (
        src.where(F.col("wthr_date").isNotNull())
        .groupBy("wthr_date")
        .agg(F.min_by(F.struct("year", "month", "day"), first_seen_order()).alias("p"))
        .select("wthr_date", "p.year", "p.month", "p.day")
    )


def calendar_from_history(history: DataFrame) -> DataFrame:
    """Distinct non-null dates of the weather history, parts cut from the text."""
    return (
        history.where(F.col("wthr_date").isNotNull())
        .select("wthr_date")
        .distinct()
        .select(
            "wthr_date",
            F.substring("wthr_date", 1, 4).alias("year"),
            F.substring("wthr_date", 6, 2).alias("month"),
            F.substring("wthr_date", 9, 2).alias("day"),
        )
    )
