"""Hotel-day rows: every hotel on every calendar day, with its cell's weather.

The plan, chosen so that no step grows with readings x hotels:

1. weather is reduced to sums and counts per ``(cell, wthr_date)``
   (:func:`geoweather.operators.weather.cell_day_stats`), keeping only
   calendar dates;
2. hotels are reduced to ``(Id, cell, copies)``: a reading counts once per
   accepted message of the Id carrying its cell;
3. the two meet in a salted equi-join on the cell, so a city cell holding a
   large share of all hotels is spread over many tasks;
4. per Id, the day statistics are gathered into a map keyed by date (at most
   one entry per calendar day) and joined to the hotel dimension on Id;
5. each hotel row is paired with the broadcast calendar and looks its day
   up in the map.  The wide hotels x days result is produced where it is
   written and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweather.operators.joins import cross_with_calendar, salted_join

__all__ = ["salted_join", "cross_with_calendar"]
from geoweather.operators.weather import STATS, mean_of
from geoweather.schemas import DAY_FIELDS, HOTEL_ATTRS

DEFAULT_SALT_BUCKETS = 16
MAX_BROADCAST_DAYS = 200_000


def on_calendar(cell_stats: DataFrame, days: DataFrame, days_bounded: bool) -> DataFrame:
    """Keep the cell-day rows whose date is a calendar day."""
    cal = days.select("wthr_date")
    cal = F.broadcast(cal) if days_bounded else cal
    return cell_stats.join(cal, on="wthr_date", how="left_semi")


def hotel_day_sums(
    hotel_cells: DataFrame,
    cell_stats: DataFrame,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """``(Id, wthr_date, STATS)`` summed over the Id's cells.

    ``hotel_cells`` has ``Id, cell, copies``; ``cell_stats`` has ``cell,
    wthr_date`` and the ``STATS`` columns.  Every statistic is multiplied by
    ``copies``.  The result is hash partitioned by Id.
    """
    joined = salted_join(hotel_cells, cell_stats, on=["cell"], buckets=salt_buckets, salt_by=["Id"])
    scaled = joined.select(
        "Id",
        "wthr_date",
        *[(F.col(s) * F.col("copies")).alias(s) for s in STATS],
    )
    return scaled.repartition("Id").groupBy("Id", "wthr_date").agg(*[F.sum(s).alias(s) for s in STATS])


def stats_by_hotel(
    hotel_cells: DataFrame,
    cell_stats: DataFrame,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """``(Id, by_date)``: a map from date to the Id's summed day statistics.

    The map holds at most one entry per calendar day.  One shuffle on Id
    serves both the per-day sums and the per-Id map.
    """
    per_day = hotel_day_sums(hotel_cells, cell_stats, salt_buckets)
    return per_day.groupBy("Id").agg(
        F.map_from_entries(F.collect_list(F.struct("wthr_date", F.struct(*STATS)))).alias("by_date")
    )


def assemble(
    dims: DataFrame,
    by_hotel: DataFrame,
    days: DataFrame,
    attrs: list[str] | None = None,
    max_broadcast_days: int = MAX_BROADCAST_DAYS,
    n_days: int | None = None,
) -> DataFrame:
    """Hotel attributes x calendar days, with each day's statistics.

    Returns ``Id``, ``attrs``, the ``STATS`` columns (zero counts and null
    sums where there is no reading) and the four day fields.
    """
    attrs = HOTEL_ATTRS if attrs is None else attrs
    hotels = dims.select("Id", *attrs).join(by_hotel, on="Id", how="left")
    paired = cross_with_calendar(
        hotels, days.select(*DAY_FIELDS), max_broadcast_rows=max_broadcast_days, n_days=n_days
    )
    # One map lookup per row, projected before the fields are read.
    paired = paired.withColumn("__day", F.element_at(F.col("by_date"), F.col("wthr_date")))
    entry = F.col("__day")
    counts = {"readings", "n_c", "n_f"}
    stats = [
        (F.coalesce(entry.getField(s), F.lit(0)) if s in counts else entry.getField(s)).alias(s)
        for s in STATS
    ]
    return paired.select("Id", *attrs, *stats, *DAY_FIELDS)


def with_means(rows: DataFrame, attrs: list[str] | None = None) -> DataFrame:
    """The published hotel-day columns: attributes, both means, day fields."""
    attrs = HOTEL_ATTRS if attrs is None else attrs
    return rows.select(
        "Id",
        *attrs,
        mean_of("sum_f", "n_f").alias("avg_tmpr_f"),
        mean_of("sum_c", "n_c").alias("avg_tmpr_c"),
        *DAY_FIELDS,
    )


def days_bounded(days: DataFrame, max_broadcast_days: int = MAX_BROADCAST_DAYS) -> bool:
    return days.count() <= max_broadcast_days


def calendar_size(days: DataFrame) -> int:
    """Number of calendar rows (one small job; the calendar is bounded by days)."""
    return days.count()
