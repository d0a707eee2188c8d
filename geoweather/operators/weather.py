"""Weather readings: validation and per-cell, per-day statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweather.functions import geohash

STATS = ["readings", "n_c", "sum_c", "n_f", "sum_f"]


def with_cell(df: DataFrame, lat: str = "lat", lng: str = "lng", name: str = "cell") -> DataFrame:
    """Add the 4-character geohash cell of each row (null when unplaceable)."""
    return geohash.with_cell(df, lat, lng, name)


def zero_filled(df: DataFrame) -> DataFrame:
    """Read missing numbers as zero, as a consumer with primitive doubles does."""
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(0.0)).alias(c) if c in ("lat", "lng", "avg_tmpr_c", "avg_tmpr_f") else F.col(c)
            for c in df.columns
        ]
    )


def placed(readings: DataFrame, cell: str = "cell") -> DataFrame:
    """Rows that have a cell.

    When the cell was hashed from ``lat``/``lng`` the test is the range check
    itself, which is cheap: a filter on the cell column would be pushed down
    to the scan with the whole hash expression copied into it.
    """
    if "lat" in readings.columns and "lng" in readings.columns and cell == "cell":
        return readings.where(geohash.in_range(F.col("lat"), F.col("lng")))
    return readings.where(F.col(cell).isNotNull())


def cell_day_stats(readings: DataFrame, cell: str = "cell") -> DataFrame:
    """Counts and sums of both temperatures per ``(cell, wthr_date)``.

    Rows without a cell are left out; a null date is its own group.  This is
    the pre-aggregation that keeps the hotel join small: whatever the number
    of readings, a cell contributes one row per day.  Partial aggregation runs
    before the shuffle, so a hot cell costs no more than any other.
    """
    return (
        placed(readings, cell)
        .groupBy(F.col(cell).alias("cell"), "wthr_date")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count("avg_tmpr_c").alias("n_c"),
            F.sum("avg_tmpr_c").alias("sum_c"),
            F.count("avg_tmpr_f").alias("n_f"),
            F.sum("avg_tmpr_f").alias("sum_f"),
        )
    )


def mean_of(total: str | F.Column, count: str | F.Column) -> F.Column:
    total = F.col(total) if isinstance(total, str) else total
    count = F.col(count) if isinstance(count, str) else count
    return F.when(count > 0, total / count)


# Reasons a history row is set aside, in the order they are checked.
QUARANTINE_REASONS = [
    "missing_coordinates",
    "coordinates_out_of_range",
    "missing_date",
    "bad_date",
    "missing_temperature",
]


def quarantine_reason(df: DataFrame) -> F.Column:
    """First reason a weather history row can't be placed or dated, or null."""
    lat, lng, d = F.col("lat"), F.col("lng"), F.col("wthr_date")
    parsed = F.try_to_date(d, "yyyy-MM-dd")
    # The text must be the canonical rendering of a real date and equal the
    # partition values.
    good_date = (
        d.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
        & parsed.isNotNull()
        & (F.date_format(parsed, "yyyy-MM-dd") == d)
        & (d == F.concat_ws("-", "year", "month", "day"))
    )
    return (
        F.when(lat.isNull() | lng.isNull(), F.lit("missing_coordinates"))
        .when(~((F.abs(lat) <= 90.0) & (F.abs(lng) <= 180.0)), F.lit("coordinates_out_of_range"))
        .when(d.isNull(), F.lit("missing_date"))
        .when(~F.coalesce(good_date, F.lit(False)), F.lit("bad_date"))
        .when(F.col("avg_tmpr_c").isNull() | F.col("avg_tmpr_f").isNull(), F.lit("missing_temperature"))
    )
