"""The hotel daily weather job and its variants.

``daily_weather`` works on DataFrames (accepted hotel messages, a calendar
and weather readings) so that the same plan serves the history, the captured
weather topic and test fixtures.  The ``(spark, tables_dir)`` functions wire
it to the input tables.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweather.operators import hotel_days as hd
from geoweather.operators.calendar import calendar_from_history
from geoweather.operators.hotels import hotel_cells, hotel_dimension
from geoweather.operators.weather import cell_day_stats, mean_of, with_cell, zero_filled
from geoweather.plans.tables import Tables
from geoweather.schemas import HOTEL_ATTRS


def daily_stats(
    hotels: DataFrame,
    days: DataFrame,
    readings: DataFrame,
    hotel_cell: str = "GeoHash",
    extra_attrs: list[str] | None = None,
    salt_buckets: int = hd.DEFAULT_SALT_BUCKETS,
    max_broadcast_days: int = hd.MAX_BROADCAST_DAYS,
) -> DataFrame:
    """Hotel-day rows with the counts and sums behind each mean.

    ``hotels``: accepted hotel messages (an Id may have several);
    ``days``: one row per calendar date with ``wthr_date, year, month, day``;
    ``readings``: weather rows with ``lat, lng, wthr_date, avg_tmpr_c,
    avg_tmpr_f``, and their ``cell`` if it is known.  A reading counts for a hotel-day once per message of the
    Id whose ``hotel_cell`` equals the reading's 4-character cell, on the
    same date.
    """
    n_days = hd.calendar_size(days)
    readings = readings if "cell" in readings.columns else with_cell(readings)
    stats = hd.on_calendar(cell_day_stats(readings), days, n_days <= max_broadcast_days)
    by_hotel = hd.stats_by_hotel(hotel_cells(hotels, hotel_cell), stats, salt_buckets)
    attrs = HOTEL_ATTRS + (extra_attrs or [])
    dims = hotel_dimension(hotels, extra=extra_attrs)
    return hd.assemble(dims, by_hotel, days, attrs=attrs, max_broadcast_days=max_broadcast_days, n_days=n_days)


def daily_weather(hotels: DataFrame, days: DataFrame, readings: DataFrame, **kw) -> DataFrame:
    """Every hotel Id on every calendar day with its cell's mean temperatures."""
    return hd.with_means(daily_stats(hotels, days, readings, **kw))


# --- jobs over a tables folder -------------------------------------------


def hotel_daily_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hotel, every calendar day, mean temperatures of its cell's readings."""
    t = Tables(spark, tables_dir)
    return daily_weather(t.hotels(), t.calendar(), t.history())


def hotel_day_reading_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many readings stand behind each hotel-day mean."""
    t = Tables(spark, tables_dir)
    rows = daily_stats(t.hotels(), t.calendar(), t.history())
    return rows.select(
        "Id",
        "wthr_date",
        F.col("readings").cast("bigint").alias("readings"),
        F.col("n_c").cast("bigint").alias("readings_c"),
        F.col("n_f").cast("bigint").alias("readings_f"),
    )


def hotel_daily_weather_zero_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing temperatures and coordinates of readings count as zero."""
    t = Tables(spark, tables_dir)
    return daily_weather(t.hotels(), t.calendar(), zero_filled(t.history()))


def hotel_daily_weather_derived_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar is the history's own distinct dates."""
    t = Tables(spark, tables_dir)
    history = t.history()
    return daily_weather(t.hotels(), calendar_from_history(history), history)


def hotel_daily_weather_recomputed_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hotel message's cell is hashed from its own coordinates."""
    t = Tables(spark, tables_dir)
    hotels = with_cell(t.hotels(), "Latitude", "Longitude", "cell")
    rows = daily_stats(hotels, t.calendar(), t.history(), hotel_cell="cell", extra_attrs=["cell"])
    return rows.select(
        "Id",
        *HOTEL_ATTRS,
        "cell",
        mean_of("sum_f", "n_f").alias("avg_tmpr_f"),
        mean_of("sum_c", "n_c").alias("avg_tmpr_c"),
        "wthr_date",
        "year",
        "month",
        "day",
    )


def hotel_daily_weather_from_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings are the captured weather messages, with no arrival window."""
    t = Tables(spark, tables_dir)
    return daily_weather(t.hotels(), t.calendar(), t.weather_messages())


def hotel_weather_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hotel: days with and without a temperature."""
    rows = hotel_daily_weather(spark, tables_dir)
    return (
        rows.groupBy("Id")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.count("avg_tmpr_c").alias("days_with_temperature"),
        )
        .select(
            "Id",
            "days",
            "days_with_temperature",
            (F.col("days") - F.col("days_with_temperature")).alias("days_without"),
            (F.col("days_with_temperature") / F.col("days")).alias("coverage"),
        )
    )


def city_monthly_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather at the hotels of each city and month."""
    return by_city_and_month(hotel_daily_weather(spark, tables_dir))


def by_city_and_month(hotel_days: DataFrame) -> DataFrame:
    """Mean, coldest and warmest hotel-day per ``(Country, City, month)``.

    Each measured hotel-day weighs the same.  Country codes are compared in
    upper case; nulls form groups of their own.  Days are summed up per hotel
    first, so that counting hotels needs no second copy of the rows.
    """
    country = F.translate("Country", string.ascii_lowercase, string.ascii_uppercase).alias("Country")
    rows = hotel_days.select(country, "City", F.substring("wthr_date", 1, 7).alias("month"), "Id", "avg_tmpr_c", "avg_tmpr_f")
    per_hotel = rows.groupBy("Country", "City", "month", "Id").agg(
        F.count("*").alias("days"),
        F.count("avg_tmpr_c").alias("n_c"), F.sum("avg_tmpr_c").alias("sum_c"),
        F.min("avg_tmpr_c").alias("min_c"), F.max("avg_tmpr_c").alias("max_c"),
        F.count("avg_tmpr_f").alias("n_f"), F.sum("avg_tmpr_f").alias("sum_f"),
    )
    return per_hotel.groupBy("Country", "City", "month").agg(
        F.count("Id").alias("hotels"),
        F.sum("days").alias("hotel_days"),
        F.sum("n_c").alias("measured_days"),
        F.try_divide(F.sum("sum_c"), F.sum("n_c")).alias("avg_tmpr_c"),
        F.min("min_c").alias("min_tmpr_c"),
        F.max("max_c").alias("max_tmpr_c"),
        F.try_divide(F.sum("sum_f"), F.sum("n_f")).alias("avg_tmpr_f"),
    )
