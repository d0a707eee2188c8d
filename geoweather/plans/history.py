"""Jobs over the Parquet weather history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoweather.functions.keys import DAY_KEY, route_by_day
from geoweather.operators.hotel_days import days_bounded
from geoweather.operators.weather import cell_day_stats as per_cell_day
from geoweather.operators.weather import mean_of, quarantine_reason, with_cell
from geoweather.plans.tables import Tables
from geoweather.schemas import HISTORY_FIELDS
from geoweather.session import bound_partitions
from geoweather.sources.topics import publish


def weather_history_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weather history with its declared schema; date parts stay text."""
    return Tables(spark, tables_dir).history()


def weather_geohash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each history row with its 4-character geohash cell."""
    return with_cell(Tables(spark, tables_dir).history())


def weather_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per year/month/day partition, with null and mismatched dates."""
    h = Tables(spark, tables_dir).history()
    expected = F.concat_ws("-", "year", "month", "day")
    return h.groupBy("year", "month", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("wthr_date").isNull()).alias("null_date_rows"),
        F.count_if(F.col("wthr_date").isNotNull() & (F.col("wthr_date") != expected)).alias("mismatched_rows"),
    )


def weather_route_balance(spark: SparkSession, tables_dir: str, partitions: int = 8) -> DataFrame:
    """How the day-of-month routing spreads weather rows over the partitions."""
    h = Tables(spark, tables_dir).history()
    counts = h.groupBy(route_by_day("day", partitions).alias("topic_part")).agg(
        F.count(F.lit(1)).alias("messages")
    )
    # At most partitions + 1 rows reach this window.
    total = F.sum("messages").over(Window.partitionBy())
    return counts.withColumn("share", F.col("messages") / total)


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows stored more than once, with their number of copies."""
    bound_partitions(spark)
    return repeated_rows(Tables(spark, tables_dir).history())


def repeated_rows(rows: DataFrame) -> DataFrame:
    """The rows that occur more than once, each with its number of ``copies``.

    Equal rows are sorted together before they are counted: nearly all rows
    differ, and grouping would first hold those of each input split in memory.
    """
    copies = F.count(F.lit(1)).over(Window.partitionBy(*rows.columns))
    return rows.withColumn("copies", copies).where(F.col("copies") > 1).distinct()


def weather_reading_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows that can't be placed or dated, with the first reason."""
    h = Tables(spark, tables_dir).history()
    return h.withColumn("reason", quarantine_reason(h)).where(F.col("reason").isNotNull())


def weather_reading_passing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows that pass validation (the clean side of the quarantine)."""
    h = Tables(spark, tables_dir).history()
    return h.where(quarantine_reason(h).isNull())


def cell_day_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, sums and means of both temperatures per cell and date."""
    s = per_cell_day(with_cell(Tables(spark, tables_dir).history()))
    return s.select(
        "cell",
        "wthr_date",
        "readings",
        "n_c",
        "sum_c",
        mean_of("sum_c", "n_c").alias("mean_c"),
        "n_f",
        "sum_f",
        mean_of("sum_f", "n_f").alias("mean_f"),
    )


def readings_off_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows per date that is not a calendar day (the result drops them)."""
    t = Tables(spark, tables_dir)
    cal = t.calendar().select("wthr_date")
    cal = F.broadcast(cal) if days_bounded(cal) else cal
    per_date = t.history().groupBy("wthr_date").agg(F.count(F.lit(1)).alias("readings"))
    return per_date.join(cal, on="wthr_date", how="left_anti")


def readings_outside_hotel_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings in cells where no hotel lies (the result never uses them)."""
    t = Tables(spark, tables_dir)
    stats = per_cell_day(with_cell(t.history()))
    hotel_cells = t.hotels().where(F.col("GeoHash").isNotNull()).select(F.col("GeoHash").alias("cell")).distinct()
    return (
        stats.join(hotel_cells, on="cell", how="left_anti")
        .groupBy("cell")
        .agg(F.sum("readings").alias("readings"), F.count("wthr_date").alias("days"))
    )


def day_calendar_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published calendar days against the dates present in the history."""
    t = Tables(spark, tables_dir)
    msgs = (
        t.day_messages()
        .where(F.col("wthr_date").isNotNull())
        .groupBy("wthr_date")
        .agg(
            F.count(F.lit(1)).alias("day_messages"),
            F.count_if(F.col("msg_key") == F.lit(DAY_KEY)).alias("dummy_messages"),
        )
    )
    reads = (
        t.history().where(F.col("wthr_date").isNotNull()).groupBy("wthr_date").agg(F.count(F.lit(1)).alias("readings"))
    )
    both = msgs.join(reads, on="wthr_date", how="full_outer")
    return both.select(
        "wthr_date",
        F.coalesce("day_messages", F.lit(0)).alias("day_messages"),
        F.coalesce("dummy_messages", F.lit(0)).alias("dummy_messages"),
        F.coalesce("readings", F.lit(0)).alias("readings"),
        (F.coalesce("dummy_messages", F.lit(0)) > 0).alias("in_calendar"),
    )


def cell_hotel_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotels, hotel messages and readings per hotel cell: the join's skew."""
    t = Tables(spark, tables_dir)
    hotels = (
        t.hotels()
        .where(F.col("GeoHash").isNotNull())
        .groupBy("GeoHash")
        .agg(F.count_distinct("Id").alias("hotels"), F.count(F.lit(1)).alias("messages"))
    )
    per_cell = (
        per_cell_day(with_cell(t.history())).groupBy(F.col("cell").alias("GeoHash")).agg(F.sum("readings").alias("readings"))
    )
    out = hotels.join(per_cell, on="GeoHash", how="left").withColumn(
        "readings", F.coalesce("readings", F.lit(0)).cast("bigint")
    )
    return out.withColumn("cell_pairs", F.col("messages") * F.col("readings"))


def stage_weather_topic(spark: SparkSession, tables_dir: str, partitions: int = 8) -> DataFrame:
    """The history as JSON weather messages routed by day of month."""
    h = Tables(spark, tables_dir).history()
    return publish(h, HISTORY_FIELDS, key=None, partition=route_by_day("day", partitions))


def stage_day_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct dates of the history as day messages keyed 'dummy'."""
    h = Tables(spark, tables_dir).history()
    days = h.select("wthr_date", "year", "month", "day").distinct()
    msgs = days.select(
        F.lit(DAY_KEY).alias("msg_key"),
        "wthr_date",
        "year",
        "month",
        "day",
        F.to_json(F.struct("wthr_date", "year", "month", "day"), {"ignoreNullFields": "false"}).alias("payload"),
    )
    return msgs
