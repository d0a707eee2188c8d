"""Jobs over the captured hotel, day and weather message topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweather.functions.geohash import geohash4
from geoweather.functions.json_codec import encode
from geoweather.functions.keys import DAY_KEY
from geoweather.operators import decode
from geoweather.operators.hotels import hotel_dimension as _dimension
from geoweather.operators.hotels import identity_conflicts
from geoweather.operators.joins import cross_with_calendar
from geoweather.operators.lateness import lateness_summary, message_lateness
from geoweather.operators.windows import nearest_time_gap
from geoweather.plans.tables import Tables
from geoweather.schemas import DAY_FIELDS, HOTEL_FIELDS, WEATHER_RECORD
from geoweather.sources.topics import distinct_messages

_WEATHER_COLS = ["topic_part", "msg_offset", "arrival_ts"] + [n for n, _ in WEATHER_RECORD]


def decode_weather_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted weather messages as typed readings."""
    return Tables(spark, tables_dir).weather_messages().select(*_WEATHER_COLS)


def decode_hotel_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted hotel messages as typed hotel records."""
    return Tables(spark, tables_dir).hotels().select("topic_part", "msg_offset", "arrival_ts", *HOTEL_FIELDS)


def decode_day_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted day messages with their key and date parts."""
    return Tables(spark, tables_dir).day_messages().select(
        "topic_part", "msg_offset", "msg_key", "arrival_ts", *DAY_FIELDS
    )


def rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every weather, hotel and day message failing strict decoding, with why."""
    t = Tables(spark, tables_dir)
    return decode.rejected_messages(
        {name: t.topic(name) for name in ("weather_topic", "hotel_topic", "day_topic")}
    )


def duplicate_weather_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather payloads published at more than one offset (producer retries)."""
    msgs = distinct_messages(Tables(spark, tables_dir).topic("weather_topic"))
    return (
        msgs.where(F.col("payload").isNotNull())
        .groupBy("payload")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count_distinct("topic_part").alias("topic_parts"),
        )
        .where(F.col("messages") > 1)
    )


def hotel_geohash_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hotel message's sent GeoHash against the cell of its coordinates."""
    hotels = Tables(spark, tables_dir).hotels()
    checked = hotels.select(
        "topic_part", "msg_offset", "Id", "GeoHash", geohash4("Latitude", "Longitude").alias("cell")
    )
    return checked.withColumn(
        "agrees",
        F.when(F.col("GeoHash").isNotNull() & F.col("cell").isNotNull(), F.col("GeoHash") == F.col("cell")),
    )


def hotel_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One hotel per Id from its first message, with message and cell counts."""
    return _dimension(Tables(spark, tables_dir).hotels())


def stage_hotel_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean message per hotel, with the cell of its coordinates where it has one."""
    hotels = hotel_dimension(spark, tables_dir)
    hotels = hotels.withColumn("GeoHash", F.coalesce(geohash4("Latitude", "Longitude"), "GeoHash"))
    return hotels.select("Id", "GeoHash", encode(HOTEL_FIELDS).alias("payload"))


def weather_topic_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late weather messages arrive, per topic partition: the delay a stream must allow."""
    return lateness_summary(message_lateness(Tables(spark, tables_dir).topic("weather_topic")))


def hotel_identity_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids sent with differing attributes or cells."""
    return identity_conflicts(Tables(spark, tables_dir).hotels())


def hotel_day_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted hotel message paired with every calendar day."""
    t = Tables(spark, tables_dir)
    hotels = t.hotels().select("topic_part", "msg_offset", *HOTEL_FIELDS)
    paired = cross_with_calendar(hotels, t.calendar())
    return paired.select(
        "topic_part",
        "msg_offset",
        *HOTEL_FIELDS,
        F.lit(None).cast("double").alias("avg_tmpr_f"),
        F.lit(None).cast("double").alias("avg_tmpr_c"),
        *DAY_FIELDS,
    )


def window_missed_hotels(spark: SparkSession, tables_dir: str, within_days: int = 10) -> DataFrame:
    """Hotel messages arriving more than the window away from every day message."""
    t = Tables(spark, tables_dir)
    hotels = t.hotels().select("topic_part", "msg_offset", "Id", "arrival_ts")
    day_times = t.day_messages().where(F.col("msg_key") == F.lit(DAY_KEY)).select("arrival_ts")
    gaps = nearest_time_gap(hotels, day_times)
    return gaps.where(F.col("gap").isNull() | (F.col("gap") > F.lit(within_days * 86400.0))).select(
        "topic_part", "msg_offset", "Id", "arrival_ts", "gap"
    )
