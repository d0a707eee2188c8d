"""The streaming job on messages invented for the tests, delivered in portions."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from geoweather.schemas import TOPIC_SCHEMA
from geoweather.sources import topics

T0 = dt.datetime(2023, 11, 1)
HERE, THERE = (49.2, -114.2, "c2wz"), (55.45, 37.37, "ucfe")


def hotel(i, place, name="x"):
    return {"Id": i, "Name": name, "Country": "us", "City": "y", "Address": "z", "Latitude": place[0], "Longitude": place[1], "GeoHash": place[2]}


def day(date):
    return {"wthr_date": date, "year": date[:4], "month": date[5:7], "day": date[8:]}


def reading(place, date, c):
    return {"lat": place[0], "lng": place[1], "avg_tmpr_c": c, "avg_tmpr_f": None if c is None else c / 0.5556 + 32} | day(date)


def view(job):
    return {(r["Id"], r["wthr_date"]): r["avg_tmpr_c"] for r in job.current_view().collect()}


def same(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) <= 1e-9 * max(1, abs(a)))


def test_kafka_records_and_messages(spark):
    """Only the columns and options: there is no Kafka to read from here."""
    records = spark.createDataFrame([(None, bytearray(b"{}"), "t", 3, 7, T0)], "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    assert topics.from_kafka(records).select(*TOPIC_SCHEMA.fieldNames()).first() == (3, 7, None, "{}", T0)
    out = topics.for_kafka(spark.createDataFrame([("k", "v")], "msg_key string, payload string"))
    assert out.columns == ["key", "value", "partition"] and out.first() == ("k", "v", None)
    assert topics.kafka_options("host:9092", "hotels", 10) == {
        "kafka.bootstrap.servers": "host:9092", "subscribe": "hotels", "startingOffsets": "earliest", "maxOffsetsPerTrigger": "10"
    }


def test_repair_leaves_nothing_to_repair(spark, tiny):
    from geoweather.operators import changelog as cl
    from geoweather.plans.changelog import changelog_repair, repair_messages
    from geoweather.plans.hotel_weather import hotel_daily_weather

    found = changelog_repair(spark, tiny)
    assert found.where("action != 'upsert' OR payload IS NULL").count() == 0 < found.count()
    log = topics.read_topic(spark, f"{tiny}/daily_changelog.parquet")
    end = log.agg(F.max("msg_offset")).first()[0]
    new = found.select(F.lit(0).alias("topic_part"), F.lit(end + 1).alias("msg_offset"), "msg_key", "payload", F.current_timestamp().alias("arrival_ts"))
    repaired = cl.current_view(log.unionByName(new))
    wanted = hotel_daily_weather(spark, tiny)
    assert repaired.count() == wanted.count()
    assert repair_messages(wanted, repaired).count() == 0
    # a key that no hotel and day explain is deleted
    unexplained = repaired.limit(1).withColumn("msg_key", F.lit("0/2023-08-01"))
    assert repair_messages(wanted, repaired.union(unexplained)).collect() == [("0/2023-08-01", "delete", None, None, None)]
