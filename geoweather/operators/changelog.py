"""The hotel-day output changelog: compaction, typed reads and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoweather.functions.json_codec import read_fields
from geoweather.schemas import HOTEL_DAY_FIELDS, HOTEL_DAY_RECORD
from geoweather.sources.topics import distinct_messages

# Column order of the typed changelog table (the output table's DDL order).
TYPED_COLUMNS = [
    "Id", "Name", "Country", "City", "Address", "Latitude", "Longitude", "GeoHash",
    "wthr_date", "day", "month", "year", "avg_tmpr_f", "avg_tmpr_c",
]


def latest_messages(changelog: DataFrame) -> DataFrame:
    """Per non-null key, its message with the greatest offset.

    Returns ``msg_key, topic_part, msg_offset, payload`` (payload null for a
    deletion).  Partial aggregation keeps one candidate per key per task
    before the shuffle; repeated rows of a message don't change it.
    """
    msgs = changelog.where(F.col("msg_key").isNotNull())
    return (
        msgs.groupBy("msg_key")
        .agg(F.max_by(F.struct("topic_part", "msg_offset", "payload"), F.struct("msg_offset", "topic_part")).alias("m"))
        .select("msg_key", "m.topic_part", "m.msg_offset", "m.payload")
    )


def current_view(changelog: DataFrame) -> DataFrame:
    """The changelog's current value per key; deleted keys are dropped."""
    latest = latest_messages(changelog).where(F.col("payload").isNotNull())
    return with_payload_fields(latest).select("msg_key", *HOTEL_DAY_FIELDS)


def version_history(changelog: DataFrame) -> DataFrame:
    """Every value a key has had, with the time span in which it held.

    A message takes effect at the latest arrival among the key's messages up
    to it, so late arrivals never reverse the order of offsets.  Deletions end
    the value before them and give no row.  Payloads are read before the
    shuffle, and one shuffle by key serves both the removal of repeated
    messages and the ordering.
    """
    values = ["Id", "wthr_date", "avg_tmpr_f", "avg_tmpr_c"]
    typed = with_payload_fields(changelog.where(F.col("msg_key").isNotNull()))
    typed = typed.select("msg_key", "topic_part", "msg_offset", "arrival_ts", F.col("payload").isNotNull().alias("live"), *values)
    order = Window.partitionBy("msg_key").orderBy("msg_offset", "topic_part")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = (
        typed.repartition("msg_key")
        .distinct()
        .withColumn("valid_from", F.max("arrival_ts").over(so_far))
        .withColumn("version", F.count_if("live").over(so_far))
        .withColumn("valid_to", F.lead("valid_from").over(order))
    )
    return spans.where("live").select("msg_key", "version", "valid_from", "valid_to", *values)


def with_payload_fields(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the 14 hotel-day fields read by exact name from the payload."""
    rec = read_fields(payload, HOTEL_DAY_RECORD)
    return df.select("*", *[rec.getField(n).alias(n) for n in HOTEL_DAY_FIELDS])


def typed_scan(changelog: DataFrame) -> DataFrame:
    """Distinct messages with a JSON object payload as typed rows.

    ``wthr_date`` becomes a DATE, null unless it is a valid yyyy-MM-dd text.
    """
    msgs = distinct_messages(changelog).where(F.col("payload").isNotNull())
    rec = read_fields("payload", HOTEL_DAY_RECORD)
    staged = msgs.select("topic_part", "msg_offset", "msg_key", "arrival_ts", rec.alias("r")).where(
        F.col("r").isNotNull()
    )
    d = F.col("r.wthr_date")
    as_date = F.when(d.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(d, "yyyy-MM-dd"))
    cols = [as_date.alias("wthr_date") if c == "wthr_date" else F.col("r").getField(c).alias(c) for c in TYPED_COLUMNS]
    return staged.select("topic_part", "msg_offset", "msg_key", "arrival_ts", *cols)


def duplicate_keys(typed: DataFrame) -> DataFrame:
    """Groups of (Id, Name, wthr_date) appearing more than once.

    ``cnt`` counts the group's rows with a non-null Id; nulls form groups of
    their own.
    """
    return (
        typed.groupBy("Id", "Name", "wthr_date")
        .agg(F.count("Id").alias("cnt"))
        .where(F.col("cnt") > 1)
        .select("cnt", F.col("Name").alias("name"), "wthr_date")
    )
