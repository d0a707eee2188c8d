"""Strict decoding of the three input topics.

Each decoder takes a captured topic (any number of copies of a message),
decodes the payload with the declared record and keeps one row per
``(topic_part, msg_offset)``.  Decoding comes first, in the scan's tasks,
where the input splits give the parallelism; copies of a message decode to
identical rows, so deduplicating the decoded rows afterwards is exact and
the shuffle carries typed columns.  ``decode_*`` return every message with a ``reason``;
``accepted`` / ``rejected`` in :mod:`geoweather.functions.json_codec` split
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweather.functions import json_codec
from geoweather.schemas import DAY_RECORD, HOTEL_RECORD, WEATHER_RECORD

_POSITION = ["topic_part", "msg_offset", "msg_key", "arrival_ts"]


def decode_weather(topic: DataFrame, dedup: bool = True) -> DataFrame:
    decoded = json_codec.decode(topic, WEATHER_RECORD, keep=_POSITION)
    return decoded.distinct() if dedup else decoded


def decode_hotels(topic: DataFrame, dedup: bool = True) -> DataFrame:
    decoded = json_codec.decode(topic, HOTEL_RECORD, required=("Id",), keep=_POSITION)
    return decoded.distinct() if dedup else decoded


def decode_days(topic: DataFrame, dedup: bool = True) -> DataFrame:
    decoded = json_codec.decode(topic, DAY_RECORD, required=("wthr_date",), keep=_POSITION)
    return decoded.distinct() if dedup else decoded


def _once(df: DataFrame, dedup: bool) -> DataFrame:
    return df.distinct() if dedup else df


def accepted_weather(topic: DataFrame, dedup: bool = True) -> DataFrame:
    """Typed weather readings: position, arrival time and the 8 fields.

    Deduplicated on the typed row, so the shuffle carries no payload text.
    """
    return _once(json_codec.accepted(decode_weather(topic, dedup=False)).drop("msg_key"), dedup)


def accepted_hotels(topic: DataFrame, dedup: bool = True) -> DataFrame:
    """Typed hotel records, one per accepted message (an Id may repeat)."""
    return _once(json_codec.accepted(decode_hotels(topic, dedup=False)).drop("msg_key"), dedup)


def accepted_days(topic: DataFrame, dedup: bool = True) -> DataFrame:
    """Typed day records with their message key (only 'dummy' days join)."""
    return _once(json_codec.accepted(decode_days(topic, dedup=False)), dedup)


def rejected_messages(topics: dict[str, DataFrame], dedup: bool = True) -> DataFrame:
    """Every message of the named topics that fails decoding, with its reason.

    ``topics`` maps a topic name to its capture; supported names are
    ``weather_topic``, ``hotel_topic`` and ``day_topic``.
    """
    decoders = {
        "weather_topic": decode_weather,
        "hotel_topic": decode_hotels,
        "day_topic": decode_days,
    }
    parts = []
    for name, df in topics.items():
        bad = json_codec.rejected(decoders[name](df, dedup=False))
        rows = bad.select(F.lit(name).alias("topic"), "topic_part", "msg_offset", "reason", "payload")
        parts.append(_once(rows, dedup))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
