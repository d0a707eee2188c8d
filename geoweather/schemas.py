"""Record layouts of the weather service.

JSON field names are case-sensitive and are given here exactly as they travel
on the wire.  Each record is a list of ``(name, kind)`` pairs, where kind is
``"string"``, ``"double"`` or ``"bigint"``; the strict decoder and the encoder
both work from these lists so that nothing is ever inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Weather reading message: lat, lng, date, both daily means, date parts.
WEATHER_RECORD = [
    ("lat", "double"),
    ("lng", "double"),
    ("wthr_date", "string"),
    ("avg_tmpr_f", "double"),
    ("avg_tmpr_c", "double"),
    ("year", "string"),
    ("month", "string"),
    ("day", "string"),
]

# Hotel message; GeoHash is the sender's 4-character cell of the hotel.
HOTEL_RECORD = [
    ("Id", "bigint"),
    ("Name", "string"),
    ("Country", "string"),
    ("City", "string"),
    ("Address", "string"),
    ("Latitude", "double"),
    ("Longitude", "double"),
    ("GeoHash", "string"),
]

# Calendar day message.
DAY_RECORD = [
    ("wthr_date", "string"),
    ("year", "string"),
    ("month", "string"),
    ("day", "string"),
]

# Output hotel-day record: hotel fields, both means, then the day fields.
HOTEL_DAY_RECORD = HOTEL_RECORD + [
    ("avg_tmpr_f", "double"),
    ("avg_tmpr_c", "double"),
    ("wthr_date", "string"),
    ("year", "string"),
    ("month", "string"),
    ("day", "string"),
]

HOTEL_FIELDS = [name for name, _ in HOTEL_RECORD]
HOTEL_ATTRS = HOTEL_FIELDS[1:]
DAY_FIELDS = [name for name, _ in DAY_RECORD]
HOTEL_DAY_FIELDS = [name for name, _ in HOTEL_DAY_RECORD]

_SPARK_TYPES = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
}


def struct_of(record: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(n, _SPARK_TYPES[k], True) for n, k in record])


# Column order of the Parquet weather history; date parts are text.
HISTORY_RECORD = [
    ("lng", "double"),
    ("lat", "double"),
    ("avg_tmpr_f", "double"),
    ("avg_tmpr_c", "double"),
    ("wthr_date", "string"),
    ("year", "string"),
    ("month", "string"),
    ("day", "string"),
]
HISTORY_SCHEMA = struct_of(HISTORY_RECORD)
HISTORY_FIELDS = [name for name, _ in HISTORY_RECORD]
HISTORY_PARTITIONS = ["year", "month", "day"]

# A captured message topic: one row per message.
TOPIC_RECORD = [
    ("topic_part", "int"),
    ("msg_offset", "bigint"),
    ("msg_key", "string"),
    ("payload", "string"),
    ("arrival_ts", "timestamp"),
]
TOPIC_SCHEMA = struct_of(TOPIC_RECORD)
MESSAGE_ID = ["topic_part", "msg_offset"]
