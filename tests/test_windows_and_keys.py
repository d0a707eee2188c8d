import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from geoweather.functions.keys import route_by_day, wire_key
from geoweather.operators.joins import band_join
from geoweather.plans.hotel_weather import hotel_daily_weather

T0 = dt.datetime(2023, 11, 1, 12, 0, 0)
TEN_DAYS = dt.timedelta(days=10)
ONE_US = dt.timedelta(microseconds=1)


def test_band_join_bounds(spark):
    left = spark.createDataFrame([(1, T0)], "l int, lt timestamp")
    right = spark.createDataFrame(
        [(1, T0 + TEN_DAYS), (2, T0 + TEN_DAYS + ONE_US), (3, T0 - TEN_DAYS), (4, T0 - TEN_DAYS - ONE_US)],
        "r int, rt timestamp",
    )
    small = band_join(left, right, "lt", "rt", 10 * 86400.0)
    bucketed = band_join(left, right, "lt", "rt", 10 * 86400.0, max_broadcast_rows=0)
    assert sorted(r.r for r in small.collect()) == [1, 3]
    assert sorted(r.r for r in bucketed.collect()) == [1, 3]


def test_wire_key_and_route(spark):
    df = spark.createDataFrame([(7, "2023-08-01", "09"), (8, None, "x"), (None, "2023-08-02", " 3")],
                               "Id bigint, d string, day string")
    out = df.select(wire_key("Id", "d").alias("k"), route_by_day("day").alias("p")).collect()
    assert [r.k for r in out] == ["7/2023-08-01", "8/null", "null/2023-08-02"]
    assert [r.p for r in out][:2] == [1, None]


def test_flagship_plan_has_no_python(spark, tiny):
    plan = hotel_daily_weather(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def _topic(rows):
    # Messages made up for the test.
    return pa.table(
        {
            "topic_part": pa.array([r[0] for r in rows], pa.int32()),
            "msg_offset": pa.array([r[1] for r in rows], pa.int64()),
            "msg_key": pa.array([r[2] for r in rows], pa.string()),
            "payload": pa.array([r[3] for r in rows], pa.string()),
            "arrival_ts": pa.array([r[4] for r in rows], pa.timestamp("us", tz="UTC")),
        }
    )
