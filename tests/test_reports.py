import datetime as dt
import json
import math
from collections import defaultdict

import pytest

from geoweather.functions.geohash import geohash4
from geoweather.operators.changelog import current_view, version_history
from geoweather.operators.lateness import lateness_summary, message_lateness
from geoweather.plans import messages
from geoweather.plans.hotel_weather import by_city_and_month
from geoweather.plans.tables import Tables
from geoweather.schemas import HOTEL_FIELDS

T0 = dt.datetime(2023, 11, 1)
TOPIC = "topic_part int, msg_offset bigint, msg_key string, payload string, arrival_ts timestamp"


@pytest.mark.parametrize("offsets_at_once", [100_000, 700])
def test_lateness_equals_walking_the_topic(spark, tiny, offsets_at_once):
    topic = Tables(spark, tiny).topic("weather_topic")
    rows = {(r[0], r[1]): r[2] for r in topic.select("topic_part", "msg_offset", "arrival_ts").collect()}
    late, newest = defaultdict(list), {}
    for (part, _), ts in sorted(rows.items()):
        newest[part] = max(newest.get(part, ts), ts)
        late[part].append((newest[part] - ts) / dt.timedelta(seconds=1))
    found = {r["topic_part"]: r[1:] for r in lateness_summary(message_lateness(topic, offsets_at_once)).collect()}
    assert set(found) == set(late)
    for part, values in late.items():
        values.sort()
        p99, p999 = (values[math.ceil(len(values) * m / 1000) - 1] for m in (990, 999))
        assert found[part] == (len(values), sum(v > 0 for v in values), p99, p999, values[-1])


def test_version_history_spans(spark):
    # invented messages: a late arrival, a repeated row, a deletion and a return
    def value(c):
        return json.dumps({"Id": 1, "wthr_date": "2023-08-01", "avg_tmpr_c": c})

    steps = [(0, 1, value(1.0)), (1, 5, value(2.0)), (1, 5, value(2.0)), (2, 3, value(2.0)), (3, 7, None), (4, 9, value(4.0))]
    rows = [(0, offset, "1/2023-08-01", payload, T0 + dt.timedelta(hours=h)) for offset, h, payload in steps]
    topic = spark.createDataFrame(rows, TOPIC)
    found = version_history(topic).orderBy("version").collect()
    hours = [(r.version, *[t and (t - T0).total_seconds() / 3600 for t in (r.valid_from, r.valid_to)], r.avg_tmpr_c) for r in found]
    assert hours == [(1, 1, 5, 1.0), (2, 5, 5, 2.0), (3, 5, 7, 2.0), (4, 9, None, 4.0)]


def test_open_versions_are_the_current_view(spark, tiny):
    topic = Tables(spark, tiny).topic("daily_changelog")
    columns = ["msg_key", "Id", "wthr_date", "avg_tmpr_f", "avg_tmpr_c"]
    still_open = version_history(topic).where("valid_to IS NULL").select(columns)
    current = current_view(topic).select(columns)
    assert still_open.exceptAll(current).isEmpty() and current.exceptAll(still_open).isEmpty()


def test_city_months(spark):
    rows = [
        (1, "us", "Rome", "2023-08-01", 10.0, 50.0), (1, "us", "Rome", "2023-08-02", None, None),
        (2, "US", "Rome", "2023-08-01", 20.0, None), (2, "US", "Rome", "2023-09-01", None, None), (3, None, None, "2023-08-01", 5.0, 41.0),
    ]
    days = spark.createDataFrame(rows, "Id long, Country string, City string, wthr_date string, avg_tmpr_c double, avg_tmpr_f double")
    assert {tuple(r) for r in by_city_and_month(days).collect()} == {
        ("US", "Rome", "2023-08", 2, 3, 2, 15.0, 10.0, 20.0, 50.0),
        ("US", "Rome", "2023-09", 1, 1, 0, None, None, None, None),
        (None, None, "2023-08", 1, 1, 1, 5.0, 5.0, 5.0, 41.0),
    }


def test_staged_hotels_read_back(spark, tiny):
    staged = {r["Id"]: (r["GeoHash"], json.loads(r["payload"])) for r in messages.stage_hotel_topic(spark, tiny).collect()}
    dimension = messages.hotel_dimension(spark, tiny).withColumn("cell", geohash4("Latitude", "Longitude")).collect()
    assert len(staged) == len(dimension)
    for hotel in dimension:
        want = {name: hotel[name] for name in HOTEL_FIELDS} | {"GeoHash": hotel["cell"] or hotel["GeoHash"]}
        assert staged[hotel["Id"]] == (want["GeoHash"], want)
