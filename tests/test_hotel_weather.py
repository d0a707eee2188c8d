import datetime as dt

import pytest

from geoweather.plans.hotel_weather import daily_stats, daily_weather
from geoweather.operators.weather import zero_filled

T0 = dt.datetime(2023, 11, 1)
HOTEL_DDL = (
    "topic_part int, msg_offset bigint, arrival_ts timestamp, Id bigint, Name string, Country string, "
    "City string, Address string, Latitude double, Longitude double, GeoHash string"
)
DAY_DDL = "wthr_date string, year string, month string, day string"
READING_DDL = "lat double, lng double, wthr_date string, avg_tmpr_c double, avg_tmpr_f double"


def hotels(spark, rows):
    out = [(0, i, T0 + dt.timedelta(minutes=i), *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(out, HOTEL_DDL)


def days(spark, dates):
    return spark.createDataFrame([(d, d[:4], d[5:7], d[8:10]) for d in dates], DAY_DDL)


def readings(spark, rows):
    return spark.createDataFrame([(la, ln, d, c, c / 0.5556 + 32) for la, ln, d, c in rows], READING_DDL)


def result(df):
    return {(r.Id, r.wthr_date): (r.avg_tmpr_c, r.avg_tmpr_f) for r in df.collect()}


def test_averages_scenario(spark):
    h = hotels(spark, [
        (123, "NeroForte", "us", "Oklahoma", "1st Str", 49.2, -114.2, "c2wz"),
        (1234, "BeforeIForget", "RU", "Moscow", "The Kremlin", 55.45, 37.37, "ucfe"),
        (12345, "SolwayFirth", "CA", "Ontario", "2nd Street", 50.0, 85.0, "vbuk"),
    ])
    w = [("2019-08-04", 49.2, -114.2, c) for c in (13, 17, 6)]
    w += [("2019-10-30", 49.2, -114.2, c) for c in (2, 4)]
    w += [("2019-08-04", 55.45, 37.37, c) for c in (10, 20, 10, 10, 5, 5, 10)]
    w += [("2019-10-30", 55.45, 37.37, c) for c in (8, 2)]
    w += [("2019-12-30", 24.0, 138.0, 24)]
    r = readings(spark, [(la, ln, d, float(c)) for d, la, ln, c in w])
    got = result(daily_weather(h, days(spark, ["2019-08-04", "2019-10-30"]), r))
    assert len(got) == 6
    assert got[(123, "2019-08-04")][0] == 12 and got[(123, "2019-10-30")][0] == 3
    assert got[(1234, "2019-08-04")][0] == 10 and got[(1234, "2019-10-30")][0] == 5
    assert got[(12345, "2019-08-04")] == (None, None) and got[(12345, "2019-10-30")] == (None, None)
    assert got[(123, "2019-08-04")][1] == pytest.approx(53.598272, abs=1e-6)
    assert got[(1234, "2019-10-30")][1] == pytest.approx(40.999280, abs=1e-6)


def test_size_and_consistency_scenario(spark):
    h = hotels(spark, [
        (123, "CanYouHearMe", "us", "Oklahoma", "1st Str", 49.2, -114.2, "c2wz"),
        (1234, "BecauseImLost", "RU", "Moscow", "The Kremlin", 55.45, 37.37, "ucfe"),
    ])
    r = readings(spark, [
        (49.2, -114.2, "2019-07-20", 20.0), (49.2, -114.2, "2019-07-22", 21.4),
        (55.45, 37.37, "2019-07-22", 30.0), (50.0, -114.2, "2019-07-20", 21.0),
        (31.0, 28.0, "2019-07-22", 24.0), (49.2, -114.2, "2020-08-24", 31.0),
    ])
    got = result(daily_weather(h, days(spark, ["2019-07-20", "2019-07-22"]), r))
    assert set(got) == {(123, "2019-07-20"), (123, "2019-07-22"), (1234, "2019-07-20"), (1234, "2019-07-22")}
    assert got[(123, "2019-07-20")][0] == 20 and got[(123, "2019-07-22")][0] == pytest.approx(21.4)
    assert got[(1234, "2019-07-20")] == (None, None) and got[(1234, "2019-07-22")][0] == 30
    assert got[(123, "2019-07-22")][1] == pytest.approx(70.516919, abs=1e-6)


def test_pooling_first_seen_and_cell_rules(spark):
    # Id 1 is sent twice with two cells; Id 2 shares Id 1's first cell;
    # Id 3's GeoHash has five characters and never matches.
    h = hotels(spark, [
        (1, "First", "x", "y", "z", 49.2, -114.2, "c2wz"),
        (2, "Neighbour", "x", "y", "z", 49.2, -114.2, "c2wz"),
        (1, "RENAMED", "x", "y", "z", 55.45, 37.37, "ucfe"),
        (3, "Long", "x", "y", "z", 49.2, -114.2, "c2wzz"),
    ])
    r = readings(spark, [(49.2, -114.2, "2019-07-20", 10.0), (55.45, 37.37, "2019-07-20", 20.0),
                         (55.45, 37.37, "2019-07-20", 30.0)])
    out = daily_weather(h, days(spark, ["2019-07-20"]), r).collect()
    by_id = {row.Id: row for row in out}
    assert by_id[1].avg_tmpr_c == 20 and by_id[1].Name == "First" and by_id[1].GeoHash == "c2wz"
    assert by_id[2].avg_tmpr_c == 10
    assert by_id[3].avg_tmpr_c is None


def test_repeated_message_counts_twice(spark):
    h = hotels(spark, [(1, "A", "x", "y", "z", 0.0, 0.0, "s000"), (1, "A", "x", "y", "z", 0.0, 0.0, "s000")])
    r = readings(spark, [(0.01, 0.01, "2019-07-20", 10.0), (0.01, 0.01, "2019-07-20", 10.0)])
    stats = daily_stats(h, days(spark, ["2019-07-20"]), r).first()
    assert stats.readings == 4 and stats.n_c == 4


def test_missing_temperature_and_zero_fill(spark):
    h = hotels(spark, [(1, "A", "x", "y", "z", 0.0, 0.0, "s000")])
    r = spark.createDataFrame(
        [(0.01, 0.01, "2019-07-20", 10.0, 50.0), (0.01, 0.01, "2019-07-20", None, None), (None, 0.0, "2019-07-20", 4.0, 40.0)],
        READING_DDL,
    )
    d = days(spark, ["2019-07-20"])
    assert daily_weather(h, d, r).first().avg_tmpr_c == 10
    # Zero-filled: the null temperatures count as 0 and the null latitude
    # places the third reading at (0, 0), cell s000.
    assert daily_weather(h, d, zero_filled(r)).first().avg_tmpr_c == pytest.approx(14 / 3)
