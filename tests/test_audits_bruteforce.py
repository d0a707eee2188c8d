"""Audit jobs against plain-Python answers computed from their definitions."""

import json
import re

import numpy as np
import pandas as pd

from geoweather.functions.geohash import ALPHABET
from geoweather.operators.weather import with_cell
from geoweather.plans import diagnostics, messages
from geoweather.plans.hotel_weather import hotel_daily_weather
from geoweather.plans.tables import Tables

DECIMAL = re.compile(r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
INTEGER = re.compile(r"^-?[0-9]+$")
WINDOW_US = 10 * 86400 * 1_000_000
RECORDS = {
    "weather_topic": ({"lat": "d", "lng": "d", "wthr_date": "s", "avg_tmpr_f": "d", "avg_tmpr_c": "d",
                       "year": "s", "month": "s", "day": "s"}, None),
    "hotel_topic": ({"Id": "i", "Name": "s", "Country": "s", "City": "s", "Address": "s",
                     "Latitude": "d", "Longitude": "d", "GeoHash": "s"}, "Id"),
    "day_topic": ({"wthr_date": "s", "year": "s", "month": "s", "day": "s"}, "wthr_date"),
}


def reason(payload, fields, required):
    if payload is None:
        return "null_payload"
    try:
        obj = json.loads(payload)
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict):
        return "malformed"
    if any(k not in fields for k in obj):
        return "unknown_field"
    for name, kind in fields.items():
        v = obj.get(name)
        if v is None or kind == "s":
            continue
        pattern = DECIMAL if kind == "d" else INTEGER
        if isinstance(v, bool) or not (
            (isinstance(v, int) or (kind == "d" and isinstance(v, float)))
            or (isinstance(v, str) and pattern.match(v))
        ):
            return "bad_value"
    if required and obj.get(required) is None:
        return "missing_required"
    return None


def micros(s):
    return pd.to_datetime(s, utc=True).dt.tz_localize(None).astype("datetime64[us]").astype("int64")


def test_rejected_messages(spark, tiny):
    want = []
    for topic, (fields, required) in RECORDS.items():
        df = pd.read_parquet(f"{tiny}/{topic}.parquet").drop_duplicates(["topic_part", "msg_offset"])
        for r in df.itertuples(index=False):
            why = reason(r.payload, fields, required)
            if why:
                want.append((topic, r.topic_part, r.msg_offset, why))
    got = messages.rejected_messages(spark, tiny).toPandas()
    assert sorted(want) == sorted(zip(got.topic, got.topic_part, got.msg_offset, got.reason))


def _xy(cell):
    bits = "".join(format(ALPHABET.index(ch), "05b") for ch in cell)
    return int(bits[0::2], 2), int(bits[1::2], 2)


def _cell(x, y):
    bits = "".join(a + b for a, b in zip(format(x, "010b"), format(y, "010b")))
    return "".join(ALPHABET[int(bits[i : i + 5], 2)] for i in range(0, 20, 5))


def test_neighbour_cell_fallback(spark, tiny):
    t = Tables(spark, tiny)
    hotels = t.hotels().toPandas()
    readings = with_cell(t.history()).toPandas()
    base = hotel_daily_weather(spark, tiny).toPandas()
    valid = hotels[hotels.GeoHash.fillna("").str.fullmatch(f"[{ALPHABET}]{{4}}")]
    cells_of = valid.groupby("Id").GeoHash.apply(set).to_dict()
    by_day = {k: g for k, g in readings[readings.cell.notna()].groupby("wthr_date")}
    want = {}
    for r in base[base.avg_tmpr_c.isna()].itertuples(index=False):
        found = (None, None)
        day = by_day.get(r.wthr_date)
        for ring in (1, 2, 3):
            if day is None or not cells_of.get(r.Id):
                break
            around = set()
            for c in cells_of[r.Id]:
                x, y = _xy(c)
                for dx in range(-ring, ring + 1):
                    for dy in range(-ring, ring + 1):
                        if max(abs(dx), abs(dy)) == ring and 0 <= y + dy < 1024:
                            around.add(_cell((x + dx) % 1024, y + dy))
            rows = day[day.cell.isin(around)]
            if rows.avg_tmpr_c.notna().any():
                found = (ring, rows.avg_tmpr_c.mean())
                break
        want[(r.Id, r.wthr_date)] = found
    got = diagnostics.neighbour_cell_fallback(spark, tiny).toPandas()
    assert len(got) == len(want)
    for r in got.itertuples(index=False):
        ring, mean = want[(r.Id, r.wthr_date)]
        assert (None if pd.isna(r.ring) else int(r.ring)) == ring
        assert (mean is None and pd.isna(r.avg_tmpr_c)) or abs(r.avg_tmpr_c - mean) < 1e-9


def test_window_audits(spark, tiny):
    t = Tables(spark, tiny)
    hotels = t.hotels().toPandas()
    days = t.day_messages().toPandas()
    days = days[days.msg_key == "dummy"]
    day_us = np.sort(micros(days.arrival_ts).to_numpy())
    hotel_us = micros(hotels.arrival_ts).to_numpy()
    gaps = [np.abs(day_us - h).min() / 1e6 for h in hotel_us]
    want_h = {(p, o) for p, o, g in zip(hotels.topic_part, hotels.msg_offset, gaps) if g > 10 * 86400}
    got_h = messages.window_missed_hotels(spark, tiny).toPandas()
    assert set(zip(got_h.topic_part, got_h.msg_offset)) == want_h

    spine = hotels.merge(days, how="cross", suffixes=("_h", "_d"))
    spine["h"], spine["d"] = micros(spine.arrival_ts_h), micros(spine.arrival_ts_d)
    spine = spine[((spine.h - spine.d).abs() <= WINDOW_US) & spine.GeoHash.notna()]
    spine_ts = {k: np.maximum(g.h, g.d).to_numpy() for k, g in spine.groupby(["GeoHash", "wthr_date"])}
    weather = with_cell(t.weather_messages()).toPandas()
    weather = weather[weather.cell.notna()]
    want_w = {}
    for r, ts in zip(weather.itertuples(index=False), micros(weather.arrival_ts).to_numpy()):
        s = spine_ts.get((r.cell, r.wthr_date))
        if s is not None and not (np.abs(s - ts) <= WINDOW_US).any():
            want_w[(r.topic_part, r.msg_offset)] = len(s)
    got_w = diagnostics.window_missed_readings(spark, tiny).toPandas()
    assert dict(zip(zip(got_w.topic_part, got_w.msg_offset), got_w.spine_rows)) == want_w
