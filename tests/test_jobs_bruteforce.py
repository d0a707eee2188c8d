"""Staging, audit and coverage jobs against answers computed in pandas from their definitions."""

import json

import pandas as pd
import pytest

from geoweather.plans import changelog, history, hotel_weather, messages
from geoweather.plans.tables import Tables
from geoweather.schemas import DAY_FIELDS, HISTORY_FIELDS, HOTEL_ATTRS, HOTEL_DAY_FIELDS


def plain(value):
    return None if value is None or value != value else value


def rows(frame, columns):
    return [tuple(map(plain, r)) for r in frame[columns].astype(object).itertuples(index=False)]


@pytest.fixture(scope="module")
def hotels(spark, tiny):
    return Tables(spark, tiny).hotels().toPandas().sort_values(["arrival_ts", "topic_part", "msg_offset"])


@pytest.fixture(scope="module")
def dates(spark, tiny):
    days = Tables(spark, tiny).day_messages().toPandas()
    return set(days[days["msg_key"] == "dummy"]["wthr_date"])


@pytest.fixture(scope="module")
def readings(spark, tiny):
    frame = pd.read_parquet(f"{tiny}/weather_readings.parquet")
    cells = history.weather_geohash(spark, tiny).toPandas()
    assert len(frame) == len(cells)
    return cells


@pytest.fixture(scope="module")
def log(tiny):
    return pd.read_parquet(f"{tiny}/daily_changelog.parquet").drop_duplicates(["topic_part", "msg_offset"])


@pytest.fixture(scope="module")
def hotel_days(spark, tiny):
    return hotel_weather.hotel_daily_weather(spark, tiny).toPandas()


def test_key_gaps_and_output_audit(spark, tiny, hotels, dates, log):
    expected = {f"{i}/{d}" for i in hotels["Id"] for d in dates}
    last = log.sort_values("msg_offset").groupby("msg_key").tail(1)
    present = set(last[last["payload"].notna()]["msg_key"])
    gaps = {(r["msg_key"], r["side"]) for r in changelog.changelog_key_gaps(spark, tiny).collect()}
    assert gaps == {(k, "missing") for k in expected - present} | {(k, "unexpected") for k in present - expected}

    typed = [json.loads(p) for p in log["payload"].dropna()]
    groups = pd.Series([(r["Id"], r["Name"], r["wthr_date"]) for r in typed]).value_counts()
    audit = changelog.output_audit(spark, tiny).first().asDict()
    assert audit == {
        "records": len(log), "distinct_keys": log["msg_key"].nunique(), "hotels": hotels["Id"].nunique(), "days": len(dates),
        "expected_keys": len(expected), "surplus_versions": len(log) - log["msg_key"].nunique(),
        "duplicate_groups": int((groups > 1).sum()), "missing_keys": len(expected - present), "unexpected_keys": len(present - expected),
    }


def test_staged_weather_reads_back_as_the_history(spark, tiny, readings):
    staged = history.stage_weather_topic(spark, tiny).toPandas()
    assert staged["msg_key"].isna().all()
    back = [json.loads(p) for p in staged["payload"]]
    assert all(set(r) == set(HISTORY_FIELDS) for r in back)
    assert [int(r["day"]) % 8 for r in back] == staged["topic_part"].tolist()
    found = sorted((tuple(r[f] for f in HISTORY_FIELDS) for r in back), key=str)
    assert found == sorted(rows(readings, HISTORY_FIELDS), key=str)


def test_staged_days_are_the_dates_of_the_history(spark, tiny, readings):
    staged = history.stage_day_topic(spark, tiny).toPandas()
    assert set(staged["msg_key"]) == {"dummy"}
    found = rows(staged, DAY_FIELDS)
    assert len(found) == len(set(found)) and set(found) == set(rows(readings, DAY_FIELDS))
    assert [tuple(json.loads(p)[f] for f in DAY_FIELDS) for p in staged["payload"]] == found


def test_derived_calendar(spark, tiny, hotels, readings):
    found = hotel_weather.hotel_daily_weather_derived_days(spark, tiny).select("Id", *DAY_FIELDS).toPandas()
    dates = readings["wthr_date"].dropna().unique()
    assert sorted(rows(found, ["Id", *DAY_FIELDS])) == sorted((i, d, d[:4], d[5:7], d[8:10]) for i in hotels["Id"].unique() for d in dates)


def test_geohash_check_and_density(spark, tiny, hotels, readings):
    checked = messages.hotel_geohash_check(spark, tiny).toPandas()
    assert len(checked) == len(hotels)
    for _, given, cell, agrees in rows(checked, ["msg_offset", "GeoHash", "cell", "agrees"]):
        assert agrees == (None if given is None or cell is None else given == cell)
    per_cell = readings["cell"].value_counts()
    want = set()
    for cell, group in hotels.dropna(subset="GeoHash").groupby("GeoHash"):
        n = int(per_cell.get(cell, 0))
        want.add((cell, group["Id"].nunique(), len(group), n, len(group) * n))
    found = history.cell_hotel_density(spark, tiny).toPandas()
    assert set(rows(found, ["GeoHash", "hotels", "messages", "readings", "cell_pairs"])) == want


def test_day_calendar_check(spark, tiny, readings):
    days = Tables(spark, tiny).day_messages().toPandas()
    found = history.day_calendar_check(spark, tiny).toPandas()
    want = set()
    for d in {*days["wthr_date"], *readings["wthr_date"].dropna()}:
        sent = days[days["wthr_date"] == d]
        dummy = int((sent["msg_key"] == "dummy").sum())
        want.add((d, len(sent), dummy, int((readings["wthr_date"] == d).sum()), dummy > 0))
    assert set(rows(found, ["wthr_date", "day_messages", "dummy_messages", "readings", "in_calendar"])) == want


def test_duplicate_weather_messages(spark, tiny):
    topic = pd.read_parquet(f"{tiny}/weather_topic.parquet").drop_duplicates(["topic_part", "msg_offset"]).dropna(subset="payload")
    groups = topic.groupby("payload").agg(n=("msg_offset", "size"), a=("msg_offset", "min"), b=("msg_offset", "max"), p=("topic_part", "nunique"))
    want = set(groups[groups["n"] > 1].reset_index().itertuples(index=False, name=None))
    found = messages.duplicate_weather_messages(spark, tiny).toPandas()
    assert want and set(rows(found, ["payload", "messages", "first_offset", "last_offset", "topic_parts"])) == want


def test_dimension_conflicts_and_spine(spark, tiny, hotels, dates):
    found = {r["Id"]: r for r in messages.hotel_dimension(spark, tiny).collect()}
    conflicts = {r["Id"]: (r["messages"], r["variants"], r["cells"]) for r in messages.hotel_identity_conflicts(spark, tiny).collect()}
    want = {}
    for i, group in hotels.groupby("Id"):
        attributes = rows(group, HOTEL_ATTRS)
        assert tuple(found[i][a] for a in HOTEL_ATTRS) == attributes[0]
        assert (found[i]["messages"], found[i]["cells"]) == (len(group), group["GeoHash"].nunique())
        if len(set(attributes)) > 1:
            want[i] = (len(group), len(set(attributes)), group["GeoHash"].nunique())
    assert conflicts == want and len(found) == hotels["Id"].nunique()
    spine = messages.hotel_day_spine(spark, tiny).select("topic_part", "msg_offset", "wthr_date").toPandas()
    assert len(spine) == len(hotels) * len(dates) == len(spine.drop_duplicates())


def test_coverage_and_encoded_rows(spark, tiny, hotel_days):
    found = hotel_weather.hotel_weather_coverage(spark, tiny).toPandas().set_index("Id")
    measured = hotel_days.groupby("Id")["avg_tmpr_c"].count()
    assert (found["days_with_temperature"].sort_index() == measured.sort_index()).all()
    assert (found["days_with_temperature"] + found["days_without"] == hotel_days["wthr_date"].nunique()).all()
    encoded = {r["msg_key"]: json.loads(r["payload"]) for r in changelog.encode_hotel_day_json(spark, tiny).collect()}
    assert len(encoded) == len(hotel_days)
    for row in rows(hotel_days, HOTEL_DAY_FIELDS):
        value = encoded[f"{row[0]}/{row[HOTEL_DAY_FIELDS.index('wthr_date')]}"]
        assert list(value) == HOTEL_DAY_FIELDS
        assert all(a == b or abs(a - b) <= 1e-9 * abs(b) for a, b in zip(value.values(), row, strict=True))


def test_batch_diff(spark, tiny, hotel_days, log):
    last = log.sort_values("msg_offset").groupby("msg_key").tail(1)["payload"].dropna()
    stored = {(r["Id"], r["wthr_date"]): (r["avg_tmpr_c"], r["avg_tmpr_f"]) for r in map(json.loads, last)}
    batch = {r[:2]: r[2:] for r in rows(hotel_days, ["Id", "wthr_date", "avg_tmpr_c", "avg_tmpr_f"])}

    def differ(a, b):
        return (a is None) != (b is None) or (a is not None and abs(a - b) > 1e-9 * max(abs(a), abs(b)))

    want = {}
    for key in {*stored, *batch}:
        if key not in stored:
            want[key] = "only_batch"
        elif key not in batch:
            want[key] = "only_changelog"
        elif any(map(differ, stored[key], batch[key])):
            want[key] = "value_differs"
    assert {(r["Id"], r["wthr_date"]): r["status"] for r in changelog.changelog_batch_diff(spark, tiny).collect()} == want
