from geoweather.functions import json_codec
from geoweather.schemas import DAY_RECORD, HOTEL_RECORD, WEATHER_RECORD


def decode(spark, payloads, record, required=()):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, payload string")
    return {r.i: r for r in json_codec.decode(df, record, required=required).collect()}


def test_weather_reasons(spark):
    # Payloads below are made up for the test.
    payloads = [
        '{"lat":1.5,"lng":"2.25","wthr_date":"2023-08-01","avg_tmpr_f":50,"avg_tmpr_c":10,'
        '"year":"2023","month":"08","day":"01"}',
        None,
        '{"lat":1.5,"lng":2',
        '[{"lat":1}]',
        '{"Lat":1.5}',
        '{"lat":"n/a"}',
        '{"lat":true}',
        '{"lat":1.5} trailing',
        '{}',
        '  { "wthr_date" : "2023-8-1" , "lat" : null }  ',
    ]
    got = decode(spark, payloads, WEATHER_RECORD)
    assert got[0].reason is None and got[0].lng == 2.25 and got[0].month == "08"
    assert [got[i].reason for i in range(1, 8)] == [
        "null_payload", "malformed", "malformed", "unknown_field", "bad_value", "bad_value", "malformed"
    ]
    assert got[8].reason is None and got[8].lat is None
    assert got[9].reason is None and got[9].wthr_date == "2023-8-1" and got[9].lat is None


def test_hotel_needs_integer_id(spark):
    # Payloads below are made up for the test.
    payloads = [
        '{"Id":"42","Name":" Spaced  ","Latitude":"1e1","GeoHash":"sr34 "}',
        '{"Name":"x"}',
        '{"Id":null}',
        '{"Id":1.5}',
        '{"Id":7,"Stars":5}',
        '{"Id":"abc"}',
    ]
    got = decode(spark, payloads, HOTEL_RECORD, required=("Id",))
    assert got[0].reason is None and got[0].Id == 42 and got[0].Name == " Spaced  " and got[0].Latitude == 10.0
    assert got[0].GeoHash == "sr34 "
    assert [got[i].reason for i in range(1, 6)] == [
        "missing_required", "missing_required", "bad_value", "unknown_field", "bad_value"
    ]


def test_day_requires_date(spark):
    got = decode(spark, ['{"year":"2023"}', '{"wthr_date":"2023-08-01","day":"1"}'], DAY_RECORD, ("wthr_date",))
    assert got[0].reason == "missing_required"
    assert got[1].reason is None and got[1].day == "1"


def test_encode_keeps_nulls(spark):
    df = spark.createDataFrame([(1, None, "é")], "Id bigint, avg_tmpr_c double, Name string")
    text = df.select(json_codec.encode(["Id", "avg_tmpr_c", "Name"])).first()[0]
    assert '"avg_tmpr_c":null' in text and "é" in text


def test_anything_but_one_object_is_malformed(spark):
    """Deliberately corrupted payloads, made up for the test."""
    from geoweather.functions.json_codec import decode, read_fields

    bad = ["{'lat':1.5}", '{"lat":1}{"lng":2}', '{"lat":1} x}', '{"lat":1},{"lat":2}', '{"lat":"a\tb"}', '{"lat":1', "[]", "", "1"]
    bad += ['{"lat":1}]', '{"lat":1}],[', '{"lat":1}] x', '{"lat":1}],[{}', '{"lat":1},{"__seal":"1"}]', '{"lat":1}}', '{"lat":1},"x":{}']
    good = ['{"lat":1.5}', ' {"lat":"2"} ', "{}", '{"lat":null}']
    rows = spark.createDataFrame([(p,) for p in bad + good], "payload string")
    record = [("lat", "double")]
    reasons = {r["payload"]: r["reason"] for r in decode(rows, record).collect()}
    assert reasons == dict.fromkeys(bad, "malformed") | dict.fromkeys(good)
    read = {r[0]: r[1] for r in rows.select("payload", read_fields("payload", record)).collect()}
    assert [p for p in bad + good if read[p] is not None] == good


def test_payloads_are_parsed_once(spark, capsys):
    topic = spark.createDataFrame([('{"Id":1}',)], "payload string")
    json_codec.decode(topic, [("Id", "bigint")]).explain()
    assert capsys.readouterr().out.count("from_json(") == 1
