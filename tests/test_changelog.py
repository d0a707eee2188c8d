import datetime as dt

from pyspark.sql import functions as F

from geoweather.operators import changelog as cl
from geoweather.plans.changelog import merge_changelog, _versions
from geoweather.session import work_dir
from geoweather.sources.keyed_table import KeyedTable

T0 = dt.datetime(2023, 11, 1)
DDL = "topic_part int, msg_offset bigint, msg_key string, payload string, arrival_ts timestamp"


def rec(i, c):
    c_text = "null" if c is None else str(c)
    return (f'{{"Id":{i},"Name":"H{i}","Country":"x","City":"y","Address":"z","Latitude":1.0,'
            f'"Longitude":2.0,"GeoHash":"s000","avg_tmpr_f":null,"avg_tmpr_c":{c_text},'
            f'"wthr_date":"2023-08-01","year":"2023","month":"08","day":"01"}}')


def messages(spark):
    rows = [
        (0, 0, "1/2023-08-01", rec(1, None)),
        (0, 1, "1/2023-08-01", rec(1, 5.0)),
        (0, 1, "1/2023-08-01", rec(1, 5.0)),  # the same message read twice
        (0, 2, "2/2023-08-01", rec(2, 7.0)),
        (0, 3, "2/2023-08-01", None),  # deletion
        (0, 4, "3/2023-08-01", rec(3, 1.0)),
        (0, 5, "3/2023-08-01", "{bad"),
    ]
    return spark.createDataFrame([(p, o, k, v, T0 + dt.timedelta(hours=o)) for p, o, k, v in rows], DDL)


def test_current_view_applies_latest_and_deletes(spark):
    view = {r.msg_key: r for r in cl.current_view(messages(spark)).collect()}
    assert set(view) == {"1/2023-08-01", "3/2023-08-01"}
    assert view["1/2023-08-01"].avg_tmpr_c == 5.0
    assert view["3/2023-08-01"].Id is None


def test_typed_scan_and_duplicates(spark):
    typed = cl.typed_scan(messages(spark))
    assert typed.count() == 4
    assert typed.schema["wthr_date"].dataType.simpleString() == "date"
    dups = cl.duplicate_keys(typed).collect()
    assert [(d.cnt, d.name) for d in dups] == [(2, "H1")]


def test_merge_equals_rebuild_and_is_idempotent(spark):
    msgs = messages(spark)
    early, late = msgs.where(F.col("msg_offset") <= 2), msgs.where(F.col("msg_offset") > 2)
    table = KeyedTable(spark, work_dir(spark, "test-merge"), key=["msg_key"], order=["msg_offset", "topic_part"],
                       buckets=4)
    table.create(_versions(cl.latest_messages(early)))
    merge_changelog(table, late, 1)
    first = sorted(map(tuple, table.read().select("msg_key", "avg_tmpr_c").collect()))
    merge_changelog(table, late, 1)
    merge_changelog(table, early, 2)  # older messages never overwrite newer ones
    again = sorted(map(tuple, table.read().select("msg_key", "avg_tmpr_c").collect()))
    rebuilt = sorted(map(tuple, cl.current_view(msgs).select("msg_key", "avg_tmpr_c").collect()))
    assert first == rebuilt == again


def test_date_partitioned_view_with_odd_keys(spark):
    from geoweather.plans.changelog import changelog_view_table

    # Keys made up for the test, some with characters that paths escape.
    rows = [(0, i, k, rec(i, float(i)), T0) for i, k in enumerate(["1/2023-08-01", "2/x:y", "3", "4/a b", "5/2023-08-01"])]
    msgs = spark.createDataFrame(rows, DDL)
    table = changelog_view_table(spark, work_dir(spark, "test-odd-keys"))
    table.create(_versions(cl.latest_messages(msgs.where("msg_offset < 2"))))
    merge_changelog(table, msgs, 1)
    merge_changelog(table, msgs, 1)
    got = sorted(map(tuple, table.read().select("msg_key", "avg_tmpr_c").collect()))
    want = sorted(map(tuple, cl.current_view(msgs).select("msg_key", "avg_tmpr_c").collect()))
    assert got == want
