import datetime as dt

from geoweather.plans.hotel_weather import daily_weather
from geoweather.plans.incremental import HotelDayTable, apply_history, partition_contributions
from geoweather.session import work_dir

T0 = dt.datetime(2023, 11, 1)
HOTEL_DDL = (
    "topic_part int, msg_offset bigint, arrival_ts timestamp, Id bigint, Name string, Country string, "
    "City string, Address string, Latitude double, Longitude double, GeoHash string"
)
HISTORY_DDL = (
    "lng double, lat double, avg_tmpr_f double, avg_tmpr_c double, wthr_date string, "
    "year string, month string, day string"
)


def test_partitions_merge_to_the_batch_result_and_reapply_changes_nothing(spark):
    hotels = spark.createDataFrame(
        [(0, 0, T0, 1, "A", "x", "y", "z", 0.0, 0.0, "s000"),
         (0, 1, T0, 2, "B", "x", "y", "z", 49.2, -114.2, "c2wz")],
        HOTEL_DDL,
    )
    days = spark.createDataFrame(
        [("2023-08-01", "2023", "08", "01"), ("2023-08-02", "2023", "08", "02")],
        "wthr_date string, year string, month string, day string",
    )
    history = spark.createDataFrame(
        [
            (0.01, 0.01, 50.0, 10.0, "2023-08-01", "2023", "08", "01"),
            (0.01, 0.01, None, 20.0, "2023-08-01", "2023", "08", "01"),
            (-114.2, 49.2, 60.0, 15.0, "2023-08-02", "2023", "08", "02"),
            # A row filed under another partition than its date.
            (0.01, 0.01, 70.0, 30.0, "2023-08-02", "2023", "08", "01"),
            (0.01, 0.01, 80.0, 40.0, "2023-08-09", "2023", "08", "09"),
        ],
        HISTORY_DDL,
    )
    table = HotelDayTable(spark, work_dir(spark, "test-upsert"))
    table.create(hotels, days)
    contributions = partition_contributions(hotels, days, history).cache()
    first = contributions.where("part = '2023/08/01'").drop("part")
    table.apply("2023/08/01", first)
    table.apply("2023/08/01", first)
    apply_history(table, hotels, days, history)
    apply_history(table, hotels, days, history)
    got = sorted((r.Id, r.wthr_date, r.avg_tmpr_c, r.avg_tmpr_f) for r in table.read().collect())
    want = sorted(
        (r.Id, r.wthr_date, r.avg_tmpr_c, r.avg_tmpr_f) for r in daily_weather(hotels, days, history).collect()
    )
    assert got == want
    assert table.applied() == {"2023/08/01", "2023/08/02", "2023/08/09"}


def test_reopened_table_continues(spark):
    hotels = spark.createDataFrame([(0, 0, T0, 1, "A", "x", "y", "z", 0.0, 0.0, "s000")], HOTEL_DDL)
    days = spark.createDataFrame([("2023-08-01", "2023", "08", "01")], "wthr_date string, year string, month string, day string")
    history = spark.createDataFrame(
        [(0.01, 0.01, 50.0, 10.0, "2023-08-01", "2023", "08", "01"),
         (0.01, 0.01, 70.0, 30.0, "2023-08-01", "2023", "08", "02")],
        HISTORY_DDL,
    )
    path = work_dir(spark, "test-upsert-reopen")
    table = HotelDayTable(spark, path)
    table.create(hotels, days)
    rows = partition_contributions(hotels, days, history).cache()
    table.apply("2023/08/01", rows.where("part = '2023/08/01'").drop("part"))
    reopened = HotelDayTable(spark, path)
    apply_history(reopened, hotels, days, history)
    assert [(r.avg_tmpr_c, r.avg_tmpr_f) for r in reopened.read().collect()] == [(20.0, 60.0)]


def test_stopped_partition_is_finished_and_applied_ones_are_not_read_again(spark):
    hotels = spark.createDataFrame([(0, 0, T0, 1, "A", "x", "y", "z", 0.0, 0.0, "s000")], HOTEL_DDL)
    days = spark.createDataFrame(
        [("2023-08-01", "2023", "08", "01"), ("2023-08-02", "2023", "08", "02")],
        "wthr_date string, year string, month string, day string",
    )
    old = [(0.01, 0.01, 50.0, 10.0, f"2023-08-0{d}", "2023", "08", "01") for d in (1, 2)]
    table = HotelDayTable(spark, work_dir(spark, "test-upsert-stopped"))
    table.create(hotels, days)
    history = spark.createDataFrame(old, HISTORY_DDL)
    rows = partition_contributions(hotels, days, history).drop("part")
    table.merge("2023/08/01", rows.where("wthr_date = '2023-08-01'"))  # stopped before the second date
    apply_history(table, hotels, days, history)
    assert {(r.wthr_date, r.avg_tmpr_c) for r in table.read().collect()} == {("2023-08-01", 10.0), ("2023-08-02", 10.0)}

    # the applied partition would count twice as warm if it were read again
    later = [(*r[:3], 20.0, *r[4:]) for r in old] + [(0.01, 0.01, 50.0, 30.0, "2023-08-02", "2023", "08", "02")]
    apply_history(table, hotels, days, spark.createDataFrame(later, HISTORY_DDL))
    assert {(r.wthr_date, r.avg_tmpr_c) for r in table.read().collect()} == {("2023-08-01", 10.0), ("2023-08-02", 20.0)}
