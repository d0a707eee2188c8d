from geoweather.session import work_dir
from geoweather.sources.history import read_history, register_history, write_history


def test_partitioned_round_trip_keeps_padding(spark, tiny):
    rows = read_history(spark, f"{tiny}/weather_readings.parquet")
    folder = work_dir(spark, "history-io")
    write_history(rows, folder)
    back = read_history(spark, folder)
    assert back.schema == rows.schema
    assert back.where("month = '08'").count() > 0 and back.where("month = '8'").count() == 0
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)

    table = register_history(spark, "weather_history_test", folder)
    assert table.count() == rows.count()
    parts = spark.sql("SHOW PARTITIONS weather_history_test").count()
    assert parts == rows.select("year", "month", "day").distinct().count()


def test_quarantine_and_passing_rows_make_up_the_table(spark, tiny):
    from geoweather.plans.history import weather_reading_passing, weather_reading_quarantine

    total = read_history(spark, f"{tiny}/weather_readings.parquet").count()
    assert weather_reading_passing(spark, tiny).count() + weather_reading_quarantine(spark, tiny).count() == total
