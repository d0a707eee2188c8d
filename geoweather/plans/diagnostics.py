"""Why hotel-days lack a temperature, and how to fill them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweather.functions.geohash import is_valid_cell
from geoweather.functions.keys import DAY_KEY
from geoweather.operators.hotel_days import days_bounded, on_calendar
from geoweather.operators.hotels import hotel_cells
from geoweather.operators.joins import band_join, salted_join
from geoweather.operators.neighbours import ring_cells
from geoweather.operators.weather import cell_day_stats, mean_of, with_cell
from geoweather.operators.windows import coverage_intervals
from geoweather.plans.hotel_weather import daily_stats
from geoweather.plans.tables import Tables
from geoweather.schemas import HOTEL_FIELDS

WINDOW_DAYS = 10


def null_hotel_day_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hotel-day without a Celsius mean, with the first reason why."""
    t = Tables(spark, tables_dir)
    hotels, history = t.hotels(), t.history()
    rows = daily_stats(hotels, t.calendar(), history).where(F.col("n_c") == 0)
    valid = hotels.groupBy("Id").agg(F.max(is_valid_cell(F.col("GeoHash"))).alias("has_cell"))
    measured_cells = with_cell(history).where(F.col("cell").isNotNull()).select("cell").distinct()
    measured = (
        hotel_cells(hotels)
        .join(measured_cells, on="cell", how="left_semi")
        .select("Id")
        .distinct()
        .withColumn("measured", F.lit(True))
    )
    flagged = rows.join(valid, on="Id", how="left").join(measured, on="Id", how="left")
    reason = (
        F.when(~F.coalesce(F.col("has_cell"), F.lit(False)), F.lit("no_cell"))
        .when(F.col("measured").isNull(), F.lit("cell_never_measured"))
        .when(F.col("readings") == 0, F.lit("no_reading_that_day"))
        .otherwise(F.lit("only_null_readings"))
    )
    return flagged.select("Id", "wthr_date", reason.alias("reason"))


def neighbour_cell_fallback(spark: SparkSession, tables_dir: str, max_ring: int = 3) -> DataFrame:
    """For hotel-days without a reading, the mean of the nearest ring with one."""
    t = Tables(spark, tables_dir)
    hotels, history, days = t.hotels(), t.history(), t.calendar()
    missing = daily_stats(hotels, days, history).where(F.col("n_c") == 0).select("Id", "wthr_date")
    needy = missing.select("Id").distinct()
    cells = hotels.join(needy, on="Id", how="left_semi").select("Id", F.col("GeoHash").alias("cell")).distinct()
    rings = ring_cells(cells, "cell", max_ring).select("Id", "ring", F.col("neighbour").alias("cell")).distinct()
    stats = on_calendar(cell_day_stats(with_cell(history)), days, days_bounded(days))
    joined = salted_join(rings, stats, on=["cell"], salt_by=["Id"])
    per_ring = (
        joined.join(missing, on=["Id", "wthr_date"], how="left_semi")
        .groupBy("Id", "wthr_date", "ring")
        .agg(*[F.sum(c).alias(c) for c in ("n_c", "sum_c", "n_f", "sum_f")])
        .where(F.col("n_c") > 0)
    )
    best = per_ring.groupBy("Id", "wthr_date").agg(
        F.min_by(F.struct("ring", "n_c", "sum_c", "n_f", "sum_f"), F.col("ring")).alias("b")
    )
    out = missing.join(best, on=["Id", "wthr_date"], how="left")
    return out.select(
        "Id",
        "wthr_date",
        F.col("b.ring").cast("int").alias("ring"),
        mean_of(F.col("b.sum_c"), F.col("b.n_c")).alias("avg_tmpr_c"),
        mean_of(F.col("b.sum_f"), F.col("b.n_f")).alias("avg_tmpr_f"),
    )


def hotel_temperature_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated temperatures for hotel-days without a reading in their cell.

    The model is learned per calendar day from the hotel-days that do have a
    mean: an ordinary least-squares line of temperature against absolute
    latitude, fitted from five sums per day (one aggregation, no collect).
    Rows come out with the estimate, the number of training hotel-days and
    the method; days with fewer than two training rows fall back to that
    day's mean.
    """
    t = Tables(spark, tables_dir)
    rows = daily_stats(t.hotels(), t.calendar(), t.history()).select(
        "Id",
        "wthr_date",
        F.abs(F.col("Latitude")).alias("x"),
        mean_of("sum_c", "n_c").alias("c"),
        mean_of("sum_f", "n_f").alias("f"),
    )
    return impute_by_latitude(rows)


#: Degrees between a day's outermost training rows below which a line says nothing.
MIN_LATITUDE_SPREAD = 0.1


def impute_by_latitude(rows: DataFrame) -> DataFrame:
    """Fill null ``c``/``f`` from per-day least-squares lines on ``x``.

    ``rows`` has ``Id, wthr_date, x, c, f``.  Returns the rows whose ``c`` is
    null with ``avg_tmpr_c``, ``avg_tmpr_f``, ``training_rows`` and ``method``.
    """
    train = rows.where(F.col("c").isNotNull() & F.col("x").isNotNull())
    spread = F.max("x") - F.min("x") >= MIN_LATITUDE_SPREAD
    spread_f = F.max(F.when(F.col("f").isNotNull(), F.col("x"))) - F.min(F.when(F.col("f").isNotNull(), F.col("x"))) >= MIN_LATITUDE_SPREAD
    model = train.groupBy("wthr_date").agg(
        F.count(F.lit(1)).alias("training_rows"),
        F.when(spread, F.regr_slope("c", "x")).alias("bc"),
        F.when(spread, F.regr_intercept("c", "x")).otherwise(F.avg("c")).alias("ac"),
        F.when(spread_f, F.regr_slope("f", "x")).alias("bf"),
        F.when(spread_f, F.regr_intercept("f", "x")).otherwise(F.avg("f")).alias("af"),
    )
    todo = rows.where(F.col("c").isNull())
    # The model has one row per calendar day.
    out = todo.join(F.broadcast(model), on="wthr_date", how="left")
    use_line = F.col("bc").isNotNull() & F.col("x").isNotNull()
    return out.select(
        "Id",
        "wthr_date",
        F.when(use_line, F.col("ac") + F.col("bc") * F.col("x")).otherwise(F.col("ac")).alias("avg_tmpr_c"),
        F.when(F.col("bf").isNotNull() & F.col("x").isNotNull(), F.col("af") + F.col("bf") * F.col("x"))
        .otherwise(F.col("af"))
        .alias("avg_tmpr_f"),
        F.coalesce(F.col("training_rows"), F.lit(0)).alias("training_rows"),
        F.when(F.col("training_rows").isNull(), F.lit("none"))
        .when(use_line, F.lit("latitude_line"))
        .otherwise(F.lit("day_mean"))
        .alias("method"),
    )


def spine_rows(hotels: DataFrame, day_messages: DataFrame, within_days: int = WINDOW_DAYS) -> DataFrame:
    """Hotel message x 'dummy' day message pairs arriving within the window.

    ``spine_ts`` is the later of the two arrival times.
    """
    h = hotels.select(
        F.col("topic_part").alias("hotel_part"),
        F.col("msg_offset").alias("hotel_offset"),
        F.col("arrival_ts").alias("hotel_ts"),
        *HOTEL_FIELDS,
    )
    d = day_messages.where(F.col("msg_key") == F.lit(DAY_KEY)).select(
        F.col("topic_part").alias("day_part"),
        F.col("msg_offset").alias("day_offset"),
        F.col("arrival_ts").alias("day_ts"),
        "wthr_date",
        "year",
        "month",
        "day",
    )
    pairs = band_join(h, d, "hotel_ts", "day_ts", within_days * 86400.0)
    return pairs.withColumn("spine_ts", F.greatest("hotel_ts", "day_ts"))


def window_missed_readings(spark: SparkSession, tables_dir: str, within_days: int = WINDOW_DAYS) -> DataFrame:
    """Weather messages matching a hotel-day by cell and date but never in time."""
    t = Tables(spark, tables_dir)
    spine = spine_rows(t.hotels(), t.day_messages(), within_days).where(F.col("GeoHash").isNotNull())
    cover = coverage_intervals(
        spine.select(F.col("GeoHash").alias("cell"), "wthr_date", "spine_ts"),
        keys=["cell", "wthr_date"],
        ts="spine_ts",
        within_seconds=within_days * 86400.0,
    )
    weather = with_cell(t.weather_messages()).where(F.col("cell").isNotNull())
    weather = weather.select("topic_part", "msg_offset", "cell", "wthr_date", "arrival_ts")
    joined = salted_join(weather, cover, on=["cell", "wthr_date"], salt_by=["topic_part", "msg_offset"])
    t_us = F.unix_micros("arrival_ts").cast("double")
    inside = (t_us >= F.col("lo")) & (t_us <= F.col("hi"))
    per_msg = joined.groupBy("topic_part", "msg_offset", "cell", "wthr_date", "arrival_ts").agg(
        F.max(inside).alias("covered"), F.sum("rows").alias("spine_rows")
    )
    return per_msg.where(~F.col("covered")).select(
        "topic_part", "msg_offset", "cell", "wthr_date", "arrival_ts", F.col("spine_rows").cast("bigint")
    )
