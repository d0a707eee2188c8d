"""Jobs whose output is an estimate, checked by accuracy."""

import numpy as np
from pyspark.sql import functions as F

from geoweather.operators.weather import mean_of
from geoweather.plans.changelog import approx_output_key_count
from geoweather.plans.diagnostics import impute_by_latitude
from geoweather.plans.hotel_weather import daily_stats
from geoweather.plans.tables import Tables


def test_imputation_beats_day_mean_on_held_out_rows(spark, data_root):
    d = str(data_root / "sf0.01")
    t = Tables(spark, d)
    rows = daily_stats(t.hotels(), t.calendar(), t.history()).select(
        "Id", "wthr_date", F.abs(F.col("Latitude")).alias("x"),
        mean_of("sum_c", "n_c").alias("c"), mean_of("sum_f", "n_f").alias("f"),
    ).where(F.col("c").isNotNull() & F.col("x").isNotNull())
    held = F.pmod(F.xxhash64("Id", "wthr_date"), F.lit(4)) == 0
    hidden = rows.where(held).select("Id", "wthr_date", F.col("c").alias("truth"))
    train = rows.withColumn("c", F.when(held, F.lit(None)).otherwise(F.col("c")))
    estimates = impute_by_latitude(train).join(hidden, on=["Id", "wthr_date"]).toPandas()
    day_means = rows.where(~held).groupBy("wthr_date").agg(F.avg("c").alias("m"))
    naive = hidden.join(day_means, "wthr_date").toPandas()
    model_error = np.mean(np.abs(estimates.avg_tmpr_c - estimates.truth))
    naive_error = np.mean(np.abs(naive.m - naive.truth))
    assert len(estimates) == hidden.count() > 100
    assert model_error < naive_error


def test_approximate_key_count_within_five_percent(spark, data_root):
    d = str(data_root / "sf0.01")
    row = approx_output_key_count(spark, d).first()
    exact = Tables(spark, d).topic("daily_changelog").select("msg_key").where("msg_key IS NOT NULL").distinct().count()
    assert abs(row.approx_keys - exact) <= 0.05 * exact
    assert row.approx_surplus == row.exact_records - row.approx_keys


def test_latitudes_that_barely_vary_fall_back_to_the_mean(spark):
    from geoweather.plans.diagnostics import impute_by_latitude

    rows = [(i, "2023-08-01", 0.1 + i * 1e-9, 10.0 + i, 50.0 + i) for i in range(11)] + [(99, "2023-08-01", 60.0, None, None)]
    found = impute_by_latitude(spark.createDataFrame(rows, "Id long, wthr_date string, x double, c double, f double")).first()
    assert abs(found["avg_tmpr_c"] - 15) < 1e-9 and abs(found["avg_tmpr_f"] - 55) < 1e-9
