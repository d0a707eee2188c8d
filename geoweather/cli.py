"""Run a job over a tables folder and write its result.

    python -m geoweather JOB TABLES_DIR OUT_DIR

The output is Parquet; tables the weather service partitions are written
that way (the enriched history by year/month/day, hotel-day tables by date,
the quarantine by topic).  ``spark.checkpoint.dir`` must name a shared
folder for jobs that keep state.

    python -m geoweather.serve FOLDER --servers HOST:PORT

runs hotel daily weather as a live service: see ``geoweather.serve``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from geoweather.plans import changelog, diagnostics, history, hotel_weather, incremental, messages
from geoweather.session import recommended_conf
from geoweather.streaming import jobs as streaming

# Each job with the columns its output is partitioned by.
JOBS = {
    "hotel_daily_weather": (hotel_weather.hotel_daily_weather, ["wthr_date"]),
    "hotel_day_reading_counts": (hotel_weather.hotel_day_reading_counts, ["wthr_date"]),
    "hotel_daily_weather_zero_fill": (hotel_weather.hotel_daily_weather_zero_fill, ["wthr_date"]),
    "hotel_daily_weather_derived_days": (hotel_weather.hotel_daily_weather_derived_days, ["wthr_date"]),
    "hotel_daily_weather_recomputed_cells": (hotel_weather.hotel_daily_weather_recomputed_cells, ["wthr_date"]),
    "hotel_daily_weather_from_topic": (hotel_weather.hotel_daily_weather_from_topic, ["wthr_date"]),
    "hotel_daily_weather_incremental_upsert": (incremental.hotel_daily_weather_incremental_upsert, ["wthr_date"]),
    "hotel_daily_weather_stream": (streaming.hotel_daily_weather_stream, ["wthr_date"]),
    "city_monthly_weather": (hotel_weather.city_monthly_weather, []),
    "hotel_weather_coverage": (hotel_weather.hotel_weather_coverage, []),
    "decode_weather_messages": (messages.decode_weather_messages, ["topic_part"]),
    "decode_hotel_messages": (messages.decode_hotel_messages, []),
    "decode_day_messages": (messages.decode_day_messages, []),
    "rejected_messages": (messages.rejected_messages, ["topic"]),
    "hotel_dimension": (messages.hotel_dimension, []),
    "weather_geohash": (history.weather_geohash, ["year", "month", "day"]),
    "weather_reading_quarantine": (history.weather_reading_quarantine, ["reason"]),
    "weather_reading_passing": (history.weather_reading_passing, ["year", "month", "day"]),
    "cell_day_stats": (history.cell_day_stats, []),
    "stage_weather_topic": (history.stage_weather_topic, ["topic_part"]),
    "stage_hotel_topic": (messages.stage_hotel_topic, []),
    "stage_day_topic": (history.stage_day_topic, []),
    "changelog_current_view": (changelog.changelog_current_view, []),
    "changelog_version_history": (changelog.changelog_version_history, []),
    "changelog_repair": (changelog.changelog_repair, ["action"]),
    "changelog_typed_scan": (changelog.changelog_typed_scan, []),
    "encode_hotel_day_json": (changelog.encode_hotel_day_json, []),
    "output_audit": (changelog.output_audit, []),
    "null_hotel_day_reasons": (diagnostics.null_hotel_day_reasons, []),
    "neighbour_cell_fallback": (diagnostics.neighbour_cell_fallback, []),
    "window_missed_readings": (diagnostics.window_missed_readings, []),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="geoweather", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("out_dir")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"geoweather-{args.job}")
    for key, value in recommended_conf().items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    job, partition_by = JOBS[args.job]
    writer = job(spark, args.tables_dir).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(args.out_dir)


if __name__ == "__main__":
    main()
