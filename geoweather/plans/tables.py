"""Access to the input tables of one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from geoweather.operators import decode
from geoweather.operators.calendar import calendar_from_messages
from geoweather.sources.history import read_history
from geoweather.sources.topics import read_topic


@dataclass
class Tables:
    """The weather service's inputs under one folder.

    ``weather_readings`` is the Parquet weather history (a file or a
    year/month/day tree); ``weather_topic``, ``hotel_topic``, ``day_topic``
    and ``daily_changelog`` are captured message topics.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def spread(self, df: DataFrame) -> DataFrame:
        """Spread a narrow scan over the cluster before per-row work.

        A table stored as a few large row groups scans in a few tasks, which
        would leave the geohash and JSON work of all its rows to them.  When
        the scan has fewer partitions than the default parallelism, rows are
        redistributed round-robin; a wide scan is left as it is.
        """
        target = self.spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < target:
            return df.repartition(target)
        return df

    def history(self) -> DataFrame:
        return self.spread(read_history(self.spark, self.path("weather_readings")))

    def topic(self, name: str) -> DataFrame:
        return self.spread(read_topic(self.spark, self.path(name)))

    def hotels(self) -> DataFrame:
        """Accepted hotel messages."""
        return decode.accepted_hotels(self.topic("hotel_topic"))

    def day_messages(self) -> DataFrame:
        """Accepted day messages with their key."""
        return decode.accepted_days(self.topic("day_topic"))

    def calendar(self) -> DataFrame:
        """Distinct dates of accepted day messages keyed 'dummy'."""
        return calendar_from_messages(self.day_messages())

    def weather_messages(self) -> DataFrame:
        """Accepted weather messages."""
        return decode.accepted_weather(self.topic("weather_topic"))
