"""Hotel daily weather on three message streams, as one checkpointed query.

Each micro-batch stores its messages, works out what they add to each
hotel-day, and appends that to a table of sums:

- new hotels and days meet each other and everything that arrived before;
- new readings meet the hotel-days that were there already.

The means follow from the sums, so readings and hotels count in whatever
order and portions they arrive, and however late.  A batch writes only folders
named after it, which a replay replaces, and reads only earlier ones: after a
stop nothing is lost or counted twice.

Changed hotel-days are published as a changelog at most once per commit
interval, and a current view is kept of that changelog.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweather.functions.json_codec import encode
from geoweather.functions.keys import wire_key
from geoweather.operators.weather import mean_of
from geoweather.plans.changelog import changelog_view_table
from geoweather.schemas import HOTEL_ATTRS, HOTEL_DAY_FIELDS, HOTEL_DAY_RECORD, struct_of
from geoweather.sources.folders import batches
from geoweather.sources.keyed_table import DELETED
from geoweather.streaming.messages import MessageStore, decoded_together
from geoweather.streaming.runner import run, write_batch_folder
from geoweather.streaming.windows import SUMS, hotel_days, weather_sums

#: The hotel-day that arrived first gives the others' attributes; earlier fields decide.
FIRST = [
    ("spine_ts", "timestamp"), ("hotel_ts", "timestamp"), ("hotel_part", "int"), ("hotel_offset", "bigint"),
    ("day_ts", "timestamp"), ("day_part", "int"), ("day_offset", "bigint"), ("year", "string"), ("month", "string"), ("day", "string"),
]
SUM_TYPES = [("n_c", "bigint"), ("sum_c", "double"), ("n_f", "bigint"), ("sum_f", "double")]
CHANGE = [("batch_id", "bigint"), ("msg_key", "string"), ("payload", "string"), ("published_ts", "timestamp")]
VIEW = [("msg_key", "string"), ("msg_offset", "bigint"), ("topic_part", "int"), ("readings", "bigint")]


class HotelWeatherStream:
    """One run of the job, with everything it keeps under ``folder``.

    ``streams`` has a stream of messages for each of 'hotel', 'day' and
    'weather'; ``arrival_ts`` is a message's time.  Give the same folder to go
    on after a stop.  Changes are published at most every ``commit_seconds``
    (0: with each micro-batch), as a changelog in the folder and, if given, by
    ``publish``, which gets a DataFrame of ``msg_key`` and ``payload``; after a
    crash it may get the last messages again.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        streams: dict[str, DataFrame],
        within_days: int = 10,
        commit_seconds: float = 0,
        repeats: bool = True,
        publish: Callable[[DataFrame], None] | None = None,
        merge_every: int = 100,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.streams = streams
        self.within_days = within_days
        self.commit_seconds = commit_seconds
        self.publish = publish
        self.merge_every = merge_every
        self.messages = MessageStore(spark, f"{self.folder}/messages", repeats)
        self.view = changelog_view_table(spark, f"{self.folder}/current_view")
        self.lock = threading.Lock()
        self.stopping = False
        self.published_at = time.monotonic()

    # running

    def start(self, trigger: dict | None = None):
        """Start taking in messages; without a trigger, drain what is there and stop."""
        deleted = T.StructField(DELETED, T.BooleanType())
        self.view.create_if_absent(self.spark.createDataFrame([], T.StructType([*struct_of(VIEW), deleted, *struct_of(HOTEL_DAY_RECORD)])))
        for batch_id, whole in batches(self.spark, self._path("changelog")).items():
            if not whole:
                self._publish(batch_id)
        together = decoded_together(self.streams)
        return run(together.writeStream.foreachBatch(self._take), self._path("_checkpoint"), trigger)

    def drain(self) -> HotelWeatherStream:
        """Take in everything that is there, and publish it."""
        self.start()
        self.publish_pending()
        return self

    def serve(self, every_seconds: float = 10, stopped: threading.Event | None = None) -> None:
        """Keep running until ``stopped`` is set or the query fails; then publish what is pending."""
        stopped = stopped or threading.Event()
        self.stopping = False
        query = self.start({"processingTime": f"{every_seconds} seconds"})
        while query.isActive and not stopped.wait(every_seconds):
            if self._due():
                self.publish_pending()
        if query.exception():
            raise query.exception()
        # between two batches: one that comes after this is left to the next run
        with self.lock:
            self.stopping = True
            query.stop()
        self.publish_pending()

    def publish_pending(self) -> None:
        """Publish the changes that are held back."""
        with self.lock:
            taken = [b for b, whole in batches(self.spark, self._path("sums")).items() if whole]
            if taken and taken[-1] > self._published(taken[-1] + 1):
                self._publish(taken[-1])

    # results

    def changelog(self) -> DataFrame:
        """``batch_id, msg_key, payload, published_ts`` of every message published."""
        return self.spark.read.schema(struct_of(CHANGE)).parquet(self._path("changelog"))

    def current_view(self) -> DataFrame:
        """The latest published value of each hotel-day, with the readings behind its Celsius mean."""
        return self.view.read().select("msg_key", *HOTEL_DAY_FIELDS, "readings")

    # micro-batches

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        with self.lock:
            if self.stopping:
                raise RuntimeError("the service is stopping; the next run takes this batch")
            new = self.messages.keep(batch, batch_id)
            write_batch_folder(self._added(new, batch_id), self._path("sums"), batch_id)
            if batch_id % self.merge_every == self.merge_every - 1:
                write_batch_folder(_summed(self._sums(batch_id)), self._path("merged_sums"), batch_id)
            if self._due() or batch_id in batches(self.spark, self._path("changelog")):
                self._publish(batch_id)

    def _added(self, new: set[str], batch_id: int) -> DataFrame:
        """``Id, wthr_date, first, SUMS``: what the batch's messages add to each hotel-day."""
        now = {kind: self.messages.accepted(kind, since=batch_id, before=batch_id + 1) for kind in self.streams}
        old = {kind: self.messages.accepted(kind, before=batch_id) for kind in self.streams}
        whole = {kind: self.messages.accepted(kind, before=batch_id + 1) for kind in self.streams}

        arrived = []
        if "hotel" in new:
            arrived.append(hotel_days(now["hotel"], whole["day"], self.within_days))
        if "day" in new and batch_id > 0:
            arrived.append(hotel_days(old["hotel"], now["day"], self.within_days))
        added = []
        if arrived:
            spine = reduce(DataFrame.unionByName, arrived)
            nothing = [F.lit(0).cast(t).alias(s) for s, t in SUM_TYPES]
            added.append(spine.select("Id", "wthr_date", F.struct(*[n for n, _ in FIRST]).alias("first"), *nothing))
            if batch_id > 0:
                added.append(self._counted(spine, old["weather"], reduce(DataFrame.unionByName, [now["hotel"], old["hotel"]])))
        if "weather" in new:
            hotels = whole["hotel"].join(now["weather"].select(F.col("cell").alias("GeoHash")).distinct(), "GeoHash", "left_semi")
            added.append(self._counted(hotel_days(hotels, whole["day"], self.within_days), now["weather"], hotels))
        if not added:
            return self.spark.createDataFrame([], self._sum_schema())
        return _summed(reduce(DataFrame.unionByName, added))

    def _counted(self, spine: DataFrame, weather: DataFrame, hotels: DataFrame) -> DataFrame:
        near = weather.join(hotels.select(F.col("GeoHash").alias("cell")).distinct(), "cell", "left_semi")
        none = F.lit(None).cast(struct_of(FIRST)).alias("first")
        return weather_sums(spine, near, self.within_days).select("Id", "wthr_date", none, *SUMS)

    @staticmethod
    def _sum_schema() -> T.StructType:
        return T.StructType([*struct_of([("Id", "bigint"), ("wthr_date", "string")]), T.StructField("first", struct_of(FIRST)), *struct_of(SUM_TYPES)])

    def _sums(self, upto: int, after: int = -1) -> DataFrame:
        """What the batches after ``after`` and up to ``upto`` added, from as few files as possible."""
        reader = self.spark.read.schema(T.StructType([*self._sum_schema(), T.StructField("batch_id", T.LongType())]))
        merged = [b for b, whole in batches(self.spark, self._path("merged_sums")).items() if whole and b <= upto]
        base = merged[-1] if merged and after < 0 else after
        rows = reader.parquet(self._path("sums")).where((F.col("batch_id") > base) & (F.col("batch_id") <= upto))
        if merged and after < 0:
            rows = rows.unionByName(reader.parquet(self._path("merged_sums")).where(F.col("batch_id") == base))
        return rows.drop("batch_id")

    # publishing

    def _due(self) -> bool:
        return time.monotonic() - self.published_at >= self.commit_seconds

    def _published(self, before: int) -> int:
        """The last batch before ``before`` whose changes are published."""
        return max((b for b, whole in batches(self.spark, self._path("changelog")).items() if whole and b < before), default=-1)

    def _publish(self, upto: int) -> None:
        """One message for each hotel-day that changed since the last publication."""
        after = self._published(upto)
        totals = self._sums(upto)
        if after >= 0:
            totals = totals.join(self._sums(upto, after).select("Id", "wthr_date").distinct(), ["Id", "wthr_date"], "left_semi")
        totals = _summed(totals).select("Id", "wthr_date", "first.*", *SUMS)
        hotels = self.messages.accepted("hotel", before=upto + 1)
        hotels = hotels.select(F.col("topic_part").alias("hotel_part"), F.col("msg_offset").alias("hotel_offset"), *HOTEL_ATTRS)
        rows = totals.join(hotels, ["hotel_part", "hotel_offset"])
        rows = rows.withColumn("avg_tmpr_f", mean_of("sum_f", "n_f")).withColumn("avg_tmpr_c", mean_of("sum_c", "n_c"))
        rows = rows.select(wire_key("Id", "wthr_date").alias("msg_key"), F.col("n_c").alias("readings"), *HOTEL_DAY_FIELDS).persist()
        changes = rows.select("msg_key", encode(HOTEL_DAY_FIELDS).alias("payload"), F.current_timestamp().alias("published_ts"))
        if self.publish:
            self.publish(changes.select("msg_key", "payload"))
        versions = rows.select("*", F.lit(upto).cast("bigint").alias("msg_offset"), F.lit(0).alias("topic_part"), F.lit(False).alias(DELETED))
        self.view.merge(versions, upto, prepared=True)
        # written last: the folder marks the batch as published
        write_batch_folder(changes, self._path("changelog"), upto)
        rows.unpersist()
        self.published_at = time.monotonic()


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("Id", "wthr_date").agg(F.min("first").alias("first"), *[F.sum(s).alias(s) for s in SUMS])
