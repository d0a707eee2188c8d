"""Hotel daily weather kept current one history partition at a time.

The table holds every hotel-day once, and beside it what each history partition
adds to them: counts and sums per ``(Id, wthr_date)``, in a folder of the
partition's own.  Applying a partition writes that folder and no other file;
applying it again replaces it, which changes nothing.  Means are taken over the
sums of all partitions when the table is read, so they are exact over non-null
values whatever the order of partitions.

Partitions are recorded as applied after their folders are complete.  A re-run
reads only partitions without a record; one that was stopped half way is
applied again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweather.operators import hotel_days as hd
from geoweather.operators.hotels import hotel_cells, hotel_dimension
from geoweather.operators.joins import cross_with_calendar
from geoweather.operators.weather import STATS, mean_of, with_cell
from geoweather.plans.tables import Tables
from geoweather.schemas import DAY_FIELDS, HOTEL_ATTRS
from geoweather.session import work_dir


def part_key() -> F.Column:
    """History partition of a row as text: yyyy/mm/dd."""
    return F.concat_ws("/", "year", "month", "day")


#: Partitions merged between two records; a stopped run applies at most so many again.
RECORD_EVERY = 20
CONTRIBUTION = "Id bigint, wthr_date string, readings bigint, n_c bigint, sum_c double, n_f bigint, sum_f double"


class HotelDayTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def data(self) -> str:
        return f"{self.path}/hotel_days"

    @property
    def added(self) -> str:
        return f"{self.path}/added"

    @property
    def records(self) -> str:
        return f"{self.path}/applied"

    def create(self, hotels: DataFrame, days: DataFrame) -> None:
        """All hotel-days with no contributions yet."""
        dims = hotel_dimension(hotels).select("Id", *HOTEL_ATTRS)
        cross_with_calendar(dims, days.select(*DAY_FIELDS)).write.parquet(self.data)
        self._write(self.spark.createDataFrame([], CONTRIBUTION), "none")
        self.spark.createDataFrame([], "part string").write.parquet(self.records)

    def applied(self) -> set[str]:
        """History partitions whose merge is complete."""
        return {r[0] for r in self.spark.read.schema("part string").parquet(self.records).collect()}

    def apply(self, part: str, contributions: DataFrame) -> None:
        """Merge a history partition and record it as applied."""
        self.merge(part, contributions)
        self.record([part])

    def record(self, parts: list[str]) -> None:
        """Note that the merges of these history partitions are complete."""
        self.spark.createDataFrame([(p,) for p in parts], "part string").coalesce(1).write.mode("append").parquet(self.records)

    def merge(self, part: str, contributions: DataFrame) -> None:
        """Set what partition ``part`` adds, from ``(Id, wthr_date, STATS)`` rows."""
        self._write(contributions.select("Id", "wthr_date", *STATS), part.replace("/", "-"))

    def _write(self, rows: DataFrame, name: str) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{self.added}/part={name}")

    def read(self) -> DataFrame:
        """The hotel daily weather rows with means over all contributions."""
        added = self.spark.read.schema(CONTRIBUTION).parquet(self.added)
        sums = added.groupBy("Id", "wthr_date").agg(*[F.sum(s).alias(s) for s in STATS])
        rows = self.spark.read.parquet(self.data).join(sums, ["Id", "wthr_date"], "left")
        means = [mean_of("sum_f", "n_f").alias("avg_tmpr_f"), mean_of("sum_c", "n_c").alias("avg_tmpr_c")]
        return rows.select("Id", *HOTEL_ATTRS, *means, *DAY_FIELDS)


def partition_contributions(hotels: DataFrame, days: DataFrame, history: DataFrame) -> DataFrame:
    """``(part, Id, wthr_date, STATS)``: what each history partition adds.

    One pass over the history, pre-aggregated per partition, cell and day
    before the join with the hotel cells.
    """
    readings = with_cell(history).withColumn("part", part_key())
    stats = (
        readings.where(F.col("cell").isNotNull())
        .groupBy("part", "cell", "wthr_date")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count("avg_tmpr_c").alias("n_c"),
            F.sum("avg_tmpr_c").alias("sum_c"),
            F.count("avg_tmpr_f").alias("n_f"),
            F.sum("avg_tmpr_f").alias("sum_f"),
        )
    )
    stats = hd.on_calendar(stats, days, hd.days_bounded(days))
    joined = hd.salted_join(hotel_cells(hotels), stats, on=["cell"], salt_by=["Id"])
    return joined.groupBy("part", "Id", "wthr_date").agg(
        *[F.sum(F.col(s) * F.col("copies")).alias(s) for s in STATS]
    )


def apply_history(table: HotelDayTable, hotels: DataFrame, days: DataFrame, history: DataFrame) -> None:
    """Apply every history partition not yet applied, in ascending order."""
    found = {r[0] for r in history.select(part_key().alias("p")).distinct().collect()}
    parts = sorted(found - table.applied())
    if not parts:
        return
    contributions = partition_contributions(hotels, days, history.where(part_key().isin(parts))).cache()
    for start in range(0, len(parts), RECORD_EVERY):
        merged = parts[start : start + RECORD_EVERY]
        for part in merged:
            rows = contributions.where(F.col("part") == F.lit(part)).drop("part")
            table.merge(part, rows)
        table.record(merged)
    contributions.unpersist()


def hotel_daily_weather_incremental_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotel daily weather built by merging history partitions one by one."""
    t = Tables(spark, tables_dir)
    hotels = t.hotels().cache()
    days = t.calendar().cache()
    table = HotelDayTable(spark, work_dir(spark, "hotel-daily-weather-upsert"))
    table.create(hotels, days)
    apply_history(table, hotels, days, t.history())
    return table.read()
