"""A Parquet table kept current by keyed upserts.

Rows are spread over partitions: by default ``buckets`` hash buckets of the
key, or any column the caller names (``partition``) when updates cluster on
it, such as the date of a hotel-day key.  A merge
reads only the partitions its updates touch, keeps the newest version of
each key by an order column and rewrites just those partitions in the same
job (a dynamic partition overwrite stages its files and swaps the
partitions in at commit, after every task has read its input).  Deleted keys stay as tombstones, so a bucket never
empties and an older message can never bring a deleted key back.

Because the newest version by order wins, applying the same updates twice
gives the same table: merges are idempotent, and an interrupted merge is
simply run again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweather.sources.folders import exists

BUCKET = "bucket"
DELETED = "deleted"


class KeyedTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: list[str],
        order: list[str],
        buckets: int = 64,
        schema: T.StructType | None = None,
        partition: Callable[[], F.Column] | None = None,
    ):
        """``partition`` builds the partition value of a row from its columns;
        without it rows go to ``buckets`` hash buckets of the key."""
        self.spark = spark
        self.schema = schema
        self.partition = partition
        self._existing: set[str] | None = None
        self.path = path.rstrip("/")
        self.key = key
        self.order = order
        self.buckets = buckets

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    def _bucketed(self, df: DataFrame) -> DataFrame:
        if self.partition is not None:
            # Values are used as folder names; anything Spark would escape in
            # a path goes to one shared partition.
            value = F.coalesce(self.partition().cast("string"), F.lit("null"))
            safe = F.when(value.rlike("^[0-9A-Za-z_.-]{1,64}$"), value).otherwise(F.lit("other"))
            return df.withColumn(BUCKET, safe)
        return df.withColumn(BUCKET, F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("string"))

    def _latest(self, df: DataFrame) -> DataFrame:
        w = Window.partitionBy(*self.key).orderBy(*[F.col(c).desc() for c in self.order])
        return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")

    def create(self, rows: DataFrame) -> None:
        """Write the initial table; ``rows`` must carry a ``deleted`` flag."""
        out = self._bucketed(self._latest(rows))
        self.schema = out.schema
        out.write.mode("overwrite").partitionBy(BUCKET).parquet(self.data_path)

    def create_if_absent(self, rows: DataFrame) -> None:
        """Create the table unless it exists (a restarted job keeps its table)."""
        out = self._bucketed(self._latest(rows))
        self.schema = out.schema
        if not exists(self.spark, f"{self.data_path}/_SUCCESS"):
            out.write.mode("overwrite").partitionBy(BUCKET).parquet(self.data_path)

    def _read_data(self) -> DataFrame:
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(self.data_path)

    def existing(self) -> set[str]:
        """Partition values present in the table (listed once, then tracked)."""
        if self._existing is None:
            self._existing = {r[0] for r in self._read_data().select(BUCKET).distinct().collect()}
        return self._existing

    def merge(self, updates: DataFrame, batch_id: int | str, prepared: bool = False) -> None:
        """Upsert ``updates`` (same columns as the table, without the bucket).

        ``prepared`` updates have each key once and are persisted or stored by the caller;
        where they meet no earlier rows, they are written as they are.
        """
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        staged = self._bucketed(updates)
        if not prepared:
            staged = staged.persist()
        touched = [r[0] for r in staged.select(BUCKET).distinct().collect()]
        if not touched:
            staged.unpersist()
            return
        if self.schema is None:
            self.schema = self._read_data().schema
        present = [t for t in touched if t in self.existing()]
        columns = self.schema.fieldNames()
        rows = staged.select(*columns)
        if present:
            folders = [f"{self.data_path}/{BUCKET}={t}" for t in present]
            current = self.spark.read.schema(self.schema).option("basePath", self.data_path).parquet(*folders)
            rows = current.unionByName(rows)
        if present or not prepared:
            rows = self._latest(rows)
        # one or a few files for each partition, also where one partition is much larger than the others
        rows.select(*columns).hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(self.data_path)
        self._existing = self.existing() | set(touched)
        staged.unpersist()

    def read(self, keep_deleted: bool = False) -> DataFrame:
        df = self._read_data()
        if not keep_deleted:
            df = df.where(~F.col(DELETED))
        return df.drop(BUCKET)
