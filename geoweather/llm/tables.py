"""Input tables and intermediate tables of the corpus jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from geoweather.session import work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class Workspace:
    """A fresh folder on shared storage for the intermediate tables of one run.

    A saved table cuts the lineage: if executors are lost, later steps read
    it again instead of repeating the steps before it.  Results may still
    read these tables, so the folder is left to its owner to clean up.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def create(cls, spark: SparkSession, job: str) -> Workspace:
        return cls(spark, work_dir(spark, job))

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
