"""The year/month/day partitioned Parquet weather history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoweather.schemas import HISTORY_FIELDS, HISTORY_PARTITIONS, HISTORY_SCHEMA


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the weather history with its declared schema.

    Works on a single Parquet file or on a ``year=/month=/day=`` directory
    tree.  The schema is always given, so partition values are discovered as
    the declared strings (``"08"``, never the integer 8) and nothing is
    inferred.
    """
    return (
        spark.read.schema(HISTORY_SCHEMA)
        .option("mergeSchema", "false")
        .parquet(path)
        .select(*HISTORY_FIELDS)
    )


def write_history(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write weather rows laid out by year/month/day partitions.

    Rows are clustered by their partition values first so that each task
    writes few files per partition.
    """
    (
        df.repartition(*HISTORY_PARTITIONS)
        .write.mode(mode)
        .partitionBy(*HISTORY_PARTITIONS)
        .parquet(path)
    )


def register_history(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Register a year/month/day history folder as a catalog table.

    The table is declared with its schema (date parts as strings) and its
    partitions are then discovered from the folders, as a metastore repair
    does, so partitions added later are picked up by running it again.
    """
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in HISTORY_SCHEMA.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet "
        f"PARTITIONED BY ({', '.join(HISTORY_PARTITIONS)}) LOCATION '{path}'"
    )
    spark.sql(f"MSCK REPAIR TABLE {table}")
    return spark.table(table).select(*HISTORY_FIELDS)
