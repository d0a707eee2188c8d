"""Captured message topics: one row per message.

A capture has ``topic_part, msg_offset, msg_key, payload, arrival_ts``.  A
message is identified by ``(topic_part, msg_offset)``; a capture may hold the
same message twice, so readers deduplicate on that pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweather.functions.json_codec import encode
from geoweather.schemas import TOPIC_SCHEMA
from geoweather.sources.folders import is_folder


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Bounded read of a captured topic with its declared columns."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path).select(*TOPIC_SCHEMA.fieldNames())


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per ``(topic_part, msg_offset)``.

    Repeated rows of one message are exact copies, so a distinct over the
    whole row is the same as a dedup on the pair, and it runs as a hash
    aggregate with map-side combine (a dedup on the pair alone would keep
    the payload in a sort-based aggregate).
    """
    return df.distinct()


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a captured topic as a stream, from its earliest message.

    ``path`` may be a folder of Parquet files or one Parquet file (the file
    stream source needs a folder, so a single file is read through a file name
    filter on its folder).
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    clean = path.rstrip("/")
    if clean.endswith(".parquet") and not is_folder(spark, clean):
        folder, _, name = clean.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(clean)


def publish(
    df: DataFrame,
    payload_columns: list[str],
    key: str | F.Column | None = None,
    partition: str | F.Column | None = None,
) -> DataFrame:
    """Shape rows as outgoing messages: ``topic_part, msg_key, payload``.

    ``payload`` is a flat JSON object of ``payload_columns`` with nulls kept.
    ``key`` and ``partition`` are expressions; either may be null.  The result
    can go to a message sink (``write.format("kafka")`` with ``key``/``value``/
    ``partition`` columns) or to files with ``write_messages``.
    """
    key_col = F.lit(None).cast("string") if key is None else (F.col(key) if isinstance(key, str) else key)
    part_col = (
        F.lit(None).cast("int")
        if partition is None
        else (F.col(partition) if isinstance(partition, str) else partition)
    )
    return df.select(
        part_col.cast("int").alias("topic_part"),
        key_col.cast("string").alias("msg_key"),
        encode(payload_columns).alias("payload"),
    )


def write_messages(messages: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write outgoing messages to a folder split by ``topic_part``."""
    messages.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy("topic_part").parquet(path)


def from_kafka(records: DataFrame) -> DataFrame:
    """Records as Spark's Kafka source gives them, in the columns of a topic."""
    return records.select(
        F.col("partition").cast("int").alias("topic_part"),
        F.col("offset").cast("bigint").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("arrival_ts"),
    )


def for_kafka(messages: DataFrame) -> DataFrame:
    """Outgoing messages in the columns that Spark's Kafka sink reads.

    Without ``topic_part``, or where it is null, the producer chooses the partition.
    """
    part = F.col("topic_part") if "topic_part" in messages.columns else F.lit(None)
    return messages.select(F.col("msg_key").alias("key"), F.col("payload").alias("value"), part.cast("int").alias("partition"))


def kafka_options(servers: str, topic: str, most_per_batch: int | None = None) -> dict[str, str]:
    """Options to read a topic from its earliest message.

    The start applies to a new checkpoint only; a restarted query goes on at
    the offsets that its checkpoint holds.
    """
    options = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": "earliest"}
    return options | ({"maxOffsetsPerTrigger": str(most_per_batch)} if most_per_batch else {})


def read_kafka_stream(spark: SparkSession, servers: str, topic: str, most_per_batch: int | None = None) -> DataFrame:
    """A live Kafka topic as a stream (needs the spark-sql-kafka package)."""
    return from_kafka(spark.readStream.format("kafka").options(**kafka_options(servers, topic, most_per_batch)).load())


def to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish messages to a Kafka topic (needs the spark-sql-kafka package)."""
    for_kafka(messages).write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
