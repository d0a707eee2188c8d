"""Jobs over the captured hotel-day output changelog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweather.functions.json_codec import encode
from geoweather.functions.keys import wire_key
from geoweather.operators import changelog as cl
from geoweather.operators.joins import cross_with_calendar
from geoweather.plans.hotel_weather import hotel_daily_weather
from geoweather.plans.tables import Tables
from geoweather.schemas import HOTEL_DAY_FIELDS, HOTEL_DAY_RECORD, MESSAGE_ID, struct_of
from geoweather.session import work_dir
from geoweather.sources.keyed_table import DELETED, KeyedTable
from geoweather.sources.topics import distinct_messages

# Arrival time splitting the changelog into an existing table and a later batch.
MERGE_CUTOFF = dt.datetime(2023, 11, 6, tzinfo=dt.timezone.utc)


def changelog_current_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current value per key of the output changelog, deletions applied."""
    return cl.current_view(Tables(spark, tables_dir).topic("daily_changelog"))


def changelog_typed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The changelog as a typed table with wthr_date as a DATE."""
    return cl.typed_scan(Tables(spark, tables_dir).topic("daily_changelog"))


def changelog_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reported value of each hotel-day with the time span in which it held."""
    return cl.version_history(Tables(spark, tables_dir).topic("daily_changelog"))


def changelog_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotel-days appearing more than once in the changelog."""
    return cl.duplicate_keys(changelog_typed_scan(spark, tables_dir))


def _expected_keys(t: Tables) -> DataFrame:
    ids = t.hotels().select("Id").distinct()
    days = t.calendar().select("wthr_date")
    return cross_with_calendar(ids, days).select(wire_key("Id", "wthr_date").alias("msg_key"))


def changelog_key_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys expected (hotels x days) but absent, and keys present but unexplained."""
    t = Tables(spark, tables_dir)
    expected = _expected_keys(t).withColumn("e", F.lit(True))
    present = cl.latest_messages(t.topic("daily_changelog")).where(F.col("payload").isNotNull())
    present = present.select("msg_key").withColumn("p", F.lit(True))
    both = expected.join(present, on="msg_key", how="full_outer")
    return both.where(F.col("e").isNull() | F.col("p").isNull()).select(
        "msg_key", F.when(F.col("p").isNull(), F.lit("missing")).otherwise(F.lit("unexpected")).alias("side")
    )


def output_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row reconciling changelog records and keys with hotels x days."""
    t = Tables(spark, tables_dir)
    msgs = distinct_messages(t.topic("daily_changelog").select(*MESSAGE_ID, "msg_key"))
    counts = msgs.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("msg_key").alias("distinct_keys"),
    )
    hotels = t.hotels().agg(F.count_distinct("Id").alias("hotels"))
    days = t.calendar().agg(F.count(F.lit(1)).alias("days"))
    dups = changelog_duplicate_keys(spark, tables_dir).agg(F.count(F.lit(1)).alias("duplicate_groups"))
    gaps = changelog_key_gaps(spark, tables_dir).agg(
        F.count_if(F.col("side") == "missing").alias("missing_keys"),
        F.count_if(F.col("side") == "unexpected").alias("unexpected_keys"),
    )
    # Each input is a single aggregate row, so these joins pair one row each.
    row = counts.crossJoin(hotels).crossJoin(days).crossJoin(dups).crossJoin(gaps)
    return row.select(
        "records",
        "distinct_keys",
        "hotels",
        "days",
        (F.col("hotels") * F.col("days")).alias("expected_keys"),
        (F.col("records") - F.col("distinct_keys")).alias("surplus_versions"),
        "duplicate_groups",
        "missing_keys",
        "unexpected_keys",
    )


def approx_output_key_count(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact message count and a HyperLogLog++ estimate of distinct keys."""
    msgs = distinct_messages(Tables(spark, tables_dir).topic("daily_changelog").select(*MESSAGE_ID, "msg_key"))
    return msgs.agg(
        F.count(F.lit(1)).alias("exact_records"),
        F.approx_count_distinct("msg_key", rsd).alias("approx_keys"),
    ).select("exact_records", "approx_keys", (F.col("exact_records") - F.col("approx_keys")).alias("approx_surplus"))


def _differs(a: F.Column, b: F.Column, least: float = 0.0) -> F.Column:
    """Whether two numbers are more than 1e-9 of the larger (at least ``least``) apart, or one is null."""
    far = F.abs(a - b) > F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b), F.lit(least))
    return (a.isNull() != b.isNull()) | F.coalesce(far, F.lit(False))


def differing(a: str, b: str, fields: list[str], least: float = 0.0) -> F.Column:
    """Whether the structs ``a`` and ``b`` differ in any hotel-day field; null equals only null."""
    kinds = dict(HOTEL_DAY_RECORD)
    found = F.lit(False)
    for name in fields:
        x, y = F.col(a)[name], F.col(b)[name]
        found = found | (_differs(x, y, least) if kinds[name] == "double" else ~x.eqNullSafe(y))
    return found


def repair_messages(wanted: DataFrame, present: DataFrame) -> DataFrame:
    """``msg_key, action, avg_tmpr_f, avg_tmpr_c, payload`` that turn ``present`` into ``wanted``.

    ``wanted`` has the hotel-day fields, ``present`` also their ``msg_key``.
    Rows that are missing or differ get an upsert, keys that are not wanted a
    deletion.  With these messages applied, there is nothing left to repair.
    """
    new = wanted.select(wire_key("Id", "wthr_date").alias("msg_key"), F.struct(*HOTEL_DAY_FIELDS).alias("new"), encode(HOTEL_DAY_FIELDS).alias("payload"))
    both = new.join(present.select("msg_key", F.struct(*HOTEL_DAY_FIELDS).alias("old")), "msg_key", "full_outer")
    missing = F.col("new").isNotNull() & F.col("old").isNull()
    action = F.when(F.col("new").isNull(), "delete").when(missing | differing("old", "new", HOTEL_DAY_FIELDS), "upsert")
    both = both.withColumn("action", action).where("action IS NOT NULL")
    return both.select("msg_key", "action", "new.avg_tmpr_f", "new.avg_tmpr_c", "payload")


def changelog_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the messages that correct the output changelog to a folder; returns them."""
    found = repair_messages(hotel_daily_weather(spark, tables_dir), changelog_current_view(spark, tables_dir))
    path = work_dir(spark, "changelog-repair")
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def changelog_batch_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotel-days where the changelog's current view and the batch result disagree."""
    batch = hotel_daily_weather(spark, tables_dir).select(
        "Id",
        "wthr_date",
        F.col("avg_tmpr_c").alias("batch_avg_tmpr_c"),
        F.col("avg_tmpr_f").alias("batch_avg_tmpr_f"),
        F.lit(True).alias("in_batch"),
    )
    log = changelog_current_view(spark, tables_dir).select(
        "Id",
        "wthr_date",
        F.col("avg_tmpr_c").alias("changelog_avg_tmpr_c"),
        F.col("avg_tmpr_f").alias("changelog_avg_tmpr_f"),
        F.lit(True).alias("in_log"),
    )
    both = batch.join(log, on=["Id", "wthr_date"], how="full_outer")
    status = (
        F.when(F.col("in_log").isNull(), F.lit("only_batch"))
        .when(F.col("in_batch").isNull(), F.lit("only_changelog"))
        .when(
            _differs(F.col("batch_avg_tmpr_c"), F.col("changelog_avg_tmpr_c"))
            | _differs(F.col("batch_avg_tmpr_f"), F.col("changelog_avg_tmpr_f")),
            F.lit("value_differs"),
        )
    )
    return both.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "Id",
        "wthr_date",
        "status",
        "batch_avg_tmpr_c",
        "changelog_avg_tmpr_c",
        "batch_avg_tmpr_f",
        "changelog_avg_tmpr_f",
    )


def _versions(latest: DataFrame) -> DataFrame:
    """Latest messages as keyed-table rows: fields, order and a delete flag."""
    return cl.with_payload_fields(latest).select(
        "msg_key", "msg_offset", "topic_part", (F.col("payload").isNull()).alias(DELETED), *HOTEL_DAY_FIELDS
    )


def key_date() -> F.Column:
    """The date part of an ``Id/wthr_date`` key."""
    return F.substring_index(F.col("msg_key"), "/", -1)


def changelog_view_table(spark: SparkSession, path: str) -> KeyedTable:
    """A current-view table keyed by msg_key and partitioned by the key's date.

    Weather arrives roughly date by date, so a batch of updates touches few
    dates and a merge rewrites only those partitions.
    """
    return KeyedTable(spark, path, key=["msg_key"], order=["msg_offset", "topic_part"], partition=key_date)


def empty_view(spark: SparkSession) -> DataFrame:
    """No rows, with the columns of a current-view table."""
    order = [("msg_key", "string"), ("msg_offset", "bigint"), ("topic_part", "int")]
    deleted = T.StructField(DELETED, T.BooleanType())
    return spark.createDataFrame([], T.StructType([*struct_of(order), deleted, *struct_of(HOTEL_DAY_RECORD)]))


def merge_changelog(table: KeyedTable, messages: DataFrame, batch_id) -> None:
    """Upsert changelog messages into a current-view table, applying deletes."""
    table.merge(_versions(cl.latest_messages(messages)), batch_id)


def changelog_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the current view before a cutoff, then upsert the later messages."""
    log = Tables(spark, tables_dir).topic("daily_changelog")
    cutoff = F.lit(MERGE_CUTOFF.replace(tzinfo=None)).cast("timestamp")
    ts = F.col("arrival_ts")
    table = changelog_view_table(spark, work_dir(spark, "changelog-merge"))
    table.create(_versions(cl.latest_messages(log.where(ts < cutoff))))
    merge_changelog(table, log.where(~(ts < cutoff)), batch_id=1)
    return table.read().select("msg_key", *HOTEL_DAY_FIELDS)


def encode_hotel_day_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch hotel-day result as keyed JSON changelog records."""
    rows = hotel_daily_weather(spark, tables_dir)
    return rows.select(wire_key("Id", "wthr_date").alias("msg_key"), encode(HOTEL_DAY_FIELDS).alias("payload"))
