"""How far messages arrive behind newer ones of their topic partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Offsets whose messages are put in order by one task.
OFFSETS_AT_ONCE = 100_000
SECOND = 1_000_000


def message_lateness(topic: DataFrame, offsets_at_once: int = OFFSETS_AT_ONCE) -> DataFrame:
    """``(topic_part, msg_offset, late)``: microseconds behind the newest earlier message.

    Zero for a message that is not late.  A topic has few partitions, so each
    is cut into ranges of offsets: the newest arrival before a range comes from
    one row per range, the rest from the range itself.
    """
    arrived = F.unix_micros("arrival_ts").alias("arrived")
    piece = F.floor(F.col("msg_offset") / offsets_at_once).alias("piece")
    messages = topic.select("topic_part", "msg_offset", piece, arrived).distinct()
    earlier = Window.partitionBy("topic_part").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = messages.groupBy("topic_part", "piece").agg(F.max("arrived").alias("newest"))
    pieces = pieces.select("topic_part", "piece", F.max("newest").over(earlier).alias("before"))
    inside = Window.partitionBy("topic_part", "piece").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, -1)
    newest = messages.withColumn("inside", F.max("arrived").over(inside)).join(pieces, ["topic_part", "piece"])
    late = F.greatest(F.greatest("before", "inside") - F.col("arrived"), F.lit(0))
    return newest.select("topic_part", "msg_offset", late.cast("long").alias("late"))


def lateness_summary(lateness: DataFrame) -> DataFrame:
    """Counts and exact high percentiles of the lateness per topic partition, in seconds.

    A percentile is the least lateness that at least that share of the
    messages do not exceed.  Messages are counted per second first; only the
    second that holds a percentile is looked at more closely.
    """
    values = lateness.groupBy("topic_part", "late").agg(F.count("*").alias("n")).withColumn("sec", F.floor(F.col("late") / SECOND))
    seconds = values.groupBy("topic_part", "sec").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy("topic_part")
    running = whole.orderBy("sec")
    seconds = seconds.select("topic_part", "sec", "n", F.sum("n").over(running).alias("upto"), F.sum("n").over(whole).alias("total"))
    out = values.groupBy("topic_part").agg(
        F.sum("n").alias("messages"),
        F.coalesce(F.sum(F.when(F.col("late") > 0, F.col("n"))), F.lit(0)).cast("long").alias("late_messages"),
        (F.max("late") / SECOND).alias("max_lateness"),
    )
    for name, per_mille in (("p99_lateness", 990), ("p999_lateness", 999)):
        needed = F.col("total") * per_mille
        holds = (F.col("upto") * 1000 >= needed) & ((F.col("upto") - F.col("n")) * 1000 < needed)
        second = seconds.where(holds).select("topic_part", "sec", (F.col("upto") - F.col("n")).alias("below"), "total")
        close = values.join(second, ["topic_part", "sec"])
        upto = F.col("below") + F.sum("n").over(whole.orderBy("late"))
        close = close.withColumn("upto", upto).where(F.col("upto") * 1000 >= needed)
        out = out.join(close.groupBy("topic_part").agg((F.min("late") / SECOND).alias(name)), "topic_part")
    return out.select("topic_part", "messages", "late_messages", "p99_lateness", "p999_lateness", "max_lateness")
