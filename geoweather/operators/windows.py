"""Arrival-time windows: nearest-time lookups and coverage intervals.

The streaming job pairs messages whose arrival times lie within a window.
The audits here explain, in batch, which messages can never pair.  None of
them forms all pairs of a group: times are first reduced to intervals, and
rows are matched to intervals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86400.0
MAX_BROADCAST_TIMES = 200_000


MICROS = 1_000_000


def _epoch(col: str | F.Column) -> F.Column:
    """Microseconds since the epoch as a double (exact below 2**53)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_micros(c).cast("double")


def nearest_time_gap(
    left: DataFrame,
    times: DataFrame,
    ts: str = "arrival_ts",
    max_broadcast_times: int = MAX_BROADCAST_TIMES,
    bucket_seconds: float = DAY_SECONDS,
) -> DataFrame:
    """Add ``gap``: seconds from each row's ``ts`` to the nearest of ``times``.

    Null when ``times`` is empty.  The distinct times are turned into the
    intervals of points nearer to each time than to its neighbours (split at
    the midpoints), and each row is matched to the one interval holding it:
    a range lookup with exactly one match per row.  Up to
    ``max_broadcast_times`` distinct times the intervals are broadcast;
    beyond that both sides are bucketed by ``bucket_seconds`` and joined on
    the bucket.
    """
    distinct = times.select(_epoch(ts).alias("t")).where(F.col("t").isNotNull()).distinct()
    order = Window.orderBy("t")
    cells = distinct.select(
        "t",
        ((F.lag("t").over(order) + F.col("t")) / 2).alias("lo"),
        ((F.lead("t").over(order) + F.col("t")) / 2).alias("hi"),
    )
    row_t = _epoch(ts)
    tagged = left.withColumn("__t", row_t)
    cond_lo = F.col("lo").isNull() | (F.col("__t") >= F.col("lo"))
    cond_hi = F.col("hi").isNull() | (F.col("__t") < F.col("hi"))
    n_times = distinct.count()
    if n_times <= max_broadcast_times:
        joined = tagged.join(F.broadcast(cells), cond_lo & cond_hi, "left")
    else:
        span = tagged.agg(F.min("__t").alias("a"), F.max("__t").alias("b"))
        width = bucket_seconds * MICROS
        first_b = F.floor(F.coalesce(F.col("lo"), F.col("a")) / width)
        last_b = F.floor(F.coalesce(F.col("hi"), F.col("b")) / width)
        spread = cells.crossJoin(F.broadcast(span)).withColumn(
            "__b", F.explode(F.sequence(F.least(first_b, last_b), F.greatest(first_b, last_b)))
        )
        tagged = tagged.withColumn("__b", F.floor(F.col("__t") / width))
        joined = tagged.join(spread, (tagged["__b"] == spread["__b"]) & cond_lo & cond_hi, "left").drop("__b")
    gap = F.abs(F.col("__t") - F.col("t")) / F.lit(float(MICROS))
    return joined.withColumn("gap", gap).drop("__t", "t", "lo", "hi", "a", "b")


def coverage_intervals(
    times: DataFrame,
    keys: list[str],
    ts: str,
    within_seconds: float,
    bucket_seconds: float = 3600.0,
) -> DataFrame:
    """Merged intervals ``[lo, hi]`` (epoch microseconds) covered by ``ts ± within``.

    Returns ``keys, lo, hi, rows`` where ``rows`` is the number of input rows
    behind the interval.  Times are first reduced to their min and max per
    ``bucket_seconds`` bucket (with partial aggregation; the window is much
    wider than a bucket, so the union of a bucket's windows is one interval),
    then overlapping intervals of a key are merged.  A key holding a third of
    all rows still yields at most one row per bucket.
    """
    t = _epoch(ts)
    buckets = (
        times.withColumn("__t", t)
        .where(F.col("__t").isNotNull())
        .groupBy(*keys, F.floor(F.col("__t") / (bucket_seconds * MICROS)).alias("__b"))
        .agg(F.min("__t").alias("tmin"), F.max("__t").alias("tmax"), F.count(F.lit(1)).alias("rows"))
        .select(
            *keys,
            (F.col("tmin") - within_seconds * MICROS).alias("lo"),
            (F.col("tmax") + within_seconds * MICROS).alias("hi"),
            "rows",
        )
    )
    w = Window.partitionBy(*keys).orderBy("lo", "hi")
    prev_hi = F.max("hi").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = buckets.withColumn("__new", F.when(prev_hi.isNull() | (F.col("lo") > prev_hi), 1).otherwise(0))
    islands = flagged.withColumn("__island", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return islands.groupBy(*keys, "__island").agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.sum("rows").alias("rows")
    ).drop("__island")
