"""Join helpers for skewed keys and bounded broadcast sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "__salt"


def salted_join(
    big: DataFrame,
    small: DataFrame,
    on: list[str],
    how: str = "inner",
    buckets: int = 16,
    salt_by: list[str] | None = None,
) -> DataFrame:
    """Equi-join that spreads every key of ``big`` over ``buckets`` tasks.

    Each ``big`` row gets a salt from a hash of ``salt_by`` (default: all its
    columns); each ``small`` row is copied once per salt.  A key holding a
    third of ``big`` is then handled by ``buckets`` tasks instead of one, at
    the cost of copying ``small`` ``buckets`` times.  Use it where ``small``
    has few rows per key (here: at most one per calendar day and cell).
    """
    if buckets <= 1:
        return big.join(small, on=on, how=how)
    cols = salt_by or big.columns
    salted_big = big.withColumn(SALT, F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int"))
    salted_small = small.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_big.join(salted_small, on=on + [SALT], how=how).drop(SALT)


def cross_with_calendar(
    left: DataFrame,
    days: DataFrame,
    max_broadcast_rows: int = 200_000,
    buckets: int = 64,
    n_days: int | None = None,
) -> DataFrame:
    """Every row of ``left`` paired with every row of ``days``.

    The calendar is broadcast when its row count is at most
    ``max_broadcast_rows`` (checked with one count), which makes the pairing a
    local nested loop with no shuffle of ``left``.  A larger calendar is hash
    bucketed instead: each day goes to one of ``buckets`` buckets, each
    ``left`` row is copied to every bucket, and the equi-join on the bucket
    produces each pair exactly once without broadcasting.
    """
    n_days = days.count() if n_days is None else n_days
    if n_days <= max_broadcast_rows:
        return left.crossJoin(F.broadcast(days))
    b_days = days.withColumn(SALT, F.pmod(F.xxhash64(*days.columns), F.lit(buckets)).cast("int"))
    b_left = left.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return b_left.join(b_days, on=SALT).drop(SALT)


def band_join(
    left: DataFrame,
    right: DataFrame,
    left_ts: str,
    right_ts: str,
    within_seconds: float,
    max_broadcast_rows: int = 200_000,
) -> DataFrame:
    """Pairs whose timestamps differ by at most ``within_seconds`` (inclusive).

    ``right`` is broadcast when it has at most ``max_broadcast_rows`` rows
    (checked with one count).  Otherwise both sides are bucketed by the window
    width: each ``right`` row goes to its bucket, each ``left`` row is copied
    to its own and the two neighbouring buckets, and the equi-join on the
    bucket is followed by the exact time condition, so every pair is found
    once and no pair outside neighbouring buckets is ever formed.
    """
    diff = F.abs(F.unix_micros(F.col(left_ts)) - F.unix_micros(F.col(right_ts)))
    cond = diff <= F.lit(int(within_seconds * 1_000_000))
    if right.count() <= max_broadcast_rows:
        return left.join(F.broadcast(right), cond, "inner")
    width = int(within_seconds * 1_000_000)
    r = right.withColumn("__band", F.floor(F.unix_micros(F.col(right_ts)) / width))
    own = F.floor(F.unix_micros(F.col(left_ts)) / width)
    l = left.withColumn("__band", F.explode(F.array(own - 1, own, own + 1)))
    return l.join(r, on="__band").where(cond).drop("__band")
