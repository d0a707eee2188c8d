"""Exact duplicates by distributed most-significant-digit radix partitioning.

All texts start in one group.  Every level cuts the next run of bytes (a
digit) from each text and splits the groups by it.  A text alone in its group
is unique; texts that end inside the digit and still share a group are equal,
byte for byte, without any digest.  Digits widen from level to level, so even
texts of megabytes end after a few levels, and only texts that still share a
group take part in the next one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweather.llm.tables import Workspace

FIRST_DIGIT_BYTES = 64
DIGIT_GROWTH = 16
MAX_DIGIT_BYTES = 16 << 20


def exact_duplicates(
    docs: DataFrame,
    workspace: Workspace,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_text: bool = True,
) -> DataFrame:
    """``docs`` with ``keep_id``, ``group_size`` and ``kept`` for each row.

    Of equal texts the row with the largest id is kept.  A null text counts
    as empty.  A null id ranks below all others; of rows that repeat both
    the id and the text, one is kept.  An empty table gives an empty result.
    The input's columns come back as the struct ``row``, so any column names
    are fine; with ``keep_text=False`` its text is null.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.lit(0).cast("long").alias("grp"))
    levels, start, width = [], 0, FIRST_DIGIT_BYTES
    while True:
        level = _split_groups(rows, workspace, len(levels), start, width, id_col, text_col, keep_text)
        levels.append(level.where(~F.col("open")))
        rows = level.where("open").select("row", "grp")
        if rows.isEmpty():
            break
        start, width = start + width, min(width * DIGIT_GROWTH, MAX_DIGIT_BYTES)
    done = reduce(DataFrame.unionByName, levels)
    return _one_row_each(done, id_col).select("row", "keep_id", "group_size", "kept")


def _split_groups(rows, workspace, level, start, width, id_col, text_col, keep_text) -> DataFrame:
    """Split groups by the ``width`` bytes after ``start`` and save the result.

    Group sizes are pre-aggregated and saved before they are joined back, so a
    group holding a large share of all rows is one row on one side, and Spark
    can split its rows on the other.  The sizes grow with the corpus, so they
    are merged at every size rather than broadcast while they are few.
    """
    text = F.coalesce(F.col("row")[text_col], F.lit("")).cast("binary")
    rows = rows.withColumn("digit", F.substring(text, start + 1, width))
    sizes = (
        rows.groupBy("grp", "digit")
        .agg(F.count("*").alias("group_size"), F.max(F.col("row")[id_col]).alias("keep_id"))
        .where("group_size > 1")
        .withColumn("next_grp", F.monotonically_increasing_id())
    )
    sizes = workspace.save(sizes, f"sizes-{level}")
    still_open = F.col("next_grp").isNotNull() & (F.octet_length("digit") == width)
    row = F.col("row") if keep_text else F.col("row").withField(f"`{text_col}`", F.when(F.col("open"), F.col("row")[text_col]))
    split = (
        rows.join(sizes.hint("merge"), ["grp", "digit"], "left")
        .withColumn("open", still_open)
        .select(
            row.alias("row"),
            F.col("next_grp").alias("grp"),
            F.lit(level).alias("level"),
            F.monotonically_increasing_id().alias("uid"),
            "open",
            F.when(F.col("next_grp").isNull(), F.col("row")[id_col]).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        )
    )
    return workspace.save(split, f"level-{level}")


def _one_row_each(done: DataFrame, id_col: str) -> DataFrame:
    """Mark one row of each group as kept, also where ids repeat."""
    best = F.col("row")[id_col].eqNullSafe(F.col("keep_id"))
    ties = (
        done.where(best & (F.col("group_size") > 1))
        .groupBy("level", "grp")
        .agg(F.max("uid").alias("top"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    if ties.isEmpty():
        return done.withColumn("kept", best)
    single = done.where("group_size = 1").withColumn("kept", F.lit(True))
    copies = done.where("group_size > 1").join(ties, ["level", "grp"], "left")
    copies = copies.withColumn("kept", best & F.coalesce(F.col("uid") == F.col("top"), F.lit(True)))
    return single.unionByName(copies.drop("top"))
