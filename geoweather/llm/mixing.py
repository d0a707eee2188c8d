"""Mixes sources to target weights, by blocks of words.

Each source's documents are laid end to end and packed into blocks of fixed
length.  Every output shard draws how many blocks it takes of each source
from a multinomial distribution.  A source's draws are numbered through, and
a pseudorandom permutation of the source's block indexes says which block a
number stands for; a join by index fetches its text.  No block repeats before
all others of its source were taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoweather.llm.tables import Workspace

#: Words of a block; sources of fewer than four such blocks have shorter ones.
BLOCK_WORDS = 64
SHARD_BLOCKS = 4096
PERMUTATION_ROUNDS = 16
TASK_BLOCKS = 100_000
LOOKUP_BINS = 1024
SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """(source, source_size, target) for each source of ``sizes`` (source, size).

    Sources by code point, null last, take ``weights`` in turn and share
    ``share`` times all words by weight.  No target exceeds ``most`` times its
    source's size; the excess goes to the others by weight.  With sources
    ordered by their limit per weight, the level up to which the rest can be
    filled is greatest just after the last limited source.
    """
    totals = sizes.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"))
    by_name = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    totals = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
    limit = F.col("source_size") * float(most)
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    totals = totals.withColumn("level", left / F.sum("weight").over(onwards))
    target = F.least(limit, F.col("weight") * F.max("level").over(everything))
    return totals.select("source", "source_size", target.alias("target"))


def shuffled_index(index: Column, size: Column, key: Column) -> Column:
    """Image of ``index`` under a pseudorandom permutation of 0..size-1.

    Swap-or-not (Hoang, Morris and Rogaway, 2012): each round pairs every
    index with another and swaps the pair or leaves it, by a hash of both.
    """

    def one_round(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, turn), size) - x, size)
        swap = F.xxhash64(key, turn, F.greatest(x, partner)).bitwiseAND(F.lit(1)) == 1
        return F.when(swap, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(PERMUTATION_ROUNDS)), index, one_round)


def draw_blocks(sources: DataFrame, workspace: Workspace, seed: int) -> DataFrame:
    """(source_no, block, shard, number) for every block that the mix takes.

    ``sources`` has source_no, blocks (how many it has) and quota (how many
    to take).  Each slot of a shard draws its source with a probability in
    proportion to the quotas, which makes the counts per shard multinomial.
    Draws beyond a source's quota are left out and closing shards take what
    is missing, so every source ends at its quota.  ``number`` counts a
    source's draws from 0.

    Spark takes the result for as small as the runs that it is unfolded from.
    Joins with it need a merge hint, or all draws would be broadcast.
    """
    slots = sources.agg(F.coalesce(F.sum("quota"), F.lit(0))).first()[0]
    running = F.sum("quota").over(Window.orderBy("source_no"))
    ranges = sources.withColumn("high", running).withColumn("low", F.col("high") - F.col("quota")).where("quota > 0")
    width = max(1, -(-slots // LOOKUP_BINS))
    bins = F.explode(F.sequence(F.floor(F.col("low") / width), F.floor((F.col("high") - 1) / width)))
    ranges = ranges.select("source_no", "low", "high", bins.alias("bin"))
    point = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(max(1, slots)))
    draws = workspace.spark.range(slots).select(F.floor(F.col("id") / SHARD_BLOCKS).alias("shard"), point.alias("point"))
    drawn = draws.withColumn("bin", F.floor(F.col("point") / width)).join(ranges, "bin").where("point >= low AND point < high")
    counts = drawn.groupBy("shard", "source_no").agg(F.count("*").alias("n"))
    counts = workspace.save(counts, "shard-counts")

    earlier = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    missing = (
        sources.join(counts.groupBy("source_no").agg(F.sum("n").alias("n")), "source_no", "left")
        .withColumn("first", F.coalesce("n", F.lit(0).cast("long")))
        .select("source_no", F.lit(slots // SHARD_BLOCKS + 1).alias("shard"), "first", (F.col("quota") - F.col("first")).alias("n"))
    )
    runs = counts.select("source_no", "shard", "first", "n").unionByName(missing)
    runs = runs.join(sources, "source_no").withColumn("last", F.least(F.col("first") + F.col("n"), F.col("quota")) - 1)
    numbers = F.explode(F.sequence("first", "last")).alias("number")
    # the runs are few and small, the blocks they stand for are not
    runs = runs.where("last >= first").repartition(slots // TASK_BLOCKS + 1, "source_no", "shard")
    taken = runs.select("source_no", "shard", "blocks", numbers)
    lap = F.floor(F.col("number") / F.col("blocks"))
    block = shuffled_index(F.pmod("number", "blocks"), F.col("blocks"), F.xxhash64(F.lit(seed), "source_no", lap))
    return taken.select("source_no", "shard", "number", block.alias("block"))


def mix_sources(
    docs: DataFrame,
    workspace: Workspace,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2,
    seed: int = 20,
    keep_text: bool = True,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken`` for each row.

    ``size`` counts the text's words (null: none), ``target`` is how many
    words the mix should take of the row's source (see ``source_targets``),
    and ``taken`` how many it takes of this row, repeats counted: within a
    block of the target for each source, at most ``most`` times the size for
    each row (for a whole number ``most``).  The same table and seed give the
    same mix.  Null sources are one source; empty texts are never taken.  The
    input's columns come back as the struct ``row``.
    """
    carried = [F.col(f"`{c}`") for c in docs.columns if keep_text or c != text_col]
    numbered, spans, draws = _plan(docs, F.struct(*carried), workspace, id_col, text_col, source_col, weights, share, most, seed)
    times = draws.groupBy("source_no", "block").agg(F.count("*").alias("times")).hint("merge")
    begin, end = F.col("block") * F.col("block_words"), (F.col("block") + 1) * F.col("block_words")
    words = F.least("end", end) - F.greatest("begin", begin)
    within = F.sequence(F.floor(F.col("begin") / F.col("block_words")), F.floor((F.col("end") - 1) / F.col("block_words")))
    pieces = spans.where("end > begin").select("uid", "source_no", "block_words", "begin", "end", F.explode(within).alias("block"))
    taken = pieces.join(times, ["source_no", "block"]).groupBy("uid").agg(F.sum(words * F.col("times")).alias("taken"))
    return numbered.join(taken.hint("merge"), "uid", "left").select(
        "row", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken")
    )


def mixed_blocks(
    docs: DataFrame,
    workspace: Workspace,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2,
    seed: int = 20,
) -> DataFrame:
    """The mix itself: (shard, slot, source, text) for each block taken, repeats included.

    ``slot`` numbers the blocks of a shard from 0, in random order.  The blocks
    are those that ``mix_sources`` counts for the same table and seed.  Words
    keep the spacing between them; a new document in a block begins on a new
    line.
    """
    _, spans, draws = _plan(docs, F.lit(0), workspace, id_col, text_col, source_col, weights, share, most, seed)
    in_shard = Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(seed), "source_no", "number"), "source_no", "number")
    slots = draws.select("source_no", "block", "shard", (F.row_number().over(in_shard) - 1).alias("slot")).hint("merge")

    # which parts of each document go where: without any text so far
    width = F.col("block_words")
    within = F.posexplode(F.sequence(F.floor(F.col("begin") / width), F.floor((F.col("end") - 1) / width))).alias("nth", "block")
    parts = spans.where("end > begin").select("uid", "place", "source_no", "block_words", "begin", "end", within)
    parts = parts.join(slots, ["source_no", "block"]).groupBy("uid", "place", "source_no", "block_words", "begin")
    # most blocks lie within one document and need no other task to be put together
    first = F.floor(F.col("begin") / width) + F.col("nth")
    whole = (F.col("begin") <= first * width) & (F.col("end") >= (first + 1) * width)
    place_of = F.struct("nth", "shard", "slot")
    parts = parts.agg(F.collect_list(F.when(whole, place_of)).alias("whole"), F.collect_list(F.when(~whole, place_of)).alias("edges"))
    parts = workspace.save(parts, "taken-parts")

    place = _place(id_col, text_col).alias("place")
    texts = docs.select(place, F.col(f"`{text_col}`").alias("text")).groupBy("place").agg(F.any_value("text").alias("text"))
    # words put in front stand for the part of the first block that other documents fill
    ahead = F.pmod("begin", "block_words").cast("int")
    text = F.concat(F.repeat(F.lit("x "), ahead), F.regexp_replace("text", f"^[{SPACE}]+", ""))
    block = F.concat(F.lit(f"((?:[^{SPACE}]++[{SPACE}]*+){{1,"), width.cast("string"), F.lit("})"))

    def placed(taken: str, cut: Column) -> Column:
        def one(t: Column) -> Column:
            part = F.get(cut, t["nth"])
            part = F.when(t["nth"] == 0, F.substring(part, 2 * ahead + 1, F.char_length(part))).otherwise(part)
            return F.struct(t["shard"].alias("shard"), t["slot"].alias("slot"), part.alias("part"))

        return F.transform(taken, one)

    def pieces(taken: str) -> DataFrame:
        # a transform over one element cuts the text once, not for each of its parts
        cut = F.transform(F.array(F.regexp_extract_all(text, block, F.lit(1))), lambda c: placed(taken, c))[0]
        return found.where(F.size(taken) > 0).select("source_no", "begin", F.inline(cut))

    found = texts.join(parts.hint("merge"), "place")
    joined = pieces("edges").groupBy("shard", "slot", "source_no").agg(F.sort_array(F.collect_list(F.struct("begin", "part"))).alias("parts"))
    joined = joined.select("source_no", "shard", "slot", F.array_join(F.col("parts.part"), "\n").alias("text"))
    blocks = pieces("whole").select("source_no", "shard", "slot", F.col("part").alias("text")).unionByName(joined)
    names = workspace.spark.read.parquet(f"{workspace.folder}/sources").select("source_no", "source")
    return blocks.join(names, "source_no").select("shard", "slot", "source", "text")


def _place(id_col: str, text_col: str) -> Column:
    """A hash that puts the documents of a source in random order."""
    return F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`"))


def _plan(
    docs: DataFrame, row: Column, workspace: Workspace, id_col: str, text_col: str, source_col: str,
    weights: tuple[float, ...], share: float, most: float, seed: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The documents with their sources' numbers, their spans, and the blocks drawn.

    Positions in a source are summed in two steps, within about sqrt(rows)
    buckets and over them, so no task orders a whole source.
    """
    rows = docs.select(
        row.alias("row"),
        F.col(f"`{source_col}`").alias("source"),
        F.coalesce(F.regexp_count(F.col(f"`{text_col}`"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        _place(id_col, text_col).alias("place"),
        F.monotonically_increasing_id().alias("uid"),
    )
    rows = workspace.save(rows, "sizes")
    buckets = max(1, int(rows.count() ** 0.5))

    block_words = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.ceil(F.col("source_size") / 4))).cast("long")
    blocks = F.ceil(F.col("source_size") / block_words)
    quota = F.least(F.round(F.col("target") / block_words), blocks * int(most)).cast("long")
    source_no = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    sources = source_targets(rows, weights, share, most).select("*", source_no.alias("source_no"), block_words.alias("block_words"), blocks.alias("blocks"), quota.alias("quota"))
    sources = workspace.save(sources, "sources")
    numbered = rows.join(sources, rows["source"].eqNullSafe(sources["source"]))
    spans = _spans(numbered.select("uid", "source_no", "block_words", "size", "place", F.pmod("place", F.lit(buckets)).alias("bucket")))

    draws = draw_blocks(sources.select("source_no", "blocks", "quota"), workspace, seed)
    return numbered, spans, draws


def _spans(rows: DataFrame) -> DataFrame:
    """Where each row's words begin and end when its source is laid end to end."""
    totals = rows.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("source_no", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    so_far = Window.partitionBy("source_no", "bucket").orderBy("place", "size", "uid").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("reached", F.sum("size").over(so_far)).join(offsets, ["source_no", "bucket"])
    end = F.col("offset") + F.col("reached")
    return rows.select("uid", "place", "source_no", "block_words", (end - F.col("size")).alias("begin"), end.alias("end"))
