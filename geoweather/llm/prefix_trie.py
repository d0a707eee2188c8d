"""The prefix trie of conversations: which openings they share, and what caching them saves.

A node stands for one distinct sequence of first turns.  Conversations are cut
into blocks of a fixed number of turns, and each block gets the digest of all
turns up to its end.  Conversations are grouped by these digests first.  Where
all that reach a block go through it alike, the group's figures hold for each
turn of the block; turns are compared one by one only in blocks where
conversations part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoweather.llm.tables import Workspace

BLOCK_TURNS = 4
#: Turn numbers that one task puts in order; longer conversations are cut into such pieces.
TURNS_AT_ONCE = 4096
#: Children from which on a node is handed to all tasks rather than joined.
BUSY = 100_000
#: Range of ids whose text is put together before it is hashed.
IDS_AT_ONCE = 10_000
NODE = ["depth", "p1", "p2"]


def ordered_turns(conversations: DataFrame, workspace: Workspace) -> DataFrame:
    """(conv_id, pos, t1, t2, bytes): each turn's place from 1, digest of role and text, and size.

    Turns are ordered by number (null first), role and text; null roles and
    texts are empty.  Rows that repeat are turns of their own.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    rows = rows.withColumn("piece", F.coalesce(F.floor(F.col("turn") / TURNS_AT_ONCE), F.lit(-(2**62))))
    inside = Window.partitionBy("conv_id", "piece").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = workspace.save(
        rows.select(
            "conv_id", "piece", F.row_number().over(inside).alias("nth"),
            F.xxhash64("role", "text").alias("t1"), F.xxhash64(F.lit(1), "text", "role").alias("t2"),
            F.octet_length("text").cast("long").alias("bytes"),
        ),
        "turns",
    )
    earlier = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.groupBy("conv_id", "piece").agg(F.max("nth").alias("n"))
    pieces = pieces.select("conv_id", "piece", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return rows.join(pieces, ["conv_id", "piece"]).select("conv_id", (F.col("before") + F.col("nth")).alias("pos"), "t1", "t2", "bytes")


def prefix_trie(turns: DataFrame, workspace: Workspace) -> DataFrame:
    """One row for each distinct sequence of first turns of ``turns`` (conv_id, pos, t1, t2, bytes).

    ``pos`` counts a conversation's turns from 1; a conversation without turns
    is a single row with pos 0.  The root (depth 0) has no turn.  ``conv_id``
    is the smallest conversation that begins with the sequence, ``n_convs``
    how many do, ``parent_conv_id`` the parent's ``conv_id``.  ``n_leaves``
    counts the childless nodes at or below a node.  ``saved_tokens`` is what
    caching saves there: each node's last text, in bytes, for every
    conversation but one.  ``ends_sha256`` hashes the ids of the conversations
    that end at the node, in ascending order with commas between them.  An
    empty table has no nodes.
    """
    blocks = workspace.save(_blocks(turns), "blocks")
    counted = _by_node(blocks, [F.count("*").alias("n_convs"), F.min("conv_id").alias("owner")], [F.sum("n_convs").alias("n_convs"), F.min("owner").alias("owner")], workspace, "counts")
    nodes = workspace.save(counted, "nodes")

    # the nodes of one owner form a path from where it leaves a smaller conversation down to its end
    children = nodes.where("depth > 0").groupBy(F.col("depth") - 1, "q1", "q2").agg(F.count("*").alias("n_children")).toDF(*NODE, "n_children")
    nodes = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    upwards = Window.partitionBy("owner").orderBy(F.desc("depth"))
    saved = F.sum((F.col("n_convs") - 1) * F.col("bytes")).over(upwards.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    above = F.lead("owner").over(upwards)
    nodes = workspace.save(nodes.select(*NODE, "q1", "q2", "owner", "n_convs", "n_children", saved.alias("own_saved"), above.alias("above")), "paths")

    # what hangs below a node is the sum over its members' own paths
    paths = nodes.groupBy("owner").agg(F.max("own_saved").alias("path_saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    paths = paths.withColumnRenamed("owner", "conv_id")
    sums = [F.sum(c).alias(c) for c in ("path_saved", "leaves")]
    below = _by_node(blocks.join(paths, "conv_id"), sums, sums, workspace, "sums").select(*NODE, F.col("path_saved").alias("members_saved"), "leaves")
    nodes = nodes.join(below, NODE).join(paths.select(F.col("conv_id").alias("owner"), "path_saved"), "owner")
    nodes = _with_parents(nodes).join(_ends(blocks), NODE, "left")
    return nodes.select(
        F.col("owner").alias("conv_id"), F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
        F.col("leaves").alias("n_leaves"),
        (F.col("members_saved") - F.col("path_saved") + F.col("own_saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _blocks(turns: DataFrame) -> DataFrame:
    """(conv_id, block, s1, s2, e1, e2, last, path): the blocks of each conversation.

    Every conversation begins with the root, a turn without content.  ``s``
    and ``e`` are digests of all turns before the block and up to its end,
    ``path`` the nodes in it.  A digest is the exclusive or of hashes of the
    turns and their places, so blocks can be added up in any order.
    """
    root = F.struct(F.lit(0).cast("long").alias("pos"), *[F.lit(0).cast("long").alias(c) for c in ("x1", "x2", "bytes")])
    turn = F.struct("pos", F.xxhash64("pos", "t1", "t2").alias("x1"), F.xxhash64(F.lit(1), "pos", "t2", "t1").alias("x2"), "bytes")
    items = F.when(F.col("pos") == 0, F.array(root)).when(F.col("pos") == 1, F.array(root, turn)).otherwise(F.array(turn))
    items = turns.select("conv_id", F.inline(items)).withColumn("block", F.floor(F.col("pos") / BLOCK_TURNS))
    blocks = items.groupBy("conv_id", "block").agg(
        F.sort_array(F.collect_list(F.struct("pos", "x1", "x2", "bytes"))).alias("turns"),
        F.bit_xor("x1").alias("x1"), F.bit_xor("x2").alias("x2"),
    )
    order = Window.partitionBy("conv_id").orderBy("block")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    start = [F.coalesce(F.bit_xor(x).over(earlier), F.lit(0).cast("long")).alias(s) for x, s in (("x1", "s1"), ("x2", "s2"))]
    blocks = blocks.select("conv_id", "block", "turns", "x1", "x2", *start, F.lead("block").over(order).isNull().alias("last"))

    def upto(lane: str, count: Column) -> Column:
        return F.aggregate(F.slice("turns", 1, count), F.col(f"s{lane}"), lambda a, t: a.bitwiseXOR(t[f"x{lane}"]))

    path = F.transform(
        "turns",
        lambda t, i: F.struct(
            t["pos"].alias("depth"), upto("1", i + 1).alias("p1"), upto("2", i + 1).alias("p2"),
            upto("1", i).alias("q1"), upto("2", i).alias("q2"), t["bytes"].alias("bytes"),
        ),
    )
    return blocks.select(
        "conv_id", "block", "s1", "s2", F.col("s1").bitwiseXOR(F.col("x1")).alias("e1"), F.col("s2").bitwiseXOR(F.col("x2")).alias("e2"), "last", path.alias("path")
    )


def _by_node(blocks: DataFrame, first: list[Column], then: list[Column], workspace: Workspace, name: str) -> DataFrame:
    """Aggregates over the conversations that go through each node.

    ``first`` aggregates conversations, ``then`` the results.  All blocks with
    the same end are one group.  If it is the only one with its start, no
    conversation parts in the block.
    """
    groups = workspace.save(blocks.groupBy("block", "s1", "s2", "e1", "e2").agg(*first, F.any_value("path").alias("path")), f"{name}-groups")
    alone = groups.groupBy("block", "s1", "s2").agg(F.count("*").alias("ways"), F.min(F.struct("e1", "e2")).alias("e")).where("ways = 1")
    marked = groups.join(alone.select("block", "e.e1", "e.e2", F.lit(True).alias("alike")), ["block", "e1", "e2"], "left")
    values = [c for c in groups.columns if c not in ("block", "s1", "s2", "e1", "e2", "path")]
    exploded = workspace.save(marked.select("alike", *values, F.inline("path")), f"{name}-turns")
    parting = exploded.where("alike IS NULL").groupBy(*NODE, "q1", "q2", "bytes").agg(*then)
    return exploded.where("alike").select(*parting.columns).unionByName(parting)


def _with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``parent_conv_id``.

    A path's nodes but the first have parents of the same owner.  A node with
    very many children is sent to all tasks: there is at most one such node for
    every ``BUSY`` others.
    """
    owners = nodes.select(*[F.col(c).alias(f"up_{c}") for c in NODE], F.col("owner").alias("up"), "n_children")
    busy = owners.where(F.col("n_children") >= BUSY).select("up_depth", "up_p1", "up_p2", F.col("up").alias("busy_up"))
    here = (F.col("up_depth") == F.col("depth") - 1) & (F.col("up_p1") == F.col("q1")) & (F.col("up_p2") == F.col("q2"))
    nodes = nodes.join(F.broadcast(busy), here, "left").drop("up_depth", "up_p1", "up_p2")
    known = F.coalesce("above", "busy_up")
    # rows whose parent is known are spread by their own digest, which no parent at that depth has
    depth = F.when(known.isNull(), F.col("depth") - 1).otherwise(-2)
    lanes = [F.when(known.isNull(), F.col(q)).otherwise(F.col(p)) for q, p in (("q1", "p1"), ("q2", "p2"))]
    nodes = nodes.select("*", depth.alias("up_depth"), lanes[0].alias("up_p1"), lanes[1].alias("up_p2"))
    found = nodes.join(owners.where("n_children > 0").drop("n_children"), ["up_depth", "up_p1", "up_p2"], "left")
    return found.withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.coalesce(known, F.col("up"))))


def _ends(blocks: DataFrame) -> DataFrame:
    """(depth, p1, p2, ends_sha256) of the nodes where conversations end.

    Ids are joined to text in ranges, and a task passes the ranges of a node
    through the hash one after the other, so no node's ids are held at once.
    """
    end = F.element_at("path", -1)
    ends = blocks.where("last").select(end["depth"].alias("depth"), end["p1"].alias("p1"), end["p2"].alias("p2"), "conv_id")
    ranges = ends.groupBy(*NODE, F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("part"))
    ranges = ranges.agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for depth, p1, p2, ids in zip(*(batch[c].tolist() for c in (*NODE, "ids")), strict=True):
                if (depth, p1, p2) == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (depth, p1, p2), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends_sha256"])

    ordered = ranges.repartition(*NODE).sortWithinPartitions(*NODE, "part").select(*NODE, "ids")
    return ordered.mapInPandas(digests, "depth long, p1 long, p2 long, ends_sha256 string")


def shared_openings(turns: DataFrame, workspace: Workspace, group: int = 5, most: int = 8) -> DataFrame:
    """Conversations that begin as another one does: ``turns`` for ``prefix_trie``.

    Conversation c gets the first h turns of c - c % ``group`` (all if it has
    fewer, none if there is no such conversation) in place of its own first h,
    where h, from 0 to ``most``, is a checksum of c.
    """
    turns = workspace.save(turns, "ordered")
    c = F.col("conv_id")
    lengths = turns.groupBy("conv_id").agg(F.max("pos").alias("length")).withColumn("base", c - c % group)
    family = Window.partitionBy("base")
    h = F.crc32(c.cast("string").cast("binary")) % (most + 1)
    base_length = F.coalesce(F.max(F.when(c == F.col("base"), F.col("length"))).over(family), F.lit(0))
    heads = lengths.select("conv_id", "base", "length", h.alias("h"), base_length.alias("base_length"))
    # at most ``2 * group - 1`` conversations share a base
    heirs = F.collect_list(F.struct("conv_id", "h")).over(family)
    heads = heads.withColumn("heirs", F.when(c == F.col("base"), F.filter(heirs, lambda x: x["conv_id"] != F.col("base"))))
    joined = turns.join(heads, "conv_id")
    is_base, pos = c == F.col("base"), F.col("pos")
    none = F.array().cast("array<struct<to:bigint,at:bigint>>")
    at = F.when(is_base, pos).otherwise(pos - F.col("h") + F.least("h", "base_length"))
    own = F.when(is_base | (pos > F.col("h")), F.array(F.struct(c.alias("to"), at.cast("long").alias("at")))).otherwise(none)
    lent = F.when(is_base & (pos <= most), F.transform(F.filter("heirs", lambda x: x["h"] >= pos), lambda x: F.struct(x["conv_id"].alias("to"), pos.cast("long").alias("at")))).otherwise(none)
    # a conversation left without turns keeps one row, at 0
    bare = ~is_base & (pos == 1) & (F.col("h") >= F.col("length")) & (F.least("h", "base_length") == 0)
    empty = F.when(bare, F.array(F.struct(c.alias("to"), F.lit(0).cast("long").alias("at")))).otherwise(none)
    placed = joined.select(F.inline(F.concat(own, lent, empty)), "t1", "t2", "bytes")
    return placed.select(F.col("to").alias("conv_id"), F.col("at").alias("pos"), "t1", "t2", "bytes")
