"""Near duplicates by SimHash fingerprints.

A document's 64-bit fingerprint takes the majority of each bit over the
hashes of its word shingles; similar texts get fingerprints that differ in
few bits.  Fingerprints at most ``max_bits`` apart differ in at most that
many of their eight bytes, so they share at least ``8 - max_bits`` bytes at
the same positions.  Candidates come from an inverted index on positional
bytes; shared positional bytes are tallied per candidate pair, pairs below
the guaranteed minimum are dropped, and the rest are verified bit by bit.

The index keys are sets of positional bytes chosen so that any pair sharing
the minimum meets in at least one list; lists of single bytes would pair a
fixed share of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweather.llm.components import connected_components
from geoweather.llm.tables import Workspace

SEED = 42
SHINGLES_AT_ONCE = 100_000
#: Members of an index list that one task compares; longer lists are cut into blocks.
LIST_BLOCK = 1000


def fingerprint(text: str | None, words_per_shingle: int = 4) -> int:
    """The fingerprint as a signed 64-bit number; zero for a text without words.

    Words are runs of anything but ASCII white space, A-Z lower-cased.  A
    text shorter than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(words_per_shingle)))) if len(words) >= words_per_shingle else iter([b" ".join(words)])
    set_bits, total = np.zeros(64, np.int64), 0
    while chunk := [xxhash.xxh64_intdigest(s, SEED) for s in islice(shingles, SHINGLES_AT_ONCE)]:
        bits = np.unpackbits(np.array(chunk, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
        total += len(chunk)
    return int(np.packbits(set_bits * 2 > total, bitorder="little").view("<i8")[0])


def index_keys(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions, one of which lies in any set of ``8 - max_bits`` positions.

    For four or more shared positions, twenty triples do: with the positions
    in three classes, those inside a class and those with two in one class
    and one in the next (Turan's construction).
    """
    shared = 8 - max_bits
    if not 1 <= shared <= 8:
        raise ValueError("max_bits must be between 0 and 7")
    if shared < 4:
        return list(combinations(range(8), shared))

    def covers(triple: tuple[int, ...]) -> bool:
        counts = [sum(p % 3 == c for p in triple) for c in range(3)]
        return 3 in counts or any(counts[c] == 2 and counts[(c + 1) % 3] == 1 for c in range(3))

    return [t for t in combinations(range(8), 3) if covers(t)]


def near_duplicates(
    docs: DataFrame,
    workspace: Workspace,
    id_col: str = "doc_id",
    text_col: str = "text",
    words_per_shingle: int = 4,
    max_bits: int = 4,
    keep_text: bool = True,
) -> DataFrame:
    """``docs`` with ``fingerprint``, ``component_id`` and ``kept`` for each row.

    Rows are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id reachable over links, and one
    row of each component, one with that id, is kept.  Null and blank texts
    have the fingerprint zero and are linked like any other.  Null ids rank
    last.  The input's columns come back as the struct ``row``; with
    ``keep_text=False`` its text is left out.
    """

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words_per_shingle) for t in texts], dtype="int64")

    carried = [F.col(f"`{c}`") for c in docs.columns if keep_text or c != text_col]
    marked = docs.select(F.struct(*carried).alias("row"), fingerprints(F.col(f"`{text_col}`")).alias("fp"))
    marked = workspace.save(marked.withColumn("uid", F.monotonically_increasing_id()), "fingerprints")

    item = F.col("row")[id_col]
    first = F.min(F.struct(item.isNull().alias("unnamed"), item.alias("id"), "uid")).alias("first")
    distinct = workspace.save(marked.groupBy("fp").agg(first), "distinct")
    members = connected_components(linked_fingerprints(distinct, workspace, max_bits), workspace)
    members = workspace.save(members.join(distinct, F.col("node") == F.col("fp")).select("fp", "root", "first"), "members")
    roots = workspace.save(members.groupBy("root").agg(F.min("first").alias("top")), "roots")
    top = members.join(roots, "root").select("fp", "top")
    groups = distinct.join(top, "fp", "left").select("fp", F.coalesce("top", "first").alias("top"))
    groups = workspace.save(groups, "groups")
    return marked.join(groups, "fp").select(
        "row",
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("top.id").alias("component_id"),
        (F.col("uid") == F.col("top.uid")).alias("kept"),
    )


def linked_fingerprints(distinct: DataFrame, workspace: Workspace, max_bits: int) -> DataFrame:
    """Edges (a, b) that connect all of ``fp`` at most ``max_bits`` apart.

    Each index list is searched for groups of linked members, and each member
    is tied to the smallest of its group.  A list longer than ``LIST_BLOCK``
    is cut into blocks, and each two blocks are searched together.
    """
    byte = [F.shiftright("fp", 8 * p).bitwiseAND(F.lit(255)) for p in range(8)]
    keys = []
    for n, positions in enumerate(index_keys(max_bits)):
        key = F.lit(n).cast("long")
        for p in positions:
            key = key * 256 + byte[p]
        keys.append(key)
    postings = distinct.select("fp", F.explode(F.array(*keys)).alias("key"))
    long_lists = postings.groupBy("key").count().where(F.col("count") > LIST_BLOCK)
    long_lists = workspace.save(long_lists.select("key", F.ceil(F.col("count") / LIST_BLOCK).alias("blocks")), "long-lists")
    if long_lists.isEmpty():
        searched = postings.groupBy("key")
    else:
        postings = postings.join(long_lists, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
        own = F.pmod(F.xxhash64("fp"), F.col("blocks"))
        other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
        postings = postings.select("fp", "key", own.alias("own"), other.alias("other"))
        searched = postings.groupBy("key", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
    lists = searched.agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1).select("fps")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [tie_linked(np.asarray(fps, np.int64), max_bits) for fps in batch["fps"]]
            if found:
                yield pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    return lists.mapInPandas(search, "a long, b long").distinct()


def tie_linked(fps: np.ndarray, max_bits: int) -> np.ndarray:
    """Rows (member, smallest member of its group) for the linked members of one list."""
    fps = np.unique(fps)
    differing = fps.view(np.uint64)[:, None] ^ fps.view(np.uint64)[None, :]
    shared_bytes = (differing.view(np.uint8).reshape(*differing.shape, 8) == 0).sum(axis=2)
    linked = shared_bytes >= 8 - max_bits
    linked &= np.bitwise_count(differing) <= max_bits
    group = np.arange(len(fps))
    while True:
        least = np.where(linked, group[None, :], len(fps)).min(axis=1)
        if (least == group).all():
            break
        group = least
    tied = group != np.arange(len(fps))
    return np.column_stack([fps[tied], fps[group[tied]]])
