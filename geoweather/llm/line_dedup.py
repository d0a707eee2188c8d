"""Fuzzy deduplication of lines across all documents.

Lines are normalised and get a 128-bit SimHash of their words and a sketch:
hashes of the runs of words that begin at the words with the smallest hashes.
Lines that share a hash of their sketches and have similar lengths meet in a
bucket.  Those whose SimHashes differ in few bits and whose texts are similar
enough by edit distance are linked, and of each connected group of lines one
occurrence stays.  Lines are normalised, hashed and compared in Arrow batches,
everything else is done by DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweather.llm.components import connected_components
from geoweather.llm.tables import Workspace

#: Hashes kept of a line's runs of words, for each length of run.
SKETCH = 8
#: Pairs of texts compared at a time.
TOGETHER = 2000
#: Letters of the longest texts of those; longer ones are compared pair by pair.
SHORT = 1000
#: Letters after which pairs that differ too much are given up.
STRETCH = 32
#: Bits that tell which keys are wanted.
BITS = 2**26
#: Bits of 128 in which the SimHashes of linked lines can differ; at a fifth of the words changed about 26 do.
MAX_BITS = 36
#: Lines outside a bucket's largest group that one task compares with the whole bucket.
COMPARED = 2000
#: Letters of scripts without spaces between words; each counts as a word.
UNSPACED = "\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\U00020000-\U0003FFFF"


def normalised(lines: pa.Array) -> pa.Array:
    """Lower-case words of letters with single spaces between them."""
    # single spaces, the most frequent separators, stay without being replaced
    return pc.utf8_trim(pc.utf8_lower(pc.replace_substring_regex(lines, r"\PL{2,}|[^\pL ]", " ")), " ")


def spaced(norm: pa.Array) -> pa.Array:
    """Normalised lines with spaces between all words, and between letters of unspaced scripts."""
    unspaced = pc.match_substring_regex(norm, f"[{UNSPACED}]")
    if not pc.any(unspaced).as_py():
        return norm
    apart = pc.replace_substring_regex(pc.replace_substring_regex(norm, f"([{UNSPACED}])", r" \1 "), "  +", " ")
    return pc.if_else(unspaced, pc.utf8_trim(apart, " "), norm)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finaliser of SplitMix64)."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def sketches(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(line, hash) of parts of lines, of which lines with few changed words share some.

    ``words`` has the hashes of the words of all lines, one line after another.
    Runs of five words are rare enough to tell long lines apart.  Short lines
    have too few of them that no change touches, so they give runs of three
    words, and the shortest ones all their words but one.  The ranges overlap,
    as similar lines can differ in their number of words.  Of a line's runs,
    those that begin at the words with the smallest hashes are taken.
    """
    lines, hashes = [], []
    line_of = np.repeat(np.arange(len(sizes)), sizes)
    left = np.repeat(starts + sizes, sizes) - np.arange(len(words))
    for length, least, most in ((3, 3, 25), (5, 20, np.inf)):
        fits = ((sizes >= least) & (sizes <= most))[line_of] & (left >= length)
        at = np.flatnonzero(fits)
        # one number to sort by: the line, then the word's hash, then its place
        place, free = np.uint64(len(words).bit_length()), np.uint64(len(sizes).bit_length())
        order = line_of[at].astype(np.uint64) << (np.uint64(64) - free) | words[at] >> (free + place) << place | at.astype(np.uint64)
        at = (np.sort(order) & ((np.uint64(1) << place) - np.uint64(1))).astype(np.int64)
        line = line_of[at]
        at = at[np.arange(len(at)) - np.searchsorted(line, line) < SKETCH]
        run = np.zeros(len(at), np.uint64)
        for i in range(length):
            run = mixed(run + words[at + i])
        lines.append(line_of[at])
        hashes.append(run)
    for size in range(2, 7):
        line = np.flatnonzero(sizes == size)
        for left_out in range(-1, size):
            part = np.zeros(len(line), np.uint64)
            for i in range(size):
                if i != left_out:
                    part = mixed(part + words[starts[line] + i])
            lines.append(line)
            hashes.append(part)
    return np.concatenate(lines), np.concatenate(hashes)


def simhashes(known: np.ndarray, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """128 bits for each line, as two numbers: what most of its words have at each bit.

    ``known`` has the hashes of the different words, ``codes`` which of them
    the lines consist of.  The first words of all lines are counted, then the
    second ones, and so on.  Eight counters of 8 bits are added up at a time,
    and emptied before they overflow.
    """
    bits = np.unpackbits(np.column_stack([known, mixed(known + np.uint64(1))]).view(np.uint8), axis=1)
    counters = bits.view(np.uint64)
    order = np.argsort(-sizes, kind="stable")
    first, left = starts[order], np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
    counts = np.zeros((len(sizes), 128), np.int64)
    for stretch in range(0, len(left), 255):
        longer = left[stretch]
        sums = np.zeros((longer, 16), np.uint64)
        for nth in range(stretch, min(stretch + 255, len(left))):
            sums[: left[nth]] += counters[codes[first[: left[nth]] + nth]]
        counts[:longer] += sums.view(np.uint8)
    found = np.zeros((len(sizes), 2), np.int64)
    found[order] = np.packbits(counts * 2 > sizes[order, None], axis=1).view(np.int64)
    return found


def marks(min_letters: int) -> Callable[[pa.Array], pa.Array]:
    """Key, length, sketch and SimHash of lines; lines without letters have no key, those of few letters no sketch."""

    def marked(lines: pa.Array) -> pa.Array:
        norm = normalised(lines)
        length = pc.utf8_length(norm)
        keys = np.array([xxhash.xxh64_intdigest(line) for line in norm.to_numpy(zero_copy_only=False)], np.uint64).view(np.int64)
        fuzzy = pc.greater_equal(pc.subtract(length, pc.count_substring(norm, " ")), min_letters)
        split = pc.split_pattern(spaced(pc.if_else(fuzzy, norm, None)), " ")
        sizes = pc.fill_null(pc.list_value_length(split), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        words = split.flatten().dictionary_encode()
        known = np.array([xxhash.xxh64_intdigest(w) for w in words.dictionary.to_numpy(zero_copy_only=False)], np.uint64)
        codes = words.indices.to_numpy(zero_copy_only=False)
        line, hashes = sketches(known[codes], starts, sizes)
        order = np.argsort(line, kind="stable")
        ends = np.searchsorted(line[order], np.arange(len(sizes) + 1)).astype(np.int32)
        sketch = pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[order].view(np.int64)))
        simhash = simhashes(known, codes, starts, sizes)
        key = pa.array(keys, mask=pc.equal(length, 0).to_numpy(zero_copy_only=False))
        columns = [key, length, sketch, pa.array(simhash[:, 0]), pa.array(simhash[:, 1])]
        return pa.StructArray.from_arrays(columns, ["line_key", "length", "sketch", "high", "low"])

    return marked


def edits(x: Sequence, y: Sequence, allowed: float = np.inf) -> int:
    """Edit distance of two texts or lists of words, a whole column of its table at a time.

    If it is sure to be above ``allowed``, some number above that is returned early.
    The bits of a number say where the column rises or falls from one row to
    the next (Myers 1999, in the form of Hyyrö 2003).
    """
    same = 0
    for a, b in zip(x, y):
        if a != b:
            break
        same += 1
    x, y = x[same:], y[same:]
    found: dict = {}
    for i, part in enumerate(x):
        found[part] = found.get(part, 0) | 1 << i
    full = (1 << len(x)) - 1
    rises, falls = full, 0
    least = len(x)
    for begin in range(0, len(y), STRETCH):
        for part in y[begin : begin + STRETCH]:
            match = found.get(part, 0)
            level = (((match & rises) + rises) ^ rises) | match | falls
            right = (falls | full & ~(level | rises)) << 1 | 1
            falls, rises = right & level & full, ((level & rises) << 1 | ~(level | right)) & full
        # each part to come can save one edit at most
        to_come = max(len(y) - begin - STRETCH, 0)
        least = len(y) - 2 * to_come + rises.bit_count() - falls.bit_count()
        if least > allowed:
            break
    return least


def edits_together(x: list[str], y: list[str], allowed: np.ndarray | None = None) -> np.ndarray:
    """``edits`` of many pairs of texts at a time."""
    sizes, lengths = np.array([len(t) for t in x]), np.array([len(t) for t in y])
    return edits_of_parts(np.frombuffer("".join(x + y).encode("utf-32-le"), np.uint32), sizes, lengths, allowed)


def edits_of_parts(letters: np.ndarray, sizes: np.ndarray, lengths: np.ndarray, allowed: np.ndarray | None = None) -> np.ndarray:
    """``edits`` of many pairs at a time, with each column in pieces of 64 rows.

    ``letters`` has a number for each part of all first sides, which have
    ``sizes`` parts, and then of all second sides, which have ``lengths``.
    Pairs that are sure to need more than ``allowed`` edits are given up early,
    and get some number above that.
    """
    known = np.zeros(int(letters.max(initial=0)) + 1, np.int64)
    known[letters] = 1
    known = np.cumsum(known) - 1
    letters, starts = known[letters], sizes.sum() + np.cumsum(lengths) - lengths
    pieces = max(1, -(-int(sizes.max()) // 64))
    one, last = np.uint64(1), np.uint64(63)
    pair = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(pair)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    piece, bit = at // 64, one << (at % 64).astype(np.uint64)
    # where each first text has each of its letters; row 0 is for letters that it lacks
    rows = np.zeros((len(sizes), known[-1] + 1), np.int32)
    rows[pair, letters[: len(pair)]] = 1
    present = np.flatnonzero(rows)
    rows.flat[present] = np.arange(1, len(present) + 1)
    found, inside = np.zeros((len(present) + 1, pieces), np.uint64), np.zeros((pieces, len(sizes)), np.uint64)
    np.bitwise_or.at(found, (rows[pair, letters[: len(pair)]], piece), bit)
    np.bitwise_or.at(inside, (piece, pair), bit)

    # the pairs with the longest second texts come first, so that those still being compared stay together
    order = np.argsort(-lengths, kind="stable")
    inside = inside[:, order]
    rises, falls = np.full(inside.shape, ~np.uint64(0)), np.zeros(inside.shape, np.uint64)
    result = sizes.copy()
    for begin in range(0, int(lengths.max()), STRETCH):
        left = np.searchsorted(-lengths[order], -np.arange(begin, begin + STRETCH), side="left")
        # how many pairs to go through until none has rows in a piece
        reach = [int(np.flatnonzero(rows_in).max(initial=-1)) + 1 for rows_in in inside]
        for nth, n in enumerate(left[left > 0], begin):
            matches = found[rows[order[:n], letters[starts[order[:n]] + nth]]].T
            up, down = np.ones(n, np.uint64), np.zeros(n, np.uint64)
            for piece, match in enumerate(matches):
                n = min(n, reach[piece])
                rise, fall, match, up, down = rises[piece, :n], falls[piece, :n], match[:n], up[:n], down[:n]
                level = match | fall
                match = match | down
                across = (((match & rise) + rise) ^ rise) | match
                right, wrong = fall | ~(across | rise), rise & across
                raised, lowered = right << one | up, wrong << one | down
                up, down = right >> last, wrong >> last
                rises[piece, :n], falls[piece, :n] = lowered | ~(level | raised), raised & level
        changes = np.bitwise_count(rises & inside).astype(np.int64) - np.bitwise_count(falls & inside)
        # each letter to come can save one edit at most
        to_come = np.maximum(lengths[order] - begin - STRETCH, 0)
        result[order] = lengths[order] - 2 * to_come + changes.sum(axis=0)
        going = to_come > 0
        if allowed is not None:
            going &= result[order] <= allowed[order]
        order, inside, rises, falls = order[going], inside[:, going], rises[:, going], falls[:, going]
    return result


def judged_by_words(x: pa.Array, y: pa.Array, allowed: np.ndarray, together: bool) -> tuple[np.ndarray, np.ndarray]:
    """Whether half of the words of two lines agree in order, and whether they surely have at most ``allowed`` edits.

    Lines have far fewer words than letters, so this spares most pairs the
    comparison of letters.  Where words at the same places differ, replacing
    them whole takes at most the letters of the longer ones.
    """
    split = [pc.split_pattern(spaced(side), " ") for side in (x, y)]
    sizes, lengths = (pc.list_value_length(side).to_numpy(zero_copy_only=False).astype(np.int64) for side in split)
    words = pa.concat_arrays([side.flatten() for side in split]).dictionary_encode()
    codes = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    letters = pc.utf8_length(words.dictionary).to_numpy(zero_copy_only=False)[codes]
    pairs = np.arange(len(x))
    pair = np.concatenate([np.repeat(pairs, sizes), np.repeat(pairs, lengths)])

    aligned = np.flatnonzero((sizes == lengths)[pair])
    left, right = np.split(aligned, 2)
    replaced = np.where(codes[left] != codes[right], np.maximum(letters[left], letters[right]), 0)
    certain = (sizes == lengths) & (np.bincount(pair[left], replaced, len(x)) <= allowed)

    half = np.maximum(sizes, lengths) // 2
    if together:
        # number the words of each pair on their own, which takes small numbers
        known, codes = np.unique(pair * len(words.dictionary) + codes, return_inverse=True)
        codes -= np.searchsorted(known, pairs * len(words.dictionary))[pair]
        return edits_of_parts(codes, sizes, lengths, half) <= half, certain
    sides = (np.split(side, np.cumsum(n)[:-1]) for side, n in zip(np.split(codes, [sizes.sum()]), (sizes, lengths)))
    return np.array([edits(a.tolist(), b.tolist(), most) <= most for a, b, most in zip(*sides, half)], bool), certain


def similar(min_similarity: float) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """Whether enough letters of two lines, and at least half of their words, agree in order."""

    def compared(x: pa.Array, y: pa.Array) -> pa.Array:
        longest = pc.max_element_wise(pc.utf8_length(x), pc.utf8_length(y)).to_numpy(zero_copy_only=False).astype(np.int64)
        allowed = (longest * (1 - min_similarity)).astype(np.int64)
        order = np.argsort(longest, kind="stable")
        short, long = np.split(order, [np.searchsorted(longest[order], SHORT, side="right")])
        agree, certain = np.zeros(len(x), bool), np.zeros(len(x), bool)
        for pairs in (short, long):
            for start in range(0, len(pairs), TOGETHER):
                some = pairs[start : start + TOGETHER]
                agree[some], certain[some] = judged_by_words(x.take(pa.array(some)), y.take(pa.array(some)), allowed[some], pairs is short)
        x, y = (side.to_numpy(zero_copy_only=False) for side in (x, y))
        short, long = (pairs[(agree & ~certain)[pairs]] for pairs in (short, long))
        for start in range(0, len(short), TOGETHER):
            some = short[start : start + TOGETHER]
            agree[some] = edits_together(list(x[some]), list(y[some]), allowed[some]) <= allowed[some]
        for at in long:
            agree[at] = edits(x[at], y[at], allowed[at]) <= allowed[at]
        return pa.array(agree)

    return compared


def duplicate_lines(
    docs: DataFrame,
    workspace: Workspace,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_similarity: float = 0.8,
    min_letters: int = 8,
) -> DataFrame:
    """(id, doc_key, n_lines, removed) for each document.

    ``removed`` lists the positions, from 0, of lines that repeat another
    line of the corpus, word for word or nearly: their sketches meet, their SimHashes
    differ in at most ``MAX_BITS`` bits, at least half of their words agree in order, and their edit distance is at most
    ``1 - min_similarity`` of the longer one.  Similarity carries over: of a connected group of
    lines, the occurrence in the document with the smallest id stays (null
    last), there the first.  Lines without letters always stay; those of fewer
    than ``min_letters`` letters, or of one word, go only if they repeat another
    word for word.  A null text is one empty line; rows that repeat both id and
    text are one document.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    key = F.xxhash64(F.col(f"`{id_col}`"), text)
    docs = docs.select(F.col(f"`{id_col}`").alias("id"), key.alias("doc_key"), F.split(text, "\n").alias("lines"))
    lines = docs.select("id", "doc_key", F.posexplode("lines").alias("pos", "line"))
    mark = F.arrow_udf(marks(min_letters), "line_key long, length int, sketch array<long>, high long, low long")
    marked = workspace.save(lines.select("id", "doc_key", "pos", mark("line").alias("marks")).select("id", "doc_key", "pos", "marks.*"), "lines")
    marked = marked.where("line_key IS NOT NULL")

    place = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "doc_key", "pos")).alias("first")
    distinct = marked.groupBy("line_key").agg(*(F.first(c).alias(c) for c in ("length", "sketch", "high", "low")), F.count("*").alias("n"), place)
    distinct = workspace.save(distinct, "distinct-lines")
    texts = docs.select("doc_key", F.posexplode("lines").alias("pos", "line"))
    groups = _groups(distinct, texts, workspace, min_similarity)
    groups = workspace.save(groups.join(distinct, "line_key").select("line_key", "root", "first"), "groups")
    tops = workspace.save(groups.groupBy("root").agg(F.min("first").alias("top")), "tops")
    tops = groups.join(tops, "root").select("line_key", "top")
    repeated = distinct.join(tops, "line_key", "left").where("n > 1 OR top IS NOT NULL")
    stays = workspace.save(repeated.select("line_key", F.coalesce("top", "first").alias("stays")), "stays")

    here = (F.col("stays.doc_key") == F.col("doc_key")) & (F.col("stays.pos") == F.col("pos"))
    removed = marked.join(stays, "line_key").where(~here).groupBy("doc_key").agg(F.array_sort(F.collect_set("pos")).alias("removed"))
    counted = docs.select("id", "doc_key", F.size("lines").alias("n_lines")).distinct().join(removed, "doc_key", "left")
    return counted.select("id", "doc_key", "n_lines", F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))


def _groups(distinct: DataFrame, texts: DataFrame, workspace: Workspace, min_similarity: float) -> DataFrame:
    """(line_key, root) of the lines that are linked to others, directly or over several links.

    A bucket holds the lines that share a hash and a class of lengths.  Each
    line is first compared with the most frequent line of its bucket only.
    That joins large groups of near copies without forming their pairs.  Then
    the lines of a bucket that are not in one group yet are compared with each
    other.  Where many different lines contain a common passage, the lines
    outside the bucket's largest group are dealt out in parts, and each part
    is compared with the whole bucket, so that every pair meets once.
    """
    postings = distinct.select("line_key", "length", "n", "high", "low", F.explode(F.array_distinct("sketch")).alias("hash"))
    shared = postings.groupBy("hash").agg(F.count("*").alias("size")).where("size > 1")
    shared = workspace.save(shared.select("hash"), "hashes")
    # a line also joins the class above its own, where similar lines can be that are longer
    step = F.floor(F.log("length") / F.log(F.lit(1 / min_similarity)))
    members = likely(postings, shared, "hash").join(shared, "hash", "left_semi").withColumn("step", F.explode(F.array(step, step + 1)))
    members = members.select(F.xxhash64("hash", "step").alias("bucket"), "line_key", "length", "n", "high", "low")
    members = workspace.save(members, "members")
    line = ["line_key", "length", "high", "low"]
    leaders = members.groupBy("bucket").agg(F.max(F.struct("n", *line)).alias("leader"), F.count("*").alias("size"))
    leaders = workspace.save(leaders.where("size > 1").select("bucket", "leader.*"), "leaders")

    pairs = _meeting(members, leaders, F.col("x.line_key") != F.col("y.line_key"), min_similarity)
    linked = _similar(pairs, distinct, texts, workspace, min_similarity, "first")
    groups = workspace.save(connected_components(linked, workspace, "first-groups"), "first-groups")

    root = F.coalesce("root", "line_key").alias("root")
    members = members.join(groups.withColumnRenamed("node", "line_key"), "line_key", "left").select("bucket", *line, root)
    members = workspace.save(members, "grouped-members")
    largest = members.groupBy("bucket", "root").agg(F.count("*").alias("n")).groupBy("bucket")
    largest = largest.agg(F.sum("n").alias("size"), F.max(F.struct("n", "root")).alias("most"))
    others = F.col("size") - F.col("most.n")
    largest = largest.where(others > 0).select("bucket", F.col("most.root").alias("largest"), F.ceil(others / COMPARED).alias("parts"))
    largest = workspace.save(largest, "divided-buckets")
    members = members.join(largest, "bucket")
    part = F.pmod(F.xxhash64("line_key"), "parts")
    outside = members.where("root != largest").withColumn("bucket", F.xxhash64("bucket", part))
    members = members.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    members = members.withColumn("bucket", F.xxhash64("bucket", "part"))
    # one side of every pair still missing is outside the bucket's largest group
    once = (F.col("y.root") == F.col("y.largest")) | (F.col("x.line_key") < F.col("y.line_key"))
    pairs = _meeting(outside, members, (F.col("x.root") != F.col("y.root")) & once, min_similarity)
    linked = _similar(pairs, distinct, texts, workspace, min_similarity, "second")
    links = groups.select(F.col("node").alias("a"), F.col("root").alias("b")).union(linked)
    return connected_components(links, workspace, "all-groups").withColumnRenamed("node", "line_key")


def _meeting(left: DataFrame, right: DataFrame, condition: Column, min_similarity: float) -> DataFrame:
    """Pairs (a, b) of lines in one bucket whose lengths and SimHashes allow them to be similar."""
    shorter, longer = F.least("x.length", "y.length"), F.greatest("x.length", "y.length")
    fits = longer - shorter <= F.floor(longer * (1 - min_similarity))
    differing = [F.bit_count(F.col(f"x.{half}").bitwiseXOR(F.col(f"y.{half}"))) for half in ("high", "low")]
    fits &= differing[0] + differing[1] <= MAX_BITS
    pairs = left.alias("x").join(right.alias("y"), (F.col("x.bucket") == F.col("y.bucket")) & fits & condition)
    return pairs.select(F.least("x.line_key", "y.line_key").alias("a"), F.greatest("x.line_key", "y.line_key").alias("b")).distinct()


def _similar(pairs: DataFrame, distinct: DataFrame, texts: DataFrame, workspace: Workspace, min_similarity: float, name: str) -> DataFrame:
    """The pairs whose texts are similar enough by edit distance.

    Each line's text is read where the line stands first.
    """
    pairs = workspace.save(pairs, f"{name}-candidates")
    needed = workspace.save(pairs.select(F.col("a").alias("line_key")).union(pairs.select("b")).distinct(), f"{name}-lines")
    places = likely(distinct.select("line_key", "first.doc_key", "first.pos"), needed, "line_key").join(needed, "line_key")
    place = F.xxhash64("doc_key", "pos").alias("place")
    places = workspace.save(places.select("line_key", "doc_key", "pos", place), f"{name}-places")
    texts = likely(texts.select("doc_key", "pos", "line", place), places, "place").join(places.drop("place"), ["doc_key", "pos"])
    texts = texts.groupBy("line_key").agg(F.any_value("line").alias("line"))
    texts = workspace.save(texts.select("line_key", F.arrow_udf(normalised, "string")("line").alias("norm")), f"{name}-texts")
    # few bytes, but much work for each: Spark would put them into one task
    tasks = int(workspace.spark.conf.get("spark.sql.shuffle.partitions"))
    both = pairs.join(texts.select(F.col("line_key").alias("a"), F.col("norm").alias("x")), "a").repartition(tasks, "b")
    both = both.join(texts.select(F.col("line_key").alias("b"), F.col("norm").alias("y")), "b")
    # saved before filtering, as Spark would compare once for the filter and once for the result
    agree = F.arrow_udf(similar(min_similarity), "boolean")("x", "y").alias("agree")
    return workspace.save(both.select("a", "b", agree), f"{name}-compared").where("agree").select("a", "b")


def likely(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose key, a hash, is not in ``wanted``.

    Every task gets a bitmap of 8 MB with a bit for each wanted key.  What
    passes by chance has to be sorted out by a join, which then shuffles little.
    """
    bit = F.pmod(F.col(key), F.lit(BITS))
    bitmaps = wanted.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bitmap"))
    at = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("bucket", F.bitmap_bucket_number(bit)).join(F.broadcast(bitmaps), "bucket")
    return found.where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*rows.columns)


def remove_lines(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that ``found`` (from ``duplicate_lines``) lists."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    drops = found.where(F.size("removed") > 0).select("doc_key", "removed")
    kept = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("removed", i))
    cleaned = F.when(F.col("removed").isNull(), F.col(f"`{text_col}`")).otherwise(F.array_join(kept, "\n"))
    keyed = docs.withColumn("doc_key", F.xxhash64(F.col(f"`{id_col}`"), text)).join(drops, "doc_key", "left")
    return keyed.withColumn(text_col, cleaned).select(*[F.col(f"`{c}`") for c in docs.columns])
