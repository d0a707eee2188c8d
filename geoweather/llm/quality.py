"""Quality rules for documents, with lines that many documents of a host repeat.

Menus, footers and licence lines say little about a document.  Lines are
normalised and hashed, and for each host the documents that contain a line are
counted.  Lines in too many of them are removed, and documents of which too
little remains are rejected.
"""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweather.llm.tables import Workspace
from geoweather.operators.joins import salted_join

SYMBOLS = frozenset("#*$%&|<>")
WINDOW = 3
DIGITS = re.compile(r"[0-9]+")
FOUND = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "lines array<struct<h1:bigint,h2:bigint,words:bigint>>"
)
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in windows of three words that the text has twice or more."""
    windows = Counter(zip(words, words[1:], words[2:]))
    if len(windows) == max(0, len(words) - WINDOW + 1):
        return 0
    covered, reached = 0, 0
    for i, window in enumerate(zip(words, words[1:], words[2:])):
        if windows[window] > 1:
            covered += i + WINDOW - max(i, reached)
            reached = i + WINDOW
    return covered


def line_key(line: bytes) -> bytes:
    """A line in lower case with single spaces, and 0 for each number."""
    return DIGITS.sub("0", " ".join(line.decode().lower().split())).encode()


def describe(text: str | None) -> tuple:
    """The counts of a text, and the digest and number of words of each distinct normalised line."""
    data = (text or "").encode()
    words = data.split()
    seen, repeats, lines = set(), 0, Counter()
    for line in data.split(b"\n"):
        n = len(line.split())
        if n:
            repeats += line in seen
            seen.add(line)
            lines[xxhash.xxh3_128_intdigest(line_key(line))] += n
    halves = [(_signed(h >> 64), _signed(h & (2**64 - 1)), n) for h, n in lines.items()]
    chars = sum(len(w.decode()) for w in words) if not data.isascii() else sum(map(len, words))
    return len(words), chars, sum((text or "").count(s) for s in SYMBOLS), repeats, repeated_words(words), halves


def _signed(half: int) -> int:
    return half - 2**64 if half >= 2**63 else half


def judged(
    docs: DataFrame,
    workspace: Workspace,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    min_words: int = 50,
    most_repeated: int = 50,
    min_documents: int = 20,
    share_of_host: float = 0.02,
    most_removed: int = 50,
) -> DataFrame:
    """``docs`` with their counts, ``removed_words``, ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than ``min_words`` words, or
    with more than ``most_repeated`` percent of them in windows of three words that the text
    repeats.  A line is common if more than ``min_documents`` documents of the
    host have it and more than ``share_of_host`` of them; equal texts count as
    one document, as copies don't make their lines common.  A document
    stays if it passes the base rules, and still has ``min_words`` words and
    loses at most ``most_removed`` percent of them without its common lines.  A null text has no
    words, documents without a host are one host, and repeated rows are judged
    alike.  The input's columns come back as the struct ``row``, without its text.
    """
    carried = [F.col(f"`{c}`") for c in docs.columns if c != text_col]

    @F.pandas_udf(FOUND)
    def described(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([describe(t) for t in texts], columns=[*COUNTS, "lines"])

    text = F.col(f"`{text_col}`")
    rows = docs.select(F.struct(*carried).alias("row"), F.col(f"`{host_col}`").alias("host"), F.xxhash64(text).alias("copy"), described(text).alias("found"))
    rows = workspace.save(rows.select("row", "host", "copy", "found.*", F.monotonically_increasing_id().alias("uid")), "described")
    common = common_lines(rows, min_documents, share_of_host)
    lines = rows.select("uid", F.xxhash64("host").alias("host_key"), F.inline("lines"))
    removed = salted_join(lines, common, ["host_key", "h1", "h2"], salt_by=["uid"]).groupBy("uid").agg(F.sum("words").alias("removed_words"))
    rows = rows.drop("lines").join(removed, "uid", "left").withColumn("removed_words", F.coalesce("removed_words", F.lit(0).cast("long")))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    left = F.col("n_words") - F.col("removed_words")
    depleted = (left < min_words) | (100 * F.col("removed_words") > most_removed * F.col("n_words"))
    return rows.select("row", *COUNTS, "removed_words", failed.alias("base_failed"), (~failed & ~depleted).alias("kept"))


def common_lines(rows: DataFrame, min_documents: int, share_of_host: float) -> DataFrame:
    """(host_key, h1, h2) of the lines in too many distinct texts of their host.

    ``rows`` has ``host``, ``copy`` (a hash of the text) and ``lines``.
    """
    host = F.xxhash64("host").alias("host_key")
    texts = rows.select(host, "copy", "lines").groupBy("host_key", "copy").agg(F.any_value("lines").alias("lines"))
    hosts = rows.groupBy(host).agg(F.approx_count_distinct("copy", 0.01).alias("texts"))
    found = texts.select("host_key", F.inline("lines")).groupBy("host_key", "h1", "h2").agg(F.count("*").alias("documents"))
    found = found.where(F.col("documents") > min_documents).join(hosts, "host_key")
    return found.where(F.col("documents") > share_of_host * F.col("texts")).select("host_key", "h1", "h2")
