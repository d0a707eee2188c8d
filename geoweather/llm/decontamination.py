"""Finds benchmark passages in documents by Wu-Manber multi-pattern search.

Patterns are windows of consecutive benchmark words.  A search looks at the
last two words of the place where a pattern could lie (a block).  The shift
table says how many words can be skipped when a block ends no pattern; where
the shift is zero, the patterns ending in that block are compared directly.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
BLOCK_WORDS = 2
MATCHES = "n_words long, hits array<struct<start:int,end:int>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    """ASCII letters and digits, lower-cased, and any other characters beyond ASCII."""
    return WORDS.findall((text or "").encode().lower())


class PatternSearch:
    """Shift and suffix tables for patterns of one length, in words."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set[str]], length: int):
        self.patterns, self.length = patterns, length
        self.block = min(BLOCK_WORDS, length)
        self.farthest = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], set[tuple[bytes, ...]]] = defaultdict(set)
        for pattern in patterns:
            for end in range(self.block, length + 1):
                block = pattern[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.farthest), length - end)
            self.ending[pattern[-self.block :]].add(pattern)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, tuple[bytes, ...]]]:
        """(start, pattern) of every occurrence, also overlapping ones."""
        end, block, shift, farthest = self.length, self.block, self.shift.get, self.farthest
        while end <= len(words):
            last = tuple(words[end - block : end])
            skip = shift(last, farthest)
            if skip:
                end += skip
                continue
            place = tuple(words[end - self.length : end])
            if place in self.ending[last]:
                yield end - self.length, place
            end += 1


def build_searches(items: Iterable[tuple[str | None, str | None]], window: int) -> list[PatternSearch]:
    """One search per pattern length: ``window``, and each shorter item's own."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            by_length[size][tuple(words[i : i + size])].update([] if item_id is None else [item_id])
    return [PatternSearch(dict(patterns), size) for size, patterns in sorted(by_length.items())]


def search_text(searches: list[PatternSearch], text: str | None) -> tuple[int, list[tuple[int, int]], list[str]]:
    """Word count, merged ranges of hit words, and the ids of the items found."""
    words, spans, found = words_of(text), [], set()
    for search in searches:
        for start, pattern in search.find(words):
            spans.append((start, start + search.length))
            found |= search.patterns[pattern]
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return len(words), merged, sorted(found)


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    window: int = 10,
    max_chars: int = 50_000_000,
) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` (ranges of word positions) and ``items``.

    ``benchmark`` has ``item_id`` and ``text``.  An item of fewer than
    ``window`` words is one pattern; one without words is none.  Null texts
    have no words; items without an id mark words but are not listed.  The
    input's columns come back as the struct ``row``.

    The search tables go to every executor.  A benchmark of more than
    ``max_chars`` characters is refused; search it in several calls.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text IS NOT NULL")
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    if chars > max_chars:
        raise ValueError(f"the benchmark has {chars} characters, more than max_chars={max_chars}; search it in parts")
    shared = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in items.collect()])

    @F.pandas_udf(MATCHES)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        searches = build_searches(shared.value, window)
        for texts in batches:
            yield pd.DataFrame([search_text(searches, t) for t in texts], columns=["n_words", "hits", "items"])

    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return found.withColumn("found", search(F.col("row")[text_col])).select("row", "found.*")
