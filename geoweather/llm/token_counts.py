"""Token counts of byte-level BPE tokenizers without encoding whole texts.

Most pre-tokens (a word with its leading space) are one token.  Which ones is
proved beforehand: every vocabulary string is encoded alone, and those that
come out as themselves are whole tokens.  Texts are then split into
pre-tokens, whole tokens count one each by lookup, and only the rest goes
through the tokenizer's merges.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level BPE splits a text into pre-tokens; white space is Unicode's.
PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
LETTER_OR_NUMBER = regex.compile(r"[\p{L}\p{N}]")
REMEMBERED = 1_000_000
MERGED_AT_ONCE = 10_000
PIECES_AT_ONCE = 500_000


def unsure_characters() -> frozenset[str]:
    """Characters that ``regex`` takes for letters or numbers but Python's Unicode tables don't know.

    Libraries with different Unicode versions split texts differently there.
    """
    beyond = (chr(i) for i in range(128, sys.maxunicode + 1) if unicodedata.category(chr(i)) == "Cn")
    return frozenset(c for c in beyond if LETTER_OR_NUMBER.match(c))


def whole_tokens(tokenizer: Tokenizer) -> dict[str, int]:
    """Vocabulary strings that are one pre-token and encode alone as one token."""
    ids = [i for i in tokenizer.get_vocab().values() if i not in tokenizer.get_added_tokens_decoder()]
    texts = [t for t in tokenizer.decode_batch([[i] for i in ids]) if t and "�" not in t]
    alone = tokenizer.encode_batch(texts, add_special_tokens=False)
    return {t: 1 for t, e in zip(texts, alone, strict=True) if len(e.ids) == 1 and PRE_TOKENS.fullmatch(t)}


class TokenCounter:
    """Counts the tokens of a text as the tokenizer's own ``encode`` gives them."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        split, special = parts["pre_tokenizer"] or {}, parts["added_tokens"]
        if parts["model"]["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or parts["normalizer"]:
            raise ValueError("only byte-level BPE tokenizers without normalizer and prefix space are supported")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in special):
            raise ValueError("added tokens that take in their surroundings are not supported")
        self.tokenizer = Tokenizer.from_str(definition)
        self.whole = whole_tokens(self.tokenizer)
        self.counts = dict(self.whole)
        named = sorted((t["content"] for t in special), key=len, reverse=True)
        self.unsure = unsure_characters()
        self.special = regex.compile("|".join(map(regex.escape, named))) if named else None

    def __call__(self, texts: Iterable[str | None]) -> Iterator[int]:
        """Counts of the texts, in order; merges are done for many texts together."""
        held: list[tuple[int, list[str]]] = []
        size = 0
        for text in texts:
            held.append(self.split(text or ""))
            size += len(held[-1][1])
            if size >= PIECES_AT_ONCE:
                yield from self.count(held)
                held, size = [], 0
        yield from self.count(held)

    def split(self, text: str) -> tuple[int, list[str]]:
        """Tokens settled already, and the pre-tokens left to count."""
        if not text.isascii() and not self.unsure.isdisjoint(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids), []
        if self.special is None or not self.special.search(text):
            return 0, PRE_TOKENS.findall(text)
        parts = self.special.split(text)
        return len(parts) - 1, [piece for part in parts for piece in PRE_TOKENS.findall(part)]

    def count(self, held: list[tuple[int, list[str]]]) -> Iterator[int]:
        if len(self.counts) > REMEMBERED:
            self.counts = dict(self.whole)
        rest = list({piece for _, pieces in held for piece in pieces} - self.counts.keys())
        for i in range(0, len(rest), MERGED_AT_ONCE):
            some = rest[i : i + MERGED_AT_ONCE]
            merged = self.tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
            self.counts.update(zip(some, np.bincount(merged.word_ids, minlength=len(some)).tolist(), strict=True))
        for settled, pieces in held:
            yield settled + sum(map(self.counts.__getitem__, pieces))


@lru_cache(maxsize=2)
def _counter(definition: str) -> TokenCounter:
    """One per worker process, so that later tasks find the merges remembered."""
    return TokenCounter(definition)


def token_count(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """Number of tokens of each text, without begin, end or added special tokens.

    ``tokenizer_file`` is a definition of the ``tokenizers`` library, read
    here once and sent to the executors (a few MB).  Special strings inside a
    text are one token each, the library's default.  The rare texts with
    characters newer than Python's Unicode tables are encoded whole.  A null or empty text has
    no tokens; texts are neither truncated nor padded.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_counter(definition.value)(texts)), dtype="int64")

    return count(text)
