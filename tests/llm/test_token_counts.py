import os
import random
import sys

import pytest
from tokenizers import Tokenizer

from geoweather.llm.token_counts import PRE_TOKENS, TokenCounter, token_count, whole_tokens


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


def test_whole_tokens_encode_alone(tokenizer):
    whole = whole_tokens(tokenizer)
    assert len(whole) > 40_000
    assert all(len(e.ids) == 1 for e in tokenizer.encode_batch(list(whole), add_special_tokens=False))


def test_counts_equal_the_library(path, tokenizer):
    rng = random.Random(2)
    parts = ["the", " the", "'s", "'S", " 12", "½", "é", "é", "\n\n", "  ", "\t", "\x1c", "\x85", "\xa0", "　", "​", "<|endoftext|>", "漢字", "😀", "!?", "_", "x" * 50, "\u0558"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)] + [" " * 1000, "a" * 5000]
    counter = TokenCounter(open(path, encoding="utf-8").read())
    expected = [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert list(counter(texts)) == expected


def test_every_character_is_split_as_the_library_splits_it(path, tokenizer):
    unsure = TokenCounter(open(path, encoding="utf-8").read()).unsure
    differ = []
    for c in map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]):
        text = f"a{c}1{c}!{c}"
        split = [text[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        if split != PRE_TOKENS.findall(text) and c not in unsure:
            differ.append(f"{ord(c):x}")
    assert differ == []


def test_column_handles_null_and_empty(spark, documents, path):
    docs = documents([None, "", "the cat", "<|endoftext|>"])
    rows = docs.select("doc_id", token_count(spark, docs.text, path).alias("n")).collect()
    assert {r["doc_id"]: r["n"] for r in rows} == {0: 0, 1: 0, 2: 2, 3: 1}
    none = documents([])
    assert none.select(token_count(spark, none.text, path)).count() == 0
