import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from geoweather.llm.mixing import BLOCK_WORDS, mix_sources, mixed_blocks, shuffled_index
from geoweather.llm.tables import Workspace


def targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Hand out shares again and again until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    left, free, found = share * sum(sizes.values()), set(sizes), {}
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > most * sizes[s]}
        if not over:
            return found | {s: level * weight[s] for s in free}
        found |= {s: most * sizes[s] for s in over}
        left -= sum(most * sizes[s] for s in over)
        free -= over
    return found


def test_sources_reach_their_targets(documents, workspace):
    rng = random.Random(6)
    names = [*"ABCDé", None, "long tail"]
    sources = [names[0] if rng.random() < 0.4 else rng.choice(names) for _ in range(900)]
    texts = [rng.choice([None, "", "a b\tc\xa0d", " ".join(["w"] * rng.randrange(900))]) for _ in sources]
    texts[3] = "long " * 20_000
    rows = mix_sources(documents(texts, sources), workspace).collect()
    size = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    by_source, taken = defaultdict(int), defaultdict(int)
    for s, n in zip(sources, size, strict=True):
        by_source[s] += n
    expected = targets(by_source)
    assert sorted(r["row"]["doc_id"] for r in rows) == list(range(900))
    for r in rows:
        i = r["row"]["doc_id"]
        assert r["size"] == size[i] and r["source_size"] == by_source[sources[i]]
        assert r["target"] == pytest.approx(expected[sources[i]])
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[sources[i]] += r["taken"]
    for s, n in taken.items():
        assert n == pytest.approx(expected[s], abs=2 * BLOCK_WORDS)
    again = mix_sources(documents(texts, sources).repartition(5), workspace.create(workspace.spark, "again")).collect()
    assert {r["row"]["doc_id"]: r["taken"] for r in again} == {r["row"]["doc_id"]: r["taken"] for r in rows}


def test_mixed_text_has_the_words_that_are_counted(documents, workspace):
    rng = random.Random(9)
    sources = [rng.choice(["a", "b", None]) for _ in range(150)]
    texts = [None, " \n", *("  " * (i % 2) + "".join(f"d{i}w{n}{rng.choice([' ', chr(10)])}" for n in range(rng.randrange(300))) for i in range(2, 150))]
    docs = documents(texts, sources)
    counted = {r["row"]["doc_id"]: r["taken"] for r in mix_sources(docs, workspace).collect()}
    blocks = mixed_blocks(docs, workspace.create(workspace.spark, "blocks")).collect()
    found = dict.fromkeys(counted, 0)
    for r in blocks:
        words = r["text"].split()
        assert 0 < len(words) <= BLOCK_WORDS
        for word in words:
            doc = int(word[1 : word.index("w")])
            assert sources[doc] == r["source"] and word in texts[doc]
            found[doc] += 1
    assert found == counted and sum(found.values()) > 10_000
    shards = defaultdict(list)
    for r in blocks:
        shards[r["shard"]].append(r["slot"])
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())


def test_drawn_blocks_are_not_broadcast(documents, workspace, capsys):
    plans = {}

    class Explained(Workspace):
        def save(self, df, name):
            df.explain()
            plans[name] = capsys.readouterr().out
            return super().save(df, name)

    mixed_blocks(documents(["some words " * 300] * 20), Explained(workspace.spark, workspace.folder)).explain()
    joins = [line for line in plans["taken-parts"].splitlines() if "Join [source_no" in line and ", block" in line]
    assert joins and not any("Broadcast" in line for line in joins)
    assert "Join [place" in (last := capsys.readouterr().out) and "BroadcastHashJoin [place" not in last


def test_tiny_sources_are_taken_too(documents, workspace):
    sizes = {"a": 5000, "b": 9, "c": 15, "d": 40}
    docs = documents(["w " * n for n in sizes.values()], list(sizes))
    rows = {r["row"]["source"]: r for r in mix_sources(docs, workspace).collect()}
    for source, size in sizes.items():
        r = rows[source]
        assert r["taken"] <= 2 * size
        assert r["taken"] == pytest.approx(r["target"], abs=max(2, size / 4))


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_index_permutation(spark, size):
    image = spark.range(size).select(shuffled_index(F.col("id"), F.lit(size).cast("long"), F.lit(5).cast("long")).alias("x"))
    values = [r["x"] for r in image.collect()]
    assert sorted(values) == list(range(size))
    assert size < 10 or sum(a == b for a, b in enumerate(values)) < 10


def test_no_words_at_all(documents, workspace):
    assert mix_sources(documents([]), workspace).count() == 0
    rows = mix_sources(documents([None, ""], ["a", None]), workspace.create(workspace.spark, "blank")).collect()
    assert [(r["size"], r["target"], r["taken"]) for r in rows] == [(0, 0, 0)] * 2
