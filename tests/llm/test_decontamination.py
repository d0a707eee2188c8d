import random
import re

import pytest

from geoweather.llm.decontamination import benchmark_matches


def brute(text, items, window=10):
    def words(t):
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if size else 0):
            for j in range(len(doc) - size + 1):
                if doc[j : j + size] == w[i : i + size]:
                    hit |= set(range(j, j + size))
                    found |= {str(item_id)} if item_id is not None else set()
    return len(doc), hit, sorted(found)


def test_matches_equal_brute_force(spark, documents):
    rng = random.Random(4)
    words = ["a", "b", "c", "É", "dé", "7"]
    items = [(i, " ".join(rng.choices(words, k=n))) for i, n in enumerate([1, 2, 5, 9, 10, 11, 14, 20, 30, 30])]
    items[0] = (0, "rare")
    items += [(10, None), (11, ""), (12, "?!"), (None, "only here x y"), (2, "again the same id")]
    texts = [None, "", "rare", "Only, HERE x-y!", "a" * 1000, "again THE same id"]
    for _ in range(120):
        t = rng.choices(words, k=rng.randrange(40))
        for _ in range(rng.randrange(3)):
            w = (rng.choice(items)[1] or "").split()
            cut = rng.randrange(len(w) + 1)
            at = rng.randrange(len(t) + 1)
            t[at:at] = w[cut:]
        texts.append(rng.choice([" ", ", ", "\n"]).join(t).upper() if rng.random() < 0.3 else " ".join(t))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = benchmark_matches(documents(texts), benchmark).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n_words, hit, found = brute(texts[r["row"]["doc_id"]], items)
        assert r["n_words"] == n_words
        assert {i for h in r["hits"] for i in range(h["start"], h["end"])} == hit
        assert sum(h["end"] - h["start"] for h in r["hits"]) == len(hit)
        assert r["items"] == found


def test_empty_tables_and_oversized_benchmark(spark, documents):
    benchmark = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert benchmark_matches(documents([]), benchmark).count() == 0
    assert benchmark_matches(documents(["some words"]), benchmark.limit(0)).first()["hits"] == []
    with pytest.raises(ValueError, match="in parts"):
        benchmark_matches(documents(["x"]), benchmark, max_chars=3)
