import random
from itertools import combinations

import pytest
import xxhash

from geoweather.llm import simhash
from geoweather.llm.components import connected_components


def plain_fingerprint(text, n=4):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    shingles = [" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def brute_components(fingerprints, max_bits):
    root = list(range(len(fingerprints)))
    for _ in root:
        for i, j in combinations(range(len(root)), 2):
            if (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_bits:
                root[i] = root[j] = min(root[i], root[j])
    return root


@pytest.mark.parametrize("max_bits", range(8))
def test_index_keys_meet_every_set_of_shared_bytes(max_bits):
    keys = simhash.index_keys(max_bits)
    assert all(any(set(k) <= set(s) for k in keys) for s in combinations(range(8), 8 - max_bits))


def test_fingerprints_and_components_equal_brute_force(documents, workspace):
    rng = random.Random(3)
    base = [f"w{rng.randrange(900)}" for _ in range(400)]
    texts = [None, "", " \n", "one", "One two\tthree", "É Ä word\xa0joined more words", "a a a a a a"]
    for _ in range(60):
        words = list(base)
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = f"n{rng.randrange(99)}"
        texts.append(" ".join(words))
    rows = simhash.near_duplicates(documents(texts), workspace).collect()
    expected = [plain_fingerprint(t) for t in texts]
    roots = brute_components(expected, 4)
    assert 2 < len(set(roots[7:])) < 60
    for r in rows:
        i = r["row"]["doc_id"]
        assert r["fingerprint"] == f"{expected[i]:016x}"
        assert r["component_id"] == roots[i]
        assert r["kept"] == (roots[i] == i)


def test_long_index_lists_are_searched_in_blocks(spark, workspace, monkeypatch):
    monkeypatch.setattr(simhash, "LIST_BLOCK", 7)
    rng = random.Random(5)
    start = rng.getrandbits(64)
    fps = sorted({start ^ sum(1 << b for b in rng.sample(range(24), rng.randrange(12))) for _ in range(80)})
    signed = [f - (1 << 64) if f >> 63 else f for f in fps]
    distinct = spark.createDataFrame([(f,) for f in signed], "fp long")
    edges = simhash.linked_fingerprints(distinct, workspace, 2)
    found = {r["node"]: r["root"] for r in connected_components(edges, workspace).collect()}
    roots = brute_components(fps, 2)
    expected = {}
    for f, r in zip(signed, roots, strict=True):
        expected.setdefault(r, set()).add(f)
    groups = {}
    for node, root in found.items():
        groups.setdefault(root, set()).add(node)
    assert sorted(map(sorted, groups.values())) == sorted(sorted(g) for g in expected.values() if len(g) > 1)


def test_repeated_rows_and_null_ids(spark, workspace):
    docs = spark.createDataFrame([(4, "same text"), (4, "same text"), (None, "same text"), (None, "other")], "doc_id long, text string")
    rows = simhash.near_duplicates(docs, workspace).collect()
    assert sorted(r["row"]["text"] for r in rows if r["kept"]) == ["other", "same text"]


def test_empty_table(documents, workspace):
    assert simhash.near_duplicates(documents([]), workspace).count() == 0


def test_components_of_chains_stars_and_loops(spark, workspace):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 202), (202, 200), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), workspace).collect()
    assert {r["node"]: r["root"] for r in found} == {
        **dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100), **dict.fromkeys(range(200, 203), 200)
    }
