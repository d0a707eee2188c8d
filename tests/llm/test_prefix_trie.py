"""Tries of invented conversations against one built turn by turn in memory."""

import random
import zlib
from collections import defaultdict
from hashlib import sha256

import pytest

from geoweather.llm import prefix_trie
from geoweather.llm.tables import Workspace

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def rebuilt(conversations):
    """conv_id to its list of (role, text), openings shared."""
    turns = defaultdict(list)
    for c, turn, role, text in conversations:
        turns[c].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    h = {c: zlib.crc32(str(c).encode()) % 9 for c in turns}
    return {c: turns.get(c - c % 5, [])[: h[c]] + ts[h[c] :] for c, ts in turns.items()}


def trie(conversations):
    members = defaultdict(list)
    for c, ts in conversations.items():
        for d in range(len(ts) + 1):
            members[tuple(ts[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows = []

    def below(node):
        leaves, saved = (0 if children[node] else 1), 0
        if node:
            saved = (len(members[node]) - 1) * len(node[-1][1].encode())
        for child in children[node]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        ends = sorted(c for c in members[node] if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = sha256(",".join(map(str, ends)).encode()).hexdigest()
        rows.append((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves, saved, digest))
        return leaves, saved

    if members:
        below(())
    return sorted(rows, key=str)


def invented(seed, n=120):
    """Conversations made up for the test: few distinct turns, so that many openings are shared."""
    rng = random.Random(seed)
    rows = []
    for c in rng.sample(range(400), n):
        for turn in range(rng.choice([1, 2, 3, 6, 9, 14, 30])):
            text = rng.choice(["hi", "hi", "hi", "how are you", "é", None, ""])
            rows.append((c, rng.choice([turn, turn, turn, None]), rng.choice(["user", "user", "assistant", None]), text))
    return rows + rng.sample(rows, 10)


@pytest.mark.parametrize("pieces", [4096, 3])
def test_trie_of_conversations_with_shared_openings(spark, workspace, monkeypatch, pieces):
    monkeypatch.setattr(prefix_trie, "TURNS_AT_ONCE", pieces)
    monkeypatch.setattr(prefix_trie, "IDS_AT_ONCE", 10)
    monkeypatch.setattr(prefix_trie, "BUSY", 4)
    rows = invented(pieces)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = prefix_trie.ordered_turns(table, workspace)
    found = prefix_trie.prefix_trie(prefix_trie.shared_openings(turns, workspace), workspace)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect()), key=str) == trie(rebuilt(rows))


def test_copies_and_an_empty_table(spark, workspace):
    rows = [(c, t, "user", "x" * t) for c in range(50) for t in range(5)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = prefix_trie.prefix_trie(prefix_trie.ordered_turns(table, workspace), workspace)
    whole = {c: [("user", "x" * t) for t in range(5)] for c in range(50)}
    assert sorted(map(tuple, found.collect()), key=str) == trie(whole)
    empty = Workspace.create(spark, "empty")
    assert prefix_trie.prefix_trie(prefix_trie.ordered_turns(table.limit(0), empty), empty).count() == 0
