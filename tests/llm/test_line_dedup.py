import random
from functools import cache

import numpy as np
import pyarrow as pa

from geoweather.llm import line_dedup
from geoweather.llm.line_dedup import duplicate_lines, edits, edits_together, likely, remove_lines
from geoweather.llm.tables import Workspace


def test_changed_words_are_found_at_any_length(documents, workspace):
    """Nearly all lines whose edit distance to another is small enough count as repeats."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(400)]
    lines, similar = [], []
    for n in range(600):
        size = (4, 5, 7, 10, 15, 20, 22, 30, 45, 60)[n % 10]
        original = rng.choices(words, k=size)
        changed = list(original)
        for at in rng.sample(range(size), max(1, size * (n % 3) // 10)):
            changed[at] = rng.choice(words)
        lines += [" ".join(original), " ".join(changed)]
        if edit_distance(*lines[-2:]) <= int(max(map(len, lines[-2:])) * 0.2):
            similar.append(2 * n + 1)
    removed = {r["id"] for r in duplicate_lines(documents(lines), workspace).collect() if r["removed"]}
    assert len(similar) > 400
    assert removed <= set(similar)
    assert len(removed) >= 0.97 * len(similar)


def test_one_occurrence_of_each_group_stays(documents, workspace):
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "tu", "re") for b in ("ban", "dol", "fes", "gim")]
    long = " ".join(rng.choices(words, k=400))
    near = long.replace(long.split()[7], "changed", 1)
    unique = [" ".join(rng.choices(words, k=12)) for _ in range(3)]
    texts = [
        f"All rights reserved.\n{unique[0]}\nYes.\n{long}",
        f"{unique[1]}\nall RIGHTS reserved 2024!\nYes.\n{near}",
        f"{near}\n{near}\n\n\n{unique[2]}",
        None, "", "All rights reserved.",
    ]
    docs = documents(texts)
    found = duplicate_lines(docs, workspace)
    rows = {r["id"]: (r["n_lines"], r["removed"]) for r in found.collect()}
    assert rows == {0: (4, []), 1: (4, [1, 2, 3]), 2: (5, [0, 1]), 3: (1, []), 4: (1, []), 5: (1, [0])}
    cleaned = {r["doc_id"]: r["text"] for r in remove_lines(docs, found).collect()}
    assert cleaned == {0: texts[0], 1: unique[1], 2: f"\n\n{unique[2]}", 3: None, 4: "", 5: ""}


def test_lines_of_few_or_unspaced_words(documents, workspace):
    texts = ["Menu\n版权所有未经许可不得转载本站内容\n123\nnext page", "menu!\n版权所有未经许可不得转载本站文章\n123\nlast page", "版权所有未经许可不得转载本站内容。"]
    found = {r["id"]: r["removed"] for r in duplicate_lines(documents(texts), workspace).collect()}
    assert found == {0: [], 1: [0, 1], 2: [0]}


@cache
def edit_distance(x, y):
    row = list(range(len(y) + 1))
    for i, a in enumerate(x, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(y, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def test_groups_of_near_copies_equal_comparing_all_pairs(spark, documents, workspace):
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "tu", "re") for b in ("ban", "dol", "fes", "gim")]
    lines = []
    for copies in (60, 5, 1):
        original = rng.choices(words, k=60)
        for _ in range(copies):
            changed = list(original)
            for at in rng.sample(range(60), rng.randrange(2)):
                changed[at] = rng.choice(words)
            lines.append(" ".join(changed))
    group = list(range(len(lines)))
    for y in range(len(lines)):
        for x in range(y):
            if group[x] != group[y] and edit_distance(lines[x], lines[y]) <= max(len(lines[x]), len(lines[y])) * 0.2:
                group = [group[x] if g == group[y] else g for g in group]
    kept = {min(n for n, g in enumerate(group) if g == root) for root in set(group)}
    found = {r["id"]: r["removed"] for r in duplicate_lines(documents(lines), workspace).collect()}
    assert 3 <= len(kept) < len(lines) - 20
    assert found == {n: [] if n in kept else [0] for n in range(len(lines))}
    compared = sum(spark.read.parquet(f"{workspace.folder}/{step}-candidates").count() for step in ("first", "second"))
    assert compared < 10 * len(lines)


def test_near_copies_around_a_passage_that_many_lines_share(documents, workspace):
    """Buckets of a very common passage are divided, and lose hardly any pair."""
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(2000)]
    passage = rng.choices(words, k=25)
    lines = []
    for _ in range(500):
        own = rng.choices(words, k=25)
        changed = list(own)
        for at in rng.sample(range(25), 4):
            changed[at] = rng.choice(words)
        lines += [" ".join(own[:12] + passage + own[12:]), " ".join(changed[:12] + passage + changed[12:])]
    removed = {r["id"] for r in duplicate_lines(documents(lines), workspace).collect() if r["removed"]}
    assert removed <= set(range(1, 1000, 2))
    assert len(removed) >= 490


def test_links_do_not_depend_on_how_a_crowded_bucket_is_dealt_out(spark, documents, monkeypatch):
    rng = random.Random(21)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(2000)]
    passage = rng.choices(words, k=25)
    lines = []
    for _ in range(150):
        own = rng.choices(words, k=25)
        changed = list(own)
        for at in rng.sample(range(25), 9):
            changed[at] = rng.choice(words)
        lines += [" ".join(own[:12] + passage + own[12:]), " ".join(changed[:12] + passage + changed[12:])]
    found = []
    for compared in (10, 1000):
        monkeypatch.setattr(line_dedup, "COMPARED", compared)
        rows = duplicate_lines(documents(lines), Workspace.create(spark, "crowded")).collect()
        found.append({r["id"] for r in rows if r["removed"]})
    assert found[0] == found[1]
    assert len(found[0]) > 100


def test_batched_edit_distances_equal_the_whole_table():
    rng = random.Random(2)
    texts = ["", "a"] + ["".join(rng.choices("abcé字", k=rng.randrange(150))) for _ in range(60)]
    pairs = [(x, rng.choice(texts)) for x in texts] + [(x, x[:40] + "d" + x[45:]) for x in texts]
    wanted = [edit_distance(x, y) for x, y in pairs]
    assert [edits(x, y) for x, y in pairs] == wanted
    assert edits_together(*map(list, zip(*pairs))).tolist() == wanted


def test_hopeless_pairs_are_given_up_early_and_others_measured_exactly():
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdé", k=rng.randrange(1, 150))) for _ in range(40)]
    pairs = [(x, rng.choice(texts)) for x in texts] + [(x, x[:40] + "d" + x[45:] + "a") for x in texts]
    wanted = [edit_distance(x, y) for x, y in pairs]
    allowed = np.array([max(map(len, pair)) // 5 for pair in pairs])
    for found in ([edits(x, y, most) for (x, y), most in zip(pairs, allowed)], edits_together(*map(list, zip(*pairs)), allowed)):
        assert all(n == w if w <= most else n > most for n, w, most in zip(found, wanted, allowed))


def test_letters_are_compared_only_where_words_leave_it_open(monkeypatch):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(200)]
    lines = [rng.choices(words, k=size) for size in (12, 40, 90, 400)]
    moved = [line[::-1] for line in lines]
    changed = [[*line[:5], "other", *line[6:]] for line in lines]
    longer = [[*line[:5], "other", *line[5:]] for line in lines]
    compared = []
    together, alone = edits_together, edits
    monkeypatch.setattr(line_dedup, "edits_together", lambda x, y, most: compared.extend(x) or together(x, y, most))
    monkeypatch.setattr(line_dedup, "edits", lambda x, y, most: compared.extend([x] * isinstance(x, str)) or alone(x, y, most))
    for others, agree, letters in ((moved, False, 0), (changed, True, 0), (longer, True, 4)):
        compared.clear()
        sides = (pa.array([" ".join(line) for line in side]) for side in (lines, others))
        assert line_dedup.similar(0.8)(*sides).to_pylist() == [agree] * 4
        assert len(compared) == letters


def test_only_wanted_rows_are_left_to_shuffle(spark):
    """The texts of lines without a similar one need not leave their task."""
    rows = spark.range(20_000).selectExpr("id", "xxhash64(id) AS key")
    wanted = rows.where("id % 100 = 0").select("key")
    found = {r["id"] for r in likely(rows, wanted, "key").collect()}
    assert set(range(0, 20_000, 100)) <= found
    assert len(found) < 250


def test_empty_table(documents, workspace):
    assert duplicate_lines(documents([]), workspace).count() == 0
