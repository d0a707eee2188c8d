import random
from collections import defaultdict

from geoweather.llm.exact_dedup import exact_duplicates


def check(docs, workspace, **options):
    rows = [r.asDict(recursive=True) for r in exact_duplicates(docs, workspace, **options).collect()]
    groups = defaultdict(list)
    for r in docs.collect():
        groups[r["text"] or ""].append(r["doc_id"])
    assert len(rows) == sum(map(len, groups.values()))
    found = defaultdict(list)
    for r in rows:
        found[r["row"]["doc_id"]].append((r["keep_id"], r["group_size"], r["kept"]))
    for ids in groups.values():
        top = max((i for i in ids if i is not None), default=None)
        for i in ids:
            assert {(k, n) for k, n, _ in found[i]} == {(top, len(ids))}
        assert sum(kept for i in set(ids) for _, _, kept in found[i]) == 1
    return rows


def test_groups_equal_texts_of_any_length(documents, workspace):
    rng = random.Random(1)
    long = "".join(rng.choice("ab é\n") for _ in range(30_000))
    texts = [
        None, "", "", "a", "a ", "A", "é", "é",
        *(long[:n] for n in (63, 64, 65, 64, 1087, 1088, 1088, 17_472, 17_472, 17_473)),
        long, long + "x", long + "y", long, long[:-1] + "z",
        *["copy"] * 40,
    ]
    rows = check(documents(texts), workspace)
    assert {r["row"]["row"] for r in rows} == {"x"}


def test_one_of_repeated_rows_stays(spark, workspace):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (2, "c")], "doc_id long, text string")
    kept = [r for r in exact_duplicates(docs, workspace).collect() if r["kept"]]
    assert sorted(r["row"]["text"] for r in kept) == ["a", "b", "c"]


def test_empty_table(documents, workspace):
    assert exact_duplicates(documents([]), workspace).count() == 0
