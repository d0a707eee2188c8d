import random

import pytest

from corpus_pipeline import STAGES, identify_language, run


@pytest.mark.parametrize("lang", [None, "en"])
def test_only_texts_without_letters_are_dropped(spark, lang):
    texts = ["some words", None, "", "12 + 3", "é"]
    docs = spark.createDataFrame([(i, t, lang) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = identify_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 4]


def test_every_stage_drops_what_it_should(spark, tmp_path):
    """A corpus invented for the test, with a copy, a near copy, a benchmark passage and a row without letters."""
    rng = random.Random(4)
    vocabulary = {"en": ["the", "water", "house", "with", "think", "young", "which"], "fr": ["été", "être", "maison", "où", "garçon", "leçon", "français"]}
    texts = [(" ".join(rng.choice(vocabulary[lang]) + rng.choice("abcdefgh") for _ in range(150)), lang) for lang in ("en", "fr") * 10]
    near = " ".join(texts[0][0].split()[:-1] + ["end"])
    passage = " ".join(f"question{c}" for c in "abcdefghijkl")
    planted = [texts[3], (near, "en"), (f"{texts[5][0][:200]} {passage} and so on", "fr"), ("123 456", None), (None, None)]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(i, text, lang, f"src{i % 3}", len(text or "")) for i, (text, lang) in enumerate(texts + planted)]
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for n, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/stage-{n}")
        docs = spark.read.parquet(f"{tmp_path}/stage-{n}")
        assert docs.columns == [c.split()[0] for c in columns.split(", ")]
        left.append({r["doc_id"] for r in docs.collect()})
    everything = set(range(25))
    assert left[0] == everything - {23, 24}
    assert left[1] in (left[0] - {20}, left[0] - {3})
    assert left[2] in (left[1] - {21}, left[1] - {0})
    assert left[3] == left[2] - {22}

    mixed = run(spark, str(tmp_path)).collect()
    assert {r["source"] for r in mixed} == {"src0", "src1", "src2"}
    words = {w for text, _ in texts + [(near, "")] for w in text.split()}
    assert mixed and all(set(r["text"].split()) <= words for r in mixed)
