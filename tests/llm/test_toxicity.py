import random

import pytest

from geoweather.llm.toxicity import noisy_or, score_toxicity, train, train_model

#: Made-up insults; the corpus is invented.
INSULTS = ["zorkface", "grubling", "zorkfaces"]


def text(rng, toxic, sentences):
    parts = [" ".join(rng.choices(["stone", "river", "tall", "green", "walks", "sings"], k=8)) for _ in range(sentences)]
    if toxic:
        parts[rng.randrange(sentences)] += " " + rng.choice(INSULTS)
    return ". ".join(parts) + "."


@pytest.fixture(scope="module")
def samples():
    rng = random.Random(2)
    return [(text(rng, i % 5 == 0, rng.choice([1, 5, 40])), int(i % 5 == 0)) for i in range(600)]


def test_learns_sentences_from_document_labels(documents, samples):
    model = train(samples[:400])
    texts = [t for t, _ in samples[400:]] + [None, ""]
    rows = {r["row"]["doc_id"]: r for r in score_toxicity(documents(texts), model).collect()}
    for i, (_, toxic) in enumerate(samples[400:]):
        assert (rows[i]["score"] >= 0.5) == toxic
        if toxic:
            assert len(rows[i]["sentences"]) == 1 and any(w in rows[i]["sentences"][0] for w in INSULTS)
    assert rows[200]["score"] == rows[201]["score"] == 0


def test_noisy_or():
    assert noisy_or([0.0, 0.0]) == pytest.approx(0.75)
    assert noisy_or([]) == 0
    assert noisy_or([900.0]) == pytest.approx(1)


def test_no_labels(spark, documents):
    labels = spark.createDataFrame([(0, None)], "doc_id long, toxic int")
    model = train_model(documents(["a"]), labels)
    assert model is None
    assert score_toxicity(documents(["a"]), model).first()["score"] == 0
    assert score_toxicity(documents([]), model).count() == 0
