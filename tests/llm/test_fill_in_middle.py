import hashlib

import pytest
from pyspark.sql import functions as F

from geoweather.llm import fill_in_middle as fim

TEXTS = ["", None, "a", "some words and more", "ä€😀 mixed 漢字", "has <P> inside", "ends with <", "<P", "P>", "<<S", "x" * 5000, "\n\n"] * 8


def expected(doc_id, text):
    text = text or ""
    h = [int(hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("at_once", [7, 4_000_000])
def test_outputs_are_cut_and_restored_as_defined(spark, documents, monkeypatch, at_once):
    monkeypatch.setattr(fim, "BYTES_AT_ONCE", at_once)
    made = fim.fill_in_middle(documents(TEXTS).coalesce(2))
    rows = made.select("row.doc_id", "n", "form", "prefix_chars", "middle_chars", "output", fim.restored(F.col("output"), F.col("form")).alias("back"))
    rows = {r[0]: r[1:] for r in rows.collect()}
    assert len(rows) == len(TEXTS) and {r[1] for r in rows.values()} == {"plain", "psm", "spm"}
    for i, text in enumerate(TEXTS):
        assert rows[i][:5] == expected(i, text)
        assert rows[i][5] == (text or "")


def test_empty_table_and_repeated_rows(spark, documents):
    assert fim.fill_in_middle(documents(TEXTS).limit(0)).count() == 0
    twice = documents(["one two three"]).union(documents(["one two three"]))
    assert fim.fill_in_middle(twice).select("output").distinct().count() == 1


def test_an_output_without_its_markers_is_refused():
    import numpy as np
    import pyarrow as pa

    with pytest.raises(ValueError, match="exactly once"):
        fim.gather(pa.array(["no marker"]), np.array([fim.PSM]))
