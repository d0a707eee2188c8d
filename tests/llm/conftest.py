import pytest

from geoweather.llm.tables import Workspace


@pytest.fixture
def workspace(spark):
    return Workspace.create(spark, "test")


@pytest.fixture
def documents(spark):
    """Documents invented for the tests, with column names that operators use themselves."""

    def make(texts, sources=None):
        sources = sources or [None] * len(texts)
        rows = [(i, t, s, "x", 1) for i, (t, s) in enumerate(zip(texts, sources, strict=True))]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, row string, size int")

    return make
