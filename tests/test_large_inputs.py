"""Steps that must not hold or move whole inputs, on messages and readings invented for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from geoweather.plans.history import repeated_rows
from geoweather.sources.keyed_table import DELETED, KeyedTable

T0 = dt.datetime(2023, 11, 1)


def plan_of(df):
    """The physical plan, results first and inputs last."""
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeated_rows_are_counted_after_they_are_brought_together(spark):
    rows = spark.createDataFrame([(1.0, "a"), (1.0, "a"), (None, "b"), (None, "b"), (None, "b"), (2.0, None)], "x double, y string")
    found = repeated_rows(rows)
    assert {tuple(r) for r in found.collect()} == {(1.0, "a", 2), (None, "b", 3)}
    assert "HashAggregate" not in plan_of(found).partition("Window")[2].partition("== Initial Plan ==")[0]


def test_prepared_updates_replace_older_versions_only(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), key=["k"], order=["version"], buckets=2)

    def updates(*rows):
        return spark.createDataFrame(rows, "k string, version int, value string").withColumn(DELETED, F.lit(False))

    table.create_if_absent(updates(("z", 0, "z0")))
    table.merge(updates(("a", 2, "a2"), ("b", 2, "b2")), 0, prepared=True)
    table.merge(updates(("a", 3, "a3"), ("b", 1, "b1"), ("c", 1, "c1")), 1, prepared=True)
    assert {r["value"] for r in table.read().collect()} == {"z0", "a3", "b2", "c1"}
