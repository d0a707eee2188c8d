"""Jobs against their reference SQL, run by DuckDB on the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest

from geoweather.plans import changelog, history, hotel_weather

SQL_DIR = Path(__file__).resolve().parents[1] / "geoweather" / "plans"
TABLES = ["weather_readings", "hotel_topic", "day_topic", "weather_topic", "daily_changelog"]

# Each job with its key columns; the SQL stating its result is in a file named after the job.
CASES = [
    (hotel_weather.hotel_daily_weather, ["Id", "wthr_date"]),
    (history.cell_day_stats, ["cell", "wthr_date"]),
    (history.duplicate_readings, ["lng", "lat", "avg_tmpr_f", "avg_tmpr_c", "wthr_date", "year", "month", "day"]),
    (history.weather_partition_counts, ["year", "month", "day"]),
    (history.weather_route_balance, ["topic_part"]),
    (changelog.changelog_current_view, ["msg_key"]),
]


def _same(a: pd.Series, b: pd.Series) -> pd.Series:
    if a.dtype.kind in "fiu" and b.dtype.kind in "fiu":
        a, b = a.astype(float), b.astype(float)
        return (a.isna() & b.isna()) | (np.abs(a - b) <= 1e-9 * np.maximum(1.0, np.abs(b)))
    return (a.isna() & b.isna()) | (a.astype(object) == b.astype(object))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, key):
    d = data_root / folder
    if not d.exists():
        pytest.skip(f"no {folder} tables")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{d}/{t}.parquet'")
    expected = con.sql((SQL_DIR / f"{job.__name__}.sql").read_text()).df()
    got = job(spark, str(d)).toPandas()
    assert sorted(got.columns) == sorted(expected.columns)
    fill = {c: "<null>" for c in key if got[c].dtype == object}
    e, g = expected.fillna(fill), got.fillna(fill)
    for c in key:
        if e[c].dtype.kind == "f":
            e[c], g[c] = e[c].fillna(-1e300), g[c].fillna(-1e300)
    m = e.merge(g, on=key, how="outer", suffixes=("_e", "_g"), indicator=True)
    assert (m["_merge"] == "both").all() and len(e) == len(g)
    for c in expected.columns:
        if c not in key:
            assert _same(m[c + "_e"], m[c + "_g"]).all(), c
