import math
import random

from pyspark.sql import functions as F

from geoweather.functions.geohash import ALPHABET, cell_of_xy, cell_x, cell_y, geohash4


def bisect(lat, lng, chars=4):
    """Plain geohash by interval halving, the textbook definition."""
    lo_lat, hi_lat, lo_lng, hi_lng = -90.0, 90.0, -180.0, 180.0
    bits, even = [], True
    while len(bits) < 5 * chars:
        if even:
            mid = (lo_lng + hi_lng) / 2
            bits.append(1 if lng >= mid else 0)
            lo_lng, hi_lng = (mid, hi_lng) if lng >= mid else (lo_lng, mid)
        else:
            mid = (lo_lat + hi_lat) / 2
            bits.append(1 if lat >= mid else 0)
            lo_lat, hi_lat = (mid, hi_lat) if lat >= mid else (lo_lat, mid)
        even = not even
    return "".join(ALPHABET[int("".join(map(str, bits[i : i + 5])), 2)] for i in range(0, 5 * chars, 5))


def test_known_cells(spark):
    pts = [(0.0, 0.0, "s000"), (90.0, 180.0, "zzzz"), (-90.0, -180.0, "0000"),
           (-1e-20, -1e-20, "7zzz"), (57.64911, 10.40744, "u4pr"), (49.2, -114.2, "c2wz"),
           (55.45, 37.37, "ucfe"), (50.0, 85.0, "vbuk")]
    df = spark.createDataFrame([(a, b) for a, b, _ in pts], "lat double, lng double")
    got = [r[0] for r in df.select(geohash4("lat", "lng")).collect()]
    assert got == [c for _, _, c in pts]


def test_matches_bisection_on_edges_and_random_points(spark):
    random.seed(7)
    pts = [(random.uniform(-90, 90), random.uniform(-180, 180)) for _ in range(3000)]
    for k in range(0, 1025, 31):
        lat, lng = -90 + k * 180 / 1024, -180 + k * 360 / 1024
        pts += [(lat, lng), (math.nextafter(lat, -100.0), math.nextafter(lng, -200.0))]
    pts = [(a, b) for a, b in pts if -90 <= a <= 90 and -180 <= b <= 180]
    df = spark.createDataFrame(pts, "lat double, lng double").select("lat", "lng", geohash4("lat", "lng").alias("c"))
    bad = [(r.lat, r.lng) for r in df.collect() if r.c != bisect(r.lat, r.lng)]
    assert bad == []


def test_invalid_points_have_no_cell(spark):
    rows = [(None, 1.0), (1.0, None), (90.0001, 0.0), (0.0, -180.5), (float("nan"), 0.0)]
    df = spark.createDataFrame(rows, "lat double, lng double")
    assert [r[0] for r in df.select(geohash4("lat", "lng")).collect()] == [None] * len(rows)


def test_cell_grid_round_trip(spark):
    df = spark.createDataFrame([("sr34",), ("zzzz",), ("0000",), ("u4pr",), ("SR34",), ("sr3",)], "c string")
    out = df.select("c", cell_x("c").alias("x"), cell_y("c").alias("y"))
    back = out.select("c", cell_of_xy(F.col("x"), F.col("y")).alias("b")).collect()
    for r in back:
        if r.c in ("SR34", "sr3"):
            assert r.b is None
        else:
            assert r.b == r.c
