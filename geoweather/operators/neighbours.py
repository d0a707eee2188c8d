"""Grid rings around geohash cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweather.functions.geohash import CELLS, cell_of_xy, cell_x, cell_y, is_valid_cell


def ring_cells(cells: DataFrame, cell: str = "cell", max_ring: int = 3) -> DataFrame:
    """Cells at Chebyshev distance 1..``max_ring`` from each valid cell.

    Adds ``ring`` and ``neighbour``.  Longitude wraps around the antimeridian
    (x modulo 1024); latitude does not wrap, so rings are cut at the poles.
    Each input row yields at most (2r+1)^2 - 1 rows: 48 for three rings.
    """
    valid = cells.where(is_valid_cell(F.col(cell)))
    with_xy = valid.withColumn("__x", cell_x(F.col(cell))).withColumn("__y", cell_y(F.col(cell)))
    steps = F.sequence(F.lit(-max_ring), F.lit(max_ring))
    grid = with_xy.withColumn("__dx", F.explode(steps)).withColumn("__dy", F.explode(steps))
    grid = grid.withColumn("ring", F.greatest(F.abs("__dx"), F.abs("__dy")))
    ny = F.col("__y") + F.col("__dy")
    nx = F.pmod(F.col("__x") + F.col("__dx"), F.lit(CELLS))
    grid = grid.where((F.col("ring") >= 1) & (ny >= 0) & (ny < CELLS))
    return grid.withColumn("neighbour", cell_of_xy(nx, ny)).drop("__x", "__y", "__dx", "__dy")
