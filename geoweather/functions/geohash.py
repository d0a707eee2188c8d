"""Geohash cells as Spark column expressions.

A 4-character geohash is 20 bits: 10 longitude bits and 10 latitude bits,
interleaved from the top starting with longitude, written 5 bits per
character.  Everything here is built from built-in functions (``floor``,
``bin``, ``conv``, ``translate``), so it runs in whole-stage codegen with no
Python in the hot path, and every intermediate value is referenced once, so
the expression stays small even after the optimizer inlines it into filters.

Cells are closed at their lower and left edges.  The grid index is guessed
as ``floor((v - low) / width)`` and then corrected by exact comparisons of
``v`` with the cell edges ``low + k * width`` (exact in double precision
because the widths are dyadic fractions), so a point on an edge always lands
in the cell above or to the right, whatever the rounding of the division.

Bit interleaving uses a digit trick: the binary digits of ``x`` read as a
base-4 number put bit ``i`` of ``x`` at bit ``2i``.  So the interleaved
number is ``2 * spread(x) + spread(y)`` with ``spread(v) = conv(bin(v), 4, 10)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The geohash base-32 alphabet (no a, i, l, o).
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
# Digits that conv() uses for base 32.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"

BITS = 10  # bits per axis at 4 characters
CELLS = 1 << BITS  # grid positions per axis
LNG_WIDTH = 360.0 / CELLS
LAT_WIDTH = 180.0 / CELLS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _grid_index(value: Column, low: float, width: float) -> Column:
    """Index of the closed-below interval of ``width`` holding ``value``.

    The division only gives a first guess (``value - low`` can round); the
    guess is then checked against the exact edges ``low + k * width``.
    """
    guess = F.floor((value - F.lit(low)) / F.lit(width)).cast("bigint")
    lower_edge = F.lit(low) + guess.cast("double") * F.lit(width)
    upper_edge = F.lit(low) + (guess + 1).cast("double") * F.lit(width)
    step_down = F.when(lower_edge > value, 1).otherwise(0)
    step_up = F.when(upper_edge <= value, 1).otherwise(0)
    fixed = guess - step_down + step_up
    return F.greatest(F.lit(0), F.least(fixed, F.lit(CELLS - 1)))


def in_range(lat: Column | str, lng: Column | str) -> Column:
    """Both coordinates present and within |lat| <= 90, |lng| <= 180.

    NaN compares greater than every number in Spark, so it fails here too.
    """
    lat, lng = _col(lat), _col(lng)
    return (
        lat.isNotNull()
        & lng.isNotNull()
        & (F.abs(lat) <= F.lit(90.0))
        & (F.abs(lng) <= F.lit(180.0))
    )


def grid_x(lng: Column | str) -> Column:
    """Longitude grid position 0..1023."""
    return _grid_index(_col(lng), -180.0, LNG_WIDTH)


def grid_y(lat: Column | str) -> Column:
    """Latitude grid position 0..1023."""
    return _grid_index(_col(lat), -90.0, LAT_WIDTH)


def _spread(v: Column) -> Column:
    return F.conv(F.bin(v), 4, 10).cast("bigint")


def cell_of_xy(x: Column, y: Column) -> Column:
    """Cell text of grid position (x, y), each within 0..1023."""
    bits = _spread(x) * 2 + _spread(y)
    digits = F.lpad(F.conv(bits.cast("string"), 10, 32), 4, "0")
    return F.translate(digits, CONV_DIGITS, ALPHABET)


def geohash4(lat: Column | str, lng: Column | str) -> Column:
    """The 4-character geohash of a point, null when it has no valid cell.

    Null when either coordinate is null, NaN, |lat| > 90 or |lng| > 180.
    """
    lat, lng = _col(lat), _col(lng)
    return F.when(in_range(lat, lng), cell_of_xy(grid_x(lng), grid_y(lat)))


def with_cell(df, lat: str = "lat", lng: str = "lng", name: str = "cell"):
    """Add the 4-character geohash cell of each row's coordinates."""
    return df.withColumn(name, geohash4(lat, lng))


def is_valid_cell(cell: Column | str) -> Column:
    """True when the text is exactly 4 characters of the geohash alphabet."""
    cell = _col(cell)
    return F.coalesce(cell.rlike("^[" + ALPHABET + r"]{4}\z"), F.lit(False))


def _cell_bit_text(cell: Column) -> Column:
    """The 20 bits of a valid cell as a 0/1 string, longitude bit first."""
    number = F.conv(F.translate(cell, ALPHABET, CONV_DIGITS), 32, 2)
    return F.when(is_valid_cell(cell), F.lpad(number, 20, "0"))


def cell_x(cell: Column | str) -> Column:
    """Longitude grid position (0..1023) of a valid cell, else null."""
    odd = F.regexp_replace(_cell_bit_text(_col(cell)), "(.)(.)", "$1")
    return F.conv(odd, 2, 10).cast("int")


def cell_y(cell: Column | str) -> Column:
    """Latitude grid position (0..1023) of a valid cell, else null."""
    even = F.regexp_replace(_cell_bit_text(_col(cell)), "(.)(.)", "$2")
    return F.conv(even, 2, 10).cast("int")
