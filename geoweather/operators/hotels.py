"""Hotel dimension built from hotel messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweather.operators.calendar import first_seen_order
from geoweather.schemas import HOTEL_ATTRS


def hotel_dimension(hotels: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per Id with the attributes of its first message.

    Adds ``messages`` (accepted messages of the Id), ``cells`` (distinct
    non-null GeoHash texts) and ``first_arrival``.  ``extra`` columns are
    taken from the first message as well.
    """
    attrs = HOTEL_ATTRS + (extra or [])
    return (
        hotels.groupBy("Id")
        .agg(
            F.min_by(F.struct(*attrs), first_seen_order()).alias("a"),
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct("GeoHash").alias("cells"),
            F.min("arrival_ts").alias("first_arrival"),
        )
        .select("Id", *[F.col("a").getField(c).alias(c) for c in attrs], "messages", "cells", "first_arrival")
    )


def hotel_cells(hotels: DataFrame, cell: str = "GeoHash") -> DataFrame:
    """``(Id, cell, copies)``: how many accepted messages of an Id carry a cell.

    A reading in the cell counts once per such message, so ``copies`` is the
    multiplier applied to the cell's sums and counts.
    """
    return (
        hotels.where(F.col(cell).isNotNull())
        .groupBy("Id", F.col(cell).alias("cell"))
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def identity_conflicts(hotels: DataFrame) -> DataFrame:
    """Ids whose messages carry more than one distinct attribute tuple."""
    return (
        hotels.groupBy("Id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            # count_distinct skips tuples holding a null; a struct is never
            # null itself, so nulls compare as equal inside it.
            F.count_distinct(F.struct(*HOTEL_ATTRS)).alias("variants"),
            F.count_distinct("GeoHash").alias("cells"),
        )
        .where(F.col("variants") > 1)
    )
