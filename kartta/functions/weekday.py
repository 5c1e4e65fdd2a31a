"""Weekday columns: Finnish weekday names to numbers, numbers to points on a
circle, and circle points back to the nearest weekday.

Everything here is a built-in column expression, so it stays inside
whole-stage code generation and needs no Python at run time.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Finnish weekday names, Monday first; a name's 1-based position is its number.
WEEKDAY_NAMES = ("Maanantai", "Tiistai", "Keskiviikko", "Torstai", "Perjantai", "Lauantai", "Sunnuntai")

# Radius of the weekday circle in metres: large enough that the weekday weighs
# about as much as the length of the map in the clustering features.
WEEKDAY_RADIUS = 450000.0

WEEK_LENGTH = 7


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_ordinal(vkpv: str | Column, names: tuple[str, ...] = WEEKDAY_NAMES) -> Column:
    """Number of an exactly spelled weekday name, Monday = 1; anything else is 0.

    Matching is exact: case, padding, abbreviations and other languages all
    give 0, and so does null.
    """
    position = F.array_position(F.array(*[F.lit(n) for n in names]), _col(vkpv))
    return F.coalesce(position, F.lit(0)).cast("int")


def cyclic_sin(day: str | Column, radius: float = WEEKDAY_RADIUS, period: int = WEEK_LENGTH) -> Column:
    """radius · sin(2π·day/period); day 0 shares the angle of day ``period``."""
    return F.sin(F.lit(2.0 * math.pi / period) * _col(day)) * F.lit(float(radius))


def cyclic_cos(day: str | Column, radius: float = WEEKDAY_RADIUS, period: int = WEEK_LENGTH) -> Column:
    """radius · cos(2π·day/period)."""
    return F.cos(F.lit(2.0 * math.pi / period) * _col(day)) * F.lit(float(radius))


def anchor_points(radius: float = WEEKDAY_RADIUS, period: int = WEEK_LENGTH) -> list[tuple[int, float, float]]:
    """(day, sin, cos) of every day 1..period, as the encoder places them."""
    return [
        (d, radius * math.sin(2.0 * math.pi * d / period), radius * math.cos(2.0 * math.pi * d / period))
        for d in range(1, period + 1)
    ]


def cyclic_decode(sin: str | Column, cos: str | Column, radius: float = WEEKDAY_RADIUS,
                  period: int = WEEK_LENGTH) -> Column:
    """Day 1..period whose encoded point is nearest (sin, cos); the lower day wins a tie.

    Null or NaN input gives null. A pair near the origin still decodes by the
    same rule, to whichever anchor happens to be nearest.
    """
    s, c = _col(sin), _col(cos)
    candidates = [
        F.struct(((s - F.lit(a_s)) * (s - F.lit(a_s)) + (c - F.lit(a_c)) * (c - F.lit(a_c))).alias("d"),
                 F.lit(day).alias("day"))
        for day, a_s, a_c in anchor_points(radius, period)
    ]
    nearest = F.least(*candidates).getField("day")
    bad = s.isNull() | c.isNull() | F.isnan(s) | F.isnan(c)
    return F.when(bad, F.lit(None).cast("int")).otherwise(nearest)


def with_weekday_features(df, vkpv: str = "vkpv", day: str = "day", sin: str = "sin", cos: str = "cos",
                          radius: float = WEEKDAY_RADIUS):
    """Adds the weekday number and its two circle coordinates."""
    return df.withColumn(day, weekday_ordinal(vkpv)).withColumns(
        {sin: cyclic_sin(day, radius), cos: cyclic_cos(day, radius)}
    )
