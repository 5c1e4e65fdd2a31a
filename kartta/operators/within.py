"""Pairs of rows that are near each other in space and time, found by a join on space-time buckets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def wall_micros(time: str | Column) -> Column:
    """Microseconds since 1970 on the clock that a timestamp without zone shows, whatever the session's zone."""
    t = F.col(time) if isinstance(time, str) else time
    seconds = F.hour(t) * 3600 + F.minute(t) * 60
    return (F.unix_date(F.to_date(t)).cast("long") * 86_400 + seconds) * 1_000_000 + (
        F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")


def pairs_within(left: DataFrame, right: DataFrame, metres: float, micros: int, forward: bool = False) -> DataFrame:
    """Every pair of rows at most ``metres`` and ``micros`` apart, limits included, once.

    Both sides have x and y in metres and t in microseconds, and no other column in common. Returns the
    other columns of both, distance, and later: by how much the right row is the later one. A row of ``left`` goes to every
    bucket that its surroundings touch, at most eight and mostly two to four, and a row of ``right`` to its own, so only
    rows that may be near meet. Rows without a position or time have no partners. With ``forward``, pairs whose right row is
    the earlier one are left out, which is enough to find every pair of one table.
    """
    sides = {"x": 4 * metres, "y": 4 * metres, "t": 4 * micros}
    reach = {"x": metres, "y": metres, "t": micros}
    bucket = lambda value, c: F.floor(value / F.lit(float(sides[c]))).cast("long")
    placed = left.where(" and ".join(f"{c} is not null" for c in sides))
    for c in sides:
        first = F.col(c) if forward and c == "t" else F.col(c) - reach[c]
        around = F.array_distinct(F.array(bucket(first, c), bucket(F.col(c) + reach[c], c)))
        placed = placed.withColumn(f"_{c}", F.explode(around))
    placed = placed.withColumnsRenamed({c: f"{c}0" for c in sides})
    homes = right.withColumns({f"_{c}": bucket(F.col(c), c) for c in sides})
    distance = F.hypot(F.col("x") - F.col("x0"), F.col("y") - F.col("y0"))
    return (
        placed.join(homes, [f"_{c}" for c in sides])
        .withColumn("distance", distance).withColumn("later", F.col("t") - F.col("t0"))
        .where((F.col("distance") <= metres) & F.col("later").between(0 if forward else -micros, micros))
        .drop(*sides, *(f"{c}0" for c in sides), *(f"_{c}" for c in sides))
    )
