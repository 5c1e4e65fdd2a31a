"""Nearest-neighbour join between two tables of grid positions, each of any size.

Both tables are seen as pyramids of square cells. Pairs of cells that may hold a nearest neighbour are refined
from large cells to small ones: a cell of queries keeps those cells of points that begin no farther away than
the nearest one surely ends. The work follows how many cells are occupied, so a dense town and an empty sea need
no radius chosen beforehand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kartta.session import work_root

LEVELS = (20, 17, 15, 13, 11, 9, 7, 5, 3)  # cells of 2**level metres: from 1,049 km down to 8 m
_ALL = 32  # one cell of this level holds every position
_ORIGIN = 2 ** (_ALL - 1)


def _cell(metres: str) -> Column:
    """Number of the smallest cell that holds a coordinate; shifted right it gives the larger ones."""
    return F.shiftright(F.floor(metres).cast("long") + F.lit(_ORIGIN), LEVELS[-1])


def _cells(finest: DataFrame, names: tuple[str, str], level: int, above: int) -> DataFrame:
    """Occupied cells of ``level`` with the cell of level ``above`` around each, named with an 'in_' in front."""
    at_level = finest.select(*(F.shiftright(c, level - LEVELS[-1]).alias(c) for c in names)).distinct()
    return at_level.select("*", *(F.shiftright(c, above - level).alias(f"in_{c}") for c in names))


def _apart(asks: str, width: int, level: int) -> tuple[Column, Column]:
    """Least and greatest squared distance between a cell of points of ``level`` and one of queries, ``width`` times as wide."""
    begins, ends = [], []
    for axis in "xy":
        ahead = (F.col(f"p{axis}") - F.col(f"{asks}q{axis}") * width).cast("double")
        begins.append(F.greatest(ahead - width, -ahead - 1, F.lit(0.0)) ** 2)
        ends.append(F.greatest(ahead + 1, width - ahead) ** 2)
    return sum(begins) * 4.0 ** level, sum(ends) * 4.0 ** level


def _near_cells(queries: DataFrame, points: DataFrame) -> DataFrame:
    """Pairs of smallest cells (qx, qy) of queries and (px, py) of points that may hold nearest neighbours."""
    # The one cell of the top level is number 0. Taken from a column, as literal keys would make the first joins nested loops.
    root = [F.col("id").alias(f"in_{c}") for c in ("qx", "qy", "px", "py")]
    pairs = queries.sparkSession.range(1).select(*root, F.lit(float("inf")).alias("reach"))
    for level, above in zip(LEVELS, (_ALL, *LEVELS)):
        # First the cells of points get smaller, then those of queries. Pairs that are too far apart by then go before
        # they are shuffled and multiplied. The larger cell belongs to every key, so pairs stay where the last join needs them.
        for asks, finer, held, key in (("in_", _cells(points, ("px", "py"), level, above), "in_p", ["in_qx", "in_qy"]),
                                       ("", _cells(queries, ("qx", "qy"), level, above), "in_q", ["in_qx", "in_qy", "qx", "qy"])):
            begins, ends = _apart(asks, 2 ** (above - level) if asks else 1, level)
            near = pairs.join(finer, [f"{held}x", f"{held}y"]).withColumns({"begins": begins, "ends": ends})
            pairs = near.where("begins <= reach").withColumn("reach", F.min("ends").over(Window.partitionBy(*key))).where(
                "begins <= reach").drop("begins", "ends", "in_px", "in_py")
        pairs = pairs.select(*(F.col(c).alias(f"in_{c}") for c in ("qx", "qy", "px", "py")), "reach")
        if level in LEVELS[2:-1:3]:  # often enough to keep plans short
            pairs = pairs.checkpoint()
    return pairs.select(*(F.col(f"in_{c}").alias(c) for c in ("qx", "qy", "px", "py")))


def nearest_points(queries: DataFrame, points: DataFrame) -> DataFrame:
    """The nearest of ``points`` (id, x, y) for each of ``queries`` (query_id, x, y): query_id, id, distance.

    Coordinates are metres within +-2**31. Rows without both coordinates neither ask nor answer. Points that share
    a position answer with their lowest id. A repeated query_id is answered once, for its nearest position; without
    points there are no rows.
    """
    work_root(queries.sparkSession)
    known = [F.col("x").isNotNull() & F.col("y").isNotNull()]
    asked = queries.where(*known).select(
        "query_id", F.col("x").alias("x0"), F.col("y").alias("y0")).checkpoint().withColumns({"qx": _cell("x0"), "qy": _cell("y0")})
    places = points.where(*known).groupBy("x", "y").agg(F.min("id").alias("id")).checkpoint().withColumns(
        {"px": _cell("x"), "py": _cell("y")})
    pairs = _near_cells(asked.select("qx", "qy").distinct().checkpoint(), places.select("px", "py").distinct().checkpoint())
    apart = F.hypot(F.col("x") - F.col("x0"), F.col("y") - F.col("y0"))
    compared = asked.join(pairs, ["qx", "qy"]).join(places, ["px", "py"]).select("query_id", "id", apart.alias("distance"))
    return compared.groupBy("query_id").agg(F.min_by("id", "distance").alias("id"), F.min("distance").alias("distance"))
