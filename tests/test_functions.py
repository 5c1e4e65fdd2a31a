"""Column functions on small hand-worked cases: weekdays, projection and tile names."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from kartta.functions import tiles as T
from kartta.functions.projection import grid_to_lonlat, lonlat_label, lonlat_to_grid
from kartta.functions.weekday import cyclic_cos, cyclic_decode, cyclic_sin, weekday_ordinal

WEEKDAYS = [
    ("Maanantai", 1, 351824.167, 280570.411),
    ("Tiistai", 2, 438717.560, -100134.420),
    ("Keskiviikko", 3, 195247.683, -405435.991),
    ("Torstai", 4, -195247.683, -405435.991),
    ("Perjantai", 5, -438717.560, -100134.420),
    ("Lauantai", 6, -351824.167, 280570.411),
    ("Sunnuntai", 7, 0.0, 450000.0),
    ("maanantai", 0, 0.0, 450000.0),
    (" Maanantai", 0, 0.0, 450000.0),
    ("Ma", 0, 0.0, 450000.0),
    ("Måndag", 0, 0.0, 450000.0),
    ("", 0, 0.0, 450000.0),
    (None, 0, 0.0, 450000.0),
]


def test_weekday_number_circle_and_decoding(spark):
    df = spark.createDataFrame([(w[0],) for w in WEEKDAYS], "vkpv string")
    out = df.select("vkpv", weekday_ordinal("vkpv").alias("day")).withColumns(
        {"sin": cyclic_sin("day"), "cos": cyclic_cos("day")}
    ).withColumn("back", cyclic_decode("sin", "cos")).collect()
    for row, (name, day, s, c) in zip(out, WEEKDAYS):
        assert row["day"] == day, name
        assert row["sin"] == pytest.approx(s, abs=1e-3)
        assert row["cos"] == pytest.approx(c, abs=1e-3)
        assert row["back"] == (day if day else 7)


def test_decoding_means_and_bad_input(spark):
    sat = (-351824.167, 280570.411)
    mon = (351824.167, 280570.411)
    mean = ((sat[0] + mon[0]) / 2, (sat[1] + mon[1]) / 2)
    df = spark.createDataFrame([mean, (None, 1.0), (float("nan"), 0.0), (0.0, 0.0)], "s double, c double")
    got = [r[0] for r in df.select(cyclic_decode("s", "c")).collect()]
    assert got[0] == 7
    assert got[1] is None and got[2] is None
    assert got[3] in range(1, 8)


PROJECTION = [
    (384291.3202, 6682046.7751, 24.9089626, 60.2586155),
    (227669.4868, 6808675.4279, 21.9105331, 61.3166150),
    (436450.0872, 7531343.9404, 25.4869152, 67.8896960),
    (500000.0, 7000000.0, 27.0, 63.1293397),
]


def test_projection_fixed_points(spark):
    df = spark.createDataFrame([p[:2] for p in PROJECTION], "x double, y double")
    ll = grid_to_lonlat(df).collect()
    for row, (_, _, lon, lat) in zip(ll, PROJECTION):
        assert row["longitude"] == pytest.approx(lon, abs=1e-7)
        assert row["latitude"] == pytest.approx(lat, abs=1e-7)
    back = lonlat_to_grid(spark.createDataFrame([(p[3], p[2]) for p in PROJECTION], "lat double, lon double"))
    for row, (x, y, _, _) in zip(back.collect(), PROJECTION):
        assert row["x"] == pytest.approx(x, abs=0.01)
        assert row["y"] == pytest.approx(y, abs=0.01)


def test_projection_round_trip_over_the_grid(spark):
    pts = spark.range(0, 320 * 416).select(
        (F.lit(-76000.0) + (F.col("id") % 320) * 3000.0 + 0.5).alias("x"),
        (F.lit(6570000.0) + F.floor(F.col("id") / 320) * 3000.0 + 0.5).alias("y"),
    )
    back = lonlat_to_grid(grid_to_lonlat(pts), lon="longitude", lat="latitude", x="x2", y="y2")
    worst = back.agg(F.max(F.greatest(F.abs(F.col("x2") - F.col("x")), F.abs(F.col("y2") - F.col("y"))))).first()[0]
    assert worst < 1e-3


def test_default_label_rounds_to_seven_places(spark):
    df = spark.createDataFrame([(24.90896261234, 60.2586155), (27.0, 63.0), (0.00001, -0.0000351), (-1e-9, 1e-7),
                                (float("nan"), 1.0)], "lon double, lat double")
    assert [r[0] for r in df.select(lonlat_label("lon", "lat")).collect()] == [
        "(24.9089626,60.2586155)", "(27.0,63.0)", "(0.00001,-0.0000351)", "(0.0,0.0000001)", "(NaN,1.0)"]


TILE_POINTS = [
    (353000, 6672000, "L4113H3"),
    (384291.32, 6682046.78, "L4134A4"),
    (499999, 6570000, "K4333G3"),
    (500000, 6570000, "K5111A1"),
    (-76000, 6570000, "K2111A1"),
    (883999, 7817999, "X6444H4"),
    (400000, 6569999, None),
    (400000, 7818000, None),
    (884000, 7000000, None),
    (None, 7000000, None),
]


def test_tile_of_point(spark):
    df = spark.createDataFrame([(float(x) if x is not None else None, float(y)) for x, y, _ in TILE_POINTS],
                               "x double, y double")
    got = [r[0] for r in df.select(T.tile_of_point("x", "y", 9)).collect()]
    assert got == [t for _, _, t in TILE_POINTS]


def test_tile_levels_of_a_point(spark):
    df = spark.createDataFrame([(353000.0, 6672000.0)], "x double, y double")
    names = df.select(*[T.tile_of_point("x", "y", lv).alias(f"l{lv}") for lv in range(10)]).first()
    assert list(names) == ["L4", "L4L", "L41", "L41L", "L411", "L411R", "L4113", "L4113R", "L4113H", "L4113H3"]


DESCRIBED = [
    ("L4", 0, 192000, 96000, (308000.0, 6666000.0), (404000.0, 6714000.0)),
    ("L411R", 5, 24000, 24000, (332000.0, 6666000.0), (344000.0, 6678000.0)),
    ("L4113R", 7, 12000, 12000, (344000.0, 6666000.0), (350000.0, 6672000.0)),
    ("L4113H3", 9, 3000, 3000, (353000.0, 6672000.0), (354500.0, 6673500.0)),
]
INVALID = ["L", "L7", "O4", "l4", "L45", "L4A", "L4LL", "L4131AR", "L4113H33", "LL", "KR", " L4", "L4\n", "", None]


def test_tile_level_size_and_anchors(spark):
    df = spark.createDataFrame([(d[0],) for d in DESCRIBED] + [(t,) for t in INVALID], "tile string")
    lv = T.name_level("tile")
    sw = T.tile_anchor("tile", F.lit("sw"))
    c = T.tile_anchor("tile", F.lit("c"))
    rows = df.select(lv, T.level_width(lv), T.level_height(lv), sw[0], sw[1], c[0], c[1],
                     T.tile_anchor("tile", F.lit("centre"))[0]).collect()
    for row, (_, level, w, h, corner, centre) in zip(rows, DESCRIBED):
        assert tuple(row[:3]) == (level, w, h)
        assert tuple(row[3:5]) == corner
        assert tuple(row[5:7]) == centre
        assert row[7] is None
    for row in rows[len(DESCRIBED):]:
        assert row[0] == -1 and all(v is None for v in row[1:])


def test_anchor_names(spark):
    names = ["sw", "ll", "s", "d", "se", "lr", "w", "l", "0", "c", "e", "r", "nw", "ul", "n", "u", "ne", "ur", None,
             "SW", " c"]
    df = spark.createDataFrame([("L4113H3", a) for a in names], "tile string, anchor string")
    x, y = T.tile_anchor("tile", "anchor")
    got = [(r[0], r[1]) for r in df.select(x, y).collect()]
    fx = [0, 0, .5, .5, 1, 1, 0, 0, .5, .5, 1, 1, 0, 0, .5, .5, 1, 1, 0]
    fy = [0, 0, 0, 0, 0, 0, .5, .5, .5, .5, .5, .5, 1, 1, 1, 1, 1, 1, 0]
    for (gx, gy), a, b in zip(got, fx, fy):
        assert (gx, gy) == (353000 + 3000 * a, 6672000 + 3000 * b)
    assert got[-2:] == [(None, None), (None, None)]


def test_every_cell_is_named_once_and_lies_in_its_tile(spark):
    cells = spark.range(0, 320 * 416).select(
        (F.lit(-76000.0) + (F.col("id") % 320) * 3000.0 + 1.0).alias("x"),
        (F.lit(6570000.0) + F.floor(F.col("id") / 320) * 3000.0 + 1.0).alias("y"),
    ).withColumn("tile", T.tile_of_point("x", "y", 9))
    assert cells.select("tile").distinct().count() == 320 * 416
    sx, sy = T.tile_sw_corner("tile")
    off = cells.where((F.col("x") - sx != 1.0) | (F.col("y") - sy != 1.0)).count()
    assert off == 0
    for lv in range(9):
        t = T.tile_of_point("x", "y", lv)
        ax, ay = T.tile_sw_corner(t)
        w, h = T.level_width(T.name_level(t)), T.level_height(T.name_level(t))
        outside = cells.where((F.col("x") < ax) | (F.col("x") >= ax + w) | (F.col("y") < ay) | (F.col("y") >= ay + h))
        assert outside.count() == 0, lv


def test_ancestors_of_a_tile(spark):
    df = spark.createDataFrame([("L4113H3",), ("L4R",)], "tile string")
    e, n = T.sw_cell("tile")
    full = T.full_name_from_cells(e, n)
    out = df.select("tile", full.alias("f"), F.explode(F.sequence(F.lit(0), T.name_level("tile"))).alias("lv"))
    got = {}
    for r in out.select("tile", T.name_at_level("f", F.col("lv"))).collect():
        got.setdefault(r[0], []).append(r[1])
    assert got["L4113H3"] == ["L4", "L4L", "L41", "L41L", "L411", "L411R", "L4113", "L4113R", "L4113H", "L4113H3"]
    assert got["L4R"] == ["L4", "L4R"]


def test_unit_circle_constant():
    assert math.isclose(450000 * math.sin(2 * math.pi * 7 / 7), 0.0, abs_tol=1e-9)
