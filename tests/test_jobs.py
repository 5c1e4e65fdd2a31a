"""Jobs without reference SQL, checked against independent derivations: tile boxes found by
naming every 3 km cell, brute-force nearest centres, and projections of SQL-computed points."""

from __future__ import annotations

import glob
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kartta.functions import tiles as T
from kartta.functions.projection import grid_to_lonlat, lonlat_to_grid
from kartta.plans import assignment, clustering, geo, quality
from kartta.plans.sql_text import full_tile_sql, in_area_sql
from kartta.sources.tables import read_table
from tests.conftest import assert_same_rows, duck

# Fractions of (width, height) from a tile's south-west corner, by anchor name.
ANCHOR_FRACTIONS = {
    "sw": (0.0, 0.0), "ll": (0.0, 0.0), "s": (0.5, 0.0), "d": (0.5, 0.0), "se": (1.0, 0.0), "lr": (1.0, 0.0),
    "w": (0.0, 0.5), "l": (0.0, 0.5), "0": (0.5, 0.5), "c": (0.5, 0.5), "e": (1.0, 0.5), "r": (1.0, 0.5),
    "nw": (0.0, 1.0), "ul": (0.0, 1.0), "n": (0.5, 1.0), "u": (0.5, 1.0), "ne": (1.0, 1.0), "ur": (1.0, 1.0),
}


@pytest.fixture(scope="module")
def tile_boxes(spark):
    """tile -> (west, south, east, north) of every named tile at every level, from the cells it names."""
    cells = spark.range(320 * 416).select(
        (F.lit(-76000.0) + (F.col("id") % 320) * 3000.0).alias("x"),
        (F.lit(6570000.0) + F.floor(F.col("id") / 320) * 3000.0).alias("y"),
    )
    named = cells.select("x", "y", T.full_tile_name(F.col("x") + 1.0, F.col("y") + 1.0).alias("full"),
                         F.explode(F.sequence(F.lit(0), F.lit(9))).alias("level"))
    boxes = named.select("x", "y", T.name_at_level("full", F.col("level")).alias("tile")).groupBy("tile").agg(
        F.min("x"), F.min("y"), F.max("x") + 3000.0, F.max("y") + 3000.0)
    return {r[0]: tuple(r[1:]) for r in boxes.collect()}


def test_anchor_points_lie_where_the_cells_say(spark, data_root, tile_boxes):
    base = f"{data_root}/odd"
    got = geo.tile_anchor_points(spark, base).collect()
    assert len(got) == read_table(spark, base, "tile_requests").count()
    placed = 0
    for r in got:
        box = tile_boxes.get(r["tile"])
        frac = ANCHOR_FRACTIONS.get("sw" if r["anchor"] is None else r["anchor"])
        if box is None or frac is None:
            assert r["x"] is None and r["y"] is None, r
            continue
        w, s, e, n = box
        assert (r["x"], r["y"]) == (w + frac[0] * (e - w), s + frac[1] * (n - s)), r
        placed += 1
    assert placed > 0


def test_ancestors_are_the_names_of_the_south_west_cell(spark, data_root, tile_boxes):
    base = f"{data_root}/odd"
    got = geo.tile_ancestors(spark, base)
    sw = spark.createDataFrame([(t, b[0], b[1]) for t, b in tile_boxes.items()], "tile string, w double, s double")
    want = (read_table(spark, base, "tile_requests").select("request_id", "tile").join(sw, "tile")
            .select("request_id", "tile", T.full_tile_name(F.col("w") + 1.0, F.col("s") + 1.0).alias("full"),
                    F.explode(F.sequence(F.lit(0), T.name_level("tile"))).alias("level"))
            .select("request_id", "tile", "level", T.name_at_level("full", F.col("level")).alias("ancestor")))
    got_rows = got.collect()
    assert_same_rows(got_rows, want.collect())
    own = {(r["request_id"], r["tile"]) for r in got_rows if r["ancestor"] == r["tile"]}
    assert own == {(r["request_id"], r["tile"]) for r in got_rows}


def test_round_trip_check_counts_the_area_points(spark, data_root):
    base = f"{data_root}/sf0.01"
    row = geo.projection_round_trip_check(spark, base).first()
    n = duck(base).execute(f"SELECT count(*) FROM located_events WHERE x IS NOT NULL AND y IS NOT NULL "
                           f"AND {in_area_sql()}").fetchall()[0][0]
    assert row["n_points"] == n and row["n_over_1mm"] == 0 and 0 <= row["max_error_m"] < 0.001


def test_cell_density_counts_and_centres(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = geo.cell_density_lonlat(spark, base).collect()
    cells = duck(base).execute(f"""
        SELECT {full_tile_sql()} AS tile, count(*) AS n,
               -460000 + 3000 * floor((x + 460000) / 3000.0) + 1500 AS cx,
               6570000 + 3000 * floor((y - 6570000) / 3000.0) + 1500 AS cy
        FROM located_events WHERE x IS NOT NULL AND y IS NOT NULL AND {in_area_sql()} GROUP BY ALL""").fetchall()
    centres = spark.createDataFrame([(t, n, float(cx), float(cy)) for t, n, cx, cy in cells],
                                    "tile string, n bigint, cx double, cy double")
    want = grid_to_lonlat(centres, x="cx", y="cy").select("tile", "n", "longitude", "latitude").collect()
    assert_same_rows(got, want, abs_tol=1e-9)


def test_centre_report_projects_and_labels_every_centre(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    got = geo.centre_report_lonlat(spark, base, out_dir=str(tmp_path / "report")).collect()
    sets = read_table(spark, base, "centre_sets")
    assert len(got) == sets.count()
    ll = {(r["run_id"], r["cluster"]): (r["longitude"], r["latitude"]) for r in grid_to_lonlat(sets).collect()}
    for r in got:
        assert (r["longitude"], r["latitude"]) == ll[(r["run_id"], r["cluster"])]
        if r["day"] is not None:
            assert r["label"] == str(r["day"])
        else:
            lon, lat = r["label"][1:-1].split(",")
            assert r["label"].startswith("(") and r["label"].endswith(")")
            assert float(lon) == round(r["longitude"], 7) and float(lat) == round(r["latitude"], 7)
    runs = {r["run_id"] for r in got}
    files = glob.glob(str(tmp_path / "report" / "run_id=*" / "*.csv"))
    assert {int(f.split("run_id=")[1].split("/")[0]) for f in files} == runs
    with open(files[0], encoding="utf-8") as fh:
        assert fh.readline().strip() == "LONGITUDE,LATITUDE,LABEL"


def test_membership_export_combines_nearest_centre_tile_and_position(spark, data_root):
    base = f"{data_root}/odd"
    got = assignment.centre_membership_export(spark, base).collect()
    near = duck(base).execute(assignment.NEAREST_SQ_DISTANCE_SQL).fetchall()
    assert_same_rows([(r["record_id"], r["received_at"], r["cluster"], r["sq_dist"]) for r in got], near,
                     abs_tol=1e-4)
    tiles = duck(base).execute(f"SELECT record_id, received_at, {full_tile_sql()} FROM located_events "
                               "WHERE x IS NOT NULL AND y IS NOT NULL").fetchall()
    assert_same_rows([(r["record_id"], r["received_at"], r["tile"]) for r in got], tiles)
    ll = geo.grid_to_lonlat(spark, base).collect()
    assert_same_rows([(r["record_id"], r["received_at"], r["longitude"], r["latitude"]) for r in got], ll,
                     abs_tol=1e-12)


def _usable_grid(spark, base):
    gps = read_table(spark, base, "gps_reports")
    ok = gps.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon"))
    return {r["report_id"]: (r["x"], r["y"]) for r in lonlat_to_grid(ok).collect()}


def test_gps_reports_take_the_nearest_stored_centre(spark, data_root):
    base = f"{data_root}/odd"
    got = assignment.gps_cluster_assign(spark, base).collect()
    grid = _usable_grid(spark, base)
    assert {r["report_id"] for r in got} == set(grid)
    run = duck(base).execute("SELECT run_id FROM centre_sets WHERE run_kind = 'library_xy_day' "
                             "ORDER BY created_at DESC, run_id DESC LIMIT 1").fetchall()[0][0]
    cen = duck(base).execute(f"SELECT cluster, x, y FROM centre_sets WHERE run_id = {run} ORDER BY cluster").fetchall()
    ids = [c[0] for c in cen]
    xy = np.array([[c[1], c[2]] for c in cen])
    for r in got:
        d = ((xy - np.array(grid[r["report_id"]])) ** 2).sum(axis=1)
        assert r["cluster"] == ids[int(d.argmin())]
        assert r["distance"] == pytest.approx(math.sqrt(d.min()), rel=1e-9, abs=1e-6)


def test_gps_statuses_and_quarantine(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    quarantine = str(tmp_path / "quarantine")
    got = {r["report_id"]: r["status"] for r in quality.gps_report_validation(spark, base, quarantine).collect()}
    rows = {r["report_id"]: (r["lat"], r["lon"]) for r in read_table(spark, base, "gps_reports").collect()}
    grid = _usable_grid(spark, base)
    assert set(got) == set(rows)
    for rid, (lat, lon) in rows.items():
        if lat is None or lon is None:
            want = "missing"
        elif math.isnan(lat) or math.isnan(lon):
            want = "nan"
        else:
            x, y = grid[rid]
            want = "ok" if -76000 <= x < 884000 and 6570000 <= y < 7818000 else "outside"
        assert got[rid] == want, rid
    held = {r["report_id"] for r in spark.read.parquet(quarantine).collect()}
    assert held == {rid for rid, s in got.items() if s != "ok"}
    assert {"missing", "outside", "ok"} <= set(got.values())


def _brute_lloyd(points, ids, cen, passes=21):
    for _ in range(passes):
        d = ((points[:, None, :] - cen[None, :, :]) ** 2).sum(axis=2)
        lab = d.argmin(axis=1)
        keep = [j for j in range(len(cen)) if (lab == j).any()]
        cen = np.array([points[lab == j].mean(axis=0) for j in keep])
        ids = ids[keep]
    cost = ((points[:, None, :] - cen[None, :, :]) ** 2).sum(axis=2).min(axis=1).sum()
    return ids, cen, cost


def test_stored_seed_sweeps_match_brute_force(spark, data_root):
    base = f"{data_root}/sf0.001"
    got = {r["run_id"]: r for r in clustering.lloyd_elbow_given_sizes(spark, base).collect()}
    con = duck(base)
    rows = con.execute("""
        SELECT CAST(x AS DOUBLE), CAST(y AS DOUBLE),
               coalesce(list_position(['Maanantai','Tiistai','Keskiviikko','Torstai','Perjantai','Lauantai',
                                       'Sunnuntai'], vkpv), 0)
        FROM located_events WHERE x IS NOT NULL AND y IS NOT NULL""").fetchall()
    pts = np.array(rows, dtype=float)
    ang = 2 * np.pi * pts[:, 2] / 7
    feats = np.column_stack([pts[:, 0], pts[:, 1], 450000 * np.sin(ang), 450000 * np.cos(ang)])
    runs = con.execute("SELECT DISTINCT run_id, k FROM centre_sets WHERE run_kind LIKE 'seeds%'").fetchall()
    assert set(got) == {r[0] for r in runs}
    for run_id, k in runs:
        seeds = con.execute(f"SELECT cluster, x, y, day FROM centre_sets WHERE run_id = {run_id} "
                            "ORDER BY cluster").fetchall()
        four_d = all(s[3] is not None for s in seeds)
        cen = np.array([[s[1], s[2]] + ([450000 * math.sin(2 * math.pi * s[3] / 7),
                                          450000 * math.cos(2 * math.pi * s[3] / 7)] if four_d else [])
                        for s in seeds])
        ids, _, cost = _brute_lloyd(feats[:, :cen.shape[1]], np.array([s[0] for s in seeds]), cen)
        assert got[run_id]["k"] == k and got[run_id]["centres"] == len(ids)
        assert got[run_id]["value"] == pytest.approx(cost, rel=1e-9)


def test_spatial_library_centres_keep_their_laws(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    rows = clustering.spatial_centres_library(spark, base, out_dir=str(tmp_path / "report")).collect()
    pts = np.array(duck(base).execute("SELECT x, y FROM located_events WHERE x IS NOT NULL AND y IS NOT NULL")
                   .fetchall(), dtype=float)
    assert len(rows) == min(18, len(np.unique(pts, axis=0)))
    for r in rows:
        assert pts[:, 0].min() <= r["x"] <= pts[:, 0].max() and pts[:, 1].min() <= r["y"] <= pts[:, 1].max()
    with open(glob.glob(str(tmp_path / "report" / "*.csv"))[0], encoding="utf-8") as fh:
        assert fh.readline().strip() == "X,Y"
    again = clustering.spatial_centres_library(spark, base, out_dir=str(tmp_path / "again")).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))


def test_position_only_library_curve(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    curve = clustering.elbow_curve_library_2d(spark, base, 2, 5, out_dir=str(tmp_path / "curve")).collect()
    assert sorted(r["k"] for r in curve) == [2, 3, 4, 5] and all(r["value"] >= 0 for r in curve)


def test_parallel_start_gives_k_distinct_centres_in_the_data_box(spark, data_root):
    base = f"{data_root}/sf0.001"
    rows = clustering.kmeans_parallel_init(spark, base).collect()
    assert len(rows) == 18 and sorted(r["cluster"] for r in rows) == list(range(18))
    assert len({(r["x"], r["y"], r["sin"], r["cos"]) for r in rows}) == 18
    pts = np.array(duck(base).execute("SELECT x, y FROM located_events WHERE x IS NOT NULL AND y IS NOT NULL")
                   .fetchall(), dtype=float)
    for r in rows:
        assert pts[:, 0].min() <= r["x"] <= pts[:, 0].max() and pts[:, 1].min() <= r["y"] <= pts[:, 1].max()
        assert math.hypot(r["sin"], r["cos"]) <= 450000 + 1e-6
