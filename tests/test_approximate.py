"""Approximate and library-fitted jobs against exact answers computed in DuckDB: quantile
ranks, distinct tile counts and heavy-hitter tiles within their stated tolerances, and
the laws the library k-means jobs must keep."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import functions as F

from kartta.functions.projection import lonlat_to_grid
from kartta.operators.points import clean_features
from kartta.plans import clustering, geo
from kartta.plans.sql_text import day_sql, full_tile_sql, in_area_sql
from kartta.sources.tables import read_table
from tests.conftest import duck

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_quantiles_lie_within_one_percent_of_rank(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    got = {r["municipality"]: r for r in geo.approx_coordinate_quantiles(spark, base).collect()}
    con = duck(base)
    values: dict = {}
    for m, x, y in con.execute(
            "SELECT municipality, x, y FROM located_events WHERE x IS NOT NULL AND y IS NOT NULL").fetchall():
        values.setdefault(m, ([], []))
        values[m][0].append(x)
        values[m][1].append(y)
    assert set(got) == set(values)
    for m, (xs, ys) in values.items():
        row = got[m]
        n = len(xs)
        assert row["n"] == n
        for col, vals in (("x", np.sort(xs)), ("y", np.sort(ys))):
            for q in (10, 50, 90):
                v = row[f"{col}_p{q}"]
                lowest = np.searchsorted(vals, v, side="left") + 1
                highest = np.searchsorted(vals, v, side="right")
                assert highest >= lowest, f"{m} {col}_p{q}={v} is not a stored value"
                target = q / 100 * n
                assert lowest - 0.01 * n - 1 <= target <= highest + 0.01 * n + 1


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_tiles_within_five_percent(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    got = {r["day"]: r["tiles"] for r in geo.approx_distinct_tiles(spark, base).collect()}
    want = dict(duck(base).execute(f"""
        SELECT CAST({day_sql()} AS INTEGER), count(DISTINCT {full_tile_sql()}) FROM located_events
        WHERE x IS NOT NULL AND y IS NOT NULL AND {in_area_sql()} GROUP BY 1""").fetchall())
    assert set(got) == set(want)
    for d, exact in want.items():
        assert abs(got[d] - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters_keep_the_stated_bounds(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    got = {r["tile"]: r["n"] for r in geo.heavy_hitter_tiles(spark, base).collect()}
    exact = dict(duck(base).execute(f"""
        SELECT {full_tile_sql()}, count(*) FROM located_events
        WHERE x IS NOT NULL AND y IS NOT NULL AND {in_area_sql()} GROUP BY 1""").fetchall())
    total = sum(exact.values())
    assert {t for t, c in exact.items() if c >= 0.01 * total} <= set(got)
    assert all(exact[t] >= 0.009 * total for t in got)
    assert all(abs(n - exact[t]) <= 0.001 * total for t, n in got.items())


def _clean_4d(base):
    rows = duck(base).execute(f"""
        SELECT CAST(x AS DOUBLE), CAST(y AS DOUBLE), {day_sql()} FROM located_events
        WHERE x IS NOT NULL AND y IS NOT NULL""").fetchall()
    pts = np.array([[r[0], r[1], r[2]] for r in rows], dtype=float)
    ang = 2 * np.pi * pts[:, 2] / 7
    return np.column_stack([pts[:, 0], pts[:, 1], 450000 * np.sin(ang), 450000 * np.cos(ang)])


def test_library_centres_keep_their_laws(spark, sf001):
    feats = _clean_4d(sf001)
    rows = clustering.weekday_centres_library(spark, sf001).collect()
    assert len(rows) == min(18, len(np.unique(feats, axis=0)))
    lo, hi = feats.min(axis=0), feats.max(axis=0)
    for r in rows:
        assert 1 <= r["day"] <= 7
        assert lo[0] <= r["x"] <= hi[0] and lo[1] <= r["y"] <= hi[1]
    again = clustering.weekday_centres_library(spark, sf001).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))


def test_model_assignment_uses_the_nearest_centre(spark, sf001, tmp_path):
    got = clustering.kmeans_model_assign_gps(spark, sf001, model_dir=str(tmp_path / "model")).collect()
    gps = read_table(spark, sf001, "gps_reports")
    usable = gps.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon"))
    grid = {r["report_id"]: (r["x"], r["y"]) for r in lonlat_to_grid(usable).collect()}
    assert {r["report_id"] for r in got} == set(grid)
    cen = np.array([np.asarray(c) for c in KMeansModel.load(str(tmp_path / "model")).clusterCenters()])
    assert len(cen) <= 18
    for r in got:
        assert (r["cx"], r["cy"]) == (cen[r["cluster"]][0], cen[r["cluster"]][1])
        d = ((cen - np.array(grid[r["report_id"]])) ** 2).sum(axis=1)
        assert d[r["cluster"]] <= d.min() + 1e-4
