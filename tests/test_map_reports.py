"""Map and centre reports, checked against plain recomputations of their definitions."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kartta.functions.weekday import WEEKDAY_NAMES
from kartta.operators.centres import day_sin_cos
from kartta.operators.points import FEATURES_4D, clean_features
from kartta.plans import centre_reports, clustering, files, geo
from kartta.sources.tables import read_table

EVENTS = "record_id long, received_at timestamp_ntz, x int, y int, vkpv string"


def _events(spark, folder, rows):
    spark.createDataFrame([(i, None, *r) for i, r in enumerate(rows)], EVENTS).write.parquet(f"{folder}/located_events.parquet")
    return str(folder)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hotspot_areas(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    events = read_table(spark, base, "located_events").select("x", "y").dropna().collect()
    cells = Counter((int(r.x + 460000) // 3000, int(r.y - 6570000) // 3000) for r in events
                    if -76000 <= r.x < 884000 and 6570000 <= r.y < 7818000)
    busy = {c for c, n in cells.items() if n > sum(cells.values()) / len(cells)}
    label = {c: c for c in busy}
    while True:
        lower = {(e, n): min(label.get((e + i, n + j), (e, n)) for i in (-1, 0, 1) for j in (-1, 0, 1)) for e, n in busy}
        lower = {c: min(label[c], m) for c, m in lower.items()}
        if lower == label:
            break
        label = lower
    want = Counter(label.values())
    events_in = Counter()
    for c, area in label.items():
        events_in[area] += cells[c]
    got = geo.hotspot_areas(spark, base).collect()
    assert sorted((r.tiles, r.n) for r in got) == sorted((want[a], events_in[a]) for a in want)
    assert len({r.area for r in got}) == len(got)


def test_hotspot_areas_join_at_corners_and_across_sheets(spark, tmp_path):
    # Two busy cells that touch at a corner, a busy one far away, and four quiet cells.
    rows = [(307000, 6665000, None)] * 9 + [(309000, 6667000, None)] * 9 + [(500000, 7000000, None)] * 8
    rows += [(600000 + i * 9000, 7000000, None) for i in range(4)] + [(0, 0, None), (None, 1, None)]
    got = sorted((r.tiles, r.n, r.x, r.y) for r in geo.hotspot_areas(spark, _events(spark, tmp_path, rows)).collect())
    assert got == [(1, 8, 500000, 7000000), (2, 18, 308000, 6666000)]
    assert geo.hotspot_areas(spark, _events(spark, tmp_path / "none", [])).count() == 0


def test_device_map_sheets(spark, data_root):
    base = f"{data_root}/odd"
    kept = read_table(spark, base, "gps_reports").where("lat between -90 and 90 and lon between -180 and 180").select(
        "report_id", "device", "reported_at").collect()
    device = {r.report_id: r for r in kept}
    want = []
    for level in (0, 3, 9):
        touched = {}
        for r in geo.tile_assign_lonlat(spark, base, level).where("tile is not null").collect():
            if r.report_id in device:
                touched.setdefault(device[r.report_id].device, {}).setdefault(r.tile, []).append(
                    (device[r.report_id].reported_at, r.report_id))
        for name, tiles in touched.items():
            want += [(name, level, t, i, len(tiles[t])) for i, t in enumerate(sorted(tiles, key=lambda t: min(tiles[t])), 1)]
    got = geo.device_map_sheets(spark, base).where(F.col("level").isin(0, 3, 9)).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_silhouette_equals_comparing_all_points(spark, tmp_path):
    dice = np.random.default_rng(2)
    rows = [(int(x), int(y), WEEKDAY_NAMES[d]) for x, y, d in zip(
        dice.integers(3e5, 7e5, 150), dice.integers(66e5, 77e5, 150), dice.integers(0, 7, 150))]
    rows += rows[:20] + [(100, 100, None), (None, 5, None)]
    base = _events(spark, tmp_path, rows)
    sets = [(1, 3, c, x, y, None) for c, (x, y) in enumerate([(4e5, 67e5), (6e5, 75e5), (0., 0.)])]
    sets += [(2, 4, c, x, y, c + 1) for c, (x, y) in enumerate([(4e5, 67e5), (4e5, 67e5), (5e5, 7e6), (9e8, 9e8)])]
    sets += [(3, 1, 0, 5e5, 7e6, None)]
    spark.createDataFrame(sets, "run_id long, k int, cluster int, x double, y double, day int").write.parquet(
        f"{base}/centre_sets.parquet")
    points = np.array(clean_features(read_table(spark, base, "located_events")).select(*FEATURES_4D).collect())
    got = {r.run_id: r for r in centre_reports.centre_set_silhouette(spark, base).collect()}
    for run in (1, 2):
        centres = np.array([(x, y, *(day_sin_cos(d) if d else ())) for r, _, _, x, y, d in sets if r == run])
        p = points[:, :centres.shape[1]]
        own = ((p[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        apart = ((p[:, None] - p) ** 2).sum(axis=2)
        scores = []
        for i, c in enumerate(own):
            others = [apart[i, own == o].mean() for o in set(own) - {c}]
            n = (own == c).sum()
            a, b = apart[i, own == c].sum() / max(n - 1, 1), min(others)
            scores.append(0 if n == 1 or max(a, b) == 0 else (b - a) / max(a, b))
        assert got[run].silhouette == pytest.approx(np.mean(scores), abs=1e-9)
        assert got[run].clusters == len(set(own))
    assert (got[3].clusters, got[3].silhouette) == (1, None)


def test_elbow_choice_takes_the_fit_furthest_below_the_line(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    curve = dict(clustering.elbow_curve_lloyd(spark, base, 2, 9, passes=4, out_dir=str(tmp_path / "c")).collect())
    line = {k: curve[2] + (curve[9] - curve[2]) * (k - 2) / 7 for k in curve}
    best = max(curve, key=lambda k: (line[k] - curve[k], -k))
    got = centre_reports.elbow_chosen_centres(spark, base, 2, 9, passes=4, out_dir=str(tmp_path / "r")).collect()
    fit = clustering.weekday_centres_lloyd(spark, base, k=best, passes=4, out_dir=str(tmp_path / "f")).collect()
    assert {r.k for r in got} == {best} and sum(r.n for r in got) == clean_features(
        read_table(spark, base, "located_events")).count()
    assert [(r.cluster, r.day) for r in got] == [(r.cluster, r.day) for r in fit]
    assert [r.x for r in got] == pytest.approx([r.x for r in fit])
    none = _events(spark, tmp_path / "none", [(None, 1, None)])
    assert centre_reports.elbow_chosen_centres(spark, none, 2, 5, out_dir=str(tmp_path / "n")).count() == 0


def test_raw_files_become_a_map(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    good = [r for r in files.point_file_scan(spark, base, str(tmp_path / "s")).collect() if None not in (r.x, r.y)]
    good.sort(key=lambda r: (hashlib.md5(f"1:{r.file_name}:{r.line_no}".encode()).hexdigest(), r.file_name, r.line_no))
    day = [WEEKDAY_NAMES.index(r.vkpv) + 1 if r.vkpv in WEEKDAY_NAMES else 0 for r in good]
    points = np.array([(r.x, r.y, *day_sin_cos(d)) for r, d in zip(good, day)])
    centres = points[:6]
    for _ in range(3):
        own = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        centres = np.array([points[own == c].mean(axis=0) for c in sorted(set(own))])
    got = centre_reports.raw_files_centre_map(spark, base, k=6, passes=3, out_dir=str(tmp_path / "m"))
    back = geo.to_grid(got.withColumnsRenamed({"longitude": "lon", "latitude": "lat"})).orderBy("cluster").collect()
    assert np.array([(r.x, r.y) for r in back]) == pytest.approx(centres[:, :2], abs=0.01)
    assert all(r.label in "1234567" for r in back)
    assert spark.read.option("header", True).csv(str(tmp_path / "m" / "map")).columns == ["LONGITUDE", "LATITUDE", "LABEL"]
