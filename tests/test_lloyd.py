"""Lloyd's k-means: hand-worked cases, a brute-force replay on stored rows, and the fused sweep."""

from __future__ import annotations

import hashlib
import pickle

import numpy as np
import pytest

from kartta.operators import lloyd
from kartta.operators.lloyd import Model, run_lloyd
from kartta.plans import clustering
from tests.conftest import duck


def _fit(spark, xs, seeds, passes=21, stop=True):
    pts = spark.createDataFrame([(float(x), 0.0) for x in xs], "x double, y double")
    m = Model(key=0, clusters=np.arange(len(seeds)), centres=np.array([[float(s), 0.0] for s in seeds]))
    run_lloyd(pts, [m], ["x", "y"], passes, stop_when_stable=stop)
    return m


@pytest.mark.parametrize("xs,seeds,centres,cost", [
    ([0, 2, 10, 12], [0, 2], [1, 11], 4.0),
    ([0, 1, 2], [0, 2], [0.5, 2], 0.5),
    ([0, 0, 10], [0, 0, 10], [0, 10], 0.0),
    ([3, 7], [3, 7], [3, 7], 0.0),
])
def test_small_cases(spark, xs, seeds, centres, cost):
    for stop in (True, False):
        m = _fit(spark, xs, seeds, stop=stop)
        assert [c[0] for c in m.centres] == centres
        assert m.cost == pytest.approx(cost)


def test_empty_cluster_keeps_ids_of_survivors(spark):
    m = _fit(spark, [0, 0, 10], [0, 0, 10])
    assert list(m.clusters) == [0, 2]
    assert list(m.counts) == [2, 1]


def _brute_force(points: np.ndarray, seeds: np.ndarray, passes: int):
    ids = np.arange(len(seeds))
    cen = seeds.copy()
    counts = None
    for _ in range(passes):
        d = ((points[:, None, :] - cen[None, :, :]) ** 2).sum(axis=2)
        lab = d.argmin(axis=1)
        keep = [j for j in range(len(cen)) if (lab == j).any()]
        counts = np.array([(lab == j).sum() for j in keep])
        cen = np.array([points[lab == j].mean(axis=0) for j in keep])
        ids = ids[keep]
    cost = ((points[:, None, :] - cen[None, :, :]) ** 2).sum(axis=2).min(axis=1).sum()
    return ids, cen, counts, cost


def _hash_seeded_points(base_dir, k, seed=1):
    con = duck(base_dir)
    rows = con.execute("""
        SELECT record_id, received_at, CAST(x AS DOUBLE), CAST(y AS DOUBLE),
               coalesce(list_position(['Maanantai','Tiistai','Keskiviikko','Torstai','Perjantai','Lauantai',
                                       'Sunnuntai'], vkpv), 0)
        FROM located_events WHERE x IS NOT NULL AND y IS NOT NULL""").fetchall()
    feats = np.array([[r[2], r[3], 450000 * np.sin(2 * np.pi * r[4] / 7), 450000 * np.cos(2 * np.pi * r[4] / 7)]
                      for r in rows])
    order = sorted(range(len(rows)), key=lambda i: (
        hashlib.md5(f"{seed}:{rows[i][0]}".encode()).hexdigest(), rows[i][0], rows[i][1]))
    return feats, feats[order[:k]]


def test_weekday_lloyd_matches_brute_force(spark, sf001):
    feats, seeds = _hash_seeded_points(sf001, 30)
    ids, cen, counts, cost = _brute_force(feats, seeds, 21)
    got = clustering.weekday_centres_lloyd(spark, sf001).orderBy("cluster").collect()
    assert [r["cluster"] for r in got] == list(ids)
    for r, c in zip(got, cen):
        assert r["x"] == pytest.approx(c[0], rel=1e-12) and r["y"] == pytest.approx(c[1], rel=1e-12)
        assert 1 <= r["day"] <= 7
    single = clustering.lloyd_cost_single_k(spark, sf001).first()
    assert single["centres"] == len(ids)
    assert single["value"] == pytest.approx(cost, rel=1e-9)


def test_spatial_lloyd_matches_brute_force(spark, sf001):
    feats, seeds = _hash_seeded_points(sf001, 18)
    ids, cen, counts, _ = _brute_force(feats[:, :2], seeds[:, :2], 21)
    got = clustering.lloyd_spatial_2d(spark, sf001).orderBy("cluster").collect()
    assert [r["cluster"] for r in got] == list(ids)
    assert [r["n"] for r in got] == list(counts)
    for r, c in zip(got, cen):
        assert (r["x"], r["y"]) == pytest.approx(tuple(c), rel=1e-12)


def test_fused_sweep_equals_single_fits(spark, sf001):
    curve = {r["k"]: r["value"] for r in clustering.elbow_curve_lloyd(spark, sf001, 2, 8).collect()}
    feats, seeds = _hash_seeded_points(sf001, 8)
    for k in range(2, 9):
        assert curve[k] == pytest.approx(_brute_force(feats, seeds[:k], 21)[3], rel=1e-9)


def test_position_only_sweep_equals_single_fits(spark, sf001):
    curve = {r["k"]: r["value"] for r in clustering.elbow_curve_lloyd_2d(spark, sf001, 2, 8).collect()}
    feats, seeds = _hash_seeded_points(sf001, 8)
    for k in range(2, 9):
        assert curve[k] == pytest.approx(_brute_force(feats[:, :2], seeds[:k, :2], 21)[3], rel=1e-9)


def test_until_stable_reports_passes(spark, sf001):
    rows = clustering.lloyd_until_stable(spark, sf001, k=5, cap=300).collect()
    passes = {r["passes"] for r in rows}
    assert len(passes) == 1
    feats, seeds = _hash_seeded_points(sf001, 5)
    n = passes.pop()
    _, cen, _, _ = _brute_force(feats, seeds, n)
    _, cen_next, _, _ = _brute_force(feats, seeds, n + 5)
    assert np.allclose(cen, cen_next, rtol=1e-12)
    assert np.allclose(np.array([[r["x"], r["y"], r["sin"], r["cos"]] for r in sorted(rows, key=lambda r: r["cluster"])]),
                       cen, rtol=1e-12, atol=1e-6)


def test_reruns_agree_exactly(spark, sf001):
    a = clustering.lloyd_from_given_seeds(spark, sf001).orderBy("cluster").collect()
    b = clustering.lloyd_from_given_seeds(spark, sf001).orderBy("cluster").collect()
    assert a == b


def test_resumable_sweep_after_a_stop(spark, sf001, tmp_path):
    state = str(tmp_path / "curve")
    first = clustering.elbow_curve_lloyd_resumable(spark, sf001, 2, 7, state_dir=state, stop_after=3)
    assert sorted(r["k"] for r in first.collect()) == [2, 3, 4]
    full = clustering.elbow_curve_lloyd_resumable(spark, sf001, 2, 7, state_dir=state).collect()
    again = clustering.elbow_curve_lloyd_resumable(spark, sf001, 2, 7, state_dir=state).collect()
    ks = [r["k"] for r in full]
    assert sorted(ks) == list(range(2, 8)) and len(ks) == len(set(ks))
    assert sorted(map(tuple, again)) == sorted(map(tuple, full))
    straight = {r["k"]: r["value"] for r in clustering.elbow_curve_lloyd(spark, sf001, 2, 7).collect()}
    assert {r["k"]: r["value"] for r in full} == straight


def test_sweep_goes_on_after_the_last_saved_pass(spark, sf001, tmp_path, monkeypatch):
    import kartta.operators.lloyd as lloyd

    real, calls = lloyd.assignment_stats, []

    def counted(*args, **kw):
        calls.append(1)
        if len(calls) == 11 and stopping:
            raise KeyboardInterrupt
        return real(*args, **kw)

    monkeypatch.setattr(lloyd, "assignment_stats", counted)
    state, stopping = str(tmp_path / "curve"), True
    with pytest.raises(KeyboardInterrupt):
        clustering.elbow_curve_lloyd_resumable(spark, sf001, 20, 22, state_dir=state)
    stopping, before = False, len(calls)
    got = {r["k"]: r["value"] for r in clustering.elbow_curve_lloyd_resumable(spark, sf001, 20, 22, state_dir=state).collect()}
    assert len(calls) - before <= 12  # passes 11 to 21 and the final costs
    assert got == {r["k"]: r["value"] for r in clustering.elbow_curve_lloyd(spark, sf001, 20, 22).collect()}


DAY_SQL = ("coalesce(list_position(['Maanantai','Tiistai','Keskiviikko','Torstai','Perjantai','Lauantai',"
           "'Sunnuntai'], vkpv), 0)")


@pytest.mark.parametrize("job,group,group_sql", [
    (clustering.lloyd_per_weekday, "day", DAY_SQL),
    (clustering.municipality_centres_lloyd, "municipality", "municipality"),
])
def test_per_group_lloyd_matches_brute_force(spark, data_root, job, group, group_sql):
    base = f"{data_root}/odd"
    rows = duck(base).execute(f"""
        SELECT record_id, received_at, CAST(x AS DOUBLE), CAST(y AS DOUBLE), {group_sql}
        FROM located_events WHERE x IS NOT NULL AND y IS NOT NULL""").fetchall()
    by_group: dict = {}
    for r in rows:
        by_group.setdefault(r[4], []).append(r)
    got: dict = {}
    for r in job(spark, base).collect():
        got.setdefault(r[group], []).append(r)
    assert set(got) == set(by_group)
    for g, members in by_group.items():
        pts = np.array([[r[2], r[3]] for r in members])
        order = sorted(range(len(members)), key=lambda i: (
            hashlib.md5(f"1:{members[i][0]}".encode()).hexdigest(), members[i][0], members[i][1]))
        ids, cen, counts, _ = _brute_force(pts, pts[order[:5]], 21)
        mine = sorted(got[g], key=lambda r: r["cluster"])
        assert [r["cluster"] for r in mine] == list(ids)
        assert [r["n"] for r in mine] == list(counts)
        for r, c in zip(mine, cen):
            assert (r["x"], r["y"]) == pytest.approx(tuple(c), rel=1e-12)


def test_summaries_of_neighbours_change_no_result(spark, sf01, monkeypatch):
    import kartta.operators.lloyd as lloyd

    with_tree = clustering.elbow_curve_lloyd(spark, sf01, 2, 12, passes=5).orderBy("k").collect()
    monkeypatch.setattr(lloyd, "RUNS", ())
    point_by_point = clustering.elbow_curve_lloyd(spark, sf01, 2, 12, passes=5).orderBy("k").collect()
    for a, b in zip(with_tree, point_by_point, strict=True):
        assert a.k == b.k and a.value == pytest.approx(b.value, rel=1e-12)


def test_one_place_with_most_points(spark):
    rows = [(0.0, 0.0)] * 40_000 + [(float(i % 200), float(i // 200)) for i in range(20_000)]
    model = Model(key=0, clusters=np.arange(3), centres=np.array([[0.0, 0.0], [150.0, 20.0], [20.0, 80.0]]))
    run_lloyd(spark.createDataFrame(rows, "x double, y double"), [model], ["x", "y"], 4)
    _, centres, counts, cost = _brute_force(np.array(rows), np.array([[0.0, 0.0], [150.0, 20.0], [20.0, 80.0]]), 4)
    assert np.allclose(model.centres, centres, rtol=1e-12) and model.cost == pytest.approx(cost, rel=1e-9)


def test_packed_partitions_grow_in_number_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(lloyd, "PART", 100)
    points = spark.range(5000).selectExpr("id * 1000.0D AS x", "id * 1.0D AS y")
    assert lloyd.pack(points, ["x", "y"]).rdd.getNumPartitions() == 50


def test_points_of_one_town_are_shared_by_all_tasks(spark):
    points = spark.range(16000).selectExpr("double(id % 100) x", "double(id % 77) y")
    packed = lloyd.pack(points, ["x", "y"]).selectExpr("spark_partition_id() part", "block").collect()
    held = {}
    for row in packed:
        _, (_, weights, _) = pickle.loads(row.block)
        held[row.part] = held.get(row.part, 0) + int(weights.sum())
    assert sum(held.values()) == 16000
    assert max(held.values()) < 2 * 16000 / spark.sparkContext.defaultParallelism
