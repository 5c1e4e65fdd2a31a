"""Double reports, hot tiles and unusual weeks against brute-force versions over the stored tables."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, timedelta

import pytest

from kartta.operators.within import pairs_within
from kartta.plans import event_patterns
from kartta.plans.movement import latest_records
from kartta.sources.tables import read_table


def _latest(spark, base):
    latest: dict = {}
    for e in read_table(spark, base, "located_events").collect():
        if e.record_id not in latest or e.received_at > latest[e.record_id].received_at:
            latest[e.record_id] = e
    return latest.values()


def _inside(e):
    return None not in (e.x, e.y) and -76_000 <= e.x < 884_000 and 6_570_000 <= e.y < 7_818_000


@pytest.mark.parametrize("folder,metres,minutes", [("odd", 1000, 60), ("sf0.01", 1000, 60), ("sf0.001", 30_000, 2880)])
def test_same_events(spark, data_root, folder, metres, minutes):
    base = f"{data_root}/{folder}"
    events = sorted((e for e in _latest(spark, base) if _inside(e) and e.event_time), key=lambda e: e.event_time)
    name = {e.record_id: e.record_id for e in events}

    def root(i):
        while name[i] != i:
            i = name[i]
        return i

    for i, a in enumerate(events):
        for b in events[i + 1:]:
            if b.event_time - a.event_time > timedelta(minutes=minutes):
                break
            if math.hypot(a.x - b.x, a.y - b.y) <= metres:
                low, high = sorted((root(a.record_id), root(b.record_id)))
                name[high] = low
    sizes = Counter(map(root, name))
    want = sorted((i, root(i), sizes[root(i)]) for i in name if sizes[root(i)] > 1)
    assert want and sorted(tuple(r) for r in event_patterns.same_event_records(spark, base, metres, minutes).collect()) == want


def test_latest_records_leave_out_unused_columns(spark, sf001):
    latest = latest_records(read_table(spark, sf001, "located_events"))
    plan = latest.select("record_id", "x")._jdf.queryExecution().optimizedPlan().toString()
    assert "place_text" not in plan.split("Relation")[0]


def test_forward_pairs_hold_every_pair_of_one_table(spark):
    rows = [(i, i * 37 % 100 - 50, i * 53 % 90 - 45, i * 29 % 80 - 40) for i in range(400)]
    points = spark.createDataFrame(rows, "a long, x int, y int, t long")
    got = [tuple(r) for r in pairs_within(points, points.withColumnRenamed("a", "b"), 10, 5, forward=True).select("a", "b").collect()]
    want = [(a, b) for a, x, y, t in rows for b, u, v, w in rows if math.hypot(x - u, y - v) <= 10 and 0 <= w - t <= 5]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_hot_tiles(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    tiles = Counter(((e.x + 76_000) // 3000, (e.y - 6_570_000) // 3000)
                    for e in read_table(spark, base, "located_events").collect() if _inside(e))
    count, mean = len(tiles), sum(tiles.values()) / len(tiles)
    deviation = math.sqrt(sum((n - mean) ** 2 for n in tiles.values()) / count)
    scored = []
    for (e, n), own in tiles.items():
        near = [tiles[e + i, n + j] for i in (-1, 0, 1) for j in (-1, 0, 1) if (e + i, n + j) in tiles]
        z = (sum(near) - len(near) * mean) / (deviation * math.sqrt((count * len(near) - len(near) ** 2) / (count - 1)))
        scored.append((math.erfc(z / math.sqrt(2)) / 2, own, sum(near), z))
    scored.sort()
    last = max((r for r, s in enumerate(scored, 1) if s[0] <= 0.05 * r / count), default=0)
    got = event_patterns.hotspot_significance(spark, base).collect()
    assert len({r.tile for r in got}) == len(got) == last > 0
    assert sorted((r.n, r.around) for r in got) == sorted(s[1:3] for s in scored[:last])
    assert sorted(r.z for r in got) == pytest.approx(sorted(s[3] for s in scored[:last]))


def _poisson(n, mean):
    """Probabilities of at most and at least n."""
    below = sum(math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(n)) if mean else float(n > 0)
    here = math.exp(n * math.log(mean) - mean - math.lgamma(n + 1)) if mean else float(n == 0)
    return below + here, 1 - below


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_unusual_weeks(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    weeks: dict = {}
    for e in _latest(spark, base):
        if e.event_time:
            day = e.event_time.date()
            weeks.setdefault(e.municipality, Counter())[(day - date(1969, 12, 29)).days // 7] += 1
    want = {}
    for place, n in weeks.items():
        for w in range(min(n), max(n) + 1):
            others = [n[v] for v in range(min(n), max(n) + 1) if abs(v - w) > 2 and (v - w + 2) % 52 <= 4]
            if others:
                expected = sum(others) / len(others)
                least, most = _poisson(n[w], expected)
                if min(least, most) < 0.001:
                    want[place, date(1969, 12, 29) + timedelta(weeks=w)] = (n[w], expected, "high" if most < 0.001 else "low")
    got = {(r.municipality, r.week_start): (r.n, r.expected, r.kind)
           for r in event_patterns.municipality_unusual_weeks(spark, base).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][::2] == want[k][::2] and got[k][1] == pytest.approx(want[k][1]) for k in want)
