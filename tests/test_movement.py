"""Trips, stays and witnesses against row-by-row replays."""

from __future__ import annotations

import math
from datetime import timedelta

import pytest

from kartta.operators.within import pairs_within
from kartta.plans import movement
from kartta.sources.tables import read_table


def _replay(reports):
    """Trips and stays of one device's reports, walked through one by one."""
    steps, found = [], []
    for a, b in zip(reports, reports[1:]):
        if b.reported_at - a.reported_at <= timedelta(hours=24):
            steps.append((a, b, math.hypot(b.x - a.x, b.y - a.y)))
        else:
            steps.append(None)
    i, kinds = 0, [None] * len(steps)
    while i < len(steps):
        j = i
        while j < len(steps) and steps[j] and steps[j][2] <= 1000:
            j += 1
        if j > i and steps[j - 1][1].reported_at - steps[i][0].reported_at >= timedelta(minutes=30):
            kinds[i:j] = [("stay", i)] * (j - i)
        i = max(j, i + 1)
    chain = None
    for i, step in enumerate(steps):
        if step and kinds[i] is None:
            chain = chain if i and kinds[i - 1] == chain and chain else ("trip", i)
            kinds[i] = chain
        else:
            chain = None
    for kind in dict.fromkeys(k for k in kinds if k):
        own = [s for s, k in zip(steps, kinds) if k == kind]
        found.append((kind[0], own[0][0].reported_at, own[-1][1].reported_at, len(own), sum(s[2] for s in own)))
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_trips_and_stays_equal_a_replay(spark, data_root, folder):
    reports = movement.located_reports(read_table(spark, f"{data_root}/{folder}", "gps_reports"))
    devices: dict = {}
    for r in sorted(reports.collect(), key=lambda r: (r.reported_at, r.report_id)):
        devices.setdefault(r.device, []).append(r)
    want = sorted((d, *row) for d, rows in devices.items() for row in _replay(rows))
    got = sorted(tuple(r) for r in movement.device_trips_and_stays(spark, f"{data_root}/{folder}").collect())
    assert [r[:5] for r in got] == [r[:5] for r in want]
    assert all(a[5] == pytest.approx(b[5], abs=1e-3) for a, b in zip(got, want))


def test_a_day_of_small_steps_is_one_stay(spark):
    # Made-up reports: 100 m every 20 minutes, then a jump, then a silence of two days.
    times = [20 * i for i in range(100)] + [2010, 2020, 2020 + 2 * 1440, 2030 + 2 * 1440]
    places = [100.0 * i for i in range(100)] + [20_000.0, 30_000.0, 30_000.0, 30_000.0]
    rows = spark.createDataFrame([(i, "a", m, p) for i, (m, p) in enumerate(zip(times, places))],
                                 "report_id long, device string, m int, x double")
    reports = rows.selectExpr("report_id", "device", "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, 0, m) as reported_at",
                              "x", "0D as y", "m * 60000000L as t")
    got = sorted((r.kind, r.steps, round(r.distance)) for r in movement.trips_and_stays(reports).collect())
    assert got == [("stay", 99, 9900), ("trip", 1, 0), ("trip", 2, 20_100)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_witnesses_equal_brute_force(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    latest: dict = {}
    for e in read_table(spark, base, "located_events").collect():
        if e.record_id not in latest or e.received_at > latest[e.record_id].received_at:
            latest[e.record_id] = e
    by_hour: dict = {}
    for e in latest.values():
        if None not in (e.x, e.y, e.event_time):
            by_hour.setdefault(e.event_time.replace(minute=0, second=0, microsecond=0), []).append(e)
    want = {}
    for r in movement.located_reports(read_table(spark, base, "gps_reports")).collect():
        hour = r.reported_at.replace(minute=0, second=0, microsecond=0)
        for e in (e for h in (-1, 0, 1) for e in by_hour.get(hour + timedelta(hours=h), [])):
            apart, late = math.hypot(e.x - r.x, e.y - r.y), (r.reported_at - e.event_time).total_seconds()
            if apart <= 5000 and abs(late) <= 3600:
                want[e.record_id, r.report_id] = (r.device, apart, late)
    got = movement.gps_event_witnesses(spark, base).collect()
    assert len(got) == len(want) and {(r.record_id, r.report_id) for r in got} == set(want)
    for r in got:
        device, apart, late = want[r.record_id, r.report_id]
        assert r.device == device and r.distance == pytest.approx(apart, abs=1e-3) and r.seconds == pytest.approx(late)


def test_limits_are_included(spark):
    left = spark.createDataFrame([(1, 0.0, 0.0, 0), (2, -5.0, 0.0, 0), (3, None, 0.0, 0)], "a long, x double, y double, t long")
    right = spark.createDataFrame([(1, 3.0, 4.0, 7), (2, 3.0, 4.1, 0), (3, 0.0, 0.0, -7), (4, 0.0, 0.0, 8)], "b long, x double, y double, t long")
    got = {(r.a, r.b, r.later) for r in pairs_within(left, right, 5.0, 7).collect()}
    assert got == {(1, 1, 7), (1, 3, -7), (2, 3, -7)}
