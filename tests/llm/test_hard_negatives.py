"""Hard negatives against a brute-force search over vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from kartta.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string, means string"  # some names clash


def _wanted(rows, is_anchor, k=5):
    usable = [(i, l, np.floor(256 * np.array(v, float)).astype(int)) for i, l, v in rows
              if None not in (i, l) and v and None not in v and all(map(math.isfinite, v))]
    found, seen = set(), set()
    for i, label, v in usable:
        if not is_anchor(i) or i in seen:
            continue
        seen.add(i)
        scored = sorted((-int(v @ w), j, m) for j, m, w in usable if len(w) == len(v) and j != i)
        for p, j, _ in [s for s in scored if s[2] == label][:k]:
            hard = [s for s in scored if s[2] != label and -80 * p <= -100 * s[0] <= -100 * p][:k]
            found |= {(i, j, rank, n, -p, -s) for rank, (s, n, _) in enumerate(hard, 1)}
    return found


@pytest.mark.parametrize("anchors_at_once", [8192, 7])
def test_hard_negatives(spark, monkeypatch, anchors_at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors_at_once)
    dice = np.random.default_rng(4)
    topics = dice.normal(size=(6, 20))
    rows = []
    for i in range(600):
        v = topics[i % 6] + dice.normal(size=20) * (0.1 if i % 3 else 1)
        rows.append((i, int(dice.integers(0, 4)), np.float32(v / np.linalg.norm(v)).tolist()))
    rows += [(i, i % 2, rows[0][2]) for i in range(600, 660)]  # equal vectors under two labels: ties
    rows += [(-10, 1, rows[5][2]), (700, None, rows[0][2]), (710, 1, None), (720, 1, []), (730, 1, [None] * 20),
             (740, 1, [math.nan] * 20), (750, 1, [math.inf] * 20), (760, 1, [0.0] * 20), (None, 1, rows[0][2]),
             (770, 1, [0.5, 0.5]), (771, 1, [0.5, 0.5]), (772, 2, [0.5, 0.45]), (780, 9, rows[3][2])]
    vectors = spark.createDataFrame([(*r, "a", "b") for r in rows], SCHEMA).repartition(5)
    got = [tuple(r) for r in hard_negatives.mine(vectors, "vec_id % 10 = 0").collect()]
    assert len(got) == len(set(got))
    assert set(got) == _wanted(rows, lambda i: i % 10 == 0)
    assert hard_negatives.mine(vectors.limit(0), "vec_id % 10 = 0").count() == 0


def test_bounds_hold_every_score():
    dice = np.random.default_rng(5)
    for size in (1, 16, 20, 64):
        x = np.floor(dice.normal(size=(50, size)) * 300)
        means, deviations = hard_negatives._summaries(x)
        for segments in (1, 4, 16):
            m, d = hard_negatives._coarser(means, deviations, segments)
            assert (np.abs(m @ m.T - x @ x.T) <= d @ d.T + 1e-3).all()


def test_repeated_rows_count_on_their_own(spark):
    rows = [(0, 1, [1.0, 0.0])] * 2 + [(1, 1, [1.0, 0.0])] * 2 + [(2, 2, [0.9, 0.0])] * 2
    vectors = spark.createDataFrame([(*r, "a", "b") for r in rows], SCHEMA)
    got = sorted(tuple(r) for r in hard_negatives.mine(vectors, "vec_id = 0").collect())
    assert got == [(0, 1, 1, 2, 65536, 58880)] * 2 + [(0, 1, 2, 2, 65536, 58880)] * 2
