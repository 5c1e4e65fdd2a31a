"""Lloyd's k-means over a distributed point table.

Points are first packed into blocks of neighbours, once for all passes. One pass is one Spark job: every task
puts a tree of summaries (count, sums, spread and extent of ever smaller runs of neighbouring points) over each of its
blocks. A run whose points all have the same nearest centre is assigned whole from its summary; only runs on the
border between clusters are opened, down to single points. A task emits, once at the end of its
partition, only per-cluster partial sums ``(model, cluster, n, sums, squared distance)``; Spark merges those rows in a
small aggregation and the driver receives one row per centre, so what reaches it is bounded by the number of
centres, not by the data.

Several independent models advance in the same pass: all k of an elbow sweep,
one model per weekday or per municipality, or one per stored seed set. A
model may be restricted to the points of one group (an integer group id
column), and may use only the first ``dims`` features. A group's points are spread over tasks like all others, so a
group holding a third of the rows costs no more per task than any other.

Sums are kept as whole numbers of 2^-20 units: within a block they are exact in double precision, beyond it they
are integers. So the centres do not depend on partitioning or order: reruns agree to the last bit, and "the centres
stopped changing" is an exact test.

Semantics: a point joins its nearest centre by squared Euclidean distance, the
lowest cluster winning a tie; a centre with members moves to their mean; a
centre without members is dropped for good; cluster ids never change.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal
from fractions import Fraction

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COST_TYPE = "decimal(38,4)"
UNIT = 1 << 20  # features count in 1/UNIT steps
BLOCK = 1 << 14  # points of a block, few enough for exact sums in double precision
PART = 1 << 20  # points of a packed partition, which a task's Python may hold whole
RUNS = (2048, 256, 32, 4)  # points summed up by one node, level by level


@dataclass
class Model:
    """State of one k-means model: ascending cluster ids and a k x dims centre matrix."""

    key: int
    clusters: np.ndarray
    centres: np.ndarray
    group: int | None = None
    counts: np.ndarray | None = None
    means: np.ndarray | None = None
    cost: float | None = None
    passes: int = 0
    done: bool = field(default=False)

    @property
    def dims(self) -> int:
        return int(self.centres.shape[1])


def _block_fn(n_features: int, has_group: bool, has_weight: bool = False):
    """Builds the function that cuts Arrow batches of points into blocks.

    Each block is its group and its tree: different points, neighbours near each other, how often each occurs, and
    summaries of runs of points. A last column may say how many points a row stands for. Like the pass itself it is a closure over plain values that imports what it needs, so Python workers can run
    it without importing this package.
    """
    size, unit, runs = BLOCK, UNIT, RUNS

    def blocks(batches):
        import numpy as np

        def spread_bits(v):
            for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                                (2, 0x3333333333333333), (1, 0x5555555555555555)):
                v = (v | v << np.uint64(shift)) & np.uint64(mask)
            return v

        def tree(points, weights):
            """The points and the levels above them: count, sums, mean, squared deviations, middle and extent of runs."""
            levels = []
            used = [r for r in runs if r <= len(points)]
            if used:
                more = -len(points) % used[0]
                points = np.concatenate([points, np.repeat(points[-1:], more, axis=0)])
                weights = np.concatenate([weights, np.zeros(more, weights.dtype)])
            for r in used:
                parts, w = points.reshape(-1, r, n_features), weights.reshape(-1, r)
                n = w.sum(axis=1)
                sums = (parts * w[:, :, None]).sum(axis=1)
                mean = sums / np.maximum(n, 1)[:, None]
                off = (((parts - mean[:, None]) ** 2) * w[:, :, None]).sum(axis=1)
                low, high = parts.min(axis=1), parts.max(axis=1)
                levels.append((n, sums, mean, off, (low + high) / 2, (high - low) / 2))
            return points, weights, levels

        def cut(rows):
            # Points near each other in the first two features get near places on a Z-shaped curve.
            at = [np.clip(rows[:, j] + 2**31, 0, 2**32 - 1).astype(np.uint64) for j in range(min(2, n_features))]
            curve = sum(spread_bits(v) << np.uint64(j) for j, v in enumerate(at))
            keys = rows[:, :n_features + has_group]
            order = np.lexsort((*keys[:, :2].T, curve, *keys[:, 2:].T))
            counts = rows[order, -1].astype(np.int64) if has_weight else np.ones(len(rows), np.int64)
            rows = keys[order]
            first = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]).any(axis=1)]))
            weights = np.add.reduceat(counts, first)
            groups = rows[first, -1] if has_group else np.zeros(len(first))
            edges = np.flatnonzero(np.diff(groups)) + 1
            for a, b in zip([0, *edges], [*edges, len(first)]):
                yield int(groups[a]), tree(rows[first[a:b], :n_features], weights[a:b])

        held, count = [], 0
        for batch in batches:
            rows = np.column_stack([np.asarray(batch.column(j).to_numpy(zero_copy_only=False), dtype=np.float64)
                                    for j in range(n_features + has_group + has_weight)])
            held.append(np.round(rows * unit) / unit)
            count += len(rows)
            if count >= size:
                rows = np.concatenate(held)
                for start in range(0, count - size + 1, size):
                    yield from cut(rows[start:start + size])
                held = [rows[count - count % size:]]
                count %= size
        if count:
            yield from cut(np.concatenate(held))

    return blocks


def _assign_fn(models: list[Model], n_features: int, read):
    """Builds the per-partition function of one pass; ``read`` gives the blocks of a partition's batches.

    A run of points lies whole in a centre's cell if, for every other centre, the centre of the run's extent is farther
    from the border between both than the extent reaches. By the same rule a block first leaves out the centres that are
    nearest to none of its points, so its work follows the few clusters it touches and not all of them. Single points
    take the ``argmin`` of their squared distances, summed in feature order, which keeps the first, i.e. lowest, cluster
    on ties.
    """
    models = [(int(m.key), m.group, np.asarray(m.clusters, np.int32), np.ascontiguousarray(m.centres, np.float64))
              for m in models if m.centres.shape[0] > 0]
    unit = UNIT

    def assign(batches):
        from decimal import Decimal

        import numpy as np
        import pyarrow as pa

        def distances(points, centres):
            d = np.subtract.outer(points[:, 0], centres[:, 0])
            d *= d
            for j in range(1, centres.shape[1]):
                t = np.subtract.outer(points[:, j], centres[:, j])
                t *= t
                d += t
            return d

        def beaten(d, near, extent, apart):
            """For each run, the centres that are farther from all of its points than its ``near`` one."""
            best = d[np.arange(len(d)), near]
            reach = 2 * np.sqrt((extent ** 2).sum(axis=1))
            return d - best[:, None] > reach[:, None] * apart[near] + 1e-9 * d

        apart = [np.sqrt(distances(c, c)) for _, _, _, c in models]
        totals = [None] * len(models)
        for group, (points, weights, levels) in read(batches):
            none = np.zeros_like(points)
            levels = [*levels, (weights, points * weights[:, None], points, none, points, none)]
            low, high = (levels[0][4] - levels[0][5]).min(axis=0), (levels[0][4] + levels[0][5]).max(axis=0)
            for i, (_, only, _, centres) in enumerate(models):
                if only is not None and only != group:
                    continue
                dims = centres.shape[1]
                d = distances((low + high)[None, :dims] / 2, centres)
                kept = np.flatnonzero(~beaten(d, d.argmin(axis=1), (high - low)[None, :dims] / 2, apart[i])[0])
                centres, between, k = centres[kept], apart[i][np.ix_(kept, kept)], len(kept)
                found = np.zeros((n_features + 2, k))
                open_runs = np.arange(len(levels[0][0]))
                for depth, (n, sums, mean, off, middle, extent) in enumerate(levels):
                    d = distances(middle[open_runs], centres)
                    near = d.argmin(axis=1)
                    if depth < len(levels) - 1:
                        inside = beaten(d, near, extent[open_runs, :dims], between)
                        inside[np.arange(len(open_runs)), near] = True
                        whole = inside.all(axis=1)
                        again, open_runs, near = open_runs[~whole], open_runs[whole], near[whole]
                    w = n[open_runs]
                    found[0] += np.bincount(near, weights=w, minlength=k)
                    gap = ((mean[open_runs, :dims] - centres[near]) ** 2).sum(axis=1)
                    found[1] += np.bincount(near, weights=off[open_runs, :dims].sum(axis=1) + w * gap, minlength=k)
                    for j in range(n_features):
                        found[2 + j] += np.bincount(near, weights=sums[open_runs, j], minlength=k)
                    if depth == len(levels) - 1 or not len(again):
                        break
                    ratio = len(levels[depth + 1][0]) // len(n)
                    open_runs = (again[:, None] * ratio + np.arange(ratio)).ravel()
                if totals[i] is None:
                    every = len(apart[i])
                    totals[i] = [np.zeros(every, np.int64), np.zeros(every), np.zeros((n_features, every), object)]
                totals[i][0][kept] += found[0].astype(np.int64)
                totals[i][1][kept] += found[1]
                some = np.flatnonzero(found[0])
                for j in range(n_features):
                    totals[i][2][j, kept[some]] += [int(v) for v in found[2 + j, some] * unit]
        out = [[] for _ in range(n_features + 4)]
        for (key, _, clusters, _), total in zip(models, totals):
            if total is not None:
                present = np.flatnonzero(total[0])
                for column, values in zip(out, [np.full(len(present), key), clusters[present], total[0][present],
                                                total[1][present], *total[2][:, present]]):
                    column.extend(values.tolist())
        if out[0]:
            types = [pa.int64(), pa.int32(), pa.int64(), pa.float64()] + [pa.decimal128(38, 0)] * n_features
            out[4:] = [[Decimal(v) for v in column] for column in out[4:]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)],
                                             ["model", "cluster", "n", "sq"] + [f"s{j}" for j in range(n_features)])

    return assign


def pack(points: DataFrame, features: list[str], group: str | None = None) -> DataFrame:
    """``points`` as packed blocks of neighbours, one in each row, for many passes.

    Partitions are ranges of the points in the order of the other features, map cells of 64 km and then of 8 km, so they
    hold about equally many points, and a block's lie close together. There are as many partitions as before, at least
    one for each task the cluster runs at once and one for every ``PART`` points.
    """
    spark, nf = points.sparkSession, len(features)
    cols = [F.col(c).cast("double").alias(c) for c in features] + ([F.col(group)] if group else [])
    rows = points.select(*cols)
    parts = max(spark.sparkContext.defaultParallelism, rows.rdd.getNumPartitions(), -(-rows.count() // PART))
    others = [F.col(c) for c in features[2:]] + ([F.col(group)] if group else [])
    order = [*others, *(F.floor(F.col(c) / size) for size in (65536, 8192) for c in features[:2]), *features[:2]]
    # Numbered, so that the points of one busy place can be cut into several ranges.
    dealt = rows.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(parts, *order, "_row").drop("_row")
    read = _block_fn(nf, group is not None)

    def run(batches):
        import pickle

        import pyarrow as pa

        for block in read(batches):
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(block, protocol=5)], pa.binary())], ["block"])

    return dealt.sortWithinPartitions(*order).mapInArrow(run, "block binary")


def _unpack_fn():
    """Builds the function that reads the blocks that ``pack`` wrote."""

    def blocks(batches):
        import pickle

        for batch in batches:
            for block in batch.column(0):
                yield pickle.loads(block.as_py())

    return blocks


def spread(df: DataFrame) -> DataFrame:
    """``df`` over at least as many partitions as the cluster runs tasks at once.

    Iterative jobs pass over the same points many times with CPU-heavy work per
    row; a small input read as one or two file splits would otherwise keep most
    cores idle. The round-robin exchange is deterministic (rows are sorted
    locally first), so reruns see the same partitions.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def assignment_stats(points: DataFrame, models: list[Model], features: list[str],
                     group: str | None = None, packed: bool = False, weight: str | None = None) -> dict[int, list]:
    """One assignment pass for all ``models``: per model, rows of
    (cluster, n, feature sums, sum of squared distances) for clusters with members.

    ``points`` are rows, which stand for ``weight`` points each if that column is named, or, if ``packed``, what
    ``pack`` made of them. Every task emits at most one row per model
    and cluster; Spark adds them exactly, and only the merged rows come back.
    """
    nf = len(features)
    if packed:
        read = _unpack_fn()
    else:
        read = _block_fn(nf, group is not None, weight is not None)
        points = points.select(*[F.col(c).cast("double") for c in features], *[c for c in (group, weight) if c])
    sums = [f"s{j}" for j in range(nf)]
    schema = "model BIGINT, cluster INT, n BIGINT, sq DOUBLE, " + ", ".join(f"{s} DECIMAL(38,0)" for s in sums)
    rows = points.mapInArrow(_assign_fn(models, nf, read), schema).groupBy("model", "cluster").agg(
        F.sum("n").alias("n"), *[F.sum(s).alias(s) for s in sums], F.sum(F.col("sq").cast(COST_TYPE)).alias("sq")).collect()
    out: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: r.cluster):
        out.setdefault(r.model, []).append((r.cluster, r.n, [Fraction(int(r[s]), UNIT) for s in sums], r.sq))
    return out


def _apply(model: Model, rows: list, nf: int) -> bool:
    """Moves the model's centres to its members' means; True when nothing changed."""
    model.cost = float(sum((r[3] for r in rows), Decimal(0)))
    clusters = np.array([r[0] for r in rows], dtype=np.int64)
    counts = np.array([r[1] for r in rows], dtype=np.int64)
    means = np.array([[float(r[2][j] / r[1]) for j in range(nf)] for r in rows], dtype=np.float64)
    new_centres = means[:, : model.dims]
    stable = np.array_equal(clusters, model.clusters) and np.array_equal(new_centres, model.centres)
    model.counts = counts
    model.means = means
    if not stable:
        model.clusters = clusters
        model.centres = new_centres
    return stable


def run_lloyd(points: DataFrame, models: list[Model], features: list[str], passes: int = 21,
              group: str | None = None, stop_when_stable: bool = True,
              final_cost: bool = True, on_done=None, first_pass: int = 1, on_pass=None) -> list[Model]:
    """Runs up to ``passes`` Lloyd passes for every model and returns them.

    A model whose centres come back unchanged is finished: further passes
    could not move it, so stopping changes no result. After the loop each
    model holds its final centres, ``counts`` (members in the last pass),
    ``passes`` (passes run) and, with ``final_cost``, ``cost`` = the sum of
    squared distances to the final centres. ``on_done``, when given, is
    called with the models that finished in each pass, as soon as they are
    final, and ``on_pass`` with the pass and the models still moving after it,
    from which a later run can go on at ``first_pass``. The packed points are
    persisted for the duration of the loop and released afterwards.
    """
    nf = len(features)
    cached = pack(points, features, group).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        active = [m for m in models if m.clusters.shape[0] > 0]
        for p in range(first_pass, passes + 1):
            if not active:
                break
            stats = assignment_stats(cached, active, features, packed=True)
            still = []
            for m in active:
                m.passes = p
                rows = stats.get(m.key, [])
                if not rows:
                    m.clusters = m.clusters[:0]
                    m.centres = m.centres[:0]
                    m.counts = np.zeros(0, dtype=np.int64)
                    m.cost = 0.0
                    m.done = True
                    continue
                if _apply(m, rows, nf) and stop_when_stable:
                    m.done = True
                else:
                    still.append(m)
            finished = [m for m in active if m.done]
            active = still
            if on_done and finished:
                on_done(finished)
            if on_pass and active:
                on_pass(p, active)
        if final_cost and active:
            stats = assignment_stats(cached, active, features, packed=True)
            for m in active:
                m.cost = float(sum((r[3] for r in stats.get(m.key, [])), Decimal(0)))
        for m in active:
            m.done = True
        if on_done and active:
            on_done(active)
    finally:
        cached.unpersist()
    return models


def score_models(points: DataFrame, models: list[Model], features: list[str], group: str | None = None,
                 weight: str | None = None) -> dict[int, tuple[float, int]]:
    """Cost (sum of squared distances to the nearest centre) and point count per model, in one pass."""
    stats = assignment_stats(spread(points), models, features, group, weight=weight)
    return {
        m.key: (float(sum((r[3] for r in stats.get(m.key, [])), Decimal(0))),
                int(sum(r[1] for r in stats.get(m.key, []))))
        for m in models
    }
