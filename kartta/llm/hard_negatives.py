"""Mines hard negatives: for an anchor and each of its positives, the best rows of other labels that score nearly as high.

Every vector is cut into segments, and each segment's mean and deviation are stored with it. The product of two
segments' means, plus or minus the product of their deviations, bounds the segments' inner product, so the sums
bound the whole score. Rows are first bounded with one segment, those left with four and then sixteen, and only the
rest is scored exactly. Coarse segments follow from the stored fine ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kartta.llm.common import read, stage

ANCHORS = 8192  # anchors that tasks hold at once; more take further passes over the stored vectors
SEGMENTS = 16
LARGEST = float(1 << 26)  # longest scaled vector whose scores are exact in double precision
_SLICE = 256
_PACKED = "vec_id long, label long, vector binary, means binary, deviations binary"


def _summaries(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each segment's mean and deviation, both times the square root of the segment's width."""
    width = -(-x.shape[1] // SEGMENTS)
    parts = np.pad(x, ((0, 0), (0, width * SEGMENTS - x.shape[1]))).reshape(len(x), SEGMENTS, width)
    mean = parts.mean(2)
    return mean * np.sqrt(width), np.sqrt(((parts - mean[:, :, None]) ** 2).sum(2))


def _coarser(means: np.ndarray, deviations: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The same for fewer, wider segments: squares of both add up to a segment's sum of squares."""
    energy = (means**2 + deviations**2).reshape(len(means), segments, -1).sum(2)
    wide = means.reshape(len(means), segments, -1)
    mean = wide.sum(2) / np.sqrt(wide.shape[2])
    return mean, np.sqrt(np.maximum(energy - mean**2, 0))


def _pack(vectors: DataFrame, scale: float) -> DataFrame:
    """Usable rows with whole-number components and segment summaries, as packed doubles."""

    def run(batches):
        for batch in batches:
            kept = []
            for i, v in enumerate(batch.column(2).to_pylist()):
                if v and None not in v:
                    x = np.floor(scale * np.array(v, np.float64))
                    if np.linalg.norm(x) <= LARGEST:  # false for infinite and undefined components too
                        mean, deviation = _summaries(x[None])
                        kept.append((i, x.tobytes(), mean.tobytes(), deviation.tobytes()))
            at, *packed = zip(*kept) if kept else ((), (), (), ())
            at = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), *(pa.array(p, pa.binary()) for p in packed)],
                [f.split()[0] for f in _PACKED.split(", ")])

    usable = vectors.where("vec_id is not null and label is not null and embedding is not null")
    return usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").mapInArrow(run, _PACKED)


class _Vectors:
    """Vectors of one length with their ids, labels and summaries."""

    def __init__(self, ids, labels, x, means, deviations):
        self.ids, self.labels, self.x, self.means, self.deviations = ids, labels, x, means, deviations

    @staticmethod
    def by_length(ids, labels, vectors: list[bytes], means: list[bytes], deviations: list[bytes]) -> dict[int, _Vectors]:
        sizes = np.array([len(v) for v in vectors])
        matrix = lambda column, rows: np.frombuffer(b"".join(column[i] for i in rows), np.float64).reshape(len(rows), -1)
        return {int(n): _Vectors(ids[rows], labels[rows], *(matrix(c, rows) for c in (vectors, means, deviations)))
                for n in np.unique(sizes) for rows in [np.flatnonzero(sizes == n)]}

    def take(self, rows) -> _Vectors:
        return _Vectors(*(getattr(self, n)[rows] for n in ("ids", "labels", "x", "means", "deviations")))


def _scores(a: _Vectors, b: _Vectors, wanted: np.ndarray, low: np.ndarray, high: np.ndarray):
    """Scores of ``a`` with ``b``, -inf where not ``wanted`` or certainly outside an anchor's low..high."""
    rows, columns = np.arange(len(a.ids)), np.arange(len(b.ids))
    for segments in (1, 4, SEGMENTS):
        (ma, da), (mb, db) = (_coarser(v.means, v.deviations, segments) for v in (a.take(rows), b.take(columns)))
        middle, slack = ma @ mb.T, da @ db.T
        slack += 1e-9 * (np.abs(middle) + slack) + 1e-6  # rounding
        wanted = wanted & (middle + slack >= low[rows, None]) & (middle - slack <= high[rows, None])
        left, right = wanted.any(1), wanted.any(0)
        rows, columns, wanted = rows[left], columns[right], wanted[np.ix_(left, right)]
        if not len(rows):
            break
    return rows, columns, np.where(wanted, a.x[rows] @ b.x[columns].T, -np.inf)


def _first(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of each group's ``k`` highest scores, ties by smaller id."""
    order = np.lexsort((ids, -score, group))
    ranked = group[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]


def _best(rows: DataFrame, anchors: dict[int, _Vectors], windows: dict[int, tuple[np.ndarray, np.ndarray]],
          same_label: bool, k: int) -> DataFrame:
    """Every task's ``k`` best rows for each anchor and score window: anchor_id, part, vec_id, score."""

    def run(batches):
        kept: dict[int, list[np.ndarray]] = {}  # by vector length: anchor's place * windows + window, score, id
        for batch in batches:
            column = lambda i: batch.column(i).to_numpy(zero_copy_only=False)
            for size, b in _Vectors.by_length(*map(column, range(5))).items():
                if size not in anchors:
                    continue
                a, (low, high) = anchors[size], windows[size]
                parts = low.shape[1]
                old = kept.setdefault(size, [np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)])
                floor = np.full(low.size, -np.inf)  # a full window only takes rows that reach its last score
                full = np.bincount(old[0], minlength=low.size) == k
                lowest = np.full(low.size, np.inf)
                np.minimum.at(lowest, old[0], old[1])
                floor[full] = lowest[full]
                floor = np.maximum(floor.reshape(low.shape), low)
                new = [old]
                for start in range(0, len(a.ids), _SLICE):
                    some = a.take(slice(start, start + _SLICE))
                    at_least, at_most = floor[start:start + _SLICE], high[start:start + _SLICE]
                    wanted = ((some.labels[:, None] == b.labels) == same_label) & (some.ids[:, None] != b.ids)
                    left, right, score = _scores(some, b, wanted, at_least.min(1), at_most.max(1))
                    for part in range(parts):
                        fits = np.where((score >= at_least[left, part, None]) & (score <= at_most[left, part, None]),
                                        score, -np.inf)
                        if fits.shape[1] > k:
                            last = np.partition(fits, -k, axis=1)[:, -k, None]
                            i, j = np.nonzero((fits >= last) & (fits > -np.inf))
                        else:
                            i, j = np.nonzero(fits > -np.inf)
                        group, value, ids = (start + left[i]) * parts + part, fits[i, j], b.ids[right[j]]
                        best = _first(group, value, ids, k)
                        new.append([group[best], value[best], ids[best]])
                merged = [np.concatenate(c) for c in zip(*new)]
                best = _first(*merged, k)
                kept[size] = [c[best] for c in merged]
        for size, (group, score, ids) in kept.items():
            parts = windows[size][0].shape[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors[size].ids[group // parts]), pa.array((group % parts).astype(np.int32)),
                 pa.array(ids), pa.array(score.astype(np.int64))], ["anchor_id", "part", "vec_id", "score"])

    found = rows.mapInArrow(run, "anchor_id long, part int, vec_id long, score long")
    ranked = Window.partitionBy("anchor_id", "part").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, anchor: str, scale: float = 256.0, positives: int = 5, negatives: int = 5,
         least: int = 80) -> DataFrame:
    """The first ``negatives`` hard negatives of every anchor and positive.

    ``vectors`` has vec_id, label and embedding; ``anchor`` is a condition on vec_id that selects the anchors. A score
    is the inner product of two vectors whose components were multiplied by ``scale`` and rounded down; the
    higher comes first, ties by smaller vec_id. An anchor's positives are its first ``positives`` other rows of its
    label. Negatives have another label and a score from ``least`` percent of the positive's score up to that score.
    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Rows without an id, label or vector, with null, infinite or undefined components, or so large that scores
    would not be exact take no part. Vectors of different lengths do not meet. Repeated rows count as rows of their own,
    but never as partners of an anchor with their id; of anchors that share an id one is used.
    """
    spark = vectors.sparkSession
    packed = stage(_pack(vectors, scale), "vectors")
    chosen = stage(packed.where(anchor).groupBy("vec_id").agg(
        F.min(F.struct("label", "vector", "means", "deviations")).alias("v")).select("vec_id", "v.*"), "anchors")
    found, after = None, None
    while True:
        rest = chosen if after is None else chosen.where(F.col("vec_id") > after)
        block = rest.orderBy("vec_id").limit(ANCHORS).toPandas()
        if not len(block):
            break
        after = int(block.vec_id.iloc[-1])
        anchors = _Vectors.by_length(*(block[c].to_numpy() for c in block.columns))
        everything = {n: (np.full((len(a.ids), 1), -np.inf), np.full((len(a.ids), 1), np.inf)) for n, a in anchors.items()}
        near = stage(_best(packed, anchors, everything, True, positives), "positives")
        high = {n: np.full((len(a.ids), positives), -np.inf) for n, a in anchors.items()}
        place = {i: (n, at) for n, a in anchors.items() for at, i in enumerate(a.ids.tolist())}
        for row in near.toPandas().itertuples():  # at most ``positives`` for each anchor of the block
            n, at = place[row.anchor_id]
            high[n][at, row.rank - 1] = row.score
        lowest = lambda h: np.where(h > -np.inf, -(-np.where(h > -np.inf, h, 0).astype(np.int64) * least // 100), np.inf)
        windows = {n: (lowest(h), h) for n, h in high.items()}
        hard = _best(packed, anchors, windows, False, negatives)
        pairs = near.select("anchor_id", (F.col("rank") - 1).alias("part"), F.col("vec_id").alias("positive_id"),
                            F.col("score").alias("positive_score"))
        part = stage(pairs.join(hard, ["anchor_id", "part"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")), "negatives")
        found = part if found is None else found.unionAll(part)
    return found if found is not None else spark.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
