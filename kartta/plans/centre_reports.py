"""Finished reports about cluster centres: from raw files to a map, how many centres to use, how well they separate."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartta.functions.projection import grid_to_lonlat
from kartta.functions.weekday import cyclic_decode, with_weekday_features
from kartta.operators.centres import load_centre_set, run_ids
from kartta.operators.lloyd import Model, assignment_stats, run_lloyd, spread
from kartta.operators.points import FEATURES_4D, clean_features
from kartta.operators.sampling import models_from_seeds, seed_sample
from kartta.plans.files import point_file_scan
from kartta.session import job_dir
from kartta.sources.sinks import write_csv
from kartta.sources.tables import read_table


def _centre_rows(spark: SparkSession, model: Model) -> DataFrame:
    """A fitted model's centres: cluster, n (members in the last pass), x, y and the decoded day."""
    rows = [(int(c), int(n), *map(float, v)) for c, n, v in zip(model.clusters, model.counts, model.centres)] if len(
        model.clusters) else []
    frame = spark.createDataFrame(rows, "cluster int, n bigint, x double, y double, sin double, cos double")
    return frame.select("cluster", "n", "x", "y", cyclic_decode("sin", "cos").alias("day"))


def raw_files_centre_map(spark: SparkSession, base_dir: str, k: int = 30, seed: int = 1, passes: int = 21,
                         out_dir: str | None = None) -> DataFrame:
    """From delivered raw point files to a map of where, and on which weekday, their events concentrate.

    Reads the files as ``point_file_scan`` does (rejected files and bad lines
    are written next to the reports), fits Lloyd's k-means on position and
    weekday to the good lines with both coordinates, and gives each centre's
    WGS84 position with its weekday as label. The seeds are the first ``k``
    points in a hash order of file name and line number, so the order in which
    files and lines are stored doesn't matter. Writes the centres as X,Y,Day
    and the map as LONGITUDE,LATITUDE,LABEL.
    """
    root = out_dir or f"{job_dir(spark, 'raw_files_centre_map', base_dir)}/{uuid.uuid4().hex}"
    good = point_file_scan(spark, base_dir, f"{root}/scan").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    pts = with_weekday_features(good)
    order = F.md5(F.concat_ws(":", F.lit(str(seed)), "file_name", F.col("line_no").cast("string")))
    seeds = pts.orderBy(order, "file_name", "line_no").limit(k).select(*FEATURES_4D).collect()
    model = models_from_seeds([r.asDict() | {"rank": i} for i, r in enumerate(seeds, 1)], list(FEATURES_4D))
    run_lloyd(pts, [model], list(FEATURES_4D), passes, final_cost=False)
    centres = _centre_rows(spark, model)
    write_csv(centres.select("x", "y", "day"), f"{root}/centres", ["X", "Y", "Day"], single_file=True)
    report = grid_to_lonlat(centres).select("cluster", "longitude", "latitude", F.col("day").cast("string").alias("label"))
    write_csv(report.drop("cluster"), f"{root}/map", ["LONGITUDE", "LATITUDE", "LABEL"], single_file=True)
    return report


def elbow_chosen_centres(spark: SparkSession, base_dir: str, k_min: int = 2, k_max: int = 60, seed: int = 1,
                         passes: int = 21, out_dir: str | None = None) -> DataFrame:
    """Chooses the number of clusters from the Lloyd cost curve and reports the centres of that fit.

    The chosen k lies furthest below the straight line between the curve's
    ends (the lowest k on a tie): more centres than that save little. All fits
    advance in the same passes, and the chosen one is not fitted again. Writes
    the curve as k,value and the centres as X,Y,Day.
    """
    pts, feats = clean_features(read_table(spark, base_dir, "located_events")), list(FEATURES_4D)
    seeds = seed_sample(pts, k_max, seed).collect()
    models = [models_from_seeds([r for r in seeds if r["rank"] <= k], feats, key=k) for k in range(k_min, k_max + 1)]
    run_lloyd(pts, models, feats, passes)
    curve = [(m.key, m.cost or 0.0) for m in models]
    (first, top), (last, bottom) = curve[0], curve[-1]
    gain = [float(np.interp(k, [first, last], [top, bottom])) - cost for k, cost in curve]
    chosen = models[int(np.argmax(gain))]
    root = out_dir or job_dir(spark, "elbow_chosen_centres", base_dir)
    write_csv(spark.createDataFrame(curve, "k int, value double"), f"{root}/curve", single_file=True)
    report = _centre_rows(spark, chosen).select(F.lit(chosen.key).cast("int").alias("k"), "*")
    write_csv(report.select("x", "y", "day"), f"{root}/centres", ["X", "Y", "Day"], single_file=True)
    return report


def _silhouettes(runs: list[tuple]):
    """Sums the silhouettes of a partition's points in every run.

    A run is (id, centres, members, means, spreads), the last three for each
    centre: its number of points, their mean, and their mean squared distance
    to it. The mean squared distance from any point to a cluster's points is
    its squared distance to their mean plus their spread, so no two points are compared.
    """

    def square(points, centres):
        return sum((points[:, j:j + 1] - centres[:, j]) ** 2 for j in range(centres.shape[1]))

    def run(batches):
        totals = np.zeros(len(runs))
        for batch in batches:
            points = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            row = np.arange(len(points))
            for i, (_, centres, members, means, spreads) in enumerate(runs):
                own = square(points, centres).argmin(axis=1)
                apart = square(points, means) + spreads
                n = members[own]
                a = apart[row, own] * n / np.maximum(n - 1, 1)
                apart[:, members == 0] = np.inf
                apart[row, own] = np.inf
                b = apart.min(axis=1)
                most = np.maximum(a, b)
                totals[i] += np.where((n > 1) & (most > 0), (b - a) / np.where(most > 0, most, 1), 0).sum()
        yield pa.RecordBatch.from_pydict({"run_id": [r[0] for r in runs], "total": totals})

    return run


def centre_set_silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well separated the clusters of every stored centre set are: run_id, k, clusters, silhouette.

    The silhouette is the mean over all clean points, by squared distances, and
    null when fewer than two clusters have points. One pass finds every
    cluster's mean and spread, a second one scores the points; both serve all sets.
    """
    sets = read_table(spark, base_dir, "centre_sets")
    ks = dict(sets.select("run_id", "k").distinct().collect())
    models = []
    for run_id in run_ids(sets):
        stored = load_centre_set(sets, run_id)
        models.append(Model(key=run_id, clusters=stored.clusters, centres=stored.centres))
    pts = clean_features(read_table(spark, base_dir, "located_events")).select(*FEATURES_4D)
    stats = assignment_stats(spread(pts), models, list(FEATURES_4D))
    runs, points = [], 0
    for m in models:
        members, means, spreads = np.zeros(len(m.clusters)), m.centres.copy(), np.zeros(len(m.clusters))
        for cluster, n, sums, sq in stats.get(m.key, []):
            at = int(np.searchsorted(m.clusters, cluster))
            members[at], means[at] = n, [float(s / n) for s in sums[:m.dims]]
            spreads[at] = max(0.0, float(sq / n) - ((means[at] - m.centres[at]) ** 2).sum())
        points = int(members.sum())
        if (members > 0).sum() > 1:
            runs.append((m.key, m.centres, members, means, spreads))
    totals = spread(pts).mapInArrow(_silhouettes(runs), "run_id bigint, total double") if runs else None
    mean = {r.run_id: r.total / points for r in totals.groupBy("run_id").agg(F.sum("total").alias("total")).collect()} if runs else {}
    rows = [(int(m.key), int(ks[m.key]), len(stats.get(m.key, [])), mean.get(m.key)) for m in models]
    return spark.createDataFrame(rows, "run_id bigint, k int, clusters bigint, silhouette double")
