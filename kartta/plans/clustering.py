"""Clustering jobs over the located events: where, and on which weekday, events concentrate.

Every job reads the stored tables from ``base_dir`` and returns a DataFrame.
Jobs whose results are reports (centre lists, cost curves) also write them
as CSV with their report headers (X,Y,Day; k,value) under the session's
shared work folder, or under ``out_dir`` when one is given.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartta.functions.projection import lonlat_to_grid
from kartta.functions.weekday import cyclic_decode
from kartta.operators.centres import latest_run, load_centre_set, run_ids
from kartta.operators.library_kmeans import elbow, fit_kmeans, model_centres
from kartta.operators.lloyd import Model, assignment_stats, run_lloyd
from kartta.operators.points import FEATURES_2D, FEATURES_4D, clean_features
from kartta.operators.sampling import models_from_seeds, seed_sample, seed_sample_per_group
from kartta.plans.sql_text import SQ_DIST_SQL, clean_points_cte, cos_sql, default_run_centres_cte, sin_sql
from kartta.session import job_dir
from kartta.sources.inputs import fingerprint
from kartta.sources.sinks import write_csv
from kartta.sources.tables import read_table
from kartta.sources.versioned import VersionedTable, is_missing

LLOYD_PASSES = 21


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "located_events")


def _out(spark: SparkSession, job: str, base_dir: str, out_dir: str | None) -> str:
    return out_dir or job_dir(spark, job, base_dir) + "/report"


def _centres_frame(spark: SparkSession, centres: np.ndarray, names: list[str]) -> DataFrame:
    rows = [tuple(float(v) for v in c) for c in centres]
    return spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names))


def _library_centres(pts: DataFrame, features: list[str], k: int, seed: int) -> np.ndarray:
    """Centres of one library fit; none for a table without clean points."""
    if pts.isEmpty():
        return np.zeros((0, len(features)))
    return model_centres(fit_kmeans(pts, features, k, seed))


def spatial_centres_library(spark: SparkSession, base_dir: str, k: int = 18, seed: int = 1,
                            out_dir: str | None = None) -> DataFrame:
    """Library k-means on grid position: one row per centre (x, y); writes the X,Y report."""
    pts = clean_features(_events(spark, base_dir))
    report = _centres_frame(spark, _library_centres(pts, list(FEATURES_2D), k, seed), ["x", "y"])
    write_csv(report, _out(spark, "spatial_centres_library", base_dir, out_dir), ["X", "Y"], single_file=True)
    return report


def weekday_centres_library(spark: SparkSession, base_dir: str, k: int = 18, seed: int = 1,
                            out_dir: str | None = None) -> DataFrame:
    """Library k-means on position and weekday circle: x, y and the decoded day of every centre."""
    pts = clean_features(_events(spark, base_dir))
    frame = _centres_frame(spark, _library_centres(pts, list(FEATURES_4D), k, seed), ["x", "y", "sin", "cos"])
    report = frame.select("x", "y", cyclic_decode("sin", "cos").alias("day"))
    write_csv(report, _out(spark, "weekday_centres_library", base_dir, out_dir), ["X", "Y", "Day"],
              single_file=True)
    return report


def _elbow_frame(spark: SparkSession, curve: list[tuple[int, float]]) -> DataFrame:
    return spark.createDataFrame([(int(k), float(v)) for k, v in curve], "k int, value double")


def elbow_curve_library(spark: SparkSession, base_dir: str, k_min: int = 2, k_max: int = 150, seed: int = 1,
                        features: tuple[str, ...] = FEATURES_4D, out_dir: str | None = None,
                        parallelism: int | None = None) -> DataFrame:
    """Library k-means cost for every k in k_min..k_max; one row per k (k, value)."""
    pts = clean_features(_events(spark, base_dir))
    fits = elbow(pts, list(features), list(range(k_min, k_max + 1)), seed, parallelism=parallelism)
    report = _elbow_frame(spark, [(k, cost) for k, cost, _ in fits])
    job = "elbow_curve_library" if len(features) == 4 else "elbow_curve_library_2d"
    write_csv(report, _out(spark, job, base_dir, out_dir), ["k", "value"], single_file=True)
    return report


def elbow_curve_library_2d(spark: SparkSession, base_dir: str, k_min: int = 2, k_max: int = 150,
                           seed: int = 1, out_dir: str | None = None) -> DataFrame:
    """The position-only variant of the library cost curve."""
    return elbow_curve_library(spark, base_dir, k_min, k_max, seed, FEATURES_2D, out_dir)


def _seeded_model(pts: DataFrame, k: int, seed: int, features: list[str], key: int = 0) -> Model:
    return models_from_seeds(seed_sample(pts, k, seed).collect(), features, key=key)


def weekday_centres_lloyd(spark: SparkSession, base_dir: str, k: int = 30, seed: int = 1,
                          passes: int = LLOYD_PASSES, out_dir: str | None = None) -> DataFrame:
    """Lloyd's k-means on position and weekday from hashed seeds: cluster, x, y, decoded day."""
    pts = clean_features(_events(spark, base_dir))
    feats = list(FEATURES_4D)
    (model,) = run_lloyd(pts, [_seeded_model(pts, k, seed, feats)], feats, passes, final_cost=False)
    rows = [(int(c), *map(float, v)) for c, v in zip(model.clusters, model.centres)]
    frame = spark.createDataFrame(rows, "cluster int, x double, y double, sin double, cos double")
    report = frame.select("cluster", "x", "y", cyclic_decode("sin", "cos").alias("day"))
    write_csv(report.select("x", "y", "day"), _out(spark, "weekday_centres_lloyd", base_dir, out_dir),
              ["X", "Y", "Day"], single_file=True)
    return report


def lloyd_spatial_2d(spark: SparkSession, base_dir: str, k: int = 18, seed: int = 1,
                     passes: int = LLOYD_PASSES) -> DataFrame:
    """Lloyd's k-means on position only: cluster, n (members in the last pass), x, y."""
    pts = clean_features(_events(spark, base_dir))
    feats = list(FEATURES_2D)
    (model,) = run_lloyd(pts, [_seeded_model(pts, k, seed, feats)], feats, passes, final_cost=False)
    rows = [(int(c), int(n), float(v[0]), float(v[1])) for c, n, v in zip(model.clusters, model.counts, model.centres)]
    return spark.createDataFrame(rows, "cluster int, n bigint, x double, y double")


def lloyd_cost_single_k(spark: SparkSession, base_dir: str, k: int = 30, seed: int = 1,
                        passes: int = LLOYD_PASSES) -> DataFrame:
    """One Lloyd fit on the weekday features: k, surviving centres and the cost of the final centres."""
    pts = clean_features(_events(spark, base_dir))
    feats = list(FEATURES_4D)
    if pts.isEmpty():
        return spark.createDataFrame([(k, 0, 0.0)], "k int, centres int, value double")
    (model,) = run_lloyd(pts, [_seeded_model(pts, k, seed, feats, key=k)], feats, passes)
    return spark.createDataFrame([(k, int(model.clusters.shape[0]), float(model.cost))],
                                 "k int, centres int, value double")


def _sweep_models(pts: DataFrame, ks: list[int], seed: int, feats: list[str]) -> list[Model]:
    seeds = seed_sample(pts, max(ks), seed).collect()
    return [models_from_seeds([r for r in seeds if r["rank"] <= k], feats, key=k) for k in ks]


def elbow_curve_lloyd(spark: SparkSession, base_dir: str, k_min: int = 2, k_max: int = 60, seed: int = 1,
                      passes: int = LLOYD_PASSES, features: tuple[str, ...] = FEATURES_4D,
                      out_dir: str | None = None) -> DataFrame:
    """Lloyd cost for every k in k_min..k_max, all k advancing together in each pass over the points."""
    pts = clean_features(_events(spark, base_dir))
    feats = list(features)
    models = run_lloyd(pts, _sweep_models(pts, list(range(k_min, k_max + 1)), seed, feats), feats, passes)
    report = _elbow_frame(spark, [(m.key, m.cost) for m in models])
    job = "elbow_curve_lloyd" if len(features) == 4 else "elbow_curve_lloyd_2d"
    write_csv(report, _out(spark, job, base_dir, out_dir), ["k", "value"], single_file=True)
    return report


def elbow_curve_lloyd_2d(spark: SparkSession, base_dir: str, k_min: int = 2, k_max: int = 60, seed: int = 1,
                         passes: int = LLOYD_PASSES, out_dir: str | None = None) -> DataFrame:
    """The position-only Lloyd cost curve: same seeds and passes, squared distances on x, y only."""
    return elbow_curve_lloyd(spark, base_dir, k_min, k_max, seed, passes, FEATURES_2D, out_dir)


def elbow_curve_lloyd_resumable(spark: SparkSession, base_dir: str, k_min: int = 2, k_max: int = 60,
                                seed: int = 1, passes: int = LLOYD_PASSES, state_dir: str | None = None,
                                stop_after: int | None = None) -> DataFrame:
    """The Lloyd cost sweep that saves its progress and resumes after a stop.

    All k advance together. After every pass the centres of the fits still
    moving are saved, and every finished k is appended to the curve, so a
    restart goes on with the pass after the last saved one and computes no
    finished k again. State lives in ``state_dir``, by default a folder of the
    shared work area that belongs to exactly these input files and
    parameters. ``stop_after`` ends the run after that many k, as a planned
    interruption.
    """
    state = state_dir or job_dir(spark, "elbow_curve_lloyd_resumable",
                                 f"{base_dir}|{fingerprint(spark, base_dir, 'located_events')}|{seed}|{passes}") + "/curve"

    def curve() -> DataFrame:
        try:
            return spark.read.schema("k int, value double").parquet(state)
        except Exception as err:
            if is_missing(err):
                return spark.createDataFrame([], "k int, value double")
            raise

    already = {r.k for r in curve().select("k").collect()}
    todo = [k for k in range(k_min, k_max + 1) if k not in already][:stop_after]
    if todo:
        pts = clean_features(_events(spark, base_dir))
        feats = list(FEATURES_4D)
        moving = VersionedTable(spark, f"{state}-passes-{k_min}-{k_max}")
        centres = moving.read()
        kept = [] if centres is None else centres.orderBy("k", "cluster").collect()
        done = moving.last_batch()
        if set(todo) <= {r.k for r in kept}:
            models = [Model(key=k, clusters=np.array([r.cluster for r in kept if r.k == k]),
                            centres=np.array([r.centre for r in kept if r.k == k])) for k in todo]
        else:
            models, done = _sweep_models(pts, todo, seed, feats), 0

        def save(finished: list[Model]) -> None:
            rows = [(int(m.key), float(m.cost)) for m in finished]
            spark.createDataFrame(rows, "k int, value double").coalesce(1).write.mode("append").parquet(state)

        def save_pass(p: int, active: list[Model]) -> None:
            rows = [(int(m.key), int(c), [float(v) for v in row]) for m in active for c, row in zip(m.clusters, m.centres)]
            moving.write(spark.createDataFrame(rows, "k int, cluster int, centre array<double>").coalesce(1), p)

        run_lloyd(pts, models, feats, passes, on_done=save, first_pass=done + 1, on_pass=save_pass)
    return curve().where(F.col("k").between(k_min, k_max))


def lloyd_until_stable(spark: SparkSession, base_dir: str, k: int = 30, seed: int = 1,
                       cap: int = 300) -> DataFrame:
    """Lloyd's k-means that stops at the first pass leaving the centres unchanged (or at ``cap``)."""
    pts = clean_features(_events(spark, base_dir))
    feats = list(FEATURES_4D)
    (model,) = run_lloyd(pts, [_seeded_model(pts, k, seed, feats)], feats, cap, final_cost=False)
    rows = [(int(c), *map(float, v), int(model.passes)) for c, v in zip(model.clusters, model.centres)]
    return spark.createDataFrame(rows, "cluster int, x double, y double, sin double, cos double, passes int")


def _lloyd_per_group(pts: DataFrame, group: str, k: int, seed: int, passes: int) -> list[tuple]:
    """Position-only Lloyd fits, one per value of ``group``, all advancing in the same passes.

    Each group is seeded with its first ``k`` points in hash order. The seeds
    are the only per-group rows gathered on the driver (k per group); there
    the group values are numbered, and the numbers reach the points through a
    join, so the kernel slices groups by integer id.
    Returns (group value, cluster, n, x, y) per surviving centre.
    """
    spark = pts.sparkSession
    feats = list(FEATURES_2D)
    seeds = seed_sample_per_group(pts, group, k, seed).select(group, "rank", *feats).collect()
    values = sorted({r[group] for r in seeds})
    number = {v: i for i, v in enumerate(values)}
    gtype = pts.schema[group].dataType.simpleString()
    ids = spark.createDataFrame([(v, i) for v, i in number.items()], f"{group} {gtype}, _gid bigint")
    keyed = pts.select(group, *feats).join(ids, group)
    seeds_of: dict = {}
    for r in seeds:
        seeds_of.setdefault(r[group], []).append(r)
    models = [models_from_seeds(seeds_of[v], feats, key=i, group=i) for v, i in number.items()]
    run_lloyd(keyed, models, feats, passes, group="_gid", final_cost=False)
    return [
        (values[m.key], int(c), int(n), float(v[0]), float(v[1]))
        for m in models for c, n, v in zip(m.clusters, m.counts, m.centres)
    ]


def lloyd_per_weekday(spark: SparkSession, base_dir: str, k: int = 5, seed: int = 1,
                      passes: int = LLOYD_PASSES) -> DataFrame:
    """A position-only Lloyd fit per weekday number 0..7, all fitted in the same passes."""
    pts = clean_features(_events(spark, base_dir))
    rows = _lloyd_per_group(pts, "day", k, seed, passes)
    return spark.createDataFrame(rows, "day int, cluster int, n bigint, x double, y double")


def municipality_centres_lloyd(spark: SparkSession, base_dir: str, k: int = 5, seed: int = 1,
                               passes: int = LLOYD_PASSES) -> DataFrame:
    """Where events concentrate inside each municipality: a position-only Lloyd fit per municipality.

    Every municipality with clean points gets its own k centres, seeded with
    its first k points in hash order (all of them when it has fewer) and run
    for ``passes`` Lloyd passes; all municipalities advance in the same passes
    over the points, the busiest one included, without moving any point to
    its municipality. One row per municipality and surviving centre:
    municipality, cluster (seed rank - 1), n (members in the last pass), x, y.
    """
    ev = _events(spark, base_dir)
    pts = ev.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select(
        "record_id", "received_at", F.col("x").cast("double").alias("x"), F.col("y").cast("double").alias("y"),
        "municipality")
    rows = _lloyd_per_group(pts, "municipality", k, seed, passes)
    return spark.createDataFrame(rows, "municipality string, cluster int, n bigint, x double, y double")


def seed_sample_job(spark: SparkSession, base_dir: str, k: int = 30, seed: int = 1) -> DataFrame:
    """The first k clean points in the seeded hash order: rank, record_id, received_at, x, y, vkpv."""
    pts = clean_features(_events(spark, base_dir))
    return seed_sample(pts, k, seed).select("rank", "record_id", "received_at", "x", "y", "vkpv")


def default_run(centre_sets: DataFrame) -> int:
    """The centre set the assignment jobs use when none is named: the latest library fit with weekdays."""
    return latest_run(centre_sets, "library_xy_day")


def _model_of_run(centre_sets: DataFrame, run_id: int) -> Model:
    cs = load_centre_set(centre_sets, run_id)
    return Model(key=run_id, clusters=cs.clusters.copy(), centres=cs.centres.copy())


def lloyd_from_given_seeds(spark: SparkSession, base_dir: str, run_id: int | None = None,
                           passes: int = LLOYD_PASSES) -> DataFrame:
    """Lloyd's k-means started from a stored centre set: cluster, n, x, y, sin, cos (null when 2-D)."""
    sets = read_table(spark, base_dir, "centre_sets")
    run_id = default_run(sets) if run_id is None else run_id
    pts = clean_features(_events(spark, base_dir))
    model = _model_of_run(sets, run_id)
    run_lloyd(pts, [model], list(FEATURES_4D), passes, final_cost=False)
    rows = []
    for c, n, v in zip(model.clusters, model.counts, model.centres):
        sc = (float(v[2]), float(v[3])) if model.dims == 4 else (None, None)
        rows.append((int(c), int(n), float(v[0]), float(v[1]), *sc))
    return spark.createDataFrame(rows, "cluster int, n bigint, x double, y double, sin double, cos double")


def lloyd_elbow_given_sizes(spark: SparkSession, base_dir: str, kind_prefix: str = "seeds",
                            passes: int = LLOYD_PASSES) -> DataFrame:
    """Lloyd fits from every stored seed set, all in the same passes: run_id, k, survivors, cost."""
    sets = read_table(spark, base_dir, "centre_sets")
    ids = run_ids(sets, kind_prefix)
    ks = {int(r[0]): int(r[1]) for r in sets.where(F.col("run_id").isin(ids)).select("run_id", "k").distinct().collect()}
    models = [_model_of_run(sets, rid) for rid in ids]
    pts = clean_features(_events(spark, base_dir))
    run_lloyd(pts, models, list(FEATURES_4D), passes)
    rows = [(int(m.key), ks[int(m.key)], int(m.clusters.shape[0]), float(m.cost)) for m in models]
    return spark.createDataFrame(rows, "run_id bigint, k int, centres int, value double")


def cluster_feature_means(spark: SparkSession, base_dir: str, run_id: int | None = None) -> DataFrame:
    """One Lloyd update from a stored set: members and mean x, y, sin, cos per centre with members."""
    sets = read_table(spark, base_dir, "centre_sets")
    run_id = default_run(sets) if run_id is None else run_id
    pts = clean_features(_events(spark, base_dir))
    model = _model_of_run(sets, run_id)
    stats = assignment_stats(pts, [model], list(FEATURES_4D)).get(run_id, [])
    rows = [(c, n, *[float(s / n) for s in sums]) for c, n, sums, _ in stats]
    return spark.createDataFrame(rows, "cluster int, n bigint, x double, y double, sin double, cos double")


def clustering_cost_given(spark: SparkSession, base_dir: str) -> DataFrame:
    """Within-cluster sum of squares of every stored centre set, all sets scored in one pass."""
    sets = read_table(spark, base_dir, "centre_sets")
    ids = run_ids(sets)
    ks = {int(r[0]): int(r[1]) for r in sets.select("run_id", "k").distinct().collect()}
    models = [_model_of_run(sets, rid) for rid in ids]
    pts = clean_features(_events(spark, base_dir))
    stats = assignment_stats(pts, models, list(FEATURES_4D))
    # Every set sees every clean point, so any set's member counts add up to the points: no extra pass.
    n_points = sum(n for _, n, _, _ in next(iter(stats.values()), []))
    rows = []
    for rid in ids:
        st = stats.get(rid, [])
        rows.append((rid, ks[rid], n_points, float(sum(r[3] for r in st))))
    return spark.createDataFrame(rows, "run_id bigint, k int, n_points bigint, cost double")


def _weighted_kmeans_pp(cands: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator,
                        iterations: int = 30) -> np.ndarray:
    """k-means++ on a small weighted candidate set, then weighted Lloyd steps on it."""
    first = rng.choice(len(cands), p=weights / weights.sum())
    centres = [cands[first]]
    d2 = ((cands - centres[0]) ** 2).sum(axis=1)
    while len(centres) < min(k, len(cands)):
        p = weights * d2
        if p.sum() <= 0:
            break
        nxt = rng.choice(len(cands), p=p / p.sum())
        centres.append(cands[nxt])
        d2 = np.minimum(d2, ((cands - cands[nxt]) ** 2).sum(axis=1))
    c = np.array(centres)
    for _ in range(iterations):
        lab = ((cands[:, None, :] - c[None]) ** 2).sum(axis=2).argmin(axis=1)
        moved = c.copy()
        for j in range(len(c)):
            w = weights[lab == j]
            if w.sum() > 0:
                moved[j] = (cands[lab == j] * w[:, None]).sum(axis=0) / w.sum()
        if np.array_equal(moved, c):
            break
        c = moved
    return c


def kmeans_parallel_init(spark: SparkSession, base_dir: str, k: int = 18, seed: int = 1, steps: int = 2,
                         oversampling: float = 2.0) -> DataFrame:
    """Scalable k-means++ (k-means||) start on the weekday features: cluster, x, y, sin, cos.

    The first candidate is the first point in hash order. Each of ``steps``
    rounds scores every point by its squared distance to the candidates so
    far and keeps it with probability min(1, l·d²/cost), l = oversampling·k,
    all as Spark expressions; about l points reach the driver per round. The
    candidates are weighted by how many points they attract (one more pass)
    and reduced to k centres by weighted k-means++ on the driver, where they
    number only about 1 + steps·l.
    """
    from kartta.operators.assign import with_nearest
    from kartta.operators.centres import CentreSet

    pts = clean_features(_events(spark, base_dir))
    feats = list(FEATURES_4D)
    schema = "cluster int, x double, y double, sin double, cos double"
    first = seed_sample(pts, 1, seed).collect()
    if not first:
        return spark.createDataFrame([], schema)
    cands = np.array([[float(first[0][f]) for f in feats]])
    ell = oversampling * k
    for step in range(steps):
        cs = CentreSet(0, np.arange(len(cands)), cands)
        scored = with_nearest(pts, feats, cs)
        cost = scored.agg(F.sum("sq_dist")).first()[0] or 0.0
        if cost <= 0:
            break
        picked = scored.where(F.rand(seed * 1000 + step) < F.lit(ell) * F.col("sq_dist") / F.lit(float(cost)))
        new = np.array([[float(r[f]) for f in feats] for r in picked.select(*feats).collect()]).reshape(-1, 4)
        cands = np.unique(np.vstack([cands, new]), axis=0)
    model = Model(key=0, clusters=np.arange(len(cands)), centres=cands)
    stats = assignment_stats(pts, [model], feats).get(0, [])
    weights = np.zeros(len(cands))
    for c, n, _, _ in stats:
        weights[c] = n
    keep = weights > 0
    centres = _weighted_kmeans_pp(cands[keep], weights[keep], k, np.random.default_rng(seed))
    return spark.createDataFrame([(i, *map(float, c)) for i, c in enumerate(centres)], schema)


def kmeans_model_assign_gps(spark: SparkSession, base_dir: str, k: int = 18, seed: int = 1,
                            model_dir: str | None = None) -> DataFrame:
    """Fits position-only library k-means, saves it, reloads it and assigns every usable GPS report.

    One row per report with a position: report_id, cluster, and the cluster's centre cx, cy.
    """
    from pyspark.ml.clustering import KMeansModel

    pts = clean_features(_events(spark, base_dir))
    path = model_dir or job_dir(spark, "kmeans_model_assign_gps", base_dir) + "/model"
    fit_kmeans(pts, list(FEATURES_2D), k, seed).write().overwrite().save(path)
    model = KMeansModel.load(path)
    centres = model_centres(model)
    gps = read_table(spark, base_dir, "gps_reports")
    usable = gps.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon"))
    grid = lonlat_to_grid(usable.select("report_id", "lat", "lon")).withColumn("features", _vector(["x", "y"]))
    assigned = model.transform(grid)
    lookup = F.array(*[F.struct(F.lit(float(c[0])).alias("cx"), F.lit(float(c[1])).alias("cy")) for c in centres])
    chosen = F.get(lookup, F.col("cluster"))
    return assigned.select("report_id", F.col("cluster").cast("int"), chosen["cx"].alias("cx"),
                           chosen["cy"].alias("cy"))


def _vector(features: list[str]):
    from pyspark.ml.functions import array_to_vector

    return array_to_vector(F.array(*[F.col(c).cast("double") for c in features]))


# Reference SQL (DuckDB, over views named after the tables) stating what each job returns.

SEED_SAMPLE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY md5('1:' || CAST(record_id AS VARCHAR)), record_id, received_at) AS INTEGER)
         AS rank, record_id, received_at, CAST(x AS DOUBLE) AS x, CAST(y AS DOUBLE) AS y, vkpv
FROM located_events WHERE x IS NOT NULL AND y IS NOT NULL
ORDER BY md5('1:' || CAST(record_id AS VARCHAR)), record_id, received_at LIMIT 30
"""

CLUSTERING_COST_GIVEN_SQL = f"""
WITH {clean_points_cte()},
cen AS (SELECT run_id, k, cluster, x AS cx, y AS cy, {sin_sql('day')} AS cs, {cos_sql('day')} AS cc,
               bool_and(day IS NOT NULL) OVER (PARTITION BY run_id) AS four_d FROM centre_sets),
near AS (SELECT c.run_id, any_value(c.k) AS k, f.rid, min({SQ_DIST_SQL}) AS sq FROM feat f, cen c GROUP BY c.run_id, f.rid)
SELECT run_id, CAST(any_value(k) AS INTEGER) AS k, count(*) AS n_points, sum(sq) AS cost FROM near GROUP BY run_id
"""

CLUSTER_FEATURE_MEANS_SQL = f"""
WITH {clean_points_cte()}, {default_run_centres_cte()},
pairs AS (SELECT f.rid, c.cluster, {SQ_DIST_SQL} AS sq FROM feat f, cen c),
near AS (SELECT rid, arg_min(cluster, (sq, cluster)) AS cluster FROM pairs GROUP BY rid)
SELECT CAST(n.cluster AS INTEGER) AS cluster, count(*) AS n, avg(f.x) AS x, avg(f.y) AS y, avg(f.sin) AS sin,
       avg(f.cos) AS cos
FROM near n JOIN feat f USING (rid) GROUP BY n.cluster
"""
