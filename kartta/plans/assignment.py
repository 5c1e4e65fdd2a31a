"""Jobs that place points against a stored centre set.

The centre set is loaded once (k rows) and enters the plan as
literals, so every job here is a narrow projection over the points with no
join and no shuffle, except the per-centre summary, which aggregates.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartta.functions import tiles as T
from kartta.functions.projection import grid_to_lonlat, lonlat_to_grid
from kartta.operators.assign import all_distances, with_nearest
from kartta.operators.centres import CentreSet, latest_run, load_centre_set
from kartta.operators.points import FEATURES_2D, FEATURES_4D, clean_features
from kartta.plans.sql_text import (SQ_DIST_SQL, clean_points_cte, default_run_centres_cte, full_tile_sql,
                                   level_name_sql)
from kartta.sources.tables import read_table


def _setup(spark: SparkSession, base_dir: str, run_id: int | None) -> tuple[DataFrame, CentreSet]:
    sets = read_table(spark, base_dir, "centre_sets")
    rid = latest_run(sets, "library_xy_day") if run_id is None else run_id
    return clean_features(read_table(spark, base_dir, "located_events")), load_centre_set(sets, rid)


def centre_distances(spark: SparkSession, base_dir: str, run_id: int | None = None) -> DataFrame:
    """Distance from every clean point to every centre of the run: record_id, received_at, cluster, distance."""
    pts, cs = _setup(spark, base_dir, run_id)
    return all_distances(pts, list(FEATURES_4D), cs, ["record_id", "received_at"])


def nearest_centre_labels(spark: SparkSession, base_dir: str, run_id: int | None = None) -> DataFrame:
    """Every clean point's nearest centre of the run (lowest cluster on ties)."""
    pts, cs = _setup(spark, base_dir, run_id)
    return with_nearest(pts, list(FEATURES_4D), cs).select("record_id", "received_at", "cluster")


def nearest_sq_distance(spark: SparkSession, base_dir: str, run_id: int | None = None) -> DataFrame:
    """Every clean point's nearest centre and the squared distance to it."""
    pts, cs = _setup(spark, base_dir, run_id)
    return with_nearest(pts, list(FEATURES_4D), cs).select("record_id", "received_at", "cluster", "sq_dist")


def centre_membership_export(spark: SparkSession, base_dir: str, run_id: int | None = None) -> DataFrame:
    """Per clean point: nearest centre, squared distance, level-9 tile and WGS84 position."""
    pts, cs = _setup(spark, base_dir, run_id)
    near = with_nearest(pts, list(FEATURES_4D), cs).withColumn("tile", T.tile_of_point("x", "y", 9))
    return grid_to_lonlat(near).select("record_id", "received_at", "cluster", "sq_dist", "tile",
                                       "longitude", "latitude")


def centre_set_summary(spark: SparkSession, base_dir: str, run_id: int | None = None) -> DataFrame:
    """Per centre of the run, members or not: members, their cost and the centre's level-7 tile."""
    pts, cs = _setup(spark, base_dir, run_id)
    near = with_nearest(pts, list(FEATURES_4D), cs)
    agg = near.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("sq_dist").alias("cost"))
    centres = spark.createDataFrame(
        [(int(c), float(v[0]), float(v[1])) for c, v in zip(cs.clusters, cs.centres)], "cluster int, x double, y double"
    )
    joined = centres.join(agg, "cluster", "left")
    return joined.select(
        "cluster",
        F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n"),
        F.coalesce(F.col("cost"), F.lit(0.0)).alias("cost"),
        T.tile_of_point("x", "y", 7).alias("tile"),
    )


def _runs_2d(spark: SparkSession, base_dir: str, run_a: int | None, run_b: int | None) -> tuple[DataFrame, CentreSet]:
    sets = read_table(spark, base_dir, "centre_sets")
    if run_a is None or run_b is None:
        recent = (sets.where(F.col("run_kind") == "lloyd_xy_day").select("run_id", "created_at").distinct()
                  .orderBy(F.col("created_at").desc(), F.col("run_id").desc()).limit(2).collect())
        run_b = run_b if run_b is not None else int(recent[0]["run_id"])
        run_a = run_a if run_a is not None else int(recent[-1]["run_id"])
    b = load_centre_set(sets, run_b)
    b2 = CentreSet(run_b, b.clusters, np.ascontiguousarray(b.centres[:, :2]))
    a = sets.where(F.col("run_id") == F.lit(run_a)).select(F.col("cluster").alias("cluster_a"), "x", "y")
    return a, b2


def centre_set_drift(spark: SparkSession, base_dir: str, run_a: int | None = None,
                     run_b: int | None = None) -> DataFrame:
    """Each centre of run A matched to the nearest centre of run B on the map, with the distance.

    By default A and B are the two most recent Lloyd runs with weekdays (A the older).
    """
    a, b = _runs_2d(spark, base_dir, run_a, run_b)
    near = with_nearest(a, list(FEATURES_2D), b, cluster="cluster_b")
    return near.select("cluster_a", "cluster_b", F.sqrt("sq_dist").alias("distance"))


def gps_cluster_assign(spark: SparkSession, base_dir: str, run_id: int | None = None) -> DataFrame:
    """Every GPS report with a position, projected and assigned to the run's nearest centre on the map."""
    sets = read_table(spark, base_dir, "centre_sets")
    rid = latest_run(sets, "library_xy_day") if run_id is None else run_id
    cs = load_centre_set(sets, rid)
    flat = CentreSet(rid, cs.clusters, np.ascontiguousarray(cs.centres[:, :2]))
    gps = read_table(spark, base_dir, "gps_reports")
    usable = gps.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon"))
    grid = lonlat_to_grid(usable.select("report_id", "lat", "lon"))
    near = with_nearest(grid, list(FEATURES_2D), flat)
    return near.select("report_id", "cluster", F.sqrt("sq_dist").alias("distance"))


# Reference SQL (DuckDB, over views named after the tables) stating what each job returns,
# for the default centre set (the latest library run with weekdays).

_PAIRS = f"""WITH {clean_points_cte()}, {default_run_centres_cte()},
pairs AS (SELECT f.rid, f.record_id, f.received_at, c.cluster, {SQ_DIST_SQL} AS sq FROM feat f, cen c)"""

NEAREST_CENTRE_LABELS_SQL = f"""
{_PAIRS}
SELECT any_value(record_id) AS record_id, any_value(received_at) AS received_at,
       CAST(arg_min(cluster, (sq, cluster)) AS INTEGER) AS cluster
FROM pairs GROUP BY rid
"""

NEAREST_SQ_DISTANCE_SQL = f"""
{_PAIRS}
SELECT any_value(record_id) AS record_id, any_value(received_at) AS received_at,
       CAST(arg_min(cluster, (sq, cluster)) AS INTEGER) AS cluster, min(sq) AS sq_dist
FROM pairs GROUP BY rid
"""

CENTRE_DISTANCES_SQL = f"""
{_PAIRS}
SELECT record_id, received_at, CAST(cluster AS INTEGER) AS cluster, sqrt(sq) AS distance FROM pairs
"""

CENTRE_SET_SUMMARY_SQL = f"""
{_PAIRS}, near AS (SELECT arg_min(cluster, (sq, cluster)) AS cluster, min(sq) AS sq FROM pairs GROUP BY rid),
agg AS (SELECT cluster, count(*) AS n, sum(sq) AS cost FROM near GROUP BY cluster)
SELECT CAST(c.cluster AS INTEGER) AS cluster, coalesce(a.n, 0) AS n, coalesce(a.cost, 0.0) AS cost,
       {level_name_sql(full_tile_sql('c.cx', 'c.cy'), 7)} AS tile
FROM cen c LEFT JOIN agg a ON a.cluster = c.cluster
"""

CENTRE_SET_DRIFT_SQL = """
WITH recent AS (SELECT DISTINCT run_id, created_at FROM centre_sets WHERE run_kind = 'lloyd_xy_day'
                ORDER BY created_at DESC, run_id DESC LIMIT 2),
pick AS (SELECT (SELECT run_id FROM recent ORDER BY created_at DESC, run_id DESC LIMIT 1) AS b,
                (SELECT run_id FROM recent ORDER BY created_at, run_id LIMIT 1) AS a),
ra AS (SELECT cluster AS cluster_a, x, y FROM centre_sets, pick WHERE run_id = pick.a),
rb AS (SELECT cluster AS cluster_b, x AS b_x, y AS b_y FROM centre_sets, pick WHERE run_id = pick.b),
pairs AS (SELECT cluster_a, cluster_b, (x - b_x) * (x - b_x) + (y - b_y) * (y - b_y) AS sq FROM ra, rb)
SELECT CAST(cluster_a AS INTEGER) AS cluster_a, CAST(arg_min(cluster_b, (sq, cluster_b)) AS INTEGER) AS cluster_b,
       sqrt(min(sq)) AS distance
FROM pairs GROUP BY cluster_a
"""
