"""Distances from points to a small, fixed centre set, as column expressions.

The centres are literals in the plan, so assigning a table is a narrow
projection inside whole-stage code generation: no join, no shuffle, and no
Python. (Iterative fits use the batch kernel in ``lloyd`` instead, which is
faster when the same points are assigned many times.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kartta.operators.centres import CentreSet


def squared_distance(features: list[str], centre) -> Column:
    """Σ (feature - centre)² over the centre's dimensions, summed in feature order."""
    total = None
    for f, c in zip(features, centre):
        diff = F.col(f) - F.lit(float(c))
        term = diff * diff
        total = term if total is None else total + term
    return total


def nearest(features: list[str], cs: CentreSet) -> Column:
    """struct(sq_dist, cluster) of the nearest centre; the lowest cluster wins a tie."""
    feats = features[: cs.dims]
    found = [F.struct(squared_distance(feats, c).alias("sq_dist"), F.lit(int(cl)).alias("cluster"))
             for cl, c in zip(cs.clusters, cs.centres)]
    return F.least(*found) if len(found) > 1 else found[0]


def with_nearest(points: DataFrame, features: list[str], cs: CentreSet, cluster: str = "cluster",
                 sq_dist: str = "sq_dist") -> DataFrame:
    """Adds the nearest centre's cluster id and the squared distance to it."""
    tmp = "_nearest"
    return points.withColumn(tmp, nearest(features, cs)).withColumns({
        cluster: F.col(tmp)["cluster"],
        sq_dist: F.col(tmp)["sq_dist"],
    }).drop(tmp)


def all_distances(points: DataFrame, features: list[str], cs: CentreSet, keep: list[str]) -> DataFrame:
    """One row per point and centre: ``keep`` columns, cluster and Euclidean distance."""
    feats = features[: cs.dims]
    pairs = F.array(*[
        F.struct(F.lit(int(cl)).alias("cluster"), F.sqrt(squared_distance(feats, c)).alias("distance"))
        for cl, c in zip(cs.clusters, cs.centres)
    ])
    return points.select(*keep, F.inline(pairs))
